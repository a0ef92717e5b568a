"""Convert chat logs with tool use into validated transcripts in canonical JSON.

A log has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Assistant text may contain tool calls::

    <tool_call>{"id": "b", "name": "convert", "arguments": {"to": "EUR"}, "depends_on": ["a"]}</tool_call>

The text of a turn with the role "tool" is a result: ``{"tool_call_id": "b", "content": ...}``. Results are logged
on completion, so they may be out of order, duplicated or missing.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.llm.batches import ddl_to_arrow_schema
from barloom.llm.chat_turns import CALL_OPEN, RESULT_ROLE, Event, parse_turn
from barloom.llm.frames import skew_safe_join
from barloom.llm.json_values import Schema, check_schema_supported
from barloom.operators.ordering import number_rows
from barloom.operators.sizing import broadcast_if_small
from barloom.workspace import checkpoint, materialize_to_parquet

MAX_MESSAGES = 256

_EVENT_SCHEMA = """conversation struct<conv_id: {id_type}>, origin struct<unnumbered: boolean, turn: long, tie: long>,
    step int, kind string, message string, call_id string, needs array<string>, problems array<string>"""


def format_chats(
    turns: DataFrame, tools: Mapping[str, Schema], max_messages: int = MAX_MESSAGES
) -> DataFrame:
    """Build one record per conversation, or per ``max_messages`` of a longer one, with a ``json`` array of messages.

    The output columns are ``conv_id``, ``part`` (zero-based), ``n_messages``, ``n_calls``, ``n_results``,
    ``problems``, ``valid`` and ``json``. Extra columns in ``turns`` are ignored. Messages are in topological order:
    turns by number, a turn's calls after their dependencies, and each result directly after the call with the matching
    id. ``tools`` maps each tool to the JSON Schema of its arguments. A part boundary that would separate a call from
    its result is moved after the result.

    Invalid data is never dropped. The record is marked as not ``valid``, and ``problems`` lists the errors:
    "malformed_call", "malformed_result", "unknown_tool", "invalid_arguments" with path and rule, "dependency_cycle",
    "unresolved_dependency" (on a later or missing call), "missing_result", "orphan_result", "duplicate_call" and
    "duplicate_result" (the first occurrence of an id is linked), and "incomplete_turn" for a null role or text.
    A part whose calls depend on a call in a previous part gets "dependency_in_earlier_part".

    Identical rows are deduplicated. Null ids form one conversation, null turn numbers sort last, and ties on turn
    number are broken by a content hash. Empty and very long texts get no special handling, and an empty input returns
    no records.

    Linking uses only ids and positions. Messages are shuffled once, unless their conversation must be split into parts.
    """
    if max_messages < 2:
        raise ValueError(
            f"a part needs room for a call and its result, not for {max_messages} message"
        )
    for schema in tools.values():
        check_schema_supported(schema)
    turns = turns.select("conv_id", "turn", "role", "text")
    uses_tools = F.coalesce(
        (F.col("role") == RESULT_ROLE) | F.col("text").contains(CALL_OPEN), F.lit(False)
    )
    tool_events = materialize_to_parquet(
        _extract_events(turns.where(uses_tools), tools).drop("message", "problems"),
        "tool-use",
    )
    rows = (
        _extract_events(turns, tools)
        .drop("call_id", "needs")
        .unionByName(_link_calls_and_results(tool_events), allowMissingColumns=True)
    )

    # A turn without tool use is exactly one message, so it can be counted without parsing it in Python.
    message_keys = (
        turns.where(~uses_tools)
        .select(_conversation_key())
        .union(tool_events.select("conversation"))
    )
    long_conversations = checkpoint(
        message_keys.groupBy("conversation")
        .count()
        .where(F.col("count") > max_messages)
    )
    if long_conversations.isEmpty():
        return _build_records(_assign_single_part(rows))
    long_conversations = broadcast_if_small(long_conversations)
    short_df, long_df = (
        rows.join(long_conversations, "conversation", how) for how in ("anti", "semi")
    )
    return _build_records(_assign_single_part(short_df)).union(
        _build_records(_split_into_parts(long_df, max_messages))
    )


def _conversation_key() -> Column:
    """Wrap ``conv_id`` in a struct to get a non-null join key."""
    return F.struct("conv_id").alias("conversation")


def _extract_events(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Parse turns into one row per message, call and result, with its log position in ``place``."""
    schema = _EVENT_SCHEMA.format(
        id_type=turns.schema["conv_id"].dataType.simpleString()
    )
    arrow_schema = ddl_to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            indexed = enumerate(
                zip(batch["role"].to_pylist(), batch["text"].to_pylist())
            )
            parsed = [
                (i, step, *event)
                for i, turn in indexed
                for step, event in enumerate(parse_turn(*turn, tools))
            ]
            row_indices, *fields = zip(*parsed)
            keys = {
                name: batch[name].take(pa.array(row_indices))
                for name in ("conversation", "origin")
            }
            yield pa.record_batch(
                keys | dict(zip(["step", *Event._fields], fields)), schema=arrow_schema
            )

    origin = F.struct(
        F.isnull("turn"),
        F.col("turn").cast("long"),
        F.xxhash64(F.isnull("role"), "role", "text"),
    )
    keys = zip((_conversation_key(), origin), StructType.fromDDL(schema))
    events = turns.select(
        *(key.cast(field.dataType).alias(field.name) for key, field in keys),
        *(F.make_valid_utf8(name).alias(name) for name in ("role", "text")),
    ).mapInArrow(parse_batches, schema)
    return events.withColumn("place", F.struct("origin", "step")).drop("origin", "step")


def _link_calls_and_results(tool_events: DataFrame) -> DataFrame:
    """Join calls and results by id, and return annotations keyed by ``conversation`` and ``place``.

    ``faults`` lists validation errors, ``anchor`` is the position of a result's call, and ``needed`` is the position of
    a dependency. Calls and results are first deduplicated by id, so a heavily reused id can't cause join fan-out.
    """
    join_keys = ["conversation", "call_id"]
    is_call, is_result, is_dependency = (
        F.col("kind") == kind for kind in ("call", "result", "need")
    )
    calls = (
        tool_events.where(is_call)
        .groupBy(*join_keys)
        .agg(F.min("place").alias("first_call"))
    )
    results = (
        tool_events.where(is_result)
        .groupBy(*join_keys)
        .agg(F.min("place").alias("first_result"))
    )
    links = calls.join(results.hint("shuffle_hash"), join_keys, "full")

    deps = tool_events.select(
        "conversation",
        "place",
        F.lit("need").alias("kind"),
        F.explode("needs").alias("call_id"),
    )
    call_refs = tool_events.where(is_call | is_result).drop("needs").unionByName(deps)
    checks = {
        "duplicate_call": is_call & (F.col("place") != F.col("first_call")),
        "missing_result": is_call & F.isnull("first_result"),
        "duplicate_result": is_result & (F.col("place") != F.col("first_result")),
        "orphan_result": is_result & F.isnull("first_call"),
        "unresolved_dependency": is_dependency
        & (F.isnull("first_call") | (F.col("first_call") > F.col("place"))),
    }
    errors = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    ).alias("faults")
    anchor = F.when(is_result, F.col("first_call")).alias("anchor")
    dependency = F.when(is_dependency, F.col("first_call")).alias("needed")
    annotations = skew_safe_join(call_refs, links, join_keys).select(
        "conversation", "place", anchor, dependency, errors
    )
    return annotations.where(
        F.isnotnull(F.coalesce("anchor", "needed")) | (F.size("faults") > 0)
    )


def _merge_annotations(rows: DataFrame) -> DataFrame:
    """Merge the events and annotations in ``rows`` into one event per position, with its sort key in ``order``."""
    event_aggs = (
        F.first(name, ignorenulls=True).alias(name)
        for name in ("kind", "message", "problems", "anchor")
    )
    annotation_aggs = F.min("needed").alias("needed"), F.flatten(
        F.collect_set("faults")
    ).alias("faults")
    events = rows.groupBy("conversation", "place").agg(*event_aggs, *annotation_aggs)
    sort_key = _event_sort_key(
        F.coalesce("anchor", "place"), F.col("kind") == "result", F.col("place")
    ).alias("order")
    problems = F.concat("problems", "faults").alias("problems")
    return events.select(
        "conversation", sort_key, "kind", "message", problems, "needed"
    )


def _event_sort_key(anchor: Column, follows_anchor: Column, position: Column) -> Column:
    """Build a key that sorts an event at ``anchor``, or just after the event there if ``follows_anchor`` is true."""
    return F.struct(
        anchor.alias("anchor"), follows_anchor.alias("follows"), position.alias("place")
    )


def _assign_single_part(rows: DataFrame) -> DataFrame:
    """Assign part 0 to the events of short conversations, partitioned so building records needs no further shuffle."""
    return _merge_annotations(rows.repartition("conversation")).withColumn(
        "part", F.lit(0).cast("long")
    )


def _split_into_parts(rows: DataFrame, max_messages: int) -> DataFrame:
    """Assign each event a ``part``, using a range-partitioned sort to spread a conversation over many tasks."""
    numbered = number_rows(
        _merge_annotations(rows), ["conversation", "order"], "position"
    )
    start_positions = numbered.groupBy("conversation").agg(
        F.min("position").alias("first")
    )
    # A result with no problems directly follows its call. Use the call's position so both land in the same part.
    is_linked = (F.col("kind") == "result") & (F.size("problems") == 0)
    part = F.floor(
        (F.col("position") - is_linked.cast("int") - F.col("first")) / max_messages
    )
    return skew_safe_join(numbered, start_positions, ["conversation"]).withColumn(
        "part", part
    )


def _build_records(events: DataFrame) -> DataFrame:
    sorted_events = F.sort_array(
        F.collect_list(F.struct("order", "kind", "message", "problems"))
    ).alias("events")
    dependency = F.col("needed")
    crosses_parts = F.isnotnull(dependency) & (
        _event_sort_key(dependency, F.lit(False), dependency) < F.get("events.order", 0)
    )
    dependency_error = F.when(crosses_parts, "dependency_in_earlier_part")
    problems = F.sort_array(
        F.array_compact(
            F.array_union(F.flatten("events.problems"), F.array(dependency_error))
        )
    )

    def count_events(kind: str) -> Column:
        return F.size(F.filter("events.kind", lambda event_kind: event_kind == kind))

    records = events.groupBy("conversation", "part").agg(
        sorted_events, F.min("needed").alias("needed")
    )
    return records.select(
        "conversation.conv_id",
        "part",
        F.size("events").alias("n_messages"),
        count_events("call").alias("n_calls"),
        count_events("result").alias("n_results"),
        problems.alias("problems"),
        (F.size(problems) == 0).alias("valid"),
        F.concat(F.lit("["), F.array_join("events.message", ","), F.lit("]")).alias(
            "json"
        ),
    )
