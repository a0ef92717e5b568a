"""Minimum-cost repair of the role structure of chat logs, with an audit trail of every edit.

Spark sorts the turns, detects faults and applies the edits. Only one symbol per turn is sent to Python, where the
conversations in a batch share a grammar and its transfer matrices (``turn_edits``). Matrix multiplication is
associative, so a long conversation is split into parts: their matrices are combined by tree reduction, the boundary
states on the best path are propagated back down, and each part is then repaired independently.
"""

import functools
import hashlib
import itertools
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import (
    ddl_to_arrow_schema,
    limit_arrow_batch_size,
    sanitize_text,
)
from barloom.llm.frames import skew_safe_join
from barloom.llm.turn_edits import (
    BLANK,
    DONE,
    DUPLICATE,
    END,
    OTHER,
    START,
    EditCosts,
    Path,
    TransferMatrix,
    find_best_path,
    iter_edited_turns,
    multiply_matrices,
)
from barloom.operators.ordering import number_rows
from barloom.operators.sizing import broadcast_if_small
from barloom.workspace import checkpoint, materialize_to_parquet

MAX_PART_TURNS = 256
MAX_PART_BYTES = 2**22
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_TERMINATORS = [".", "!", "?"]
_VALID_ROLE_TRANSITIONS = ["su", "ua", "au"]
_PART_KEYS = ["conversation", "part"]
# Serialized form of a matrix passed between tasks: for each entry state, (exit state, cost) pairs sorted by audit.
_PACKED_MATRIX_TYPE = "array<array<array<long>>>"


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    max_part_turns: int = MAX_PART_TURNS,
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Return the minimum-cost repair of each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A turn is classified by the first fault that applies: *blank* (only ASCII whitespace), *duplicate* (same role and
    text as an earlier turn) or *truncated* (not ending in ".", "!" or "?"). Blank and duplicate turns must be deleted.
    Others may be kept, deleted or reassigned to the user or assistant, and empty turns may be inserted, so that the
    role initials match ``(s?(ua)+)?``. Cost ties are broken by the smallest audit string in ASCII order.

    The result has one row per ``conv_id`` and ``part`` (zero-based, out of ``n_parts``). Each row holds the
    ``repaired`` turns (``role``, ``text`` and original ``turn``), an ``audit`` string of edit initials (Delete, Insert,
    Keep, Rerole), and counts that can be summed across parts: ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (role transitions other than su, ua and au) and ``cost``. A part holds at
    most ``max_part_turns`` input turns and, unless it is a single turn, at most ``max_part_bytes`` of their text.
    Splitting bounds memory use and never changes the repair.

    Turns are sorted by number (nulls first), then by role and text. Null ids form one conversation, and a null role or
    text is treated as empty. Repeated rows count as duplicates. Texts may be any length, no other column is read, and
    empty input returns no rows. The texts of a single-part conversation are shuffled once.
    """
    if max_part_turns < 2:
        raise ValueError(f"a part needs at least two turns, not {max_part_turns}")
    limit_arrow_batch_size(turns.sparkSession)
    role = F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role")
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        role,
        sanitize_text(),
    )
    split_aggs = _split_aggregates(max_part_turns, max_part_bytes)
    long_conversations = checkpoint(
        rows.groupBy("conversation").agg(*split_aggs).where("n_parts > 1")
    )
    max_parts = long_conversations.agg(F.max("n_parts")).first()[0]
    if max_parts is None:
        return _apply_repairs(_collect_single_part_conversations(rows), costs)

    long_conversations = broadcast_if_small(long_conversations)
    single_part_rows, multi_part_rows = (
        rows.join(long_conversations, "conversation", how) for how in ("anti", "semi")
    )
    parts = materialize_to_parquet(
        _split_conversations(multi_part_rows, split_aggs), "conversation-parts"
    )
    matrices = parts.select(
        *_PART_KEYS,
        _apply_batch_udf(
            functools.partial(_build_transfer_matrices, costs),
            _PACKED_MATRIX_TYPE,
            "symbols",
        ).alias("matrix"),
    )
    parts_with_states = parts.join(
        _resolve_boundary_states(matrices, max_parts, max_part_turns), _PART_KEYS
    )
    return _apply_repairs(
        _collect_single_part_conversations(single_part_rows), costs
    ).union(_apply_repairs(parts_with_states, costs))


def summarize_repairs(
    repairs: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Aggregate the output of ``repair_conversations`` to one row per conversation.

    Each row has the ``COUNT_COLUMNS``, the full ``audit`` and ``repaired_sha256``, the digest of the repaired turns as
    ``role:text`` lines. Hashing is sequential, so the parts of a long conversation are streamed through a single task,
    one at a time. Every ``conv_id`` in ``expected`` is also included; those without turns get zero counts, an empty
    audit and the digest of the empty string.
    """
    lines = F.transform(
        "repaired", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    parts = repairs.withColumn("transcript", F.array_join(lines, "\n"))
    columns = ["conv_id", *COUNT_COLUMNS, "audit"]
    single_part = parts.where("n_parts = 1").select(
        *columns, F.sha2("transcript", 256).alias("repaired_sha256")
    )
    arrow_schema = ddl_to_arrow_schema(single_part.schema.toDDL())

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_parts in itertools.groupby(rows, lambda row: row["conv_id"]):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_merge_part_summaries(conv_parts)}],
                arrow_schema,
            )

    multi_part = parts.where("n_parts > 1").select(*columns, "part", "transcript")
    sorted_parts = multi_part.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    summary = single_part.union(
        sorted_parts.mapInArrow(merge_parts, single_part.schema)
    )
    if expected is None:
        return summary
    expected_keys = expected.select(
        F.struct("conv_id").alias("conversation")
    ).distinct()
    joined = summary.withColumn("conversation", F.struct("conv_id")).join(
        expected_keys, "conversation", "full"
    )
    defaults = dict.fromkeys(COUNT_COLUMNS, 0) | _merge_part_summaries([])
    return joined.select("conversation.conv_id", *summary.columns[1:]).fillna(defaults)


def _merge_part_summaries(parts: Iterable[dict]) -> dict:
    totals = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = ""
    for part in parts:
        totals.update({name: part[name] for name in COUNT_COLUMNS})
        audits.append(part["audit"])
        if part["transcript"]:
            digest.update(f"{separator}{part['transcript']}".encode())
            separator = "\n"
    return {**totals, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def _split_aggregates(max_part_turns: int, max_part_bytes: int) -> list[Column]:
    """Return aggregate expressions for a conversation's ``span`` (maximum turns per part) and ``n_parts``."""
    text_bytes = F.octet_length("text")
    turn_limit = F.when(
        F.sum(text_bytes) > max_part_bytes,
        F.floor(F.try_divide(F.lit(max_part_bytes), F.max(text_bytes))),
    )
    span = F.greatest(F.least(turn_limit, F.lit(max_part_turns)), F.lit(1))
    return [span.alias("span"), F.ceil(F.count("*") / span).alias("n_parts")]


def _collect_single_part_conversations(rows: DataFrame) -> DataFrame:
    """Collect the turns and detect the faults of conversations already known to fit in one part."""
    grouped = rows.groupBy("conversation").agg(_collect_sorted_turns())
    contents = F.transform("turns", lambda turn: turn.dropFields("turn"))
    duplicate_flags = F.transform(
        "contents",
        lambda content, index: F.array_position("contents", content) <= index,
    )
    part_columns = {
        "part": F.expr("0L"),
        "n_parts": F.expr("1L"),
        "entry": F.lit(START),
        "exit": F.lit(DONE),
    }
    previous_turn = F.lit(None).cast("struct<turn: long, role: string>")
    return _detect_faults(
        grouped.withColumn("contents", contents).withColumns(part_columns),
        duplicate_flags,
        previous_turn,
    )


def _split_conversations(rows: DataFrame, split_aggs: list[Column]) -> DataFrame:
    """Split conversations of any length into parts, using a range sort that spreads even duplicate rows over tasks."""
    materialized = materialize_to_parquet(
        rows.withColumn("copy", F.monotonically_increasing_id()), "long-conversations"
    )
    numbered = number_rows(
        materialized, ["conversation", "turn", "role", "text", "copy"], "position"
    )
    conversation_aggs = F.min("position").alias("first"), *split_aggs
    hashed = numbered.withColumn("digest", F.sha2("text", 256))
    assigned = skew_safe_join(
        hashed,
        numbered.groupBy("conversation").agg(*conversation_aggs),
        ["conversation"],
    )
    assigned = assigned.withColumn("position", F.col("position") - F.col("first"))
    assigned = assigned.withColumn("part", F.expr("position div span"))

    first_occurrence_aggs = F.min("position").alias("position"), F.min("part").alias(
        "part"
    )
    first_occurrences = assigned.groupBy("conversation", "role", "digest").agg(
        *first_occurrence_aggs
    )
    originals = first_occurrences.groupBy(*_PART_KEYS).agg(
        F.collect_list("position").alias("originals")
    )
    last_turns = assigned.where("(position + 1) % span = 0").withColumn(
        "part", F.col("part") + 1
    )
    previous_turns = last_turns.select(
        *_PART_KEYS, F.struct("turn", "role").alias("previous")
    )
    grouped = assigned.groupBy(*_PART_KEYS).agg(
        _collect_sorted_turns("position"), F.max("n_parts").alias("n_parts")
    )
    parts = grouped.join(originals, _PART_KEYS, "left").join(
        previous_turns, _PART_KEYS, "left"
    )
    duplicate_flags = F.transform(
        "turns.position",
        lambda pos: ~F.coalesce(F.array_contains("originals", pos), F.lit(False)),
    )
    return _detect_faults(parts, duplicate_flags, F.col("previous")).drop(
        "originals", "previous"
    )


def _collect_sorted_turns(*extra_columns: str) -> Column:
    return F.sort_array(
        F.collect_list(F.struct("turn", "role", "text", *extra_columns))
    ).alias("turns")


def _detect_faults(
    parts: DataFrame, duplicate_flags: Column, previous_turn: Column
) -> DataFrame:
    """Encode each part's ``turns`` as ``symbols``, and count turn number gaps and illegal role transitions."""

    def role_initial(turn: Column) -> Column:
        return F.substring(turn["role"], 1, 1)

    def encode_turn(turn: Column, is_duplicate: Column) -> Column:
        trimmed = F.rtrim(turn["text"], F.lit(_WHITESPACE))
        role = F.when(
            role_initial(turn).isin("s", "u", "a"), role_initial(turn)
        ).otherwise(OTHER)
        fault_symbol = F.when(trimmed == "", BLANK).when(is_duplicate, DUPLICATE)
        return fault_symbol.when(
            F.substring(trimmed, -1, 1).isin(_SENTENCE_TERMINATORS), role
        ).otherwise(F.upper(role))

    def sum_pairwise(pair_metric: Callable[[Column, Column], Column]) -> Column:
        metadata = F.transform(
            "turns",
            lambda turn: F.struct(
                turn["turn"].alias("turn"), turn["role"].alias("role")
            ),
        )
        values = F.array_compact(
            F.zip_with(F.concat(F.array(previous_turn), metadata), "turns", pair_metric)
        )
        return F.aggregate(
            values, F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long")
        )

    end_symbol = F.when(F.col("part") + 1 == F.col("n_parts"), END).otherwise("")
    return parts.withColumns(
        {
            "symbols": F.concat(
                F.array_join(F.zip_with("turns", duplicate_flags, encode_turn), ""),
                end_symbol,
            ),
            "gaps": sum_pairwise(
                lambda prev, curr: F.greatest(curr["turn"] - prev["turn"] - 1, F.lit(0))
            ),
            "illegal": sum_pairwise(
                lambda prev, curr: ~F.concat(
                    role_initial(prev), role_initial(curr)
                ).isin(_VALID_ROLE_TRANSITIONS)
            ),
        }
    )


def _resolve_boundary_states(
    matrices: DataFrame, max_parts: int, fan_in: int
) -> DataFrame:
    """Return each part's ``entry`` and ``exit`` states on the best path, combining ``fan_in`` matrices at a time."""
    factors = F.sort_array(F.collect_list(F.struct("part", "matrix")))["matrix"].alias(
        "factors"
    )
    groups = matrices.groupBy(
        "conversation", F.expr(f"part div {fan_in}").alias("group")
    ).agg(factors)
    groups = groups.withColumnRenamed("group", "part")
    if max_parts <= fan_in:
        groups = groups.withColumns({"entry": F.lit(START), "exit": F.lit(DONE)})
    else:
        groups = materialize_to_parquet(groups, "transfer-matrices")
        products = groups.select(
            *_PART_KEYS,
            _apply_batch_udf(
                _multiply_matrix_groups, _PACKED_MATRIX_TYPE, "factors"
            ).alias("matrix"),
        )
        groups = groups.join(
            _resolve_boundary_states(products, math.ceil(max_parts / fan_in), fan_in),
            _PART_KEYS,
        )
    best_path = _apply_batch_udf(
        _find_best_paths,
        "array<struct<entry: int, exit: int>>",
        "factors",
        "entry",
        "exit",
    )
    steps = groups.select(*_PART_KEYS, F.posexplode(best_path).alias("step", "states"))
    return steps.select(
        "conversation",
        (F.col("part") * fan_in + F.col("step")).alias("part"),
        "states.*",
    )


def _apply_repairs(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Repair each part given its ``entry`` and ``exit`` states, and return the output rows."""

    def repair_batch(
        runs: list[str], entries: list[int], exits: list[int]
    ) -> list[tuple]:
        factors, repairs = costs.factors(runs), {}
        for run, entry, exit in set(zip(runs, entries, exits)):
            _, cost, audit = find_best_path(factors[run], entry, exit)
            repairs[run, entry, exit] = (
                cost,
                audit,
                list(iter_edited_turns(run, entry, audit)),
            )
        return [repairs[key] for key in zip(runs, entries, exits)]

    def apply_edit(edit: Column) -> Column:
        original = F.get("turns", edit["index"])
        role = F.coalesce(edit["role"], original["role"])
        text = F.coalesce(original["text"], F.lit(""))
        return F.struct(
            role.alias("role"), text.alias("text"), original["turn"].alias("turn")
        )

    schema = "struct<cost: long, audit: string, edits: array<struct<index: int, role: string>>>"
    # Wrap the UDF in a generator so it is evaluated once, however many downstream expressions use its fields.
    with_edits = parts.select(
        "*",
        F.inline(
            F.array(_apply_batch_udf(repair_batch, schema, "symbols", "entry", "exit"))
        ),
    )
    fault_patterns = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": "[A-Z]"}
    counts = {
        name: F.regexp_count("symbols", F.lit(pattern)).cast("long")
        for name, pattern in fault_patterns.items()
    }
    repaired = F.transform("edits", apply_edit).alias("repaired")
    return with_edits.withColumns(counts).select(
        "conversation.conv_id", "part", "n_parts", *COUNT_COLUMNS, "audit", repaired
    )


def _apply_batch_udf(
    batch_func: Callable[..., list], result_type: str, *columns: str
) -> Column:
    """Apply ``batch_func`` as an Arrow UDF, passing each batch as one Python list per column."""
    arrow_type = ddl_to_arrow_schema(f"result {result_type}").field(0).type

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            batch_func(*(array.to_pylist() for array in arrays)), arrow_type
        )

    return F.arrow_udf(process_batch, result_type)(*columns)


def _build_transfer_matrices(costs: EditCosts, runs: list[str]) -> list:
    factors = costs.factors(runs)
    return [_pack_matrix(multiply_matrices(factors[run])) for run in runs]


def _multiply_matrix_groups(groups: list[list]) -> list:
    return [
        _pack_matrix(multiply_matrices([_unpack_matrix(matrix) for matrix in factors]))
        for factors in groups
    ]


def _find_best_paths(groups: list[list], entries: list[int], exits: list[int]) -> list:
    best_paths = []
    for factors, entry, exit in zip(groups, entries, exits):
        path = find_best_path(
            [_unpack_matrix(matrix) for matrix in factors], entry, exit
        )
        best_paths.append(list(itertools.pairwise([entry, *map(int, path.audit)])))
    return best_paths


def _pack_matrix(matrix: TransferMatrix) -> list:
    return [[[path.exit, path.cost] for path in paths] for paths in matrix]


def _unpack_matrix(matrix: list) -> TransferMatrix:
    """Deserialize a matrix using exit states as audits, so that a product's audit lists the states visited."""
    return [[Path(exit, cost, str(exit)) for exit, cost in paths] for paths in matrix]
