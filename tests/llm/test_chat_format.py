"""Tests for linking, ordering, validating and serialising tool calls. All chat turns in this file are synthetic."""

import json
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from barloom.llm import queries
from barloom.llm.chat_format import format_chats
from barloom.llm.chat_turns import parse_turn, topological_order
from barloom.llm.json_values import canonical_json, parse_json, find_violations
from barloom.reporting import create_small_df
from tests.llm.corpus import read_table_rows, with_extra_columns

CITY_SCHEMA = {
    "type": "object",
    "properties": {"city": {"type": "string"}},
    "required": ["city"],
    "additionalProperties": False,
}
TOOL_SCHEMAS = {"weather": CITY_SCHEMA, "anything": True}


def call(call_id: str, *depends_on: str, name: str = "anything", **fields) -> str:
    return f"<tool_call>{json.dumps({'name': name, 'id': call_id, 'depends_on': depends_on, **fields})}</tool_call>"


def result(call_id: str, content="done") -> tuple[str, str]:
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


def log(spark, rows):
    return create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


def make_turn_rows(conv_id, turns) -> list[tuple]:
    return [(conv_id, turn_idx, *turn) for turn_idx, turn in enumerate(turns)]


def get_message_labels(*records) -> list[str]:
    """Return one label per message: the id for a tool call, "=" plus the id for a result, otherwise the content."""

    def get_label(message: dict) -> str:
        if "tool_call" in message:
            return message["tool_call"]["id"]
        return (
            f"={message['tool_call_id']}"
            if "tool_call_id" in message
            else message["content"]
        )

    return [
        get_label(message) for record in records for message in json.loads(record.json)
    ]


def formatted(spark, rows, **options):
    records = format_chats(log(spark, rows), TOOL_SCHEMAS, **options).collect()
    return sorted(
        records,
        key=lambda record: (record.conv_id is None, record.conv_id, record.part),
    )


def test_transcript_is_serialised_as_canonical_json(spark):
    tool_call = call(
        "a", name="weather", arguments=json.dumps({"city": "Zürich"}, indent=2)
    )
    turns = [
        ("user", "Hi\x1f"),
        ("assistant", f"One moment.\n{tool_call}"),
        result("a", {"wind": 1e1, "rain": 0.5}),
    ]
    (record,) = formatted(spark, make_turn_rows(7, turns))
    assert record[:7] == (7, 0, 4, 1, 1, [], True)
    assert record.json == (
        '[{"content":"Hi\\u001f","role":"user"},{"content":"One moment.","role":"assistant"},'
        '{"role":"assistant","tool_call":{"arguments":{"city":"Zürich"},"depends_on":[],"id":"a","name":"weather"}},'
        '{"content":{"rain":0.5,"wind":10},"role":"tool","tool_call_id":"a"}]'
    )


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    turns = [
        result("b"),
        ("assistant", call("c", "b", "a") + call("b", "a") + call("a") + call("d")),
        result("d"),
    ]
    turns += [
        ("user", "and?"),
        result("c"),
        ("assistant", call("e", "c")),
        result("e"),
        result("a"),
    ]
    first, second = formatted(
        spark, make_turn_rows(1, turns) + make_turn_rows(2, [result("a")])
    )
    assert first.valid and get_message_labels(first) == [
        "a",
        "=a",
        "b",
        "=b",
        "c",
        "=c",
        "d",
        "=d",
        "and?",
        "e",
        "=e",
    ]
    assert second.problems == ["orphan_result"]


def test_reports_validation_errors_without_dropping_messages(spark):
    cases = {
        "missing_result": [("assistant", call("a"))],
        "duplicate_result": [
            ("assistant", call("a")),
            result("a"),
            result("a", "again"),
        ],
        "duplicate_call": [
            ("assistant", call("a")),
            result("a"),
            ("assistant", call("a")),
        ],
        "unknown_tool": [("assistant", call("a", name="nothing")), result("a")],
        "invalid_arguments $.city type": [
            ("assistant", call("a", name="weather", arguments={"city": 3})),
            result("a"),
        ],
        "dependency_cycle": [("assistant", call("a", "a")), result("a")],
        "unresolved_dependency": [
            ("assistant", call("a", "b", "z")),
            result("a"),
            ("assistant", call("b")),
            result("b"),
        ],
        "malformed_call": [
            (
                "assistant",
                '<tool_call>{"id": 1}</tool_call> <tool_call>{"id": "a", "name": "unclosed"}',
            )
        ],
        "malformed_result": [("tool", "[" * 100_000)],
        "incomplete_turn": [(None, "who?"), ("tool", None)],
    }
    records = formatted(
        spark,
        [
            row
            for conv_id, turns in enumerate(cases.values())
            for row in make_turn_rows(conv_id, turns)
        ],
    )
    assert [
        (record.problems, record.valid, record.n_messages) for record in records
    ] == [([problem], False, len(turns)) for problem, turns in cases.items()]


def test_splitting_long_conversations_preserves_message_order(spark, many_partitions):
    turns = [
        turn
        for step in range(100)
        for turn in (
            ("assistant", call(f"c{step}")),
            ("user", "go"),
            result(f"c{step}"),
        )
    ]
    rows = (
        make_turn_rows(1, turns) * 2
        + [(None, 0, "user", f"tie {i}") for i in range(100)]
        + [(2, 0, "user", "hi")]
    )
    unsplit = formatted(spark, rows, max_messages=1_000)
    parts = formatted(spark, rows[::-1], max_messages=64)
    assert [(record.conv_id, record.part, record.n_messages) for record in parts] == [
        *((1, part, size) for part, size in enumerate([65, 63, 64, 65, 43])),
        *((2, 0, 1), (None, 0, 64), (None, 1, 36)),
    ]
    assert get_message_labels(*parts) == get_message_labels(*unsplit) and all(
        record.valid for record in parts
    )
    assert all(record.n_calls == record.n_results for record in parts)


def reference_parts(
    turns: list[tuple], max_messages: int
) -> list[tuple[list[str], list[str]]]:
    """Return the expected labels and problems for each part.

    Each turn is ("say", text), ("call", id, *dependencies) or ("result", id).
    """
    first_idx = {turn[:2]: idx for idx, turn in reversed(list(enumerate(turns)))}
    ordered = []
    for idx, (kind, name, *_) in enumerate(turns):
        if kind != "result" or ("call", name) not in first_idx:
            ordered.append(idx)
        if first_idx.get(("call", name)) == idx:
            ordered += [
                result_idx
                for result_idx, turn in enumerate(turns)
                if turn == ("result", name)
            ]
    parts = defaultdict(list)
    for position, idx in enumerate(ordered):
        name = turns[idx][1]
        parts[
            (
                position
                - (
                    first_idx.get(("result", name)) == idx
                    and ("call", name) in first_idx
                )
            )
            // max_messages
        ].append(idx)

    def find_problems(idx: int, part: list[int]):
        kind, name, *deps = turns[idx]
        if kind != "say" and first_idx[kind, name] != idx:
            yield f"duplicate_{kind}"
        if kind != "say" and not {("call", name), ("result", name)} <= first_idx.keys():
            yield "missing_result" if kind == "call" else "orphan_result"
        for dep_idx in (first_idx.get(("call", dep), len(turns)) for dep in deps):
            if dep_idx > idx or dep_idx not in part:
                yield (
                    "unresolved_dependency"
                    if dep_idx > idx
                    else "dependency_in_earlier_part"
                )

    return [
        (
            ["=" * (turns[idx][0] == "result") + turns[idx][1] for idx in part],
            sorted({problem for idx in part for problem in find_problems(idx, part)}),
        )
        for part in parts.values()
    ]


@pytest.mark.parametrize("max_messages", [100, 5])
def test_linking_and_splitting_match_reference_on_random_logs(spark, max_messages):
    rng, rows, expected = random.Random(6), [], []
    for conv_id in range(150):
        turns = []
        for step in range(rng.randint(1, 8)):
            deps = [
                f"c{dep_step}"
                for dep_step in range(step + 2)
                if dep_step != step and rng.random() < 0.1
            ]
            for turn in (
                ("say", f"words {step}"),
                ("call", f"c{step}", *deps),
                ("result", f"c{step}"),
            ):
                for _ in range(rng.choice([0, 2] + [1] * 14)):
                    turns.insert(
                        rng.choice([rng.randint(0, len(turns))] + [len(turns)] * 4),
                        turn,
                    )
        builders = {
            "say": lambda text: ("user", text),
            "call": lambda *ids: ("assistant", call(*ids)),
            "result": result,
        }
        rows += make_turn_rows(
            conv_id, [builders[kind](*fields) for kind, *fields in turns]
        )
        expected += reference_parts(turns, max_messages)
    records = formatted(spark, rows, max_messages=max_messages)
    assert [
        (get_message_labels(record), record.problems) for record in records
    ] == expected
    assert all(record.n_calls == record.n_results for record in records if record.valid)


def test_tags_inside_json_strings_are_not_parsed_as_delimiters():
    call_with_tags = call(
        "a", arguments={"text": 'say "</tool_call>" or <tool_call>\\'}
    )
    text_event, *calls = parse_turn(
        "assistant", f'<tool_call>{{"cut {call_with_tags} and {call("b")}', TOOL_SCHEMAS
    )
    assert text_event.problems == ["malformed_call"] and [
        event.call_id for event in calls
    ] == ["a", "b"]
    assert [
        (event.kind, event.problems)
        for event in parse_turn("assistant", call_with_tags, TOOL_SCHEMAS)
    ] == [("call", [])]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "word " * 500_000
    rows = [
        (1, None, "user", "unnumbered"),
        (1, 5, "user", call("quoted")),
        *[(1, -1, "assistant", "")] * 2,
        (1, 9, "user", long_text),
    ]
    (record,) = format_chats(
        with_extra_columns(log(spark, rows), "json", "kind", "place"), TOOL_SCHEMAS
    ).collect()
    assert record.valid and get_message_labels(record) == [
        "",
        call("quoted"),
        long_text,
        "unnumbered",
    ]
    assert formatted(spark, []) == []


def test_stored_conversations_round_trip(spark, data_dir):
    records = (
        format_chats(queries.read_table(spark, data_dir, "conversations"), {})
        .orderBy("conv_id", "part")
        .collect()
    )
    actual = [
        (record.conv_id, turn["role"], turn["content"])
        for record in records
        for turn in json.loads(record.json)
    ]
    assert actual == [
        (turn.conv_id, turn.role, turn.text)
        for turn in sorted(read_table_rows(data_dir, "conversations"))
    ]


@given(st.randoms())
def test_topological_order_respects_every_dependency(rng: random.Random):
    nodes = rng.sample(range(8), 8)
    deps = {
        node: rng.sample(nodes[:rank], rng.randint(0, rank))
        for rank, node in enumerate(nodes)
    }
    order = topological_order([deps[node] for node in range(8)])
    assert sorted(order) == list(range(8))
    assert all(
        order.index(dep) < order.index(node) for node in deps for dep in deps[node]
    )


@pytest.mark.parametrize(
    "text",
    ['{"a": 1, "a": 2}', "NaN", "1e999", '"\\ud800"', "{", "[" * 100_000],
    ids=range(6),
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse_json(text)


def test_canonical_json_normalises_equivalent_values():
    assert (
        canonical_json(parse_json('{"b": [1.0, -0.0, 2.50], "a": "\\u00e9\\/"}'))
        == '{"a":"é/","b":[1,0,2.5]}'
    )


@pytest.mark.parametrize(
    "value, schema, expected",
    [
        ({"town": 1}, CITY_SCHEMA, ["$ required", "$.town not allowed"]),
        (True, {"type": ["integer", "null"], "enum": [1]}, ["$ type", "$ enum"]),
        (
            2,
            {
                "type": "number",
                "const": 2.0,
                "minimum": 2,
                "exclusiveMaximum": 2,
                "maxLength": 0,
            },
            ["$ exclusiveMaximum"],
        ),
        (
            ["ab", "c"],
            {"maxItems": 1, "items": {"minLength": 2, "pattern": "^a"}},
            ["$ maxItems", "$[1] minLength", "$[1] pattern"],
        ),
        (None, {"anyOf": [{"type": "string"}, {"type": "null"}]}, []),
        (1.5, {"anyOf": [{"type": "string"}, {"type": "integer"}]}, ["$ anyOf"]),
    ],
)
def test_schema_violations_report_path_and_keyword(value, schema, expected):
    assert list(find_violations(value, schema)) == expected


def test_rejects_schemas_with_unsupported_keywords(spark):
    with pytest.raises(ValueError, match="oneOf"):
        format_chats(log(spark, []), {"tool": {"properties": {"a": {"oneOf": []}}}})
