"""Parse a single chat turn into messages, tool calls and tool results."""

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import Any, NamedTuple

from barloom.llm.json_values import Schema, canonical_json, parse_json, find_violations

CALL_OPEN = "<tool_call>"
CALL_CLOSE = "</tool_call>"
CALLER_ROLE, RESULT_ROLE = "assistant", "tool"

# A call ends at the first tag outside its JSON strings. The lookahead lets a valid call match after a malformed one.
_TOOL_CALL_PATTERN = re.compile(
    rf'{CALL_OPEN}(?=((?:[^"<]++|"(?:[^"\\]++|\\.)*+")*+){CALL_CLOSE})'
)


class Event(NamedTuple):
    """A ``message`` in canonical JSON. For a call, ``needs`` lists the ids of its dependencies outside the turn."""

    kind: str
    message: str
    call_id: str | None = None
    needs: Sequence[str] = ()
    problems: Sequence[str] = ()


def parse_turn(
    role: str | None, text: str | None, tools: Mapping[str, Schema]
) -> list[Event]:
    """Parse a turn into events: its text, then its calls in topological order. Malformed markup is kept as text."""
    if role is None or text is None:
        return [_build_message_event(role, text, ["incomplete_turn"])]
    if role == RESULT_ROLE:
        return [_parse_tool_result(text)]
    if role != CALLER_ROLE:
        return [_build_message_event(role, text, [])]
    text_segments, calls, position = [], [], 0
    for match in _TOOL_CALL_PATTERN.finditer(text):
        if match.start() >= position and (call := _parse_call(match[1])):
            calls.append(call)
            text_segments.append(text[position : match.start()])
            position = match.end(1) + len(CALL_CLOSE)
    text_segments.append(text[position:])
    content = "".join(text_segments).strip() if calls else text
    is_malformed = any(CALL_OPEN in segment for segment in text_segments)
    messages = (
        [_build_message_event(role, content, ["malformed_call"] * is_malformed)]
        if content or not calls
        else []
    )
    return [*messages, *_build_call_events(calls, tools)]


def _build_message_event(
    role: str | None, text: str | None, problems: list[str]
) -> Event:
    return Event(
        "speech", canonical_json({"role": role, "content": text}), problems=problems
    )


def _parse_object(text: str) -> dict[str, Any]:
    """Parse ``text`` as a JSON object, returning an empty dict if it isn't one."""
    try:
        value = parse_json(text)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def _parse_tool_result(text: str) -> Event:
    result = _parse_object(text)
    if not isinstance(result.get("tool_call_id"), str):
        return _build_message_event(RESULT_ROLE, text, ["malformed_result"])
    return Event(
        "result",
        canonical_json({**result, "role": RESULT_ROLE}),
        result["tool_call_id"],
    )


def _parse_call(text: str) -> dict[str, Any] | None:
    call = {"arguments": {}, "depends_on": [], **_parse_object(text)}
    if not isinstance(call["depends_on"], list):
        return None
    if not all(
        isinstance(value, str)
        for value in (call.get("id"), call.get("name"), *call["depends_on"])
    ):
        return None
    if isinstance(call["arguments"], str):
        try:
            call["arguments"] = parse_json(call["arguments"])
        except ValueError:
            return None
    return {**call, "depends_on": sorted(set(call["depends_on"]))}


def _build_call_events(
    calls: list[dict[str, Any]], tools: Mapping[str, Schema]
) -> Iterator[Event]:
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    ordered = topological_order(
        [
            [index_by_id[dep] for dep in call["depends_on"] if dep in index_by_id]
            for call in calls
        ]
    )
    blocked_by_cycle = set(range(len(calls))).difference(ordered)
    for index in [*ordered, *sorted(blocked_by_cycle)]:
        call = calls[index]
        if call["name"] in tools:
            problems = [
                f"invalid_arguments {error}"
                for error in find_violations(call["arguments"], tools[call["name"]])
            ]
        else:
            problems = ["unknown_tool"]
        external_deps = [dep for dep in call["depends_on"] if dep not in index_by_id]
        message = canonical_json({"role": CALLER_ROLE, "tool_call": call})
        yield Event(
            "call",
            message,
            call["id"],
            external_deps,
            problems + ["dependency_cycle"] * (index in blocked_by_cycle),
        )


def topological_order(dependencies: Sequence[Sequence[int]]) -> list[int]:
    """Sort nodes with Kahn's algorithm, lowest ready node first. Nodes in or downstream of a cycle are omitted."""
    successors = defaultdict(list)
    for node, predecessors in enumerate(dependencies):
        for predecessor in predecessors:
            successors[predecessor].append(node)
    in_degree = [len(predecessors) for predecessors in dependencies]
    ready = [node for node, degree in enumerate(in_degree) if not degree]
    ordered = []
    while ready:
        ordered.append(heapq.heappop(ready))
        for node in successors[ordered[-1]]:
            in_degree[node] -= 1
            if not in_degree[node]:
                heapq.heappush(ready, node)
    return ordered
