"""Strict JSON parsing, canonical serialization, and validation against the JSON Schema subset used by tools."""

import json
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

Schema = Mapping[str, Any] | bool

_TYPES = {
    "object": (dict,),
    "array": (list,),
    "string": (str,),
    "integer": (int,),
    "number": (int, float),
    "boolean": (bool,),
    "null": (type(None),),
}
# Maps each keyword to the JSON type it applies to and a predicate that checks a value against the constraint.
_CONSTRAINTS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, min_length: len(value) >= min_length),
    "maxLength": ("string", lambda value, max_length: len(value) <= max_length),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, min_items: len(value) >= min_items),
    "maxItems": ("array", lambda value, max_items: len(value) <= max_items),
    "required": ("object", lambda value, names: all(name in value for name in names)),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "const",
    "anyOf",
    "properties",
    "additionalProperties",
    "items",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse_json(text: str) -> Any:
    """Parse ``text`` as JSON, converting whole numbers to integers.

    Raises ``ValueError`` for input that cannot be canonicalized: duplicate keys, non-finite numbers, lone surrogates,
    or nesting beyond the recursion limit.
    """
    try:
        value = json.loads(
            text, object_pairs_hook=_build_object, parse_float=_parse_number
        )
        canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("JSON is nested too deeply") from error
    return value


def canonical_json(value: Any) -> str:
    """Serialize ``value`` with keys sorted by code point, no whitespace, and only the escapes JSON requires."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def check_schema_supported(schema: Schema) -> None:
    """Raise ``ValueError`` if ``schema`` has a keyword that ``find_violations`` does not support."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := set(schema)
        - set(_CONSTRAINTS)
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"Unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [
        schema[keyword]
        for keyword in ("items", "additionalProperties")
        if keyword in schema
    ]
    for subschema in [
        *subschemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ]:
        check_schema_supported(subschema)


def find_violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Validate a value from ``parse_json`` against ``schema``, yielding the path and keyword of each violation."""
    if isinstance(schema, bool):
        if not schema:
            yield f"{path} not allowed"
        return
    yield from (
        f"{path} {keyword}"
        for keyword, constraint in schema.items()
        if not _satisfies_constraint(value, keyword, constraint)
    )
    if isinstance(value, dict):
        for name, member in value.items():
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from find_violations(member, subschema, f"{path}.{name}")
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )


def _satisfies_constraint(value: Any, keyword: str, constraint: Any) -> bool:
    if keyword == "type":
        return any(
            type(value) in _TYPES[name]
            for name in ([constraint] if isinstance(constraint, str) else constraint)
        )
    if keyword in ("enum", "const"):
        allowed_values = parse_json(
            json.dumps(constraint if keyword == "enum" else [constraint])
        )
        return canonical_json(value) in map(canonical_json, allowed_values)
    if keyword == "anyOf":
        return any(
            not any(find_violations(value, subschema)) for subschema in constraint
        )
    if keyword in _CONSTRAINTS:
        json_type, predicate = _CONSTRAINTS[keyword]
        return type(value) not in _TYPES[json_type] or bool(
            predicate(value, constraint)
        )
    return True


def _build_object(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("JSON object repeats a key")
    return members


def _parse_number(text: str) -> int | float:
    number = float(text)
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number
