"""Parse a chat message into canonical JSON events, with tool calls validated and sorted in dependency order."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from typing import Any, NamedTuple

CALL_OPENS = "<tool_call>"
CALL_CLOSES = "</tool_call>"
# An argument of the form ``{"$result": id}`` references the result of another call.
REFERENCE_KEY = "$result"

_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
_BOUNDS = {
    int: ("minimum", "maximum"),
    float: ("minimum", "maximum"),
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
}


class Event(NamedTuple):
    """A ``message``, ``call`` or ``result`` with its JSON, or a ``need``: a dependency on another message's call."""

    kind: str
    call_id: str | None
    json: str | None
    problems: list[str]


def canonical_json(value: Any) -> str:
    """Serialize a value to JSON with keys sorted by code point, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        ensure_ascii=False,
        allow_nan=False,
        sort_keys=True,
        separators=(",", ":"),
    )


def parse_events(
    role: str | None, text: str | None, schemas: Mapping[str, Mapping]
) -> Iterator[Event]:
    """Parse a message into events. Malformed calls and results are kept as message text and reported."""
    if role == "tool":
        result = _parse_json(text)
        if isinstance(result, dict) and isinstance(result.get("tool_call_id"), str):
            yield Event(
                "result",
                result["tool_call_id"],
                canonical_json({**result, "role": role}),
                [],
            )
            return
    content, calls = (
        _split_calls(text) if role == "assistant" and text else (text or "", [])
    )
    problem_flags = {
        "missing_role": role is None,
        "malformed_result": role == "tool",
        "malformed_call": role == "assistant" and CALL_OPENS in content,
    }
    if content or not calls:
        problems = [name for name, is_flagged in problem_flags.items() if is_flagged]
        yield Event(
            "message",
            None,
            canonical_json({"role": role, "content": content}),
            problems,
        )
    yield from _build_call_events(calls, schemas)


def find_schema_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield a ``path keyword`` string for each JSON Schema violation. A result reference matches any allowed value.

    The supported keywords are ``type``, ``enum``, ``anyOf``, ``pattern``, ``required``, ``properties``,
    ``additionalProperties``, ``items`` and the bounds on numbers, string lengths and array sizes. Others are ignored.
    """
    if isinstance(schema, bool) or _get_reference(value):
        yield from [f"{path} not allowed"] if schema is False else []
        return
    types = schema.get("type", list(_JSON_TYPES))
    size = len(value) if isinstance(value, str | list) else value
    min_keyword, max_keyword = _BOUNDS.get(type(value), (None, None))
    violations = {
        "type": not any(
            type(value) in _JSON_TYPES[name]
            for name in ([types] if isinstance(types, str) else types)
        ),
        "enum": "enum" in schema
        and canonical_json(value) not in map(canonical_json, schema["enum"]),
        "anyOf": "anyOf" in schema
        and all(
            any(find_schema_violations(value, option)) for option in schema["anyOf"]
        ),
        "pattern": isinstance(value, str)
        and not re.search(schema.get("pattern", ""), value),
        min_keyword: min_keyword in schema and size < schema[min_keyword],
        max_keyword: max_keyword in schema and size > schema[max_keyword],
    }
    yield from (
        f"{path} {keyword}"
        for keyword, is_violated in violations.items()
        if is_violated
    )
    if isinstance(value, list):
        for position, item in enumerate(value):
            yield from find_schema_violations(
                item, schema.get("items", True), f"{path}[{position}]"
            )
    elif isinstance(value, dict):
        yield from (
            f"{path}.{name} required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name, member in value.items():
            member_schema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from find_schema_violations(member, member_schema, f"{path}.{name}")


def _parse_json(text: str | None) -> Any:
    """Parse JSON, normalizing whole numbers to integers. Return None if it is invalid or cannot be canonicalized."""

    def parse_number(literal: str) -> float | int:
        value = float(literal)
        return int(value) if value.is_integer() and abs(value) < 2**53 else value

    try:
        value = json.loads(text or "", parse_float=parse_number)
        canonical_json(value).encode()
    except (ValueError, RecursionError):
        return None
    return value


def _split_calls(text: str) -> tuple[str, list[dict]]:
    leading_text, *segments = text.split(CALL_OPENS)
    content_parts, calls = [leading_text], []
    for segment in segments:
        body, closing_tag, trailing_text = segment.partition(CALL_CLOSES)
        call = _parse_json(body) if closing_tag else None
        if isinstance(call, dict) and all(
            isinstance(call.get(name), str) for name in ("id", "name")
        ):
            arguments = call.get("arguments", {})
            # Some logs store the arguments as a JSON-encoded string.
            decoded_arguments = (
                _parse_json(arguments) if isinstance(arguments, str) else None
            )
            calls.append(
                {
                    **call,
                    "arguments": (
                        arguments if decoded_arguments is None else decoded_arguments
                    ),
                }
            )
            content_parts.append(trailing_text)
        else:
            content_parts += [CALL_OPENS, segment]
    return "".join(content_parts).strip() if calls else text, calls


def _build_call_events(
    calls: list[dict], schemas: Mapping[str, Mapping]
) -> Iterator[Event]:
    """Yield call events by topological level, then in source order. Calls blocked by a dependency cycle come last."""
    positions = {
        call["id"]: position for position, call in reversed(list(enumerate(calls)))
    }
    dependencies = [_collect_references(call["arguments"]) for call in calls]
    graph = TopologicalSorter(
        {
            i: map(positions.get, deps & positions.keys())
            for i, deps in enumerate(dependencies)
        }
    )
    with suppress(CycleError):
        graph.prepare()
    order: list[int] = []
    while ready := sorted(graph.get_ready()):
        order += ready
        graph.done(*ready)
    blocked = set(range(len(calls))) - set(order)
    for position in order + sorted(blocked):
        call = calls[position]
        violations = find_schema_violations(
            call["arguments"], {"type": "object", **schemas.get(call["name"], {})}
        )
        problems = [
            f"invalid_arguments {call['id']} {violation}" for violation in violations
        ]
        problems += (
            [f"unknown_tool {call['id']}"] if call["name"] not in schemas else []
        )
        problems += [f"dependency_cycle {call['id']}"] if position in blocked else []
        yield Event(
            "call",
            call["id"],
            canonical_json({"role": "assistant", "tool_call": call}),
            problems,
        )
        yield from (
            Event("need", call_id, None, [])
            for call_id in sorted(dependencies[position] - positions.keys())
        )


def _get_reference(value: Any) -> str | None:
    call_id = (
        value.get(REFERENCE_KEY)
        if isinstance(value, dict) and len(value) == 1
        else None
    )
    return call_id if isinstance(call_id, str) else None


def _collect_references(arguments: Any) -> set[str]:
    references, stack = set(), [arguments]
    while stack:
        value = stack.pop()
        if call_id := _get_reference(value):
            references.add(call_id)
        elif isinstance(value, dict | list):
            stack += value.values() if isinstance(value, dict) else value
    return references
