"""Tests for tool call parsing, validation and formatting. All chat turns are synthetic."""

import json

import pytest

from zoneflow.llm.tool_calls import format_tool_chats
from zoneflow.llm.tool_messages import (
    canonical_json,
    parse_events,
    find_schema_violations,
)

TOOL_SCHEMAS = {
    "add": {
        "properties": {"a": {"type": "number"}},
        "required": ["a"],
        "additionalProperties": False,
    }
}
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def call(call_id, a=1, name="add"):
    return f"<tool_call>{json.dumps({'name': name, 'id': call_id, 'arguments': {'a': a}}, indent=1)}</tool_call>"


def result(call_id, content="done"):
    return json.dumps({"tool_call_id": call_id, "content": content})


def make_conversation(conv_id, *messages):
    return [
        (conv_id, turn, "tool" if text[0] == "{" else "assistant", text)
        for turn, text in enumerate(messages)
    ]


def summarize_messages(record):
    """Summarize each message in a record: ``id`` for a call, ``> id`` for a result, otherwise its content."""
    return [
        (
            f"> {msg['tool_call_id']}"
            if "tool_call_id" in msg
            else msg.get("tool_call", {}).get("id", msg.get("content"))
        )
        for msg in json.loads(record.json)["messages"]
    ]


@pytest.fixture
def records(frame):
    def format_records(rows, **options):
        turns_df = (
            frame(rows, TURNS_SCHEMA)
            .repartition(3)
            .selectExpr("*", "'x' AS tie", "'y' AS kind", "'z' AS json")
        )
        return (
            format_tool_chats(turns_df, TOOL_SCHEMAS, **options)
            .orderBy("conv_id", "part", "piece", "json")
            .collect()
        )

    return format_records


def test_orders_calls_after_dependencies_and_results_after_calls(records):
    calls = (
        call("c", {"$result": "b"})
        + call("b", {"$result": "a"})
        + " Working. "
        + call("a")
    )
    later_call = call("d", {"$result": "a"})
    rows = make_conversation(
        1,
        calls,
        result("b"),
        result("c"),
        later_call,
        result("a"),
        result("d"),
        "Done.",
    )
    multi_call, single_call = records(
        rows + make_conversation(2, call("a", 2.0), result("a", "é\n"))
    )
    assert summarize_messages(multi_call) == [
        "Working.",
        "a",
        "> a",
        "b",
        "> b",
        "c",
        "> c",
        "d",
        "> d",
        "Done.",
    ]
    assert (multi_call.n_calls, multi_call.problems) == (4, [])
    assert single_call.json == (
        '{"messages":[{"role":"assistant","tool_call":{"arguments":{"a":2},"id":"a","name":"add"}},'
        '{"content":"é\\n","role":"tool","tool_call_id":"a"}]}'
    )


def test_reports_validation_errors_without_dropping_messages(records):
    cases = [
        ([call("a")], ["missing_result a"]),
        ([result("a")], ["result_without_call a"]),
        ([result("a"), call("a")], ["result_before_call a"]),
        ([call("a"), result("a"), result("a", "again")], ["surplus_result a"]),
        ([call("a"), result("a"), call("a", 2)], ["repeated_id a"]),
        ([call("a", "one"), result("a")], ["invalid_arguments a $.a type"]),
        ([call("a", name="other"), result("a")], ["unknown_tool a"]),
        ([call("a", {"$result": "a"}), result("a")], ["dependency_cycle a"]),
        (
            [call("a", {"$result": "b"}), result("a"), call("b"), result("b")],
            ["unmet_dependency b"],
        ),
        (
            ["<tool_call>{broken</tool_call>", '{"tool_call_id": 5}'],
            ["malformed_call", "malformed_result"],
        ),
    ]
    actual = records(
        [
            row
            for conv_id, (messages, _) in enumerate(cases)
            for row in make_conversation(conv_id, *messages)
        ]
    )
    assert [
        (len(summarize_messages(record)), record.problems) for record in actual
    ] == [(len(messages), problems) for messages, problems in cases]
    assert all(
        record.json == canonical_json(json.loads(record.json)) for record in actual
    )


def test_handles_duplicate_null_and_oversized_turns(records):
    rows = [(1, 0, "user", "hi")] * 2 + [
        (1, 1, None, None),
        (1, 2, "user", "x" * 10**6),
        (1, 2, "user", "tied"),
    ]
    null_conv_record, null_turn_record, keyed_record = records(
        [*rows, (None, 0, "user", "lost"), (1, None, "assistant", call("a"))]
    )
    assert summarize_messages(keyed_record)[:2] == ["hi", ""] and sorted(
        map(len, summarize_messages(keyed_record)[2:])
    ) == [4, 10**6]
    assert keyed_record.problems == ["missing_role"]
    assert (null_conv_record.problems, null_turn_record.problems) == (
        ["unplaced"],
        ["missing_result a", "unplaced"],
    )
    assert records([]) == []


def test_splitting_long_conversation_keeps_results_with_their_calls(records):
    rows = make_conversation(
        1, *(call(str(i)) for i in range(30)), *(result(str(i)) for i in range(30))
    )
    parts = records(rows, turns_per_record=10)
    summaries = [
        (part.part, part.n_calls, len(summarize_messages(part)), part.problems)
        for part in parts
    ]
    assert summaries == [(i, 10, 20, []) for i in range(3)]


def test_splitting_conversation_with_skewed_turns_preserves_order(records):
    rows = [(1, i % 2 * 900, "user", f"{i:0100}") for i in range(1000)]
    [unsplit], pieces = records(rows), records(rows, record_bytes=10_000)
    assert [
        content for piece in pieces for content in summarize_messages(piece)
    ] == summarize_messages(unsplit)
    assert max(len(piece.json) for piece in pieces) < 15_000


@pytest.mark.parametrize(
    ("value", "schema", "expected"),
    [
        (True, {"type": "integer"}, ["$ type"]),
        (None, {"type": ["string", "null"], "minLength": 2}, []),
        (1, {"enum": [True, "1"]}, ["$ enum"]),
        ("ab", {"pattern": "^b", "maxLength": 1}, ["$ pattern", "$ maxLength"]),
        (
            [1, 9.5],
            {"items": {"maximum": 5}, "minItems": 3},
            ["$ minItems", "$[1] maximum"],
        ),
        ({"b": 1}, TOOL_SCHEMAS["add"], ["$.a required", "$.b not allowed"]),
        (1.5, {"anyOf": [{"type": "string"}, {"type": "integer"}]}, ["$ anyOf"]),
    ],
)
def test_validates_json_schema_keywords(value, schema, expected):
    assert list(find_schema_violations(value, schema)) == expected


@pytest.mark.parametrize(
    "arguments", ["NaN", "1e999", '"\\ud800"', "[" * 100_000], ids=lambda text: text[:9]
)
def test_call_is_kept_as_text_when_arguments_cannot_be_canonicalized(arguments):
    text = f'<tool_call>{{"id":"a","name":"add","arguments":{arguments}}}</tool_call>'
    [event] = parse_events("assistant", text, TOOL_SCHEMAS)
    assert (event.kind, event.problems) == ("message", ["malformed_call"])
