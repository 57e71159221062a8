"""Validate tool-calling conversations and format them as canonical JSON, with each call followed by its result.

An assistant message may contain any number of ``<tool_call>{"id": ..., "name": ..., "arguments": {...}}</tool_call>``
blocks. The text of a ``tool`` turn is ``{"tool_call_id": ..., "content": ...}``. Logs record results in arrival
order and calls in the order they were written, but training requires causal order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.llm.batches import configure_text_batching, iter_text_slices
from zoneflow.llm.frames import with_join_hint, text_or_empty
from zoneflow.llm.tool_messages import CALL_OPENS, parse_events

TURNS_PER_RECORD = 1024
RECORD_BYTES = 4 << 20

_EVENT = pa.struct(
    {
        "step": pa.int32(),
        **dict.fromkeys(["kind", "call_id", "json"], pa.string()),
        "problems": pa.list_(pa.string()),
    }
)


def format_tool_chats(
    turns: DataFrame,
    schemas: Mapping[str, Mapping],
    turns_per_record: int = TURNS_PER_RECORD,
    record_bytes: int = RECORD_BYTES,
) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows to ``conv_id, part, piece, n_calls, problems, json`` records.

    ``schemas`` maps each tool to the JSON Schema of its arguments. ``json`` is ``{"messages":[...]}`` in topological
    order: turns keep their order, a call follows the calls it depends on, and a result directly follows its call.
    A conversation does not have to fit in one task: it is split into one ``part`` per ``turns_per_record`` turns,
    and a part with more than ``record_bytes`` of text is split into consecutive pieces of roughly that size.

    Invalid data is reported, never dropped. ``problems`` lists calls with missing results, validation errors,
    dependency cycles or duplicate ids, and results that are out of order, duplicated or orphaned. A null text is
    treated as an empty message. Identical rows are deduplicated, while distinct rows with the same turn number are
    all kept in a deterministic order. A row with a null ``conv_id`` or ``turn`` becomes a separate record. Other
    columns are ignored.
    """
    configure_text_batching(turns.sparkSession)
    messages = turns.select(
        "conv_id",
        "turn",
        F.xxhash64("turn", "role", "text").alias("tie"),
        "role",
        "text",
    )
    uses_tools = (
        (F.col("role") == "tool") | F.col("text").contains(CALL_OPENS)
    ).eqNullSafe(True)
    tool_events = scratch.materialize(
        _extract_events(messages.filter(uses_tools), schemas), "tool-events"
    )
    events = (
        _link_results_to_calls(tool_events.filter("kind != 'message'"))
        .unionByName(tool_events.filter("kind = 'message'"))
        .unionByName(_extract_events(messages.filter(~uses_tools), schemas))
    )
    has_null_key = F.isnull("conv_id") | F.isnull("place.turn")
    part = F.floor(F.col("place.turn") / turns_per_record)
    event = F.struct(
        "place",
        (F.col("kind") == "result").alias("is_answer"),
        "kind",
        "json",
        "problems",
    )
    # Rows with the same turn number are ordered by hash, so the hash also estimates their byte offset in the turn.
    byte_offset = F.col("before") + F.col("n_bytes") * (
        F.col("place.tie") / 2.0**64 + 0.5
    )
    group_keys = {
        "part": part,
        "piece": F.zeroifnull(F.floor(byte_offset / record_bytes)),
        "stray": F.when(has_null_key, F.col("place.tie")),
    }
    records = (
        events.withColumn("turn", F.col("place.turn"))
        .join(
            _get_oversized_part_turns(messages, turns_per_record, record_bytes),
            ["conv_id", "turn"],
            "left",
        )
        .withColumns(group_keys)
        .groupBy("conv_id", *group_keys)
        .agg(F.sort_array(F.collect_set(event)).alias("events"))
    )
    problems = F.array_append(
        F.flatten("events.problems"), F.when(F.isnotnull("stray"), "unplaced")
    )
    return records.select(
        "conv_id",
        "part",
        "piece",
        F.size(F.filter("events.kind", lambda kind: kind == "call")).alias("n_calls"),
        F.array_compact(problems).alias("problems"),
        F.concat(
            F.lit('{"messages":['), F.array_join("events.json", ","), F.lit("]}")
        ).alias("json"),
    )


def _get_oversized_part_turns(
    messages: DataFrame, turns_per_record: int, record_bytes: int
) -> DataFrame:
    """Return the size (``n_bytes``) and byte offset (``before``) of each turn in parts that exceed ``record_bytes``."""
    part_window = Window.partitionBy(
        "conv_id", F.floor(F.col("turn") / turns_per_record)
    )
    n_bytes = F.sum(
        F.octet_length(text_or_empty()) + len('{"content":"","role":"assistant"},')
    )
    byte_offset = F.sum("n_bytes").over(part_window.orderBy("turn")) - F.col("n_bytes")
    window_sums = {"before": byte_offset, "all": F.sum("n_bytes").over(part_window)}
    turns = (
        messages.groupBy("conv_id", "turn")
        .agg(n_bytes.alias("n_bytes"))
        .withColumns(window_sums)
    )
    return with_join_hint(
        *scratch.keep_and_count(
            turns.filter(F.col("all") > record_bytes).drop("all"), "long-parts"
        )
    )


def _extract_events(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Parse messages into one row per event, with ``place`` as the sort key within each conversation."""

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch["text"])
        ):
            rows = zip(
                sub_batch["role"].to_pylist(),
                sub_batch["text"].to_pylist(),
                strict=True,
            )
            events = [
                [
                    (step, *event)
                    for step, event in enumerate(parse_events(*row, schemas))
                ]
                for row in rows
            ]
            yield sub_batch.drop_columns(["role", "text"]).append_column(
                "events", pa.array(events, pa.list_(_EVENT))
            )

    event_ddl = (
        "step int, kind string, call_id string, json string, problems array<string>"
    )
    schema = f"{messages.drop('role', 'text').schema.toDDL()}, events array<struct<{event_ddl}>>"
    events = messages.mapInArrow(parse_batches, schema).select(
        "conv_id", "turn", "tie", F.inline("events")
    )
    return events.withColumn("place", F.struct("turn", "tie", "step")).drop(
        "turn", "tie", "step"
    )


def _link_results_to_calls(events: DataFrame) -> DataFrame:
    """Pair the first call and first result for each id, order the result after its call, and report mismatches."""
    join_keys = ["conv_id", "call_id"]
    kind, position, call_position, result_position = map(
        F.col, ("kind", "place", "call", "result")
    )

    def get_first_positions(event_kind: str) -> DataFrame:
        keyed_events = events.filter(
            (kind == event_kind) & F.isnotnull("conv_id") & F.isnotnull(position.turn)
        )
        return keyed_events.groupBy(*join_keys).agg(F.min(position).alias(event_kind))

    pairs = get_first_positions("call").join(
        get_first_positions("result").hint("shuffle_hash"), join_keys, "left"
    )
    problem = (
        F.when(
            (kind == "need") & ~(call_position < position).eqNullSafe(True),
            "unmet_dependency",
        )
        .when((kind == "call") & (call_position != position), "repeated_id")
        .when((kind == "call") & result_position.isNull(), "missing_result")
        .when((kind == "result") & call_position.isNull(), "result_without_call")
        .when((kind == "result") & (result_position != position), "surplus_result")
        .when(
            (kind == "result") & (position.turn < call_position.turn),
            "result_before_call",
        )
    )
    updates = {
        "place": F.when(
            (kind == "result") & (result_position == position), call_position
        ).otherwise(position),
        "problems": F.array_append(
            "problems", F.concat(problem, F.lit(" "), "call_id")
        ),
    }
    return (
        events.join(pairs.hint("shuffle_hash"), join_keys, "left")
        .withColumns(updates)
        .drop("call", "result")
    )
