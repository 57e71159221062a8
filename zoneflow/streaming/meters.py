"""Streaming jobs for meter readings and meter service responses.

The state these jobs need grows with the full reading history, which is too large for a state store. They
look it up in their own tables instead, reading only the day partitions that each batch touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from zoneflow import scratch
from zoneflow.functions.times import utc_date_sql, utc_midnight
from zoneflow.meters.loads import LANDING_LOAD
from zoneflow.meters.readings import current_readings, compute_hourly_totals
from zoneflow.meters.replies import parse_result
from zoneflow.operators.columns import GeneratedColumn
from zoneflow.operators.task_size import (
    key_bucket,
    repartition_by_key,
    preaggregate_hot_keys,
)
from zoneflow.sources.http import successful_payload
from zoneflow.streaming.runner import process_available
from zoneflow.tables.keyed import RangePartitionedTable
from zoneflow.tables.loads import LOAD_ID, LoadTable
from zoneflow.tables.table import Table
from zoneflow.zones import Zones

READING_DAY = GeneratedColumn("reading_day", "date", utc_date_sql("reading_ts"))
_HOUR_DAY = GeneratedColumn(READING_DAY.name, "date", utc_date_sql("hour_start"))


def append_new_readings(readings: DataFrame, zones: Zones) -> LoadTable:
    """Append each ``reading_id`` to bronze once, no matter how late a duplicate arrives."""
    table = LoadTable(
        readings.sparkSession,
        f"{zones.bronze}/meter_readings",
        [READING_DAY.name],
        [READING_DAY],
    )
    table.create_if_absent(readings.schema)

    def append_batch(batch: DataFrame, load_id: str) -> None:
        stats = _collect_reading_stats(batch, slot=key_bucket(["reading_id"]))
        existing = table.read_partitions(READING_DAY.name, _extract_days(stats)).filter(
            F.col(LOAD_ID) != load_id
        )
        table.write_load(_deduplicate_readings(batch, existing, stats), load_id)

    process_available(readings, zones.stream_checkpoint("meter_readings"), append_batch)
    return table


def track_hourly_totals(readings: DataFrame, zones: Zones) -> Table:
    """Maintain hourly totals per account, handling corrections and duplicate deliveries.

    Each batch is appended to a table of all deliveries, from which the affected days' totals are recomputed.
    A late correction therefore requires rescanning its day partition, but stored readings are never rewritten.
    """
    spark = readings.sparkSession
    day_col = READING_DAY.name
    deliveries = LoadTable(
        spark, f"{zones.bronze}/meter_deliveries", [day_col], [READING_DAY]
    )
    deliveries.create_if_absent(readings.schema)
    totals = Table(
        spark, f"{zones.silver}/account_hourly_consumption", [day_col], [_HOUR_DAY]
    )

    def compute_totals(days: set[str]) -> DataFrame:
        return compute_hourly_totals(
            current_readings(deliveries.read_partitions(day_col, days), "account"),
            "account",
        )

    def update_totals(batch: DataFrame, load_id: str) -> None:
        deliveries.write_load(batch, load_id)
        totals.replace_partitions(
            compute_totals(_extract_days(_collect_reading_stats(batch)))
        )

    totals.create_if_absent(compute_totals(set()).schema)
    process_available(
        readings, zones.stream_checkpoint("account_hourly_consumption"), update_totals
    )
    return totals


def track_landing_cursors(replies: DataFrame, zones: Zones) -> DataFrame:
    """Advance each account's landing cursor over consecutive days with a valid response, and return its progress.

    Completed days after a gap are stored in ``waiting_days``, which is bounded by the number of calendar days.
    """
    spark = replies.sparkSession
    first_day = F.lit(LANDING_LOAD.default_start)
    progress = RangePartitionedTable(
        spark, f"{zones.utility}/meter_landing_progress", ["account"]
    )
    progress.create_if_absent(
        DataType.fromDDL("account STRING, cursor_date DATE, waiting_days ARRAY<DATE>")
    )
    new_days = F.col("source.done_days")
    update_exprs = _advance_cursor(
        F.col("target.cursor_date"), F.array_union("target.waiting_days", new_days)
    )

    def update_cursors(batch: DataFrame, _load_id: str) -> None:
        completed_day = F.when(
            parse_result(successful_payload()).isNotNull(), F.col("window_day")
        )
        with scratch.staged(
            batch.groupBy("account").agg(
                F.collect_set(completed_day).alias("done_days")
            ),
            "days",
        ) as completed:
            progress.merge(
                completed, update_exprs, insert=_advance_cursor(first_day, new_days)
            )
            batch_progress = (
                progress.read()
                .join(completed, "account", "left_semi")
                .withColumnRenamed("account", "source")
            )
            cursors = LANDING_LOAD.cursor_keys(batch_progress).withColumn(
                "delta_state", utc_midnight("cursor_date")
            )
            zones.cursors(spark).advance(cursors)

    process_available(
        replies, zones.stream_checkpoint("meter_landing_progress"), update_cursors
    )
    n_waiting = F.size("waiting_days").cast("long")
    counts = {
        "n_days_done": F.datediff("cursor_date", first_day) + n_waiting,
        "n_days_waiting": n_waiting,
    }
    return progress.read().withColumns(counts).select("account", "cursor_date", *counts)


def _deduplicate_readings(
    batch: DataFrame, existing: DataFrame, stats: list[Row]
) -> DataFrame:
    """Deduplicate the batch and anti-join it against ``existing``. Both steps share one shuffle per side."""
    key = ["reading_id"]
    bucket_counts = {group.slot: group.n_rows for group in stats if not group.is_day}
    batch, n_rows = preaggregate_hot_keys(
        batch, key, lambda df: df.distinct(), bucket_counts
    )
    n_rows += existing.count()
    # Only IDs in the batch's range can match, so Parquet pushdown skips the rest. The count reads only file footers.
    id_bounds = [
        bound
        for group in stats
        for bound in (group.lowest_id, group.highest_id)
        if bound is not None
    ]
    existing = existing.filter(
        F.col("reading_id").between(
            min(id_bounds, default=None), max(id_bounds, default=None)
        )
    )
    # Force a shuffle hash join: stored IDs are so small on disk that Spark would otherwise broadcast millions of them.
    existing_ids = repartition_by_key(existing.select(*key), key, n_rows).hint(
        "shuffle_hash"
    )
    return (
        repartition_by_key(batch, key, n_rows)
        .distinct()
        .join(existing_ids, key, "left_anti")
    )


def _collect_reading_stats(readings: DataFrame, **groupings: Column) -> list[Row]:
    """Collect row counts and min/max reading IDs by day and by each extra grouping, in a single scan."""
    groupings = {"day": READING_DAY.computed(), **groupings}
    grouped = readings.withColumns(groupings).groupingSets(
        [[name] for name in groupings], *groupings
    )
    return grouped.agg(
        (F.grouping("day") == 0).alias("is_day"),
        F.count("*").alias("n_rows"),
        F.min("reading_id").alias("lowest_id"),
        F.max("reading_id").alias("highest_id"),
    ).collect()


def _extract_days(stats: list[Row]) -> set[str]:
    return {str(group.day) for group in stats if group.is_day}


def _advance_cursor(cursor: Column, completed_days: Column) -> dict[str, Column]:
    """Return the cursor advanced past consecutive completed days, and the completed days after the first gap."""
    candidate_days = F.array_sort(F.filter(completed_days, lambda day: day >= cursor))
    waiting_days = F.filter(
        candidate_days, lambda day, index: day > F.date_add(cursor, index)
    )
    return {
        "cursor_date": F.date_add(
            cursor, F.size(candidate_days) - F.size(waiting_days)
        ),
        "waiting_days": waiting_days,
    }
