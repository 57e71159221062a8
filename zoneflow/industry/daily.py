"""Daily consumption per industry in silver, updated incrementally from the change feed of a keyed bronze table."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from zoneflow import scratch
from zoneflow.functions.expressions import all_not_null
from zoneflow.functions.times import DANISH_TIME_ZONE, local_date
from zoneflow.industry.loads import RECORD_KEY, upserted_table
from zoneflow.industry.reports import ARRIVAL_ORDER
from zoneflow.operators.changes import POSTIMAGE, is_addition
from zoneflow.operators.keyed import latest_per_key
from zoneflow.plans.change_load import load_changes
from zoneflow.tables.cursors import Cursor, CursorKey
from zoneflow.tables.feed import MIN_COMMIT_TIMESTAMP, COMMIT_VERSION
from zoneflow.tables.keyed import KeyedTable
from zoneflow.zones import Zones

HOURLY_TABLE_NAME = "industry_hourly_consumption"
DAILY_TABLE_NAME = "industry_daily_consumption"
DAILY_KEY = ["dataset", "dk19_code", "dk36_code", "local_day"]

_DAILY_SCHEMA = (
    "dataset STRING, dk19_code STRING, dk36_code STRING, local_day DATE, n_hours BIGINT, n_missing BIGINT, "
    "mwh DOUBLE, n_revisions BIGINT, last_version BIGINT, hours MAP<TIMESTAMP, DOUBLE>"
)


def hourly_table(spark: SparkSession, zones: Zones) -> KeyedTable:
    """Return the bronze table with the current ``consumption_mwh`` per dataset, hour and industry."""
    return upserted_table(spark, zones, HOURLY_TABLE_NAME)


def daily_table(spark: SparkSession, zones: Zones) -> KeyedTable:
    """Return the silver table with one row per dataset, industry and Danish local day."""
    return KeyedTable(
        spark, f"{zones.silver}/{DAILY_TABLE_NAME}", DAILY_KEY, "local_day"
    )


def upsert_consumption(
    records: DataFrame, zones: Zones, load_id: str | None = None
) -> int:
    """Upsert the latest value per key by arrival order, record the changes, and return the table version.

    Unchanged values produce no change records. Records with a null key column are quarantined under ``load_id``.
    """
    table = hourly_table(records.sparkSession, zones)
    has_complete_key = all_not_null(RECORD_KEY)
    table.publish_changes()
    records = records.select(*RECORD_KEY, *ARRIVAL_ORDER, "consumption_mwh")
    latest = latest_per_key(records.filter(has_complete_key), RECORD_KEY, ARRIVAL_ORDER)
    with scratch.staged(
        latest.unionByName(records.filter(~has_complete_key)).drop(*ARRIVAL_ORDER),
        "records",
    ) as batch:
        table.upsert(batch, [], load_id)
    return table.changes.last_version()


def merge_consumption_changes(spark: SparkSession, zones: Zones) -> KeyedTable:
    """Merge the bronze changes since the last run into silver, rewriting only the affected days.

    Daily totals are recomputed from the stored ``hours`` map, since subtracting a revised value would accumulate
    rounding error. Each row tracks the ``last_version`` applied, so retries and cursor rewinds are idempotent.
    """
    table = daily_table(spark, zones)
    feed = hourly_table(spark, zones).changes
    table.create_if_absent(DataType.fromDDL(_DAILY_SCHEMA))
    table.recover()
    unchanged_hours = F.map_filter(
        "target.hours", lambda hour, _mwh: ~F.map_contains_key("source.hours", hour)
    )
    counters = {
        "n_revisions": "source.n_revisions",
        "last_version": "source.last_version",
    }
    insert_values = {**_build_daily_aggregates(F.col("source.hours")), **counters}
    update_values = {
        **_build_daily_aggregates(F.map_concat(unchanged_hours, "source.hours")),
        **counters,
    }
    update_values["n_revisions"] = "target.n_revisions + source.n_revisions"

    def merge_batch(changes: DataFrame, _load_id: str) -> None:
        with scratch.staged(
            _get_pending_daily_changes(changes, table), "days"
        ) as source:
            table.merge(source, update_values, insert_values)

    cursor = Cursor(
        zones.cursors(spark),
        CursorKey(HOURLY_TABLE_NAME, DAILY_TABLE_NAME, "silver"),
        MIN_COMMIT_TIMESTAMP,
    )
    load_changes(
        feed.between, [], merge_batch, cursor, feed.settled_until(datetime.now(UTC))
    )
    return table


def _get_pending_daily_changes(changes: DataFrame, table: KeyedTable) -> DataFrame:
    """Return, per industry and day, the latest value of each hour that changed since the stored row was written."""
    additions = changes.filter(is_addition()).withColumn(
        "local_day", local_date("hour_utc", DANISH_TIME_ZONE)
    )
    applied_versions = table.read_touched(additions).select(*DAILY_KEY, "last_version")
    is_revision = (F.col("change_type") == POSTIMAGE).alias("is_revision")
    # The join, window and aggregation share one shuffle. A day has at most one row per hour and commit.
    next_hour = F.lead("hour_utc").over(
        Window.partitionBy(*DAILY_KEY).orderBy("hour_utc", COMMIT_VERSION)
    )
    hourly_changes = (
        additions.select(
            *DAILY_KEY,
            "hour_utc",
            F.col("consumption_mwh").alias("mwh"),
            COMMIT_VERSION,
            is_revision,
        )
        .join(applied_versions, DAILY_KEY, "left")
        .filter(
            F.col("last_version").isNull()
            | (F.col(COMMIT_VERSION) > F.col("last_version"))
        )
        .withColumn("is_newest", next_hour.isNull() | (next_hour != F.col("hour_utc")))
    )
    # Only one row per hour is collected, so each list is bounded by the number of hours in a day.
    return hourly_changes.groupBy(*DAILY_KEY).agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("is_newest"), F.struct("hour_utc", "mwh")))
        ).alias("hours"),
        F.count_if("is_revision").alias("n_revisions"),
        F.max(COMMIT_VERSION).alias("last_version"),
    )


def _build_daily_aggregates(hours: Column) -> dict[str, Column]:
    """Build the daily aggregate columns from ``hours``. Values are summed in ascending order for a deterministic total."""
    non_null_values = F.sort_array(F.array_compact(F.map_values(hours)))
    return {
        "hours": hours,
        "n_hours": F.size(hours),
        "n_missing": F.size(hours) - F.size(non_null_values),
        "mwh": F.when(
            F.size(non_null_values) > 0,
            F.aggregate(non_null_values, F.lit(0.0), lambda total, mwh: total + mwh),
        ),
    }
