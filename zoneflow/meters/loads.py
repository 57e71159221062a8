"""Ingest the meter service's time series into the landing zone and build bronze and silver tables from it."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.functions.paths import window_file_name
from zoneflow.functions.times import (
    DANISH_TIME_ZONE,
    as_utc,
    local_date_sql,
    utc_date,
    utc_midnight,
)
from zoneflow.meters.readings import total_kwh
from zoneflow.meters.replies import (
    REQUEST_KEY,
    listed_meters_with_details,
    parse_result,
    explode_points,
    with_points,
)
from zoneflow.operators.columns import GeneratedColumn
from zoneflow.plans.window_load import LoadReport, WindowLoad, WindowService
from zoneflow.sources.http import OK, response_failure_reason
from zoneflow.tables.keyed import KeyedTable, RangePartitionedTable
from zoneflow.tables.loads import LoadTable
from zoneflow.tables.table import Table
from zoneflow.zones import Zones

FILE_PREFIX = "electricity_consumption_timeseries"
POINTS_TABLE = "meter_points"

LOCAL_DAY = GeneratedColumn(
    "local_day", "date", local_date_sql("reading_ts", DANISH_TIME_ZONE)
)

LANDING_LOAD = WindowLoad(
    "landing",
    date(2023, 10, 20),
    lag_days=1,
    parse=parse_result,
    raw=True,
    target="meter_timeseries",
)


def get_landing_table(spark: SparkSession, zones: Zones) -> KeyedTable:
    """Return the table of raw responses, one row each. One file per response would create millions of small files."""
    return KeyedTable(
        spark, f"{zones.landing}/meter_timeseries", REQUEST_KEY, "window_day"
    )


def land_time_series(
    service: WindowService,
    accounts: DataFrame,
    zones: Zones,
    run_time: datetime,
    step_days: int = 1,
) -> LoadReport:
    """Land the raw responses for all due windows. ``accounts`` lists the accounts in a ``source`` column."""
    spark = accounts.sparkSession

    def write_pages(pages: DataFrame) -> None:
        file_name = window_file_name(FILE_PREFIX, "window_day", "window_end").alias(
            "file_name"
        )
        responses = pages.select(
            F.col("source").alias("account"),
            "window_day",
            "page_offset",
            file_name,
            "payload",
        )
        get_landing_table(spark, zones).replace(responses)

    return replace(LANDING_LOAD, step_days=step_days).run(
        service, accounts, zones.cursors(spark), run_time, write_pages
    )


def update_meters(account_responses: DataFrame, zones: Zones) -> KeyedTable:
    """Upsert each account's listed meters into the meters table, keeping existing details until newer ones arrive."""
    table = RangePartitionedTable(
        account_responses.sparkSession,
        f"{zones.bronze}/meters",
        ["account", "meter_id"],
    )
    with scratch.staged(
        listed_meters_with_details(account_responses), "meters"
    ) as meters:
        table.upsert(meters, ["details_at"], keep_newer=True)
    return table


def update_daily_table(spark: SparkSession, zones: Zones, run_time: datetime) -> Table:
    """Run :func:`build_daily_table` incrementally on the windows landed since each account's last run."""
    cursor_store = zones.cursors(spark)
    landing_table = get_landing_table(spark, zones)
    is_landing_cursor = (F.col("to_dataset_name") == LANDING_LOAD.target) & (
        F.col("to_layer") == LANDING_LOAD.layer
    )
    is_bronze_cursor = (F.col("to_dataset_name") == POINTS_TABLE) & (
        F.col("to_layer") == "bronze"
    )
    date_ranges = (
        cursor_store.current()
        .groupBy(F.col("from_dataset_name").alias("account"))
        .agg(
            F.coalesce(
                F.max(F.when(is_bronze_cursor, utc_date("delta_state"))),
                F.lit(date(1970, 1, 1)),
            ).alias("first_day"),
            F.max(F.when(is_landing_cursor, utc_date("delta_state"))).alias("end_day"),
        )
    )
    with scratch.staged(
        date_ranges.filter(F.col("first_day") < F.col("end_day")), "spans"
    ) as pending:
        first_day, end_day = pending.agg(
            F.min("first_day").cast("string"), F.max("end_day").cast("string")
        ).first()
        days = {
            day
            for day in landing_table.partition_values("window_day")
            if first_day and first_day <= day < end_day
        }
        in_range = (F.col("window_day") >= F.col("first_day")) & (
            F.col("window_day") < F.col("end_day")
        )
        responses = (
            landing_table.read_partitions("window_day", days)
            .join(pending, "account")
            .filter(in_range)
        )
        daily_table = build_daily_table(
            responses, zones, f"run-{as_utc(run_time):%Y%m%dT%H%M%S}"
        )
        cursor_key = F.col("account").alias("from_dataset_name"), F.lit(
            POINTS_TABLE
        ).alias("to_dataset_name")
        cursor_store.set(
            pending.select(
                *cursor_key,
                F.lit("bronze").alias("to_layer"),
                utc_midnight("end_day").alias("delta_state"),
            )
        )
    return daily_table


def build_daily_table(
    responses: DataFrame, zones: Zones, load_id: str = "all"
) -> Table:
    """Upsert responses into the readings table, recompute totals for the affected days, and return the daily table.

    ``responses`` must hold one response per account, window and page, like the landing table. Where windows
    overlap, the later one takes precedence regardless of load order. Unusable responses and points with no
    meter ID or timestamp are quarantined under ``load_id`` with a ``reason``.
    """
    spark = responses.sparkSession
    readings_table = KeyedTable(
        spark,
        f"{zones.bronze}/{POINTS_TABLE}",
        ["account", "meter_id", "reading_ts"],
        LOCAL_DAY,
    )
    with scratch.staged(_parse_and_validate_points(responses), "points") as points:
        LoadTable(spark, f"{readings_table.path}/unusable").write_load(
            points.filter(F.col("reason").isNotNull()), load_id
        )
        valid_points = points.filter(F.col("reason").isNull()).drop(
            "reason", "payload", "point_position"
        )
        affected_days = readings_table.upsert(
            valid_points, ["window_day", "page_offset", "point_no"], keep_newer=True
        )

    daily_table = Table(
        spark, f"{zones.silver}/meter_daily_consumption", [LOCAL_DAY.name]
    )
    daily_table.replace_partitions(
        readings_table.read_partitions(LOCAL_DAY.name, affected_days)
        .groupBy("account", "meter_id", LOCAL_DAY.name)
        .agg(
            F.count("*").alias("n_points"),
            F.count_if(F.col("quantity").isNull()).alias("n_missing"),
            total_kwh(),
        )
    )
    return daily_table


def _parse_and_validate_points(responses: DataFrame) -> DataFrame:
    """Return all points, plus one row with the payload for each unusable response, parsing each payload once."""
    defaults = {"http_status": F.lit(OK), "page_offset": F.lit(0)}
    responses = responses.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in responses.columns
        }
    )
    failure_reason = response_failure_reason(F.col("points").isNotNull())
    unusable_payload = F.when(failure_reason.isNotNull(), F.col("payload"))
    validated = with_points(responses).withColumns(
        {"reason": failure_reason, "payload": unusable_payload}
    )
    points = explode_points(
        validated, [*REQUEST_KEY, "page_offset", "reason", "payload"], outer=True
    )
    missing_key_reason = F.when(F.col("meter_id").isNull(), "no_meter").when(
        F.col("reading_ts").isNull(), "no_time"
    )
    is_failure_or_point = F.col("reason").isNotNull() | F.col("point_no").isNotNull()
    return points.filter(is_failure_or_point).withColumn(
        "reason", F.coalesce("reason", missing_key_reason)
    )
