"""Load the consumption service's datasets into staging as raw responses, or into bronze as parsed records."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.functions.paths import window_file_name
from zoneflow.functions.times import (
    DANISH_TIME_ZONE,
    as_utc,
    utc_date_sql,
    utc_midnight,
    local_timestamp_sql,
)
from zoneflow.industry.replies import (
    DAY_KEY,
    PAGE_KEY,
    parse_records,
    explode_typed_records,
)
from zoneflow.operators.columns import GeneratedColumn, validate_generated
from zoneflow.operators.keyed import latest_per_key
from zoneflow.plans.window_load import LoadReport, WindowLoad, WindowService
from zoneflow.tables.keyed import KeyedTable
from zoneflow.tables.table import Table
from zoneflow.zones import Zones

RECORD_KEY = ["dataset", "hour_utc", "dk19_code", "dk36_code"]

# Each load's start date, and its lag in days to allow for the service's publication delay.
STAGE_LOAD = WindowLoad(
    "stage", date(2023, 9, 15), lag_days=13, parse=parse_records, raw=True
)
APPEND_LOAD = WindowLoad("bronze", date(2023, 9, 15), lag_days=9, parse=parse_records)
UPSERT_LOAD = WindowLoad("bronze", date(2023, 9, 1), lag_days=8, parse=parse_records)

UTC_DAY_COLUMN = GeneratedColumn("utc_day", "date", utc_date_sql("hour_utc"))
DANISH_CALENDAR_COLUMNS = (
    GeneratedColumn(
        "hour_dk", "timestamp_ntz", local_timestamp_sql("hour_utc", DANISH_TIME_ZONE)
    ),
    GeneratedColumn("local_day", "date", "hour_dk"),
)


def staged_table(spark: SparkSession, zones: Zones) -> KeyedTable:
    """Return the staging table of raw responses, with one row per dataset, day and page."""
    return KeyedTable(
        spark, f"{zones.landing}/industry_consumption", DAY_KEY, "window_day"
    )


def appended_table(spark: SparkSession, zones: Zones) -> KeyedTable:
    """Return the bronze table of all loaded records, including both originals and revisions."""
    return KeyedTable(
        spark, f"{zones.bronze}/industry_consumption", DAY_KEY, "window_day"
    )


def upserted_table(
    spark: SparkSession, zones: Zones, name: str = "industry_consumption_current"
) -> KeyedTable:
    """Return the bronze table with the latest record per dataset, hour and industry."""
    return KeyedTable(spark, f"{zones.bronze}/{name}", RECORD_KEY, UTC_DAY_COLUMN)


def stage_replies(
    service: WindowService, datasets: DataFrame, zones: Zones, clock: datetime
) -> LoadReport:
    """Stage the raw responses for pending days. ``datasets`` lists the datasets in a ``source`` column."""
    spark = datasets.sparkSession

    def write_pages(pages: DataFrame) -> None:
        file_name = window_file_name(F.col("source"), "window_day", "window_end").alias(
            "file_name"
        )
        responses = pages.select(
            F.col("source").alias("dataset"),
            "window_day",
            "page_offset",
            file_name,
            "payload",
        )
        staged_table(spark, zones).replace(responses)

    return STAGE_LOAD.run(service, datasets, zones.cursors(spark), clock, write_pages)


def append_records(
    service: WindowService, datasets: DataFrame, zones: Zones, clock: datetime
) -> LoadReport:
    """Append the records for pending days. Reloading a day overwrites its existing rows."""
    spark = datasets.sparkSession

    def write_pages(pages: DataFrame) -> None:
        records = explode_typed_records(
            pages.withColumnRenamed("source", "dataset"), DAY_KEY
        )
        appended_table(spark, zones).replace(records.drop("record_no"))

    return APPEND_LOAD.run(service, datasets, zones.cursors(spark), clock, write_pages)


def upsert_records(
    service: WindowService, datasets: DataFrame, zones: Zones, clock: datetime
) -> LoadReport:
    """Upsert the records for pending days, keeping the latest per key by day and then position within the day.

    Cursors are shared with :func:`append_records`, so load a dataset with only one of the two.
    """
    spark = datasets.sparkSession

    def write_pages(pages: DataFrame) -> None:
        order_by = ["window_day", "page_offset", "record_no"]
        with scratch.staged(
            explode_typed_records(
                pages.withColumnRenamed("source", "dataset"), PAGE_KEY
            ),
            "records",
        ) as records:
            upserted_table(spark, zones).upsert(
                records, order_by, load_id=f"run-{as_utc(clock):%Y%m%dT%H%M%S}"
            )

    return UPSERT_LOAD.run(service, datasets, zones.cursors(spark), clock, write_pages)


def build_daily_commits(records: DataFrame) -> DataFrame:
    """Build one commit per ``batch_day``, versioned from 1 and timestamped at midnight UTC.

    Each commit contains the latest ``consumption_mwh`` per key in its batch. Records with a null key column are dropped.
    """
    batch_days = [day for (day,) in records.select("batch_day").distinct().collect()]
    valid_records = records.dropna(subset=RECORD_KEY).select(
        "batch_day", *RECORD_KEY, "record_id", "consumption_mwh"
    )
    return latest_per_key(
        valid_records, ["batch_day", *RECORD_KEY], ["record_id"]
    ).select(
        F.array_position(
            F.lit(sorted(batch_days)).cast("array<date>"), F.col("batch_day")
        ).alias("commit_version"),
        utc_midnight("batch_day").alias("commit_timestamp"),
        *RECORD_KEY,
        "consumption_mwh",
    )


def append_by_danish_day(records: DataFrame, zones: Zones) -> DataFrame:
    """Append records to a table with generated Danish hour and day columns, and return each with its ``verdict``.

    Records whose supplied ``hour_dk`` conflicts with ``hour_utc`` go to a quarantine table instead.
    """
    spark = records.sparkSession
    path = f"{zones.bronze}/industry_consumption_by_day"
    validated = validate_generated(records, DANISH_CALENDAR_COLUMNS)
    is_conflict = F.col("verdict") == "conflict"
    Table(spark, path, ["local_day"], DANISH_CALENDAR_COLUMNS).append(
        validated.filter(~is_conflict).select(*records.columns)
    )
    Table(spark, f"{path}/rejected").append(validated.filter(is_conflict))
    return validated
