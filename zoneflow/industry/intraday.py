"""Ingest consumption responses into the landing zone in windows of any length, using timestamp cursors."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.functions.expressions import once
from zoneflow.functions.json import parse_object
from zoneflow.functions.paths import window_file_name
from zoneflow.functions.times import (
    HOUR_SECONDS,
    as_utc,
    utc_date_sql,
    ntz_to_utc_timestamp,
)
from zoneflow.operators.columns import GeneratedColumn
from zoneflow.plans.window_load import WINDOW_KEY, LoadReport, WindowLoad, WindowService
from zoneflow.sources.http import OK
from zoneflow.tables.keyed import KeyedTable
from zoneflow.zones import Zones

TABLE_NAME = "industry_windows"
WINDOW = ["dataset", "window_start"]

START_DAY_COLUMN = GeneratedColumn("start_day", "date", utc_date_sql("window_start"))

# JSON field names and timestamp format used in response payloads.
_FIELD_NAMES = {
    "record_id": "RecordId",
    "batch_day": "BatchDay",
    "hour_utc": "HourUTC",
    "hour_dk": "HourDK",
    "dk19_code": "DK19Code",
    "dk36_code": "DK36Code",
    "consumption_mwh": "Consumption_MWh",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": _TIMESTAMP_FORMAT,
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
    "ignoreNullFields": "false",
}


@dataclass(frozen=True)
class ArchiveService:
    """A :class:`~zoneflow.plans.window_load.WindowService` that serves any window from a table of records.

    A response contains all of a dataset's records with ``hour_utc`` in ``[start, end)``, including duplicate keys,
    and may be empty. Large responses are split into pages of about ``page_size`` records, which are built in
    parallel and numbered from 0 in ``page_offset``.
    """

    records: DataFrame
    page_size: int = 10_000

    def sources(self) -> DataFrame:
        """Return the distinct dataset names in a ``source`` column."""
        return self.records.select(F.col("dataset").alias("source")).distinct()

    def fetch(self, windows: DataFrame) -> DataFrame:
        """Return the response pages for each window."""
        records = self.records.withColumnRenamed("dataset", "source")
        page_index = F.pmod(
            F.xxhash64("record_id"), F.ceil(F.col("n_in_window") / self.page_size)
        ).cast("int")
        record = F.struct(
            *(F.col(name).alias(field) for name, field in _FIELD_NAMES.items())
        )
        paged_records = records.join(
            _assign_hours_to_windows(records, windows), ["source", "hour_utc"]
        ).select(*WINDOW_KEY, page_index.alias("page_offset"), record.alias("record"))
        first_pages = windows.select(*WINDOW_KEY, F.lit(0).alias("page_offset"))
        payload = F.to_json(
            F.struct(F.sort_array(F.collect_list("record")).alias("records")),
            _JSON_OPTIONS,
        )
        return (
            paged_records.unionByName(first_pages, allowMissingColumns=True)
            .groupBy(*WINDOW_KEY, "page_offset")
            .agg(payload.alias("payload"))
            .withColumns(
                {"http_status": F.lit(OK), "error": F.lit(None).cast("string")}
            )
        )


def landing_table(spark: SparkSession, zones: Zones) -> KeyedTable:
    """Return the landing table of raw responses, with one row per dataset, window and page."""
    return KeyedTable(spark, f"{zones.landing}/{TABLE_NAME}", WINDOW, START_DAY_COLUMN)


def ingest_windows(
    service: WindowService,
    datasets: DataFrame,
    zones: Zones,
    end_time: datetime,
    step: timedelta,
    origin: datetime,
) -> LoadReport:
    """Ingest the responses, including empty ones, for consecutive windows from each cursor that end by ``end_time``.

    ``datasets`` lists the datasets in a ``source`` column; those without a cursor start at ``origin``. ``step`` may
    differ between runs. A window overwrites the stored one with the same start, so after rewinding a cursor, use the
    step that the range was originally ingested with.
    """
    spark = datasets.sparkSession

    def write_pages(pages: DataFrame) -> None:
        responses = pages.select(
            F.col("source").alias("dataset"),
            ntz_to_utc_timestamp("window_day").alias("window_start"),
            ntz_to_utc_timestamp("window_end").alias("window_end"),
            window_file_name(F.col("source"), "window_day", "window_end").alias(
                "file_name"
            ),
            F.lit(as_utc(end_time)).alias("loaded_until"),
            "page_offset",
            "payload",
        )
        landing_table(spark, zones).replace(responses)

    load = WindowLoad(
        "landing",
        origin,
        lag_days=0,
        parse=_parse_consumption_values,
        raw=True,
        target=TABLE_NAME,
        step=step,
    )
    return load.run(service, datasets, zones.cursors(spark), end_time, write_pages)


def compute_window_totals(responses: DataFrame) -> DataFrame:
    """Compute ``n_records`` and total ``mwh`` per ingested window. ``mwh`` is null if no record has a value."""
    group_cols = [*WINDOW, "window_end", "file_name", "loaded_until"]
    pages = responses.select(
        *group_cols, once(_parse_consumption_values(F.col("payload"))).alias("values")
    )
    values = pages.select(
        *group_cols, F.posexplode_outer("values").alias("position", "mwh")
    )
    return values.groupBy(*group_cols).agg(
        F.count("position").alias("n_records"), F.sum("mwh").alias("mwh")
    )


def _parse_consumption_values(payload: Column) -> Column:
    return parse_object(payload, "records ARRAY<STRUCT<Consumption_MWh: DOUBLE>>")[
        "records"
    ]["Consumption_MWh"]


def _assign_hours_to_windows(records: DataFrame, windows: DataFrame) -> DataFrame:
    """Map each ``source`` and ``hour_utc`` in ``records`` to its window and the window's record count, ``n_in_window``.

    Each window is exploded into the hour buckets it overlaps, which turns the range join into an equi-join.
    """

    def to_hour_bucket(timestamp: Column) -> Column:
        return F.floor(F.unix_seconds(timestamp) / HOUR_SECONDS)

    start = F.col("start")
    end = F.col("end")
    hour = F.col("hour_utc")
    window_ranges = windows.withColumns(
        {
            "start": ntz_to_utc_timestamp("window_day"),
            "end": ntz_to_utc_timestamp("window_end"),
        }
    )
    window_buckets = window_ranges.withColumn(
        "clock_hour", F.explode(F.sequence(to_hour_bucket(start), to_hour_bucket(end)))
    )
    hourly_counts = (
        records.groupBy("source", "hour_utc")
        .count()
        .withColumn("clock_hour", to_hour_bucket(hour))
    )
    return (
        hourly_counts.join(window_buckets, ["source", "clock_hour"])
        .filter((hour >= start) & (hour < end))
        .select(
            *WINDOW_KEY,
            "hour_utc",
            F.sum("count").over(Window.partitionBy(*WINDOW_KEY)).alias("n_in_window"),
        )
    )
