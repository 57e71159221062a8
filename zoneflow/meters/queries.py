"""Predefined queries on the ``meter_responses``, ``account_responses`` and ``meter_readings`` datasets in a directory.

Queries that write tables use a new temporary lake and return the data read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.datasets import create_temp_lake_with_cursors, read_dataset
from zoneflow.functions.times import as_utc
from zoneflow.meters import loads, models, quality, replies, rollups
from zoneflow.meters.readings import DELIVERY_ORDER, READING_KEY
from zoneflow.sources.http import RetryPolicy
from zoneflow.sources.recorded import RecordedService, get_latest_responses
from zoneflow.tables.loads import VersionedTable
from zoneflow.zones import Zones


def meter_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meters listed by each account, and the reason for each request that listed none."""
    return replies.parse_meter_lists(_account_replies(spark, data_dir))


def meter_details_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listed meter with its latest type, grid area and postcode."""
    return replies.listed_meters_with_details(_account_replies(spark, data_dir))


def meter_fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each daily request, allowing up to three attempts on rate limits and outages."""
    return replies.compute_fetch_outcomes(
        _read_meter_responses(spark, data_dir), RetryPolicy(max_attempts=3)
    )


def meter_timeseries_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every parseable time series response into one row per point."""
    points = replies.explode_points(
        replies.with_points(_read_meter_responses(spark, data_dir)),
        ["response_id", "account"],
    )
    return points.select(
        "response_id", "point_no", *points.drop("response_id", "point_no").columns
    )


def meter_landing_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land responses from the stored cursors as of 2023-11-06, and return each with its account's updated cursor."""
    service = RecordedService(_read_meter_responses(spark, data_dir), "account")
    zones = create_temp_lake_with_cursors(spark, data_dir)
    report = loads.land_time_series(
        service, service.sources(), zones, as_utc("2023-11-06")
    )
    cursors = report.sources.select(F.col("source").alias("account"), "cursor_after")
    return (
        loads.get_landing_table(spark, zones)
        .read()
        .drop("page_offset")
        .join(cursors, "account")
    )


def meter_landing_to_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's daily consumption from the latest response to each request."""
    latest_responses = get_latest_responses(
        _read_meter_responses(spark, data_dir), replies.REQUEST_KEY
    )
    return loads.build_daily_table(latest_responses, Zones.temporary(spark)).read()


def meter_daily_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's daily consumption after two incremental runs that land and process only the due days."""
    service = RecordedService(_read_meter_responses(spark, data_dir), "account")
    zones = create_temp_lake_with_cursors(spark, data_dir)
    for run_time in map(as_utc, ("2023-10-30", "2023-11-06")):
        loads.land_time_series(service, service.sources(), zones, run_time)
        daily_table = loads.update_daily_table(spark, zones, run_time)
    return daily_table.read()


def upsert_append_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the readings into an append-only table in three batches and return its current snapshot."""
    received_at = F.col("received_at")
    mid_november = F.lit(as_utc("2023-11-15"))
    mid_december = F.lit(as_utc("2023-12-15"))
    batch_filters = (
        received_at < mid_november,
        (received_at >= mid_november) & (received_at < mid_december),
        received_at >= mid_december,
    )
    table = VersionedTable(
        spark, f"{Zones.temporary(spark).bronze}/meter_reading_versions", READING_KEY
    )
    for write_no, batch_filter in enumerate(batch_filters, start=1):
        table.upsert(
            _read_meter_readings(spark, data_dir).filter(batch_filter),
            DELIVERY_ORDER,
            write_no,
        )
    return table.snapshot().select(
        *READING_KEY, "reading_id", "quantity", "quality", "write_no", "n_versions"
    )


def meter_rollup_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each meter's consumption at native, 15-minute and hourly grain."""
    return rollups.intraday_rollup(_read_meter_readings(spark, data_dir))


def meter_rollup_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each meter's consumption by Danish local day, month and year."""
    return rollups.calendar_rollup(_read_meter_readings(spark, data_dir))


def meter_consumption_by_grid_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily consumption by grid area, using each meter's latest reported area."""
    details = replies.get_latest_details(
        _account_replies(spark, data_dir), ["meter_id"]
    )
    return rollups.compute_grid_area_totals(
        _read_meter_readings(spark, data_dir), details
    )


def account_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's monthly peak hour and load factor."""
    return rollups.compute_monthly_peaks(_read_meter_readings(spark, data_dir))


def meter_reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals to refetch because a meter has no usable reading for them."""
    return quality.gaps(_read_meter_readings(spark, data_dir))


def meter_refetch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the daily windows to refetch for each account to backfill gaps in its meter readings."""
    return quality.find_refetch_windows(_read_meter_readings(spark, data_dir))


def meter_outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are negative or exceed five times the meter's 95th percentile."""
    return quality.find_outliers(_read_meter_readings(spark, data_dir))


def delivery_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's delivery lag quantiles, for choosing a safe publication lag."""
    return quality.compute_delivery_lags(_read_meter_readings(spark, data_dir))


def meter_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each meter's first week of 2024 from its hourly history, alongside actual consumption."""
    return models.forecast_week(
        _read_meter_readings(spark, data_dir), as_utc("2024-01-01")
    )


def meter_load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group meters into four clusters by daily load shape."""
    return models.cluster_daily_shapes(_read_meter_readings(spark, data_dir))


def _read_meter_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "meter_responses")


def _account_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "account_responses")


def _read_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "meter_readings")
