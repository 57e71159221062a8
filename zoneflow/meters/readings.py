"""Deduplicate and aggregate raw meter readings, which include redeliveries and corrections alongside the originals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.times import HOUR_SECONDS, floor_timestamp, utc_date
from zoneflow.operators.keyed import latest_per_key_high_cardinality, latest_per_key

READING_KEY = ["meter_id", "reading_ts"]
DELIVERY_ORDER = ["received_at", "reading_id"]

KWH_TYPE = "decimal(28,3)"


def current_readings(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest delivery per meter and timestamp, with ``extra_columns``, even if its ``quantity`` is null."""
    deliveries = readings.select(
        *READING_KEY, *DELIVERY_ORDER, "quantity", *extra_columns
    )
    return latest_per_key_high_cardinality(
        deliveries, READING_KEY, DELIVERY_ORDER
    ).drop(*DELIVERY_ORDER)


def current_readings_by_day(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return :func:`current_readings` with a ``utc_day`` column, repartitioned by meter and day.

    Windows and aggregations within a meter and day then avoid a second shuffle. The trade-off is that deduplication
    only happens after the shuffle, so all redeliveries of a reading go through a single task.
    """
    repartitioned = readings.withColumn("utc_day", utc_date("reading_ts")).repartition(
        "meter_id", "utc_day"
    )
    deliveries = repartitioned.select(
        *READING_KEY, "utc_day", *DELIVERY_ORDER, "quantity", *extra_columns
    )
    return latest_per_key(
        deliveries, ["meter_id", "utc_day", "reading_ts"], DELIVERY_ORDER
    ).drop(*DELIVERY_ORDER)


def total_kwh(column: str = "quantity") -> Column:
    """Return the exact sum of a column aliased as ``kwh``, or null if all its values are null."""
    return F.sum(column).cast(KWH_TYPE).alias("kwh")


def compute_hourly_totals(latest_readings: DataFrame, *key: str) -> DataFrame:
    """Compute ``n_readings`` and ``kwh`` per key and UTC ``hour_start``, bucketing readings by start time."""
    hour_start = floor_timestamp("reading_ts", HOUR_SECONDS).alias("hour_start")
    return latest_readings.groupBy(*key, hour_start).agg(
        F.count("*").alias("n_readings"), total_kwh()
    )
