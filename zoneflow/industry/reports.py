"""Data quality checks and reports for daily batches of consumption records, which may include revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.functions.expressions import all_not_null
from zoneflow.functions.times import (
    DANISH_TIME_ZONE,
    hours_between,
    local_date,
    utc_date,
)
from zoneflow.industry.loads import RECORD_KEY
from zoneflow.operators.joins import skew_safe_join
from zoneflow.operators.keyed import latest_per_key

ARRIVAL_ORDER = ["batch_day", "record_id"]
SERIES_KEY = ["dataset", "dk19_code", "dk36_code"]


def current_records(records_df: DataFrame) -> DataFrame:
    """Return the latest ``consumption_mwh`` for each fully non-null key, with its Danish ``local_day``."""
    valid_df = records_df.dropna(subset=RECORD_KEY).select(
        *RECORD_KEY, *ARRIVAL_ORDER, "consumption_mwh"
    )
    latest_df = latest_per_key(valid_df, RECORD_KEY, ARRIVAL_ORDER).drop(*ARRIVAL_ORDER)
    return latest_df.withColumn("local_day", local_date("hour_utc", DANISH_TIME_ZONE))


def find_incomplete_days(records_df: DataFrame) -> DataFrame:
    """Find the days on which an industry is missing hourly values, allowing for 23- and 25-hour DST days.

    Every industry is expected to have data for every day in its dataset's date range.
    """
    actual_df = scratch.checkpoint(
        current_records(records_df)
        .groupBy(*SERIES_KEY, "local_day")
        .agg(
            F.count("*").alias("n_present"),
            F.count("consumption_mwh").alias("n_with_value"),
        )
    )
    bounds_df = actual_df.groupBy("dataset").agg(
        F.min("local_day").alias("first_day"), F.max("local_day").alias("last_day")
    )
    expected_df = (
        skew_safe_join(actual_df.select(*SERIES_KEY).distinct(), bounds_df, ["dataset"])
        .select(
            *SERIES_KEY,
            F.explode(F.sequence("first_day", "last_day")).alias("local_day"),
        )
        .withColumn(
            "expected_hours",
            hours_between("local_day", F.date_add("local_day", 1), DANISH_TIME_ZONE),
        )
    )
    coverage_df = expected_df.join(
        actual_df, [*SERIES_KEY, "local_day"], "left"
    ).fillna(0)
    return coverage_df.filter(F.col("n_with_value") < F.col("expected_hours"))


def reconcile_append_and_upsert(records_df: DataFrame) -> DataFrame:
    """Compare row counts and consumption totals of append and upsert loads, per dataset and UTC day."""
    consumption = F.col("consumption_mwh")
    arrival_order = F.struct(*ARRIVAL_ORDER)
    key_stats_df = records_df.groupBy(*RECORD_KEY).agg(
        F.count("*").alias("n_rows"),
        F.sum(consumption).alias("all_mwh"),
        F.min_by(consumption, arrival_order).alias("first_mwh"),
        F.max_by(consumption, arrival_order).alias("last_mwh"),
    )
    has_valid_key = all_not_null(RECORD_KEY)
    n_rows = F.col("n_rows")
    return key_stats_df.groupBy("dataset", utc_date("hour_utc").alias("utc_day")).agg(
        F.sum(n_rows).alias("n_appended"),
        F.count_if(has_valid_key).alias("n_upserted"),
        F.sum(F.when(has_valid_key, 0).otherwise(n_rows)).alias("n_rejected"),
        F.sum(F.when(has_valid_key, n_rows - 1).otherwise(0)).alias("n_superseded"),
        F.count_if(has_valid_key & ~F.equal_null("first_mwh", "last_mwh")).alias(
            "n_revised"
        ),
        F.sum("all_mwh").alias("appended_mwh"),
        F.sum(F.when(has_valid_key, F.col("last_mwh"))).alias("upserted_mwh"),
    )


def compute_daily_sector_consumption(records_df: DataFrame) -> DataFrame:
    """Aggregate consumption by sector and Danish day, with dataset share, peak hour and the total a week earlier."""
    sector_day_key = ["dataset", "dk19_code", "local_day"]
    mwh = F.col("mwh")
    hourly_df = (
        current_records(records_df)
        .filter(F.col("consumption_mwh").isNotNull())
        .groupBy(*sector_day_key, "hour_utc")
        .agg(F.sum("consumption_mwh").alias("mwh"))
    )
    # Round to whole kWh so that floating-point summation order does not affect tie-breaking.
    peak_hour = F.min_by("hour_utc", F.struct(-F.round(mwh, 3), "hour_utc"))
    daily_df = hourly_df.groupBy(*sector_day_key).agg(
        F.sum(mwh).alias("mwh"), peak_hour.alias("peak_hour_utc")
    )
    # Window partitions stay small: one row per sector and one row per calendar day, respectively.
    day_window = Window.partitionBy("dataset", "local_day")
    week_lag_window = (
        Window.partitionBy("dataset", "dk19_code")
        .orderBy(F.unix_date("local_day"))
        .rangeBetween(-7, -7)
    )
    return daily_df.select(
        *sector_day_key,
        mwh,
        F.try_divide(mwh, F.sum(mwh).over(day_window)).alias("day_share"),
        "peak_hour_utc",
        F.max(mwh).over(week_lag_window).alias("mwh_week_before"),
    )
