"""Data quality checks for meter readings: gaps, outliers and delivery lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.functions.times import (
    DANISH_TIME_ZONE,
    local_date,
    local_midnight,
    seconds_between,
)
from zoneflow.meters.readings import (
    READING_KEY,
    current_readings,
    current_readings_by_day,
)
from zoneflow.meters.replies import step_seconds
from zoneflow.operators.hot_keys import MAX_ROWS_PER_KEY, transform_by_key_size
from zoneflow.operators.joins import skew_safe_join
from zoneflow.operators.ordered import magnitude_block, values_at_ranks, with_previous
from zoneflow.operators.sketches import QUANTILE_ACCURACY

LAG_PERCENTILES = (50, 95, 99)


def gaps(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Find the uncovered intervals between each meter's non-null 15-minute and hourly readings.

    ``extra_columns`` are taken from the reading that ends the gap.
    """
    duration_seconds = step_seconds(F.col("resolution"), known=("PT15M", "PT1H")).cast(
        "long"
    )
    intervals = (
        current_readings_by_day(readings, "resolution", *extra_columns)
        .filter(F.col("quantity").isNotNull() & duration_seconds.isNotNull())
        .withColumn(
            "ends_at",
            F.timestamp_micros(F.unix_micros("reading_ts") + duration_seconds * 10**6),
        )
    )
    gap_start = F.col("previous.ends_at")
    gap_end = F.col("reading_ts")
    readings_after_gaps = with_previous(
        intervals,
        ["meter_id"],
        F.col("utc_day"),
        ["reading_ts"],
        ["ends_at"],
        keep=gap_end > gap_start,
    )
    gap_intervals = readings_after_gaps.select(
        *extra_columns,
        "meter_id",
        gap_start.alias("gap_start"),
        gap_end.alias("gap_end"),
    )
    return gap_intervals.withColumn(
        "gap_minutes", F.floor(seconds_between("gap_start", "gap_end") / 60)
    )


def find_refetch_windows(readings: DataFrame) -> DataFrame:
    """Find the windows to backfill, by account and Danish local day, with their meter count and total gap duration."""
    inclusive_end = F.timestamp_micros(F.unix_micros("gap_end") - 1)
    days = F.sequence(
        local_date("gap_start", DANISH_TIME_ZONE),
        local_date(inclusive_end, DANISH_TIME_ZONE),
    )
    start = F.greatest("gap_start", local_midnight("window_day", DANISH_TIME_ZONE))
    end = F.least(
        "gap_end", local_midnight(F.date_add("window_day", 1), DANISH_TIME_ZONE)
    )
    return (
        gaps(readings, "account")
        .withColumn("window_day", F.explode(days))
        .groupBy("account", "window_day")
        .agg(
            F.count_distinct("meter_id").alias("n_meters"),
            F.sum(seconds_between(start, end)).alias("gap_seconds"),
        )
    )


def find_outliers(
    readings: DataFrame,
    percentile: int = 95,
    spike_factor: int = 5,
    max_rows_per_key: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Find readings that are ``negative`` or a ``spike`` above ``spike_factor`` times ``usual_high``.

    ``usual_high`` is the exact ``percentile`` of the meter's readings at the same resolution.
    """
    if not 0 < percentile <= 100 or spike_factor < 1:
        raise ValueError(
            "the percentile must be from 1 to 100, and the spike factor at least 1"
        )
    group_key = ["meter_id", "resolution"]
    quantity = F.col("quantity")
    usual_high = F.col("usual_high")

    def get_non_null_readings(deliveries: DataFrame) -> DataFrame:
        return current_readings(deliveries, "resolution").filter(quantity.isNotNull())

    def add_percentile_by_window(deliveries: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*group_key)
        is_high = F.cume_dist().over(group_window.orderBy(quantity)) >= percentile / 100
        candidates = (
            get_non_null_readings(deliveries)
            .withColumn("high", is_high)
            .filter(F.col("high") | (quantity < 0))
        )
        return candidates.withColumn(
            "usual_high", F.min(F.when(F.col("high"), quantity)).over(group_window)
        ).drop("high")

    def add_percentile_by_blocks(deliveries: DataFrame) -> DataFrame:
        values = scratch.materialize(get_non_null_readings(deliveries), "readings")
        ranks = {"usual_high": lambda n: F.ceil(n * percentile / 100)}
        percentiles = scratch.materialize(
            values_at_ranks(
                values, group_key, magnitude_block(quantity), "quantity", ranks
            ),
            "levels",
        )
        return skew_safe_join(values, percentiles, group_key)

    reason = F.when(quantity < 0, "negative").when(
        (usual_high > 0) & (quantity > usual_high * spike_factor), "spike"
    )
    with_percentile = transform_by_key_size(
        readings,
        ["meter_id"],
        add_percentile_by_window,
        add_percentile_by_blocks,
        max_rows_per_key,
    )
    return with_percentile.select(
        *READING_KEY, quantity, usual_high, reason.alias("reason")
    ).dropna(subset="reason")


def compute_delivery_lags(readings: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of reading-to-delivery lag per account, in seconds."""
    lag = seconds_between("reading_ts", "received_at")
    estimates = F.percentile_approx(
        lag, [percent / 100 for percent in LAG_PERCENTILES], QUANTILE_ACCURACY
    )
    return readings.groupBy("account").agg(
        F.count("*").alias("n_rows"),
        *(
            estimates[index].alias(f"p{percent}_seconds")
            for index, percent in enumerate(LAG_PERCENTILES)
        ),
        F.max(lag).alias("max_lag_seconds"),
    )
