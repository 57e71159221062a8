"""Consumption rollups by time period, account and grid area."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from zoneflow.functions.times import (
    DANISH_TIME_ZONE,
    HOUR_SECONDS,
    QUARTER_HOUR_SECONDS,
    floor_timestamp,
    local_date,
)
from zoneflow.meters.readings import (
    KWH_TYPE,
    current_readings,
    current_readings_by_day,
    compute_hourly_totals,
    total_kwh,
)

# Time grains supported by the meter service. "Quarter" means 15 minutes.
INTRADAY_GRAINS = ("Actual", "Quarter", "Hour")
CALENDAR_GRAINS = ("Day", "Month", "Year")
GRAINS = INTRADAY_GRAINS + CALENDAR_GRAINS


def intraday_rollup(
    readings: DataFrame, grains: Sequence[str] = INTRADAY_GRAINS
) -> DataFrame:
    """Aggregate consumption by meter, ``grain`` and UTC ``bucket_start``, bucketing readings by start time.

    No bucket crosses an hour boundary, so one sort per meter and hour serves all grains: the first row of
    each bucket carries its totals. Most buckets hold a single reading, so ``groupBy`` would offer no benefit.
    """
    quarter = F.col("quarter")
    hour_window = Window.partitionBy("meter_id", "utc_day", "hour").orderBy(quarter)

    def build_bucket_fields(
        is_first: Column, start_column: str, n_readings: Column, kwh: Column
    ) -> list[Column]:
        totals = [
            n_readings.cast("long").alias("n_readings"),
            kwh.cast(KWH_TYPE).alias("kwh"),
        ]
        return [
            is_first.alias("is_first"),
            F.col(start_column).alias("bucket_start"),
            *totals,
        ]

    def aggregate_over(window: WindowSpec) -> tuple[Column, Column]:
        return F.count("*").over(window), F.sum("quantity").over(window)

    previous_quarter = F.col("previous_quarter")
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = {
        "Actual": build_bucket_fields(
            F.lit(True), "reading_ts", F.lit(1), F.col("quantity")
        ),
        "Quarter": build_bucket_fields(
            ~quarter.eqNullSafe(previous_quarter),
            "quarter",
            *aggregate_over(hour_window.rangeBetween(0, 0)),
        ),
        "Hour": build_bucket_fields(
            previous_quarter.isNull(), "hour", *aggregate_over(full_hour_window)
        ),
    }
    return (
        current_readings_by_day(readings)
        .withColumn("hour", floor_timestamp("reading_ts", HOUR_SECONDS))
        .withColumn("quarter", floor_timestamp("reading_ts", QUARTER_HOUR_SECONDS))
        .withColumn("previous_quarter", F.lag(quarter).over(hour_window))
        .withColumn("buckets", _build_grain_structs(grains, buckets))
        .select("meter_id", F.inline("buckets"))
        .filter("is_first")
        .select("grain", "meter_id", "bucket_start", "n_readings", "kwh")
    )


def compute_daily_totals(
    readings: DataFrame, time_zone: str = DANISH_TIME_ZONE
) -> DataFrame:
    """Compute ``n_readings``, ``n_missing`` and ``kwh`` per meter and ``local_day`` in ``time_zone``."""
    return (
        current_readings(readings)
        .groupBy("meter_id", local_date("reading_ts", time_zone).alias("local_day"))
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(F.col("quantity").isNull()).alias("n_missing"),
            total_kwh(),
        )
    )


def calendar_rollup(
    readings: DataFrame,
    grains: Sequence[str] = CALENDAR_GRAINS,
    time_zone: str = DANISH_TIME_ZONE,
) -> DataFrame:
    """Roll up daily consumption by meter, ``grain`` and ``period_start`` in ``time_zone``."""
    period_starts = {
        "Day": F.col("local_day"),
        "Month": F.trunc("local_day", "month"),
        "Year": F.trunc("local_day", "year"),
    }
    periods = _build_grain_structs(
        grains,
        {
            grain: [start.alias("period_start")]
            for grain, start in period_starts.items()
        },
    )
    return (
        compute_daily_totals(readings, time_zone)
        .select("*", F.inline(periods))
        .groupBy("grain", "meter_id", "period_start")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("n_missing").alias("n_missing"),
            total_kwh("kwh"),
        )
    )


def compute_grid_area_totals(readings: DataFrame, details: DataFrame) -> DataFrame:
    """Compute daily consumption per grid area (``unknown`` if missing). ``details`` must have one row per meter."""
    return (
        compute_daily_totals(readings)
        .join(details.select("meter_id", "grid_area"), "meter_id", "left")
        .groupBy(
            F.coalesce("grid_area", F.lit("unknown")).alias("grid_area"), "local_day"
        )
        .agg(
            F.count("*").alias("n_meters"),
            F.sum("n_readings").alias("n_readings"),
            total_kwh("kwh"),
        )
    )


def compute_monthly_peaks(readings: DataFrame) -> DataFrame:
    """Compute each account's peak hour and load factor (mean load / peak load) per month in Danish time."""
    hourly_totals = compute_hourly_totals(
        current_readings(readings, "account").filter(F.col("quantity").isNotNull()),
        "account",
    )
    local_month = F.trunc(local_date("hour_start", DANISH_TIME_ZONE), "month").alias(
        "local_month"
    )
    monthly_stats = hourly_totals.groupBy("account", local_month).agg(
        F.count("*").alias("n_hours"),
        total_kwh("kwh"),
        F.max("kwh").alias("peak_kwh"),
        F.min_by("hour_start", F.struct(-F.col("kwh"), "hour_start")).alias(
            "peak_hour"
        ),
    )
    peak = F.col("peak_kwh").cast("double")
    return monthly_stats.withColumn(
        "load_factor",
        F.when(peak > 0, F.col("kwh").cast("double") / (F.col("n_hours") * peak)),
    )


def _build_grain_structs(
    grains: Sequence[str], grain_fields: Mapping[str, Sequence[Column]]
) -> Column:
    """Build an array with one struct per requested grain, holding the ``grain`` name and its fields."""
    if not grains or not set(grains) <= set(grain_fields):
        raise ValueError(
            f"the grains must be among {list(grain_fields)}, unlike {list(grains)}"
        )
    return F.array(
        *(
            F.struct(F.lit(name).alias("grain"), *grain_fields[name])
            for name in grain_fields
            if name in grains
        )
    )
