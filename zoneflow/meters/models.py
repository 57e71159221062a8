"""Models of hourly meter consumption: per-meter forecasts and clustering by daily load shape."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.functions.times import (
    DANISH_TIME_ZONE,
    HOUR_SECONDS,
    as_utc,
    local_date,
    local_hour,
)
from zoneflow.meters.readings import current_readings, compute_hourly_totals

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

MIN_TASKS, METERS_PER_TASK = 8, 50_000
SEEDS = (1, 2, 3)


def forecast_week(readings: DataFrame, start: datetime) -> DataFrame:
    """Forecast the 168 hours from ``start`` for each meter with at least 168 hours of prior history.

    The prediction is the meter's median consumption for the same Danish local hour and day type (weekday
    or weekend) over its full history. The median is used because it is robust to spikes. ``baseline_kwh``
    (the overall mean) and ``actual_kwh`` are included for evaluation. Each median's group holds at most two
    values per calendar day.
    """
    start = as_utc(start)
    hour_start = F.col("hour_start")
    kwh = F.col("kwh")
    historical_kwh = F.when(hour_start < F.lit(start), kwh)
    readings_in_range = readings.filter(
        F.col("reading_ts") < F.lit(start + timedelta(hours=HOURS_PER_WEEK))
    )
    slot_stats = (
        compute_hourly_totals(
            current_readings(readings_in_range).filter(F.col("quantity").isNotNull()),
            "meter_id",
        )
        .groupBy("meter_id", _hour_slot(hour_start).alias("slot"))
        .agg(
            F.median(historical_kwh.cast("double")).alias("usual"),
            F.sum(historical_kwh).alias("kwh"),
            F.count(historical_kwh).alias("n_hours"),
            F.collect_list(
                F.when(hour_start >= F.lit(start), F.struct(hour_start, kwh))
            ).alias("actuals"),
        )
    )
    meter_stats = slot_stats.groupBy("meter_id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "usual"))).alias("usual"),
        F.map_from_entries(F.flatten(F.collect_list("actuals"))).alias("actuals"),
        F.sum("n_hours").alias("n_hours"),
        F.try_divide(F.sum(kwh).cast("double"), F.sum("n_hours")).alias("baseline_kwh"),
    )
    prediction = F.coalesce(
        F.try_element_at("usual", _hour_slot(hour_start)), "baseline_kwh"
    )
    return (
        meter_stats.filter(F.col("n_hours") >= HOURS_PER_WEEK)
        .withColumn(
            "hour_no",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOURS_PER_WEEK - 1))),
        )
        .withColumn(
            "hour_start",
            F.timestamp_seconds(
                F.unix_seconds(F.lit(start)) + F.col("hour_no") * HOUR_SECONDS
            ),
        )
        .select(
            "meter_id",
            hour_start,
            F.greatest(prediction, F.lit(0.0)).alias("predicted_kwh"),
            "baseline_kwh",
            F.try_element_at("actuals", hour_start).alias("actual_kwh"),
        )
    )


def compute_daily_shapes(readings: DataFrame) -> DataFrame:
    """Compute each meter's ``shape``: mean consumption for each of the 24 Danish local hours, normalized to sum to 1.

    Negative readings are ignored. Meters missing an hour of the day or with zero consumption are excluded.
    """
    hourly_totals = compute_hourly_totals(
        current_readings(readings).filter(F.col("quantity") >= 0), "meter_id"
    )
    hourly_means = hourly_totals.groupBy(
        "meter_id", local_hour("hour_start", DANISH_TIME_ZONE).alias("clock_hour")
    ).agg(
        (F.sum("kwh").cast("double") / F.count("*")).alias("mean"),
        F.count("*").alias("n_hours"),
    )
    meter_stats = hourly_means.groupBy("meter_id").agg(
        F.sum("n_hours").alias("n_hours"),
        F.sort_array(F.collect_list(F.struct("clock_hour", "mean")))["mean"].alias(
            "means"
        ),
    )
    total = F.col("total")
    return (
        meter_stats.withColumn("total", _array_sum(F.col("means")))
        .filter((F.size("means") == HOURS_PER_DAY) & (total > 0))
        .select(
            "meter_id",
            "n_hours",
            F.transform("means", lambda mean: mean / total).alias("shape"),
        )
    )


def cluster_daily_shapes(readings: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Cluster meters by daily load shape with k-means, reporting each one's ``distance`` from its cluster centroid.

    The lowest-cost model of several seeded runs is used. Row order and partition count depend only on the
    shapes, so results are reproducible on any Spark cluster and independent of meter IDs.
    """
    shapes, n_meters = scratch.keep_and_count(compute_daily_shapes(readings), "shapes")
    # Spark's k-means requires k >= 2 and at least k distinct points.
    k = shapes.select("shape").distinct().limit(n_clusters).count()
    if k < 2:
        return shapes.select(
            "meter_id",
            "n_hours",
            F.lit(0).alias("cluster_no"),
            F.lit(0.0).alias("distance"),
        )
    sorted_shapes = shapes.repartition(
        MIN_TASKS + n_meters // METERS_PER_TASK, "shape"
    ).sortWithinPartitions("shape")
    features = scratch.checkpoint(
        sorted_shapes.withColumn("features", array_to_vector("shape"))
    )
    scratch.discard(shapes)
    models = [
        KMeans(k=k, initSteps=k, seed=seed, predictionCol="cluster_no").fit(features)
        for seed in SEEDS
    ]
    assignments = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    ).transform(features)

    mean_shape = F.array(
        *(F.avg(F.col("shape")[hour]) for hour in range(HOURS_PER_DAY))
    )
    centroids = assignments.groupBy("cluster_no").agg(mean_shape.alias("centre"))
    distance = F.sqrt(
        _array_sum(
            F.zip_with("shape", "centre", lambda value, mean: F.pow(value - mean, 2))
        )
    )
    # Safe to broadcast: there are at most n_clusters centroids.
    with_centroids = assignments.join(F.broadcast(centroids), "cluster_no")
    return with_centroids.select(
        "meter_id", "n_hours", "cluster_no", distance.alias("distance")
    )


def _hour_slot(hour_start: Column) -> Column:
    """Return the Danish local hour, offset by 24 on Saturdays and Sundays."""
    is_weekend = F.weekday(local_date(hour_start, DANISH_TIME_ZONE)) >= 5
    return local_hour(hour_start, DANISH_TIME_ZONE) + F.when(
        is_weekend, HOURS_PER_DAY
    ).otherwise(0)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
