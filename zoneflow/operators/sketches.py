"""Approximate statistics from fixed-size sketches: profiles, frequent values, and distinct counts over date ranges."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from zoneflow.functions.expressions import column, quote_name
from zoneflow.operators.columns import serialize_nested_columns

# 2^14 registers: distinct counts have a standard error below 1 percent.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approximate_profile(rows: DataFrame) -> DataFrame:
    """Compute exact row and null counts, plus approximate distinct counts and medians, in a single scan."""

    def build_aggregates(field: StructField) -> dict[str, Column]:
        value = column(field.name)
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS
        )
        is_numeric = isinstance(field.dataType, NumericType)
        median = (
            F.percentile_approx(value.cast("double"), 0.5, QUANTILE_ACCURACY)
            if is_numeric
            else F.lit(None)
        )
        return {
            "n_rows": F.count("*"),
            "n_nulls": F.count("*") - F.count(value),
            "approx_distinct": F.hll_sketch_estimate(sketch),
            "approx_median": median.cast("double"),
        }

    rows = serialize_nested_columns(rows)
    return _aggregate_columns(rows, rows.schema.fields, build_aggregates)


def frequent_values(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Find the heavy hitters in each string column, with their ``approx_count``, in a single scan.

    Returns every value that makes up at least ``share`` of a column's ``n_values``, and none below half that threshold.
    """
    fields = [field for field in rows.schema if isinstance(field.dataType, StringType)]
    if not fields:
        raise ValueError("there is no text column")
    # The sketch's count error is below 3.5 / max_items_tracked of all values, here less than share / 4.
    max_items_tracked = math.ceil(16 / share)
    k = math.ceil(2 / share)

    def build_aggregates(field: StructField) -> dict[str, Column]:
        name = quote_name(field.name)
        top_k = F.expr(
            f"approx_top_k({name}, {k}, {max_items_tracked}) FILTER (WHERE {name} IS NOT NULL)"
        )
        return {"top": top_k, "n_values": F.count(column(field.name))}

    return (
        _aggregate_columns(rows, fields, build_aggregates)
        .select(
            "column_name",
            F.inline("top").alias("frequent_value", "approx_count"),
            "n_values",
        )
        .filter(F.col("approx_count") >= 0.75 * share * F.col("n_values"))
    )


def build_daily_sketches(rows: DataFrame, day: Column, value: Column) -> DataFrame:
    """Aggregate the non-null values for each ``day`` into a count (``n_rows``) and a HyperLogLog ``sketch``."""
    return (
        rows.filter(value.isNotNull())
        .groupBy(day.alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64(value), SKETCH_BITS).alias("sketch"),
        )
    )


def approx_distinct_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the ``approx_distinct`` count from ``start_date`` to ``end_date``, inclusive."""
    sketches_in_range = sketches.filter(F.col("day").between(start_date, end_date))
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct")
    )


def running_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate the daily, trailing seven-day and cumulative distinct counts for each day.

    The windows process one sketch per calendar day, regardless of the underlying row count.
    """
    day_window = Window.orderBy(F.unix_date("day"))
    merged_sketch = F.hll_union_agg("sketch")
    return sketches.select(
        "day",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("approx_day"),
        F.hll_sketch_estimate(merged_sketch.over(day_window.rangeBetween(-6, 0))).alias(
            "approx_week"
        ),
        F.hll_sketch_estimate(merged_sketch.over(day_window)).alias("approx_to_date"),
    )


def _aggregate_columns(
    rows: DataFrame,
    fields: Sequence[StructField],
    build_aggregates: Callable[[StructField], Mapping[str, Column]],
) -> DataFrame:
    """Compute statistics for all fields in a single aggregation, returning one row per field."""
    structs = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            *(value.alias(name) for name, value in build_aggregates(field).items()),
        )
        for field in fields
    )
    return rows.agg(F.array(*structs).alias("columns")).select(F.inline("columns"))
