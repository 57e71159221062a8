"""Exact column statistics for a data catalog."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from zoneflow import scratch
from zoneflow.functions.expressions import count_at_most, once, quote_name
from zoneflow.functions.times import local_timestamp_sql
from zoneflow.operators.columns import serialize_nested_columns
from zoneflow.session import small_frame

MEDIAN_BLOCKS = 1024

_COUNT_COLUMNS = ["n_rows", "n_nulls", "n_distinct"]
_NUMERIC_STAT_COLUMNS = [
    "min_value",
    "max_value",
    "mean_value",
    "median_value",
    "stddev_value",
]


def profile(df: DataFrame) -> DataFrame:
    """Compute exact statistics, returning one row per column.

    All columns get ``n_rows``, ``n_nulls`` and ``n_distinct``. Numeric columns also get their min, max,
    mean, median and sample standard deviation. Other columns get their min and max
    as strings, with instants in UTC and timestamps truncated to seconds.
    """
    return profile_all([df]).drop("table_no")


def profile_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Compute the :func:`profile` of multiple tables, identified by a 0-based ``table_no``.

    Each table is scanned once to build per-column value counts. All statistics are derived from
    those counts, so the number of Spark jobs does not grow with the number of tables.
    """
    tables = [serialize_nested_columns(table) for table in tables]
    types = list(
        dict.fromkeys(field.dataType for table in tables for field in table.schema)
    )
    column_keys = [
        (table_no, name)
        for table_no, table in enumerate(tables)
        for name in table.columns
    ]
    unpivoted_df = reduce(
        DataFrame.union,
        (
            _unpivot_columns(table, table_no, column_keys, types)
            for table_no, table in enumerate(tables)
        ),
    )
    numeric_exprs = [
        f"CAST(value_{i} AS DOUBLE)"
        for i, dtype in enumerate(types)
        if isinstance(dtype, NumericType)
    ]
    value_counts = unpivoted_df.groupBy(unpivoted_df.columns).agg(
        F.count("*").alias("n")
    )
    numeric_value = F.coalesce(*map(F.expr, numeric_exprs), F.lit(None).cast("double"))
    counts = scratch.materialize(
        value_counts.withColumn("number", numeric_value), "value-counts"
    )

    # One row per column, so it is safe to collect and to broadcast.
    summary = counts.groupBy("column_no").agg(*_first_pass_statistics(types)).toArrow()
    numeric_stats = [stats for stats in summary.to_pylist() if stats["borders"]]
    column_lookup = [
        (column_no, *column_key) for column_no, column_key in enumerate(column_keys)
    ]
    return (
        small_frame(
            counts.sparkSession,
            column_lookup,
            "column_no int, table_no int, column_name string",
        )
        .join(
            counts.sparkSession.createDataFrame(summary.drop_columns("borders")),
            "column_no",
            "left",
        )
        .join(
            _compute_stddev_and_median(
                counts.filter(F.col("number").isNotNull()), numeric_stats
            ),
            "column_no",
            "left",
        )
        .fillna(0, _COUNT_COLUMNS)
        .select(
            "table_no",
            "column_name",
            *_COUNT_COLUMNS,
            *_NUMERIC_STAT_COLUMNS,
            "min_text",
            "max_text",
        )
    )


def _unpivot_columns(
    table: DataFrame,
    table_no: int,
    column_keys: list[tuple[int, str]],
    types: list[DataType],
) -> DataFrame:
    """Unpivot to ``column_no`` and one ``value_N`` column per data type, populating only the matching type."""

    def build_struct_sql(field: StructField) -> str:
        column_by_type = {field.dataType: quote_name(field.name)}
        value_exprs = (
            column_by_type.get(dtype, f"CAST(NULL AS {dtype.simpleString()})")
            for dtype in types
        )
        fields_sql = ", ".join(
            f"{expr} AS value_{i}" for i, expr in enumerate(value_exprs)
        )
        return f"struct({column_keys.index((table_no, field.name))} AS column_no, {fields_sql}) AS {quote_name(field.name)}"

    return (
        table.selectExpr(*map(build_struct_sql, table.schema))
        .unpivot([], None, "name", "entry")
        .select("entry.*")
    )


def _first_pass_statistics(types: list[DataType]) -> list[Column]:
    """Build single-pass aggregates over value counts, with approximate quantiles of distinct numbers as ``borders``."""

    def aggregate_as_text(aggregate: str, type_index: int, dtype: DataType) -> Column:
        agg_sql = (
            "NULL"
            if isinstance(dtype, NumericType)
            else f"{aggregate}(value_{type_index})"
        )
        text = F.expr(
            local_timestamp_sql(agg_sql)
            if isinstance(dtype, TimestampType)
            else agg_sql
        ).cast("string")
        return (
            F.substring_index(text, ".", 1)
            if isinstance(dtype, TimestampType | TimestampNTZType)
            else text
        )

    is_null = F.expr(" AND ".join(f"value_{i} IS NULL" for i in range(len(types))))
    percentiles = ", ".join(
        f"{block / MEDIAN_BLOCKS}D" for block in range(1, MEDIAN_BLOCKS)
    )
    return [
        F.sum("n").alias("n_rows"),
        F.sum(F.when(is_null, F.col("n"))).alias("n_nulls"),
        F.count_if(~is_null).alias("n_distinct"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        (
            F.sum(F.col("number") * F.col("n")) / F.sum(F.when(~is_null, F.col("n")))
        ).alias("mean_value"),
        F.coalesce(
            *(
                aggregate_as_text("min", *indexed_type)
                for indexed_type in enumerate(types)
            )
        ).alias("min_text"),
        F.coalesce(
            *(
                aggregate_as_text("max", *indexed_type)
                for indexed_type in enumerate(types)
            )
        ).alias("max_text"),
        F.expr(
            f"percentile_approx(number, array({percentiles}), {MEDIAN_BLOCKS})"
        ).alias("borders"),
    ]


def _compute_stddev_and_median(
    counts: DataFrame, numeric_stats: list[dict]
) -> DataFrame:
    """Compute each numeric column's sample standard deviation and exact median, sorting only the median's blocks."""

    def lookup_stat(get_values: Callable[[dict], list[float]]) -> Column:
        csv_by_column = {
            stats["column_no"]: ",".join(map(repr, get_values(stats)))
            for stats in numeric_stats
        }
        arrays = (
            f"CAST(split('{csv_by_column.get(i, 0)}', ',') AS ARRAY<DOUBLE>)"
            for i in range(max(csv_by_column, default=0) + 1)
        )
        return F.expr(f"array({', '.join(arrays)})[column_no]")

    boundaries = lookup_stat(lambda stats: stats["borders"])
    counts_with_block = counts.withColumn(
        "block", once(count_at_most(boundaries, F.col("number"), MEDIAN_BLOCKS))
    )
    sum_sq = F.sum(
        F.col("n")
        * F.pow(
            F.col("number") - lookup_stat(lambda stats: [stats["mean_value"]])[0], 2
        )
    )
    blocks = counts_with_block.groupBy("column_no", "block").agg(
        F.sum("n").alias("size"), sum_sq.alias("squares")
    )
    # Each of the two middle values falls in exactly one block, at a known rank within that block.
    window = Window.partitionBy("column_no")
    n_values = F.sum("size").over(window)
    offset = F.sum("size").over(window.orderBy("block")) - F.col("size")
    stat_cols = {
        "stddev_value": F.sqrt(
            F.try_divide(F.sum("squares").over(window), n_values - 1)
        ),
        "ranks": F.array(
            F.floor((n_values + 1) / 2) - offset, F.floor(n_values / 2) + 1 - offset
        ),
    }
    median_blocks = blocks.withColumns(stat_cols).filter(
        F.exists("ranks", lambda rank: rank.between(1, F.col("size")))
    )
    lower, upper = (
        F.min(F.when(F.col("reached") >= F.col("ranks")[i], F.col("number")))
        for i in (0, 1)
    )
    return (
        counts_with_block.join(F.broadcast(median_blocks), ["column_no", "block"])
        .repartition("column_no")
        .withColumn(
            "reached",
            F.sum("n").over(Window.partitionBy("column_no", "block").orderBy("number")),
        )
        .groupBy("column_no")
        .agg(
            F.max("stddev_value").alias("stddev_value"),
            (lower / 2 + upper / 2).alias("median_value"),
        )
    )
