"""Window functions for keys with too many rows for a single task.

A regular window sorts all rows of a key in one task. These operators take a ``block`` expression, such
as the hour of a timestamp, that splits each key's rows into contiguous ranges. The window runs within each
block, and only one or two rows per block are combined to carry values across boundaries. Results are exact,
provided that ``block`` is non-decreasing in the sort order and ``order_by`` has no ties within a key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.expressions import ColumnOrName, column
from zoneflow.operators.joins import skew_safe_join

BLOCKS_PER_DOUBLING = 8


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    block: Column,
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
    keep: Column | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding row, or null for its first row.

    Use descending order to get the following row instead. ``keep`` filters the result and may reference
    ``previous``; passing it here drops most non-matching rows before the second shuffle.
    """
    values = F.struct(*columns)
    keep = F.lit(True) if keep is None else keep
    block_window = Window.partitionBy(*key, "_block").orderBy(*order_by)
    is_boundary = (
        F.lag(values).over(block_window).isNull()
        | F.lead(F.lit(True)).over(block_window).isNull()
    )
    # Interior rows stay partitioned by block. The first and last rows of a key's blocks share one window partition.
    boundary_window = Window.partitionBy(
        *key, F.when(~F.col("_at_border"), F.struct("_block"))
    ).orderBy(*order_by)
    return (
        df.withColumn("_block", block)
        .withColumns(
            {"previous": F.lag(values).over(block_window), "_at_border": is_boundary}
        )
        .filter(F.col("_at_border") | keep)
        .withColumn(
            "previous", F.coalesce("previous", F.lag(values).over(boundary_window))
        )
        .filter(keep)
        .drop("_block", "_at_border")
    )


def with_running_total(
    df: DataFrame,
    key: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    amount: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the cumulative sum of ``amount`` through each row. ``amount`` must not be null."""
    df_with_block = df.withColumn("_block", block)
    offset_window = (
        Window.partitionBy(*key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        df_with_block.groupBy(*key, "_block")
        .agg(F.sum(amount).alias("_total"))
        .select(
            *key,
            "_block",
            F.coalesce(F.sum("_total").over(offset_window), F.lit(0)).alias("_carried"),
        )
    )
    running_window = (
        Window.partitionBy(*key, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        skew_safe_join(df_with_block, block_offsets, [*key, "_block"])
        .withColumn(output_col, F.col("_carried") + F.sum(amount).over(running_window))
        .drop("_block", "_carried")
    )


def values_at_ranks(
    df: DataFrame,
    key: Sequence[str],
    block: Column,
    value: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Compute exact order statistics of the ``value`` column, ignoring nulls, with one row per key.

    ``rank_fns`` maps each output column to a function that takes the key's value count and returns a 1-based
    rank. Per-block counts locate each rank, so only the blocks containing one are sorted.
    """
    value_counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*key, value)
        .agg(F.count("*").alias("_n"))
        .withColumn("_block", block)
    )
    ranks = {name: rank_fn(F.col("_n_values")) for name, rank_fn in rank_fns.items()}
    contains_rank = F.array(
        *(
            rank.between(F.col("_before") + 1, F.col("_through"))
            for rank in ranks.values()
        )
    )
    key_window = Window.partitionBy(*key).orderBy("_block")
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_blocks = (
        value_counts.groupBy(*key, "_block")
        .agg(F.sum("_n").alias("_size"))
        .withColumns(
            {
                "_through": F.sum("_size").over(key_window),
                "_n_values": F.sum("_size").over(full_window),
            }
        )
        .withColumn("_before", F.col("_through") - F.col("_size"))
        .filter(F.array_contains(contains_rank, True))
    )
    cumulative_count = F.col("_before") + F.sum("_n").over(
        Window.partitionBy(*key, "_block").orderBy(value)
    )
    return (
        skew_safe_join(value_counts, target_blocks, [*key, "_block"])
        .withColumn("_reached", cumulative_count)
        .groupBy(*key)
        .agg(
            *(
                F.min(F.when(F.col("_reached") >= rank, F.col(value))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )


def magnitude_block(value: ColumnOrName) -> Column:
    """Assign numbers of unknown range to log-scale blocks, each spanning about 10% of its magnitude."""
    number = column(value).cast("double")
    return F.floor(
        F.signum(number) * F.log2(F.abs(number) * 1000 + 1) * BLOCKS_PER_DOUBLING
    )
