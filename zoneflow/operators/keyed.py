"""Deduplication and upserts by key."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.expressions import column
from zoneflow.operators.task_size import repartition_by_key, preaggregate_hot_keys

N_STORED = "_n_stored"
REPLACED = "_replaced"


def latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` values for each key, preserving nulls.

    Ties are broken by the remaining columns, so the result is deterministic. Map and variant columns
    are not orderable; if any are present, ``order_by`` must be unique within each key.
    ``count_as`` names an optional column holding the key's input row count.

    Partial aggregation means each task shuffles one row per key, regardless of skew. Spark cannot
    prune columns inside the aggregation, so select the ones you need first.
    """
    sort_columns = [
        name for name in dict.fromkeys([*order_by, *rows.columns]) if name not in key
    ]
    row = F.struct(*map(column, sort_columns))
    has_unorderable_type = any(
        re.search(r"\b(map<|variant\b)", data_type) for _, data_type in rows.dtypes
    )
    latest = (
        F.max_by(row, F.struct(*map(column, order_by)))
        if has_unorderable_type
        else F.max(row)
    )
    counts = {count_as: F.count("*").alias(count_as)} if count_as else {}
    projection = [
        column(name) if name in key else F.col("_latest")[name].alias(name)
        for name in rows.columns
    ]
    return (
        rows.groupBy(*map(column, key))
        .agg(latest.alias("_latest"), *counts.values())
        .select(*projection, *counts)
    )


def latest_per_key_high_cardinality(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Run :func:`latest_per_key` with bounded partition sizes, for large inputs with mostly unique keys.

    The keys are scanned eagerly to size the partitions, so cache or stage inputs that are expensive to compute.
    """
    deduplicate = partial(latest_per_key, key=key, order_by=order_by)
    if rows.isStreaming:
        return deduplicate(rows)
    rows, n_rows = preaggregate_hot_keys(rows, key, deduplicate)
    return deduplicate(repartition_by_key(rows, key, n_rows))


def replace_by_key(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop all ``target`` rows whose key appears in ``batch``, then append the batch."""
    return target.join(distinct_keys(batch, key), list(key), "left_anti").unionByName(
        batch
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    keep_newer: bool = False,
    traced: bool = False,
) -> DataFrame:
    """Upsert the latest ``batch`` row for each key into ``target`` and return the result.

    By default the batch takes precedence. With ``keep_newer``, a target row with greater ``order_by`` values
    is retained, so batches can arrive out of order or be replayed. Both sides share a single shuffle.

    ``traced`` adds two columns using that same shuffle: ``_n_stored`` is the key's target row count, and ``_replaced``
    is the target row that was overwritten, if any. It also triggers an eager scan of the batch to detect hot keys.
    """
    deduplicate = partial(
        latest_per_key,
        key=key,
        order_by=[*order_by, "_new"] if keep_newer else ["_new", *order_by],
    )
    target = target.withColumn("_new", F.lit(False))
    batch = batch.withColumn("_new", F.lit(True))
    if not traced:
        return deduplicate(target.unionByName(batch)).drop("_new")
    batch, _ = preaggregate_hot_keys(batch, key, deduplicate)
    return deduplicate(_with_upsert_metadata(target.unionByName(batch), key)).drop(
        "_new"
    )


def distinct_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return distinct keys for the right side of a semi or anti join, where Spark cannot split a hot key."""
    return rows.select(*map(column, key)).distinct()


def _with_upsert_metadata(candidates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the key's target row count to every row, and the target row it would replace to each batch row."""
    target_first_window = Window.partitionBy(*map(column, key)).orderBy("_new")
    key_window = target_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Apply the window per column: Spark would build a struct argument before the shuffle and shuffle it as well.
    first_row = [
        (
            column(name)
            if name in key
            else F.first(column(name)).over(key_window).alias(name)
        )
        for name in candidates.drop("_new").columns
    ]
    counted_df = candidates.withColumn(
        N_STORED, F.count_if(~F.col("_new")).over(key_window)
    )
    return counted_df.withColumn(
        REPLACED, F.when(F.col("_new") & (F.col(N_STORED) > 0), F.struct(*first_row))
    )
