"""Bounded partition sizes for aggregations and joins by key.

Spark sizes scan partitions by bytes on disk, which can mean tens of millions of rows, and uses a fixed number of
shuffle partitions. With mostly unique keys, an aggregation holds a whole partition in memory on both shuffle sides.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.expressions import column

ROWS_PER_TASK = 1_000_000
# Number of hash buckets used to count rows by key.
N_SLOTS = 4096


def repartition_by_key(df: DataFrame, key: Sequence[str], n_rows: int) -> DataFrame:
    """Hash-partition by ``key`` into enough partitions for ``n_rows``, with at least one per core.

    Grouping or joining on the key then needs no further shuffle. Inputs that fit in one task are returned unchanged.
    """
    if n_rows <= ROWS_PER_TASK:
        return df
    n_partitions = max(
        math.ceil(n_rows / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(n_partitions, *map(column, key))


def key_bucket(key: Sequence[str]) -> Column:
    """Return the hash bucket of a row's key. The result is never null."""
    return F.pmod(F.xxhash64(*map(column, key)), F.lit(N_SLOTS))


def preaggregate_hot_keys(
    df: DataFrame,
    key: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    counts: Mapping[int, int] | None = None,
) -> tuple[DataFrame, int]:
    """Apply ``agg_fn`` to keys too large for a :func:`repartition_by_key` partition; also return the input row count.

    ``agg_fn`` must preserve the columns. It may also receive other keys that share a bucket with a hot key.
    Pass precomputed row ``counts`` per :func:`key_bucket` to avoid a scan.
    """
    bucket = key_bucket(key)
    if counts is None:
        counts = dict(df.groupBy(bucket).count().collect())
    n_rows = sum(counts.values())
    if hot_buckets := [
        bucket_id
        for bucket_id, count in counts.items()
        if count > ROWS_PER_TASK + n_rows / N_SLOTS
    ]:
        df = df.filter(~bucket.isin(hot_buckets)).unionByName(
            agg_fn(df.filter(bucket.isin(hot_buckets)))
        )
    return df, n_rows
