"""Handle data skew by separately processing hot keys that are too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.functions.expressions import column

# A single task can sort this many rows in a second or two.
MAX_ROWS_PER_KEY = 1_000_000

Transformation = Callable[[DataFrame], DataFrame]


def transform_by_key_size(
    df: DataFrame,
    key: Sequence[str],
    default_transform: Transformation,
    hot_transform: Transformation,
    max_rows: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Apply ``hot_transform`` to keys with more than ``max_rows`` rows and ``default_transform`` to the rest.

    Both must produce the same result. ``default_transform`` may process a whole key in one task, which usually
    saves several shuffles over distributing it. Hot key detection runs eagerly and reads only the key columns.
    """
    key_hash = F.xxhash64(*map(column, key))
    key_counts = df.groupBy(key_hash.alias("_hot_key")).count()
    hot_keys = scratch.materialize(
        key_counts.filter(F.col("count") > max_rows).drop("count"), "hot-keys"
    )
    if hot_keys.isEmpty():
        return default_transform(df)
    is_hot = key_hash == F.col("_hot_key")
    return default_transform(df.join(hot_keys, is_hot, "left_anti")).unionByName(
        hot_transform(df.join(hot_keys, is_hot, "left_semi"))
    )
