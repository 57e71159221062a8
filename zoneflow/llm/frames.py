"""DataFrame helpers shared by the operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.expressions import ColumnOrName, column

MAX_BROADCAST_ROWS = 500_000


def nest_columns(df: DataFrame, **working_columns: ColumnOrName) -> DataFrame:
    """Add ``working_columns``, nesting the input columns in a ``row`` struct to avoid name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column(value).alias(name) for name, value in working_columns.items()),
    )


def unnest_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Undo :func:`nest_columns`, keeping ``extra_columns``, which replace any input columns with the same names."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in names), *extra_columns
    )


def fits_broadcast(n_rows: int) -> bool:
    """Return whether a table of ``n_rows`` narrow rows is small enough to broadcast."""
    return n_rows <= MAX_BROADCAST_ROWS


def with_join_hint(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``df``, with at most ``n_rows`` narrow rows, is small enough to broadcast."""
    return F.broadcast(df) if fits_broadcast(n_rows) else df


def choose_group_count(df: DataFrame, total_size: float, group_size: float) -> int:
    """Return the number of groups needed to average at most ``group_size`` each, with at least one per core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_size / group_size),
    )


def hash_bucket(n_buckets: Column | int, *key_columns: ColumnOrName) -> Column:
    """Hash the key columns to a bucket in ``[0, n_buckets)``. The result is deterministic across task retries."""
    return F.pmod(F.xxhash64(*key_columns), F.lit(n_buckets))


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(column(text), F.lit(""))


def digest(value: ColumnOrName) -> Column:
    """Return the SHA-256 of a string or binary value, truncated to 128 bits, for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(column(value), 256), 1, 32))
