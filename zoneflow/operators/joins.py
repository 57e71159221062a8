"""Joins that stay spread over the cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zoneflow.functions.expressions import quote_name


def skew_safe_join(
    rows: DataFrame, summary: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner join in which null keys match and a hot key does not end up in one task.

    Adaptive execution splits a skewed join only if both sides are shuffled for it, and a summary that
    was just grouped by the key is not. Joining on the key as one struct gives it that shuffle, and the
    struct's hash gives the sort something quick to compare.
    """
    packed = f"struct({', '.join(map(quote_name, key))})"
    keyed = ("*", f"xxhash64({packed}) AS _hash", f"{packed} AS _key")
    left = rows.selectExpr(*keyed)
    right = summary.selectExpr(*keyed).drop(*key)
    return left.join(right, ["_hash", "_key"]).drop("_hash", "_key")
