"""Full-refresh tables that remain readable while they are rebuilt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneflow.operators.columns import GeneratedColumn
from zoneflow.tables.feed import ChangeCaptureTable

_SNAPSHOT = GeneratedColumn("snapshot", "string", "'current'")


class SnapshotTable(ChangeCaptureTable):
    """A table that keeps its previous snapshot until the new one is fully written, so a failed write loses nothing.

    It has a single partition, ``snapshot=current``, which Spark stages and swaps in at no extra cost.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, [_SNAPSHOT.name], [_SNAPSHOT], rebalance=False)

    def read(self) -> DataFrame:
        """Read all rows, without the ``snapshot`` column."""
        return super().read().drop(_SNAPSHOT.name)
