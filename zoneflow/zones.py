"""Storage locations of the data lake zones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from zoneflow import scratch
from zoneflow.tables.cursors import CursorStore


@dataclass(frozen=True)
class Zones:
    """Root paths of the data lake zones. Each may be a separate container on any file system Spark can access.

    ``landing`` holds raw data as delivered, ``bronze`` the same data as tables, ``silver`` typed models,
    and ``utility`` job state (cursors and streaming checkpoints).
    """

    landing: str
    bronze: str
    silver: str
    utility: str

    @classmethod
    def under(cls, root: str) -> Zones:
        """Return zones located under a single root directory."""
        root = root.rstrip("/")
        return cls(
            f"{root}/landing", f"{root}/bronze", f"{root}/silver", f"{root}/utility"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Zones:
        """Return zones for a new, empty data lake in the cluster's shared scratch directory."""
        return cls.under(scratch.new_scratch_path(spark, "lake"))

    def cursors(self, spark: SparkSession) -> CursorStore:
        """Return the cursor store shared by all jobs in this data lake."""
        return CursorStore(spark, f"{self.utility}/cursors")

    def stream_checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.utility}/streams/{job_name}"
