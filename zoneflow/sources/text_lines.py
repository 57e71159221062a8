"""Read files as numbered lines, for validation checks that need the raw input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.operators.columns import SOURCE_FILE, with_source_file
from zoneflow.sources.text_files import scan_text_recursive


def read_lines(spark: SparkSession, zone: str, folder: str = "") -> DataFrame:
    """Read all files under a folder into rows of ``file_uri``, ``line_no``, ``arrived_at`` and ``line_text``.

    ``file_uri`` is relative to the zone, and ``arrived_at`` is the file's modification time. Large files
    are read in parallel splits, and only the per-split line counts are combined to compute line offsets.
    """
    scan = with_source_file(
        scan_text_recursive(spark, f"{zone}/{folder}"), zone, "file_path"
    )
    lines = scratch.materialize(
        scan.select(
            F.col(SOURCE_FILE).alias("file_uri"),
            "split",
            F.monotonically_increasing_id().alias("place"),
            F.col("modified_at").alias("arrived_at"),
            F.col("value").alias("line_text"),
        ),
        "lines",
    )
    splits = lines.groupBy("file_uri", "split").agg(
        F.count("*").alias("n_lines"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_uri").orderBy("split")
    )
    offset = (last_line_no - F.col("last_place")).alias("shift")
    split_offsets = scratch.materialize(
        splits.select("file_uri", "split", offset), "splits"
    )
    line_no = (F.col("place") + F.col("shift")).cast("int").alias("line_no")
    return lines.join(split_offsets, ["file_uri", "split"]).select(
        "file_uri", line_no, "arrived_at", "line_text"
    )
