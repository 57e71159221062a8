"""CLI commands for table and cursor maintenance."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from zoneflow.cli.options import (
    CommandRegistry,
    lake_options,
    option,
    output_option,
    build_zones,
)
from zoneflow.functions.times import as_utc
from zoneflow.tables import compaction
from zoneflow.tables.feed import ChangeCaptureTable
from zoneflow.tables.table import Table

command = CommandRegistry()


@command(
    option("table", help="the folder of a table"),
    option(
        "--file-bytes",
        type=int,
        default=compaction.DEFAULT_FILE_BYTES,
        help="the wanted file size",
    ),
    option(
        "--files-per-partition",
        type=int,
        help="the wanted number of files, instead of a size",
    ),
    output_option,
)
def compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compact a table's small files."""
    table = Table(spark, options.table)
    compaction.compact(table, options.file_bytes, options.files_per_partition)
    return compaction.file_counts(table)


@command(
    option(
        "table",
        help="the folder of a keyed or snapshot table, which need not exist yet",
    )
)
def publish_changes(spark: SparkSession, options: Namespace) -> None:
    """Enable change data capture on a table, seeding the change feed with its existing rows."""
    ChangeCaptureTable(spark, options.table).publish_changes()


@command(
    option("layer", help="such as bronze"),
    option("to", type=as_utc, help="a date or time"),
    lake_options,
)
def rewind(spark: SparkSession, options: Namespace) -> None:
    """Rewind a layer's cursors so that its jobs reprocess data from the given time."""
    build_zones(options).cursors(spark).rewind(options.layer, options.to)


@command(lake_options)
def consolidate_cursors(spark: SparkSession, options: Namespace) -> None:
    """Consolidate the cursor store's recent writes on demand. The store also does this periodically."""
    build_zones(options).cursors(spark).consolidate()
