"""The bronze transactions table: raw string values from the export plus audit columns, partitioned by year."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from zoneflow.functions.paths import path_after_host
from zoneflow.functions.text import parse_day_first_date_sql
from zoneflow.operators.chain import Step
from zoneflow.operators.columns import (
    SOURCE_FILE,
    GeneratedColumn,
    conform,
    with_load_time,
)
from zoneflow.plans.calendar import Period
from zoneflow.plans.folder_load import (
    FolderLoad,
    add_missing_files,
    load_folders,
    load_late_files,
)
from zoneflow.sources.csv_files import (
    FOLDER_COLUMNS,
    PartitionedCsvSource,
    string_schema,
)
from zoneflow.tables.changes import TrackedTable
from zoneflow.tables.cursors import Cursor, CursorKey
from zoneflow.trades import export
from zoneflow.trades.landing import STORAGE_HOST, data_lines
from zoneflow.zones import Zones

DROP_FOLDER = "broker/stock_transactions"
TABLE_NAME = "stock_transactions"
BY_HEADER_TABLE_NAME = "stock_transactions_by_header"
# Exclusive lower bound: loading starts on the following day.
INITIAL_CURSOR = datetime(2023, 12, 1, tzinfo=UTC)

YEAR = GeneratedColumn(
    "year", "int", f"year({parse_day_first_date_sql('opdateret_den')})"
)


def drops(
    spark: SparkSession, zones: Zones, folder: str = DROP_FOLDER
) -> PartitionedCsvSource:
    """Return the CSV source for the broker's files in the landing zone."""
    return PartitionedCsvSource(
        spark,
        zones.landing,
        folder,
        string_schema(list(export.COLUMNS)),
        export.CSV_FORMAT,
    )


def bronze_table(
    spark: SparkSession, zones: Zones, name: str = TABLE_NAME
) -> TrackedTable:
    """Return the bronze table, partitioned by the year in which a transaction was last updated.

    The year column has low cardinality, so loads go from CSV to Parquet without a shuffle.
    """
    return TrackedTable(
        spark, f"{zones.bronze}/{name}", [YEAR.name], [YEAR], rebalance=False
    )


def bronze_cursor(
    spark: SparkSession,
    zones: Zones,
    origin: datetime = INITIAL_CURSOR,
    name: str = TABLE_NAME,
) -> Cursor:
    """Return the cursor that tracks the latest folder date loaded into bronze."""
    return Cursor(zones.cursors(spark), CursorKey(DROP_FOLDER, name, "bronze"), origin)


def to_bronze(landed: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Rename landing columns to their bronze names. The folder's ``year`` is dropped in favor of the generated column."""
    return conform(landed, export.COLUMNS, FOLDER_COLUMNS, clock)


def load_bronze(
    spark: SparkSession,
    zones: Zones,
    clock: datetime,
    full_load: bool = False,
    step: str = "day",
    origin: datetime = INITIAL_CURSOR,
    folder: str = DROP_FOLDER,
) -> FolderLoad:
    """Incrementally load new files into bronze, or reload all files since ``origin`` if ``full_load`` is set."""
    table = bronze_table(spark, zones)
    cursor = bronze_cursor(spark, zones, origin)
    steps = [Step(to_bronze, clock=clock)]
    return load_folders(
        drops(spark, zones, folder), steps, table, cursor, clock, step, full_load
    )


def load_bronze_by_header(
    spark: SparkSession,
    zones: Zones,
    clock: datetime,
    full_load: bool = False,
    step: str = "day",
    origin: datetime = INITIAL_CURSOR,
    folder: str = DROP_FOLDER,
) -> FolderLoad:
    """Like :func:`load_bronze`, but resolve columns from each file's header, so column order may vary.

    Rows are written to the ``BY_HEADER_TABLE_NAME`` table, which has its own cursor. The source partition values are
    kept as ``folder_year``, ``folder_month`` and ``folder_day``.
    """
    source = PartitionedCsvSource(
        spark,
        zones.landing,
        folder,
        None,
        export.CSV_FORMAT,
        list(export.COLUMNS.values()),
    )
    table = bronze_table(spark, zones, BY_HEADER_TABLE_NAME)
    cursor = bronze_cursor(spark, zones, origin, BY_HEADER_TABLE_NAME)
    steps = [
        Step(
            conform,
            rename={name: f"folder_{name}" for name in FOLDER_COLUMNS},
            clock=clock,
        )
    ]
    return load_folders(source, steps, table, cursor, clock, step, full_load)


def load_late_drops(
    spark: SparkSession,
    zones: Zones,
    clock: datetime,
    origin: datetime = INITIAL_CURSOR,
    folder: str = DROP_FOLDER,
) -> DataFrame:
    """Add the drops dated after ``origin`` that arrived behind the cursor, and return their ``dwh_filename``."""
    processed_period = Period(origin.date(), bronze_cursor(spark, zones).get().date())
    steps = [Step(to_bronze, clock=clock)]
    return load_late_files(
        drops(spark, zones, folder), steps, bronze_table(spark, zones), processed_period
    )


def backfill(
    lines: DataFrame, files_df: DataFrame, table: TrackedTable, clock: datetime
) -> int:
    """Backfill the files in ``files_df`` that are missing from the table, using archived ``lines``. Return the file count.

    ``files_df`` needs a ``file_uri`` column, as in :func:`~zoneflow.trades.landing.find_missed_files`. No cursor is updated.
    """

    def parse_archived_files(selected_files_df: DataFrame) -> DataFrame:
        parsed_df = data_lines(lines.join(selected_files_df, "file_uri", "left_semi"))
        return with_load_time(
            parsed_df.select(*export.COLUMNS.values(), SOURCE_FILE), clock
        )

    table.create_if_absent(parse_archived_files(files_df).schema)
    source_files_df = files_df.select(
        "file_uri", path_after_host("file_uri", STORAGE_HOST).alias(SOURCE_FILE)
    )
    return add_missing_files(table, source_files_df, parse_archived_files).count()
