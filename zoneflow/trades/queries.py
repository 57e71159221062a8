"""Predefined queries over the ``trade_drop_lines`` and ``trade_changes`` datasets in a data directory.

Queries that write tables use a new temporary data lake and return the results read back from storage.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.datasets import read_dataset
from zoneflow.functions.text import trim_to_null
from zoneflow.functions.times import as_utc, utc_date
from zoneflow.operators import changes, sketches
from zoneflow.operators.columns import SOURCE_FILE
from zoneflow.plans.change_load import ChangeReader
from zoneflow.tables.table import Table
from zoneflow.trades import bronze, landing, reports, silver
from zoneflow.zones import Zones

AFTER_ANY_COMMIT = datetime(9999, 1, 1, tzinfo=UTC)


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landing zone files with their arrival delay, flagging unexpected headers."""
    return landing.file_inventory(_read_drop_lines(spark, data_dir))


def landing_daily_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows delivered per day, showing which days a load skips."""
    return landing.daily_row_counts(_read_drop_lines(spark, data_dir))


def resent_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under a different name, which would create duplicate rows if loaded."""
    return landing.resent_files(_read_drop_lines(spark, data_dir))


def trade_drop_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all drop file lines into a typed table and a quarantine table, and return the quarantined rows."""
    zones = Zones.temporary(spark)
    quarantine_table = Table(spark, f"{zones.bronze}/quarantined_transactions")
    landing.quarantine_invalid_lines(
        _read_drop_lines(spark, data_dir),
        Table(spark, f"{zones.silver}/checked_transactions"),
        quarantine_table,
    )
    return quarantine_table.read()


def late_drop_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files that came in behind the cursor of the nightly 23:00 load, and add them to bronze."""
    lines = _read_drop_lines(spark, data_dir)
    missed_files = scratch.checkpoint(
        landing.find_missed_files(lines, bronze.INITIAL_CURSOR.date(), run_hour=23)
    )
    bronze.backfill(
        lines,
        missed_files,
        bronze.bronze_table(spark, Zones.temporary(spark)),
        datetime.now(UTC),
    )
    return missed_files


def change_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze change feed in four consecutive intervals, simulating successive incremental reads."""
    change_reader = _make_change_reader(spark, data_dir)
    bounds = map(
        as_utc, ("2023-01-01", "2023-12-01", "2024-02-01", "2024-06-01", "2025-01-01")
    )
    interval_dfs = (
        change_reader(start, end).select(F.lit(interval_no).alias("interval_no"), "*")
        for interval_no, (start, end) in enumerate(pairwise(bounds), start=1)
    )
    return reduce(DataFrame.unionByName, interval_dfs)


def commit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each bronze commit's changes and the resulting table row count."""
    return changes.summarize_commits(_read_changes(spark, data_dir), SOURCE_FILE)


def change_feed_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each commit removes only existing rows and has a preimage and postimage for every update."""
    return changes.check_commit_integrity(_read_changes(spark, data_dir))


def trades_snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the bronze snapshot as of 2024-01-01 and compare each row's snapshot and current counts."""
    snapshot_counts = changes.compare_snapshot_counts(
        _read_changes(spark, data_dir), as_utc("2024-01-01")
    )
    snapshot_counts = scratch.materialize(snapshot_counts, "copies")
    restored_table = Table(
        spark, f"{Zones.temporary(spark).bronze}/restored_transactions"
    )
    restored_table.overwrite(
        changes.repeat_rows(snapshot_counts.drop("copies_now"), "copies_then")
    )
    return snapshot_counts


def trades_silver_change_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental loads and return the typed change rows in silver."""
    change_reader = _make_change_reader(spark, data_dir)
    zones = Zones.temporary(spark)
    for run_date in ("2024-01-01", "2024-03-01", "2024-03-02"):
        table = silver.load_silver_changes(
            spark, change_reader, zones, as_utc(run_date)
        )
    return table.read().select(
        *("loaded_until", "commit_version", "change_type"),
        *(
            "status",
            "instrument_name",
            "transaction_type",
            "updated_on",
            "quantity",
            "total",
        ),
    )


def trades_silver_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by year and type after two full loads of silver, the second overwriting the first."""
    change_reader = _make_change_reader(spark, data_dir)
    zones = Zones.temporary(spark)
    for run_date in ("2024-01-01", "2024-03-01"):
        table = silver.reload_silver(spark, change_reader, zones, as_utc(run_date))
    return reports.totals_by_year_and_type(table.read())


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three silver tables from the current bronze rows and return the transactions."""
    table = silver.build_silver(
        changes.live_rows(_read_changes(spark, data_dir)), Zones.temporary(spark)
    )
    return table.read().drop(*table.definition.partition_by)


def silver_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table with one row per instrument."""
    table = silver.silver_table(spark, Zones.temporary(spark), silver.INSTRUMENTS)
    table.overwrite(silver.instruments(_read_transactions(spark, data_dir)))
    return table.read()


def silver_transaction_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table with one row per transaction type."""
    table = silver.silver_table(spark, Zones.temporary(spark), silver.TRANSACTION_TYPES)
    table.overwrite(silver.transaction_types(_read_transactions(spark, data_dir)))
    return table.read()


def silver_instruments_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental merges and return the instrument activity table."""
    change_reader = _make_change_reader(spark, data_dir)
    zones = Zones.temporary(spark)
    for run_no, run_time in enumerate(
        (as_utc("2023-12-01"), as_utc("2024-01-01"), AFTER_ANY_COMMIT), start=1
    ):
        table = silver.merge_instrument_activity(
            spark, change_reader, zones, run_time, run_no
        )
    return table.read().select(
        "instrument_name",
        "first_seen",
        "last_seen",
        "n_changes",
        "inserted_in",
        "updated_in",
    )


def instrument_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants of the same instrument to the canonical name to use in master data."""
    return reports.name_variants(
        silver.instruments(_read_transactions(spark, data_dir))
    )


def instrument_running_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's position and cash balance at the end of each trading day."""
    return reports.running_positions(_read_transactions(spark, data_dir))


def top_instruments_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten instruments by turnover for each month."""
    return reports.top_instruments(_read_transactions(spark, data_dir))


def distinct_instruments_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of loaded instruments and merge them to estimate distinct counts over longer periods."""
    inserts = _read_changes(spark, data_dir).filter(
        F.col("change_type") == changes.INSERT
    )
    sketch_table = Table(spark, f"{Zones.temporary(spark).silver}/instrument_sketches")
    sketch_table.overwrite(
        sketches.build_daily_sketches(
            inserts, utc_date("commit_timestamp"), trim_to_null("instrument_navn")
        )
    )
    return sketches.running_distinct(sketch_table.read()).withColumnRenamed(
        "day", "load_day"
    )


def _read_drop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "trade_drop_lines")


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "trade_changes")


def _make_change_reader(spark: SparkSession, data_dir: str) -> ChangeReader:
    return partial(changes.changes_between, _read_changes(spark, data_dir))


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.reconstruct_transactions(_read_changes(spark, data_dir))
