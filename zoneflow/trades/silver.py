"""Silver models: typed transactions and their instrument and transaction type dimensions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from zoneflow import scratch
from zoneflow.functions.text import (
    parse_day_first_date,
    parse_localized_decimal,
    surrogate_key,
    trim_to_null,
)
from zoneflow.functions.times import as_utc
from zoneflow.operators.chain import Step, apply_steps
from zoneflow.operators.changes import is_addition, live_rows, compute_net_counts
from zoneflow.operators.columns import LOAD_TIME, GeneratedColumn
from zoneflow.plans.change_load import ChangeReader, load_changes
from zoneflow.tables.changes import TrackedTable
from zoneflow.tables.cursors import Cursor, CursorKey
from zoneflow.tables.feed import MIN_COMMIT_TIMESTAMP
from zoneflow.tables.keyed import KeyedTable, RangePartitionedTable
from zoneflow.tables.loads import LOAD_ID, LoadTable
from zoneflow.tables.snapshot import SnapshotTable
from zoneflow.tables.table import Table
from zoneflow.trades import export
from zoneflow.zones import Zones

TRANSACTIONS = "stock_transactions"
INSTRUMENTS = "instruments"
TRANSACTION_TYPES = "transaction_types"
TRANSACTION_CHANGES = "stock_transaction_changes"
INSTRUMENT_ACTIVITY = "instrument_activity"

# Loads from the change feed start after this time.
ORIGIN = datetime(2023, 12, 1, tzinfo=UTC)

YEAR = GeneratedColumn("year", "int", "year(updated_on)")

# Default load ID for bronze input that has no load ID column.
_SINGLE_LOAD_ID = "all"
_ACTIVITY_SCHEMA = (
    "instrument_name STRING, first_seen DATE, last_seen DATE, n_changes BIGINT, counted_until TIMESTAMP, "
    "inserted_in INT, updated_in INT"
)


def typed_transactions(
    bronze: DataFrame, decimal_mark: str = ",", group_mark: str = "."
) -> DataFrame:
    """Parse the six raw string columns into typed columns. Invalid values become null; no rows are dropped."""
    return bronze.select(
        trim_to_null("instrument_navn").alias("instrument_name"),
        trim_to_null("transaktionstype").alias("transaction_type"),
        trim_to_null("status").alias("status"),
        parse_day_first_date("opdateret_den").alias("updated_on"),
        parse_localized_decimal("antal", 4, decimal_mark, group_mark).alias("quantity"),
        parse_localized_decimal("total", 2, decimal_mark, group_mark).alias("total"),
        *(name for name in bronze.columns if name not in export.COLUMNS.values()),
    )


def reconstruct_transactions(changes: DataFrame) -> DataFrame:
    """Reconstruct typed transactions from a change feed, collapsing duplicates into one row with a ``copies`` count."""
    return typed_transactions(compute_net_counts(changes))


def with_surrogate_keys(transactions: DataFrame) -> DataFrame:
    """Prepend surrogate key columns for the instrument and transaction type."""
    return transactions.select(
        surrogate_key("instrument_name").alias("instrument_key"),
        surrogate_key("transaction_type").alias("type_key"),
        "*",
    )


def instruments(transactions: DataFrame) -> DataFrame:
    """Aggregate typed transactions to one row per instrument, with its first and last seen dates."""
    return (
        transactions.filter(F.col("instrument_name").isNotNull())
        .groupBy("instrument_name")
        .agg(
            F.min("updated_on").alias("first_seen"),
            F.max("updated_on").alias("last_seen"),
            F.sum(copies(transactions)).alias("n_transactions"),
        )
        .select(surrogate_key("instrument_name").alias("instrument_key"), "*")
    )


def transaction_types(transactions: DataFrame) -> DataFrame:
    """Aggregate typed transactions to one row per transaction type."""
    return (
        transactions.filter(F.col("transaction_type").isNotNull())
        .groupBy("transaction_type")
        .agg(F.sum(copies(transactions)).alias("n_transactions"))
        .select(surrogate_key("transaction_type").alias("type_key"), "*")
    )


def copies(transactions: DataFrame) -> Column:
    """Return the number of transactions each row represents: the ``copies`` column if present, otherwise 1."""
    return F.col("copies") if "copies" in transactions.columns else F.lit(1)


def silver_table(spark: SparkSession, zones: Zones, name: str) -> Table:
    """Return the full-refresh silver table with the given name."""
    return SnapshotTable(spark, f"{zones.silver}/{name}")


def transactions_table(spark: SparkSession, zones: Zones) -> LoadTable:
    """Return the typed transactions table, partitioned by bronze load ID and then by year."""
    return LoadTable(
        spark, f"{zones.silver}/{TRANSACTIONS}", [YEAR.name], [YEAR], rebalance=False
    )


def build_silver(
    bronze: DataFrame,
    zones: Zones,
    load_ids: Collection[str] | None = None,
    steps: Sequence[Step] = (),
) -> LoadTable:
    """Overwrite the transactions from bronze (only ``load_ids``, if given) and refresh both dimension tables.

    All writes to the transactions table go through this function, so the dimensions contain every referenced key.
    The dimensions are built from per-load pre-aggregates, which are recomputed only for the loads just written.
    """
    spark = bronze.sparkSession
    transactions = transactions_table(spark, zones)
    load_aggregates = LoadTable(spark, f"{transactions.path}/tallies", rebalance=False)

    def overwrite_and_read(table: LoadTable, rows: DataFrame) -> DataFrame:
        if load_ids is None:
            table.overwrite(rows)
            return table.read()
        table.replace_loads(rows, load_ids)
        return table.read_partitions(LOAD_ID, load_ids)

    source_df = (
        bronze
        if LOAD_ID in bronze.columns
        else bronze.withColumn(LOAD_ID, F.lit(_SINGLE_LOAD_ID))
    )
    typed_df = apply_steps(typed_transactions(source_df), steps).drop(
        LOAD_TIME, YEAR.name
    )
    written_df = overwrite_and_read(transactions, with_surrogate_keys(typed_df))
    overwrite_and_read(load_aggregates, _preaggregate_transactions(written_df))
    silver_table(spark, zones, INSTRUMENTS).overwrite(
        instruments(load_aggregates.read())
    )
    silver_table(spark, zones, TRANSACTION_TYPES).overwrite(
        transaction_types(load_aggregates.read())
    )
    return transactions


def sync_from_bronze(
    bronze: TrackedTable, zones: Zones, full_load: bool = False
) -> LoadTable:
    """Run :func:`build_silver` on the bronze loads changed since the last run. Skip the write if there are none."""
    transactions = transactions_table(bronze.spark, zones)
    full_load = (
        full_load or not transactions.exists() or transactions.has_load(_SINGLE_LOAD_ID)
    )

    def write_batch(changes: DataFrame, _load_id: str) -> None:
        load_ids = (
            None
            if full_load
            else {
                load_id for (load_id,) in changes.select(LOAD_ID).distinct().collect()
            }
        )
        build_silver(bronze.recorded_rows(load_ids), zones, load_ids)

    cursor = _silver_cursor(bronze.spark, zones, TRANSACTIONS, MIN_COMMIT_TIMESTAMP)
    feed = bronze.changes
    load_changes(
        feed.between,
        [],
        write_batch,
        cursor,
        feed.settled_until(datetime.now(UTC)),
        full_load,
    )
    return transactions


def load_silver_changes(
    spark: SparkSession,
    read: ChangeReader,
    zones: Zones,
    clock: datetime,
    steps: Sequence[Step] = (),
) -> LoadTable:
    """Parse the bronze changes since the last run, apply ``steps`` and append the result to silver."""
    table = LoadTable(spark, f"{zones.silver}/{TRANSACTION_CHANGES}")
    all_steps = [
        Step(typed_transactions),
        Step(_with_loaded_until, loaded_until=clock),
        *steps,
    ]
    if not table.exists():
        table.create_if_absent(apply_steps(read(clock, clock), all_steps).schema)
    cursor = _silver_cursor(spark, zones, TRANSACTION_CHANGES, ORIGIN)
    load_changes(
        read, all_steps, table.write_load, cursor, clock, load_starts=table.load_starts
    )
    return table


def reload_silver(
    spark: SparkSession,
    read: ChangeReader,
    zones: Zones,
    clock: datetime,
    steps: Sequence[Step] = (),
) -> Table:
    """Rebuild the transactions and both dimension tables from the net result of all changes since ``ORIGIN``."""

    def write_batch(rows: DataFrame, _load_id: str) -> None:
        build_silver(rows, zones, steps=steps)

    load_changes(
        read,
        [Step(live_rows)],
        write_batch,
        _silver_cursor(spark, zones, TRANSACTIONS, ORIGIN),
        clock,
        full_load=True,
    )
    return transactions_table(spark, zones)


def merge_instrument_activity(
    spark: SparkSession, read: ChangeReader, zones: Zones, clock: datetime, run_no: int
) -> KeyedTable:
    """Aggregate the rows added to bronze since the last run and upsert one activity row per instrument.

    Each row stores its last counted commit timestamp as a high-water mark. This prevents double counting when
    changes are replayed after an interrupted run or a cursor rewind.
    """
    table = RangePartitionedTable(
        spark, f"{zones.silver}/{INSTRUMENT_ACTIVITY}", ["instrument_name"]
    )
    table.create_if_absent(DataType.fromDDL(_ACTIVITY_SCHEMA))
    table.recover()
    update_exprs = {
        "first_seen": "least(target.first_seen, source.first_seen)",
        "last_seen": "greatest(target.last_seen, source.last_seen)",
        "n_changes": "target.n_changes + source.n_changes",
        "counted_until": "source.counted_until",
        "updated_in": F.lit(run_no),
    }
    insert_exprs = {
        name: f"source.{name}"
        for name in ("first_seen", "last_seen", "n_changes", "counted_until")
    }
    insert_exprs |= {"inserted_in": F.lit(run_no), "updated_in": F.lit(run_no)}

    def upsert_batch(additions: DataFrame, _load_id: str) -> None:
        with scratch.staged(
            _get_unprocessed_activity(additions, table.read()), "activity"
        ) as source:
            table.merge(source, update_exprs, insert_exprs)

    cursor = _silver_cursor(spark, zones, INSTRUMENT_ACTIVITY, MIN_COMMIT_TIMESTAMP)
    load_changes(
        read,
        [Step(typed_transactions), Step(_aggregate_additions_by_commit)],
        upsert_batch,
        cursor,
        clock,
    )
    return table


def _preaggregate_transactions(transactions: DataFrame) -> DataFrame:
    """Return two rows per load, instrument and type: the min date with the row count, and the max date with zero."""
    min_date_row = F.struct(
        F.min("updated_on").alias("updated_on"), F.count("*").alias("copies")
    )
    max_date_row = F.struct(
        F.max("updated_on").alias("updated_on"), F.lit(0).cast("long").alias("copies")
    )
    date_bounds = F.array(min_date_row, max_date_row).alias("ends")
    groups = transactions.groupBy(LOAD_ID, "instrument_name", "transaction_type").agg(
        date_bounds
    )
    return groups.select("*", F.inline("ends")).drop("ends")


def _aggregate_additions_by_commit(changes: DataFrame) -> DataFrame:
    return (
        changes.filter(is_addition() & F.col("instrument_name").isNotNull())
        .groupBy("instrument_name", "commit_timestamp")
        .agg(
            F.min("updated_on").alias("first_seen"),
            F.max("updated_on").alias("last_seen"),
            F.count("*").alias("n_changes"),
        )
    )


def _get_unprocessed_activity(
    additions: DataFrame, existing_activity: DataFrame
) -> DataFrame:
    return (
        additions.join(
            existing_activity.select("instrument_name", "counted_until"),
            "instrument_name",
            "left",
        )
        .filter(
            F.col("counted_until").isNull()
            | (F.col("commit_timestamp") > F.col("counted_until"))
        )
        .groupBy("instrument_name")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_changes").alias("n_changes"),
            F.max("commit_timestamp").alias("counted_until"),
        )
    )


def _with_loaded_until(rows: DataFrame, loaded_until: datetime) -> DataFrame:
    return rows.withColumn("loaded_until", F.lit(as_utc(loaded_until)))


def _silver_cursor(
    spark: SparkSession, zones: Zones, target: str, start_time: datetime
) -> Cursor:
    return Cursor(
        zones.cursors(spark),
        CursorKey("stock_transactions", target, "silver"),
        start_time,
    )
