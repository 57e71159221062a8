"""Streams of stock transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.operators.changes import weight
from zoneflow.operators.columns import SOURCE_FILE
from zoneflow.plans.folder_load import add_missing_files
from zoneflow.sources.csv_files import PartitionedCsvSource
from zoneflow.streaming.runner import process_available
from zoneflow.tables.changes import TrackedTable
from zoneflow.tables.keyed import KeyedTable
from zoneflow.trades.bronze import bronze_table, to_bronze
from zoneflow.trades.reports import MONEY_TYPE
from zoneflow.trades.silver import typed_transactions
from zoneflow.zones import Zones


def stream_drops_to_bronze(
    source: PartitionedCsvSource, zones: Zones, max_files_per_batch: int | None = None
) -> TrackedTable:
    """Stream :func:`~zoneflow.trades.bronze.drops` into bronze, ingesting each file once even if it arrives late.

    This replaces the date-based load. Do not run both.
    """
    stream = source.stream(max_files_per_batch)
    table = bronze_table(source.spark, zones)
    table.create_if_absent(to_bronze(stream).schema)

    def append_batch(batch: DataFrame, load_id: str) -> None:
        table.commit_load(to_bronze(batch), load_id)

    process_available(
        stream, zones.stream_checkpoint("stock_transactions"), append_batch
    )
    if (hidden_df := source.read_hidden()) is not None:
        files = hidden_df.select(SOURCE_FILE).distinct()
        add_missing_files(
            table,
            files,
            lambda missing: to_bronze(
                hidden_df.join(missing, SOURCE_FILE, "left_semi")
            ),
        )
    return table


def track_instrument_totals(changes: DataFrame, zones: Zones) -> DataFrame:
    """Incrementally update and return the transaction count and total per instrument and year.

    The state store holds signed sums per group, so a delete may arrive before its insert. Each batch upserts
    the groups it changed. Groups with no transactions remain in the table but are filtered from the result.
    """
    totals = (
        typed_transactions(changes)
        .dropna(subset=["instrument_name", "updated_on"])
        .groupBy("instrument_name", F.year("updated_on").alias("year"))
        .agg(
            F.sum(weight()).alias("n_transactions"),
            F.sum(weight() * F.zeroifnull("total")).cast(MONEY_TYPE).alias("total"),
        )
    )
    table = KeyedTable(
        changes.sparkSession,
        f"{zones.silver}/instrument_totals",
        ["instrument_name", "year"],
        "year",
    )
    table.create_if_absent(totals.schema)

    def upsert_batch(updated_totals: DataFrame, load_id: str) -> None:
        with scratch.cached(updated_totals):
            table.upsert(updated_totals, order_by=[], load_id=load_id)

    process_available(
        totals,
        zones.stream_checkpoint("instrument_totals"),
        upsert_batch,
        output_mode="update",
    )
    return table.read().filter(F.col("n_transactions") > 0)
