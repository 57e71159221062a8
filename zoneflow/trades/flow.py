"""End-to-end pipeline from landing zone CSV files to SQL reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from zoneflow.tables.catalog import create_schema, register_table
from zoneflow.trades import silver
from zoneflow.trades.bronze import DROP_FOLDER, TABLE_NAME, bronze_table, load_bronze
from zoneflow.zones import Zones

YEARLY_TOTALS_SQL = """
    SELECT year,
           count(*) AS n_transactions,
           count_if(total IS NULL) AS n_without_total,
           CAST(sum(total) AS DECIMAL(28,2)) AS total
    FROM IDENTIFIER(:transactions)
    GROUP BY year
"""

# Use a union instead of joins, so partial aggregation in each task handles skewed instruments.
INSTRUMENT_COUNTS_SQL = """
    SELECT instrument_name,
           count_if(held_by = 'bronze') AS n_bronze,
           count_if(held_by = 'silver') AS n_silver,
           max(last_seen) AS last_seen,
           CAST(sum(total) AS DECIMAL(28,2)) AS total
    FROM (
        SELECT nullif(trim(instrument_navn), ''), 'bronze', NULL, NULL FROM bronze.stock_transactions
        UNION ALL SELECT instrument_name, 'silver', NULL, total FROM silver.stock_transactions
        UNION ALL SELECT instrument_name, 'instruments', last_seen, NULL FROM silver.instruments
    ) AS held(instrument_name, held_by, last_seen, total)
    GROUP BY instrument_name
"""


def refresh_tables(
    spark: SparkSession,
    zones: Zones,
    clock: datetime,
    full_load: bool = False,
    folder: str = DROP_FOLDER,
) -> None:
    """Incrementally load new files into bronze and then silver. No data is written if there are no new files.

    A full load rebuilds bronze and all three silver tables from the files up to ``clock``, and resets the cursor to match.
    """
    load_bronze(spark, zones, clock, full_load, folder=folder)
    silver.sync_from_bronze(bronze_table(spark, zones), zones, full_load)


def register_tables(
    spark: SparkSession, zones: Zones, provisional: bool = False
) -> None:
    """Register the four tables of :func:`refresh_tables` in the catalog. Later loads are visible without re-registering."""
    create_schema(spark, "bronze", zones.bronze)
    create_schema(spark, "silver", zones.silver)
    register_table(
        bronze_table(spark, zones), "bronze", TABLE_NAME, provisional=provisional
    )
    register_table(
        silver.transactions_table(spark, zones),
        "silver",
        silver.TRANSACTIONS,
        provisional=provisional,
    )
    for table_name in (silver.INSTRUMENTS, silver.TRANSACTION_TYPES):
        register_table(
            silver.silver_table(spark, zones, table_name),
            "silver",
            table_name,
            provisional=provisional,
        )


def instrument_counts(spark: SparkSession) -> DataFrame:
    """Summarize the registered tables per instrument, including null. Bronze and silver row counts should match."""
    return spark.sql(INSTRUMENT_COUNTS_SQL)


def landing_to_yearly_totals(
    spark: SparkSession,
    zones: Zones,
    clock: datetime,
    folder: str = DROP_FOLDER,
    provisional: bool = False,
) -> DataFrame:
    """Load new files into bronze and silver, register the silver transactions table, and return its totals by year.

    For a temporary data lake, set ``provisional``; see :func:`~zoneflow.tables.catalog.register_files`.
    """
    refresh_tables(spark, zones, clock, folder=folder)
    transactions = silver.transactions_table(spark, zones)
    create_schema(spark, "silver", zones.silver)
    table_name = register_table(
        transactions, "silver", silver.TRANSACTIONS, provisional=provisional
    )
    return spark.sql(YEARLY_TOTALS_SQL, args={"transactions": str(table_name)})
