"""Reports on typed transactions, given as individual rows or pre-aggregated with a ``copies`` count column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.functions.text import normalize_name
from zoneflow.operators.joins import skew_safe_join
from zoneflow.trades.export import BUY, COMPLETED, SELL
from zoneflow.trades.silver import copies

MONEY_TYPE = "decimal(28,2)"
QUANTITY_TYPE = "decimal(28,4)"


def totals_by_year_and_type(transactions: DataFrame) -> DataFrame:
    """Return the transaction count and total amount by year and type, including groups with null keys."""
    weight = copies(transactions)
    return transactions.groupBy(
        F.year("updated_on").alias("year"), "transaction_type"
    ).agg(
        F.sum(weight).alias("n_rows"),
        F.sum(F.col("total") * weight).cast(MONEY_TYPE).alias("total"),
    )


def running_positions(transactions: DataFrame) -> DataFrame:
    """Compute net quantity (buys minus sells), net cash and their running totals per instrument and trading day."""
    weight = copies(transactions)
    signed_quantity = F.when(
        F.col("transaction_type") == BUY, F.col("quantity")
    ).otherwise(-F.col("quantity"))
    daily_totals = (
        _filter_completed_trades(transactions)
        .filter(F.col("quantity").isNotNull())
        .groupBy("instrument_name", F.col("updated_on").alias("trade_date"))
        .agg(
            F.sum(weight).alias("n_trades"),
            F.sum(signed_quantity * weight).cast(QUANTITY_TYPE).alias("net_quantity"),
            F.sum(F.col("total") * weight).cast(MONEY_TYPE).alias("net_cash"),
        )
    )
    # Pre-aggregation limits window skew: even the most traded instrument has only one row per date.
    running_window = Window.partitionBy("instrument_name").orderBy("trade_date")
    return daily_totals.withColumns(
        {
            "quantity_held": F.sum("net_quantity")
            .over(running_window)
            .cast(QUANTITY_TYPE),
            "cash_balance": F.sum("net_cash").over(running_window).cast(MONEY_TYPE),
        }
    )


def top_instruments(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` instruments by turnover, with their share of the monthly total.

    Spark pushes the rank limit down into each task, so no task sorts a whole month.
    """
    weight = copies(transactions)
    instrument_turnover = scratch.checkpoint(
        _filter_completed_trades(transactions)
        .groupBy(F.trunc("updated_on", "month").alias("trade_month"), "instrument_name")
        .agg(
            F.sum(weight).alias("n_trades"),
            F.sum(F.abs("total") * weight).cast(MONEY_TYPE).alias("turnover"),
        )
    )
    month_totals = instrument_turnover.groupBy("trade_month").agg(
        F.sum("turnover").cast("double").alias("month_turnover")
    )
    rank_no = F.row_number().over(
        Window.partitionBy("trade_month").orderBy(F.desc("turnover"), "instrument_name")
    )
    share = F.try_divide(F.col("turnover").cast("double"), "month_turnover")
    return (
        instrument_turnover.withColumn("rank_no", rank_no)
        .filter(F.col("rank_no") <= top_n)
        .join(month_totals, "trade_month")
        .select(
            "trade_month",
            "rank_no",
            "instrument_name",
            "n_trades",
            "turnover",
            share.alias("month_share"),
        )
    )


def name_variants(instruments: DataFrame) -> DataFrame:
    """Find instruments with multiple spellings and map each variant to the most frequent (canonical) one."""
    names = scratch.checkpoint(
        instruments.select(
            "instrument_name",
            "n_transactions",
            normalize_name("instrument_name").alias("spelling"),
        )
    )
    canonical_name = F.min_by(
        "instrument_name", F.struct(-F.col("n_transactions"), "instrument_name")
    )
    groups = names.groupBy("spelling").agg(
        canonical_name.alias("canonical_name"), F.count("*").alias("n_spellings")
    )
    variants = skew_safe_join(
        names, groups.filter(F.col("n_spellings") > 1), ["spelling"]
    )
    return variants.select("instrument_name", "canonical_name", "n_transactions")


def _filter_completed_trades(transactions: DataFrame) -> DataFrame:
    """Return completed buys and sells with a non-null instrument, date and amount."""
    trades = transactions.filter(
        (F.col("status") == COMPLETED) & F.col("transaction_type").isin(BUY, SELL)
    )
    return trades.dropna(subset=["instrument_name", "updated_on", "total"])
