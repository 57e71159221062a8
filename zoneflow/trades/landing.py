"""Data quality checks on the raw lines of landing zone files.

``lines`` has the columns ``file_uri``, ``line_no``, ``arrived_at`` and ``line_text``. It may be an archive of
past files, or a directory read with :func:`~zoneflow.sources.text_lines.read_lines`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.functions.expressions import once
from zoneflow.functions.paths import date_partition_path, folder_date, path_after_host
from zoneflow.functions.text import (
    parse_day_first_date,
    is_localized_decimal,
    trim_to_null,
    strip_byte_order_mark,
)
from zoneflow.functions.times import HOUR_SECONDS, utc_date
from zoneflow.operators.columns import SOURCE_FILE
from zoneflow.operators.joins import skew_safe_join
from zoneflow.tables.table import Table
from zoneflow.trades import export
from zoneflow.trades.silver import typed_transactions

# Storage hostname suffix in the URIs of archived files.
STORAGE_HOST = ".dfs.example"


def data_lines(lines: DataFrame, host: str = STORAGE_HOST) -> DataFrame:
    """Parse the non-blank lines after the header into six positional fields, and add the field count as ``n_fields``."""
    split_df = lines.filter(_is_data_line()).withColumn(
        "fields", once(export.CSV_FORMAT.split("line_text"))
    )
    indexed_cols = enumerate(export.COLUMNS.values())
    return split_df.select(
        *lines.columns,
        *(
            F.nullif(F.get("fields", index), F.lit("")).alias(name)
            for index, name in indexed_cols
        ),
        F.size("fields").alias("n_fields"),
        path_after_host("file_uri", host).alias(SOURCE_FILE),
    )


def file_inventory(lines: DataFrame, host: str = STORAGE_HOST) -> DataFrame:
    """List each file with its relative path, folder date, days late, data line count and header validity."""
    header_ok = (F.col("line_no") == 1) & (
        strip_byte_order_mark("line_text") == export.HEADER
    )
    return _summarize_files(lines, F.bool_or(header_ok).alias("header_ok")).select(
        "file_uri",
        path_after_host("file_uri", host).alias(SOURCE_FILE),
        "folder_date",
        F.datediff(utc_date("arrived_at"), "folder_date").alias("days_late"),
        F.col("n_rows").alias("n_data_lines"),
        "header_ok",
    )


def daily_row_counts(lines: DataFrame) -> DataFrame:
    """Count files and rows for every date in the folder date range, marking each ``missing``, ``empty`` or ``filled``."""
    daily_counts_df = (
        _summarize_files(lines)
        .groupBy("folder_date")
        .agg(F.count("*").alias("n_files"), F.sum("n_rows").alias("n_rows"))
        .transform(scratch.checkpoint)
    )
    calendar_df = daily_counts_df.agg(
        F.sequence(F.min("folder_date"), F.max("folder_date")).alias("dates")
    )
    folder_state = (
        F.when(F.col("n_files") == 0, "missing")
        .when(F.col("n_rows") == 0, "empty")
        .otherwise("filled")
    )
    return (
        calendar_df.select(F.explode("dates").alias("folder_date"))
        .join(daily_counts_df, "folder_date", "left")
        .fillna(0)
        .select(
            "folder_date",
            date_partition_path("folder_date").alias("folder_path"),
            "n_files",
            "n_rows",
            folder_state.alias("folder_state"),
        )
    )


def resent_files(lines: DataFrame) -> DataFrame:
    """Find duplicate files: those with the same data lines, in any order, as an earlier ``original_uri``.

    Files are fingerprinted by their line count and two independent sums of 64-bit line hashes. Sums need no
    sorting and support partial aggregation, so only one row per file is shuffled, with no pairwise comparison.
    """
    hash_sums = {
        f"hash_{seed}": F.sum(
            F.xxhash64(F.lit(seed), "line_text").cast("decimal(20,0)")
        )
        for seed in (1, 2)
    }
    files_df = _summarize_files(
        lines.filter(_is_data_line()),
        *(expr.alias(name) for name, expr in hash_sums.items()),
    )
    files_df = scratch.checkpoint(files_df)
    fingerprint_cols = ["n_rows", *hash_sums]
    original_uri = F.min_by("file_uri", F.struct("arrived_at", "file_uri")).alias(
        "original_uri"
    )
    return (
        skew_safe_join(
            files_df,
            files_df.groupBy(*fingerprint_cols).agg(original_uri),
            fingerprint_cols,
        )
        .filter(F.col("file_uri") != F.col("original_uri"))
        .select("file_uri", "original_uri", "n_rows")
    )


def find_missed_files(
    lines: DataFrame, initial_cursor: date, run_hour: int
) -> DataFrame:
    """Find late-arriving files skipped by a daily load at ``run_hour`` UTC, with the cursor date that excluded them.

    Runs need not be replayed: after each run, the cursor is the latest folder date among the files that were
    due and had arrived. A file is missed if the cursor reached its folder date before its first eligible run.
    """
    shifted_arrival_micros = (
        F.unix_micros("arrived_at") - run_hour * HOUR_SECONDS * 10**6 - 1
    )
    first_run_after_arrival = F.date_add(
        utc_date(F.timestamp_micros(shifted_arrival_micros)), 1
    )
    files_df = scratch.checkpoint(_summarize_files(lines)).filter(
        (F.col("n_rows") > 0) & (F.col("folder_date") > initial_cursor)
    )
    files_df = files_df.withColumn(
        "run_day", F.greatest("folder_date", first_run_after_arrival)
    )
    # The unpartitioned window processes only one row per calendar day.
    prior_runs_window = Window.orderBy("run_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cursors_df = (
        files_df.groupBy("run_day")
        .agg(F.max("folder_date").alias("reached"))
        .select(
            "run_day", F.max("reached").over(prior_runs_window).alias("cursor_date")
        )
    )
    return (
        skew_safe_join(files_df, cursors_df, ["run_day"])
        .filter(F.col("folder_date") <= F.col("cursor_date"))
        .select("file_uri", "folder_date", "arrived_at", "n_rows", "cursor_date")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return :func:`data_lines` with a ``reason`` column holding the first failed check, or null for valid lines."""
    n_columns = len(export.COLUMNS)
    n_fields = F.col("n_fields")
    headers_df = lines.filter(F.col("line_no") == 1)
    header_widths_df = headers_df.select(
        "file_uri", F.size(export.CSV_FORMAT.split("line_text")).alias("header_width")
    )
    wide_headers_df = scratch.materialize(
        header_widths_df.filter(F.col("header_width") > n_columns), "wide-headers"
    )
    reason = (
        F.when(F.col("status") == next(iter(export.COLUMNS)), "repeated_header")
        .when(n_fields < n_columns, "too_few_fields")
        .when(
            n_fields > F.coalesce("header_width", F.lit(n_columns)), "too_many_fields"
        )
        .when(trim_to_null("instrument_navn").isNull(), "no_instrument")
        .when(parse_day_first_date("opdateret_den").isNull(), "bad_date")
        .when(
            F.col("antal").isNotNull() & ~is_localized_decimal("antal"), "bad_quantity"
        )
        .when(F.col("total").isNull() | ~is_localized_decimal("total"), "bad_total")
    )
    return (
        data_lines(lines)
        .join(wide_headers_df, "file_uri", "left")
        .withColumn("reason", reason)
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the raw data lines that fail validation, each with its first failure ``reason``."""
    return _select_invalid_lines(validate_lines(lines))


def quarantine_invalid_lines(
    lines: DataFrame, valid_table: Table, quarantine_table: Table
) -> None:
    """Overwrite ``valid_table`` with the typed valid lines, and ``quarantine_table`` with the rest and their reasons."""
    validated_df = validate_lines(lines)
    quarantine_table.overwrite(_select_invalid_lines(validated_df))
    valid_df = validated_df.filter(F.col("reason").isNull()).select(
        "file_uri", "line_no", *export.COLUMNS.values()
    )
    valid_table.overwrite(typed_transactions(valid_df))


def _select_invalid_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reason").isNotNull()).select(
        "file_uri", "line_no", "line_text", "reason"
    )


def _is_data_line() -> Column:
    return (F.col("line_no") > 1) & (F.trim("line_text") != "")


def _summarize_files(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per file, with its ``folder_date`` and its data line count as ``n_rows``."""
    files_df = lines.groupBy("file_uri", "arrived_at").agg(
        F.count_if(_is_data_line()).alias("n_rows"), *aggregates
    )
    return files_df.withColumn("folder_date", folder_date("file_uri"))
