"""CLI commands for querying and reporting on a lake."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from zoneflow.cli.options import (
    CommandRegistry,
    lake_options,
    function_choice_option,
    option,
    output_option,
    build_zones,
)
from zoneflow.lake import lineage, monitoring
from zoneflow.ready_made import QUERIES
from zoneflow.sources.text_lines import read_lines
from zoneflow.tables import catalog
from zoneflow.tables.table import Table
from zoneflow.trades import landing
from zoneflow.trades.bronze import DROP_FOLDER

command = CommandRegistry()

_DROP_CHECKS = {
    "files": landing.file_inventory,
    "days": landing.daily_row_counts,
    "resent": landing.resent_files,
    "bad-lines": landing.bad_lines,
}
_CURSOR_REPORTS = {
    "status": monitoring.cursor_histories,
    "lineage": lineage.closure,
    "freshness": lineage.upstream_freshness,
    "reload-order": lineage.reload_waves,
}

_register_option = option(
    "--register",
    nargs=3,
    action="append",
    default=[],
    metavar=("SCHEMA", "NAME", "TABLE_FOLDER"),
)
_schema_pattern_option = option(
    "schema_pattern", help="a regular expression for the whole name of a schema"
)


@command(
    function_choice_option("check", _DROP_CHECKS),
    option(
        "--folder",
        default="",
        help="a part of the drops, such as year=2023/month=12; default: all",
    ),
    lake_options,
    output_option,
)
def trades_check(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a data quality check on the raw CSV files in the landing zone."""
    return _DROP_CHECKS[options.check](
        read_lines(
            spark, build_zones(options).landing, f"{DROP_FOLDER}/{options.folder}"
        )
    )


@command(function_choice_option("report", _CURSOR_REPORTS), lake_options, output_option)
def cursors(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report job progress and dataset lineage from the cursor store."""
    return _CURSOR_REPORTS[options.report](build_zones(options).cursors(spark).log())


@command(option("query", help="a SELECT statement"), _register_option, output_option)
def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a query over registered tables."""
    _register_tables(spark, options)
    return catalog.run_query(spark, options.query)


@command(_schema_pattern_option, _register_option, output_option)
def inventory(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the columns of every table in the schemas whose name matches a pattern."""
    _register_tables(spark, options)
    return catalog.build_column_inventory(
        spark, catalog.find_tables(spark, options.schema_pattern)
    )


@command(_schema_pattern_option, _register_option, output_option)
def profile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Profile every table in the schemas whose name matches a pattern."""
    _register_tables(spark, options)
    return catalog.profile_tables(
        spark, catalog.find_tables(spark, options.schema_pattern)
    )


@command(
    function_choice_option("name", QUERIES),
    option("data_dir", help="a folder of Parquet datasets"),
    output_option,
)
def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query on a directory of datasets."""
    return QUERIES[options.name](spark, options.data_dir)


def _register_tables(spark: SparkSession, options: Namespace) -> None:
    for schema_name, table_name, table_path in options.register:
        table = Table(spark, table_path)
        catalog.create_schema(spark, schema_name, f"{table.path}/..")
        catalog.register_table(table, schema_name, table_name)
