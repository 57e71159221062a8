"""The jobs and reports as commands that a scheduler can submit. Any of them can be run again after a failure."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from zoneflow.cli import loads, reports, upkeep
from zoneflow.cli.options import MAX_DISPLAY_ROWS
from zoneflow.plans.window_load import LoadReport
from zoneflow.session import RECOMMENDED_SETTINGS

EXIT_SOURCE_FAILED = 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a load reports a failed window for any source, otherwise 0."""
    parser = ArgumentParser(prog="zoneflow", description=__doc__)
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for module in (loads, upkeep, reports):
        module.command.add_all(subcommands.add_parser)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("zoneflow").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"zoneflow {options.command}").config(
        map=RECOMMENDED_SETTINGS
    )
    result = options.job(
        SparkSession.getActiveSession() or builder.getOrCreate(), options
    )

    exit_code = 0
    if isinstance(result, LoadReport):
        result = result.windows.filter(F.col("outcome") != "waiting")
        exit_code = (
            0
            if result.filter(F.col("outcome") == "failed").isEmpty()
            else EXIT_SOURCE_FAILED
        )
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return exit_code
