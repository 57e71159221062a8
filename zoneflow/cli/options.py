"""Command registration and shared CLI options."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping
from dataclasses import fields, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.times import as_utc
from zoneflow.industry.intraday import ArchiveService
from zoneflow.plans.window_load import LoadReport, WindowService
from zoneflow.session import small_frame
from zoneflow.sources.http import HttpClient, RetryPolicy
from zoneflow.sources.recorded import RecordedService
from zoneflow.zones import Zones

MAX_DISPLAY_ROWS = 100

Job = Callable[[SparkSession, Namespace], DataFrame | LoadReport | None]
Options = Callable[[ArgumentParser], object]


class CommandRegistry:
    """Decorator that registers a job as a command, using its function name as the name and its docstring as help."""

    def __init__(self) -> None:
        self._options: dict[Job, tuple[Options, ...]] = {}

    def __call__(self, *options: Options) -> Callable[[Job], Job]:
        def register(job: Job) -> Job:
            self._options[job] = options
            return job

        return register

    def add_all(self, add_parser: Callable[..., ArgumentParser]) -> None:
        """Add a subparser for each registered command."""
        for job, options in self._options.items():
            help_kwargs = {
                "help": _get_docstring_summary(job),
                "description": inspect.getdoc(job),
            }
            parser = add_parser(
                job.__name__.replace("_", "-"),
                formatter_class=RawDescriptionHelpFormatter,
                **help_kwargs,
            )
            parser.set_defaults(job=job)
            for add_options in options:
                add_options(parser)


def option(name: str, **kwargs: Any) -> Options:
    """Declare an option, forwarding the arguments to ``ArgumentParser.add_argument``."""
    return lambda parser: parser.add_argument(name, **kwargs)


def function_choice_option(
    name: str, functions: Mapping[str, Callable[..., object]]
) -> Options:
    """Declare an argument that selects a function by name. The help lists each choice with its docstring summary."""

    def add_options(parser: ArgumentParser) -> None:
        parser.add_argument(
            name,
            choices=list(functions),
            metavar=name.upper(),
            help="one of those listed below",
        )
        parser.epilog = "\n".join(
            f"{choice}\n    {_get_docstring_summary(function)}"
            for choice, function in functions.items()
        )

    return add_options


def output_option(parser: ArgumentParser) -> None:
    """Add the option for the output path."""
    parser.add_argument(
        "--output",
        help=f"a new folder for the whole result; default: print {MAX_DISPLAY_ROWS} rows",
    )


def lake_options(parser: ArgumentParser) -> None:
    """Add options for the lake root, zone paths and run timestamp."""
    parser.add_argument("--lake", required=True, help="the folder that holds the zones")
    for zone in fields(Zones):
        parser.add_argument(
            f"--{zone.name}", metavar="FOLDER", help=f"default: LAKE/{zone.name}"
        )
    parser.add_argument(
        "--clock",
        type=as_utc,
        default=datetime.now(UTC),
        help="the time of the run; default: now",
    )


def build_zones(options: Namespace) -> Zones:
    """Build the zone paths from the parsed :func:`lake_options`."""
    overrides = {
        zone.name: path
        for zone in fields(Zones)
        if (path := getattr(options, zone.name))
    }
    return replace(Zones.under(options.lake), **overrides)


def service_options(parser: ArgumentParser) -> None:
    """Add options for a live or recorded service, the sources to load, rate limits and retries."""
    service_group = parser.add_mutually_exclusive_group(required=True)
    service_group.add_argument("--url", help="the base URL of the live service")
    service_group.add_argument(
        "--recorded", metavar="PARQUET", help="recorded replies to answer from instead"
    )
    sources_group = parser.add_mutually_exclusive_group()
    sources_group.add_argument(
        "--source",
        action="append",
        help="a dataset or account; default: all that are recorded",
    )
    sources_group.add_argument(
        "--sources-file", help="a text file with one dataset or account per line"
    )
    parser.add_argument(
        "--max-parallel",
        type=int,
        default=HttpClient.max_parallel,
        help="requests at a time",
    )
    parser.add_argument(
        "--requests-per-second", type=float, help="a limit for all executors together"
    )
    parser.add_argument(
        "--max-attempts",
        type=int,
        default=RetryPolicy.max_attempts,
        help="for each request",
    )
    parser.add_argument(
        "--first-wait",
        type=float,
        default=RetryPolicy.first_wait_seconds,
        help="seconds to a retry",
    )


def build_service(
    spark: SparkSession,
    options: Namespace,
    recorded_factory: Callable[[DataFrame], RecordedService | ArchiveService],
    live_factory: Callable[[HttpClient], WindowService],
) -> tuple[WindowService, DataFrame]:
    """Return the service and the sources to load, as configured by :func:`service_options`."""
    if options.recorded:
        service = recorded_factory(spark.read.parquet(options.recorded))
    else:
        limits = {
            "max_parallel": options.max_parallel,
            "requests_per_second": options.requests_per_second,
        }
        service = live_factory(
            HttpClient(
                retry=RetryPolicy(options.max_attempts, options.first_wait), **limits
            )
        )
    if options.source:
        return service, small_frame(
            spark, [(name,) for name in options.source], "source string"
        )
    if options.sources_file:
        return service, spark.read.text(options.sources_file).toDF("source").filter(
            F.col("source") != ""
        )
    if options.recorded:
        return service, service.sources()
    raise SystemExit("a live service needs --source or --sources-file")


def _get_docstring_summary(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).partition("\n")[0].replace("``", "")
