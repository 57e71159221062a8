"""CLI commands that ingest data and move it between lake zones."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zoneflow.cli.options import (
    CommandRegistry,
    lake_options,
    function_choice_option,
    option,
    output_option,
    build_service,
    service_options,
    build_zones,
)
from zoneflow.datasets import SCHEMAS
from zoneflow.functions.times import as_utc
from zoneflow.industry import daily, intraday
from zoneflow.industry import loads as industry_loads
from zoneflow.industry.service import ConsumptionService
from zoneflow.meters import loads as meter_loads
from zoneflow.meters.replies import parse_meter_lists
from zoneflow.meters.rollups import GRAINS
from zoneflow.meters.service import MeterService, FileTokenStore
from zoneflow.people import audit, updates
from zoneflow.people.export import convert_export
from zoneflow.plans.calendar import STEPS
from zoneflow.plans.window_load import LoadReport
from zoneflow.sources.recorded import RecordedService
from zoneflow.streaming.industry import upsert_replies
from zoneflow.streaming.meters import (
    append_new_readings,
    track_hourly_totals,
    track_landing_cursors,
)
from zoneflow.streaming.people import follow_updates
from zoneflow.streaming.trades import stream_drops_to_bronze, track_instrument_totals
from zoneflow.trades import bronze, flow, silver

command = CommandRegistry()

_INDUSTRY_LOADS = {
    "stage": industry_loads.stage_replies,
    "append": industry_loads.append_records,
    "upsert": industry_loads.upsert_records,
}

# Maps each stream name to its job and the dataset that defines its input schema.
_STREAMS = {
    "industry-upsert": (upsert_replies, "industry_responses"),
    "instrument-totals": (track_instrument_totals, "trade_changes"),
    "meter-readings": (append_new_readings, "meter_readings"),
    "meter-hours": (track_hourly_totals, "meter_readings"),
    "landing-cursors": (track_landing_cursors, "meter_responses"),
}

_recorded_dataset_service = partial(RecordedService, source_column="dataset")
_recorded_account_service = partial(RecordedService, source_column="account")

_origin_option = option(
    "--origin",
    type=as_utc,
    default=bronze.INITIAL_CURSOR,
    help="loading starts with the day after this one",
)
_page_size_option = option(
    "--page-size", type=int, help="records per request; default: the service's own"
)
_token_folder_option = option(
    "--token-folder",
    default="tokens",
    help="a folder on every executor with one token file per account",
)
_updates_option = option(
    "updates", help="a folder of Parquet files with updates of persons"
)
_people_option = option(
    "--people",
    metavar="PARQUET",
    help="the persons that the table starts with; default: none",
)


@command(
    lake_options,
    option(
        "--full-load",
        action="store_true",
        help="ignore the cursor and replace the table",
    ),
    option(
        "--step",
        choices=STEPS,
        default="day",
        help="load only whole periods of this length",
    ),
    option(
        "--by-header",
        action="store_true",
        help="read each file by its own header, into a table of its own",
    ),
    _origin_option,
)
def trades_bronze(spark: SparkSession, options: Namespace) -> None:
    """Load CSV files dated after the cursor into bronze."""
    load_fn = bronze.load_bronze_by_header if options.by_header else bronze.load_bronze
    load_fn(
        spark,
        build_zones(options),
        options.clock,
        options.full_load,
        options.step,
        options.origin,
    )


@command(
    lake_options,
    option("--files-per-batch", type=int, help="default: all new files at once"),
)
def trades_stream(spark: SparkSession, options: Namespace) -> None:
    """Stream unprocessed CSV files into bronze, regardless of their date."""
    zones = build_zones(options)
    stream_drops_to_bronze(bronze.drops(spark, zones), zones, options.files_per_batch)


@command(lake_options, output_option, _origin_option)
def trades_backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add the drops that arrived behind the cursor of the daily load to bronze."""
    return bronze.load_late_drops(
        spark, build_zones(options), options.clock, options.origin
    )


@command(
    lake_options,
    option(
        "--full-load",
        action="store_true",
        help="rebuild the transactions from all changes",
    ),
)
def trades_silver(spark: SparkSession, options: Namespace) -> None:
    """Apply the bronze change feed to silver. Safe to run concurrently with a bronze load."""
    zones = build_zones(options)
    change_feed = bronze.bronze_table(spark, zones).changes
    load_fn = silver.reload_silver if options.full_load else silver.load_silver_changes
    load_fn(spark, change_feed.between, zones, change_feed.settled_until(options.clock))


@command(
    lake_options,
    output_option,
    option("--full-load", action="store_true", help="replace all four tables"),
)
def trades_refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refresh bronze and the three silver tables using SQL, and report counts per instrument."""
    flow.refresh_tables(spark, build_zones(options), options.clock, options.full_load)
    flow.register_tables(spark, build_zones(options))
    return flow.instrument_counts(spark)


@command(lake_options, output_option)
def trades_yearly_totals(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load bronze, apply its changes to silver, and report yearly transaction totals."""
    return flow.landing_to_yearly_totals(spark, build_zones(options), options.clock)


@command(
    function_choice_option("mode", _INDUSTRY_LOADS),
    lake_options,
    service_options,
    output_option,
    _page_size_option,
)
def industry(spark: SparkSession, options: Namespace) -> LoadReport:
    """Load the pending days for each consumption service dataset."""
    live_factory = partial(ConsumptionService, options.url, page_size=options.page_size)
    service, datasets_df = build_service(
        spark, options, _recorded_dataset_service, live_factory
    )
    return _INDUSTRY_LOADS[options.mode](
        service, datasets_df, build_zones(options), options.clock
    )


@command(
    lake_options,
    service_options,
    output_option,
    _page_size_option,
    option("--step-minutes", type=int, required=True, help="the length of a window"),
    option(
        "--origin",
        type=as_utc,
        required=True,
        help="where a dataset without a cursor starts",
    ),
)
def industry_windows(spark: SparkSession, options: Namespace) -> LoadReport:
    """Land consumption service responses in windows of any length. Here --recorded points to a table of records."""
    live_factory = partial(
        ConsumptionService, options.url, page_size=options.page_size, time_zone="utc"
    )
    service, datasets_df = build_service(
        spark, options, intraday.ArchiveService, live_factory
    )
    step = timedelta(minutes=options.step_minutes)
    return intraday.ingest_windows(
        service, datasets_df, build_zones(options), options.clock, step, options.origin
    )


@command(
    option(
        "records",
        help="a folder of Parquet files with one batch of consumption records",
    ),
    lake_options,
)
def industry_daily(spark: SparkSession, options: Namespace) -> None:
    """Upsert a batch of hourly records into bronze, and merge the changes into the silver daily totals."""
    daily.upsert_consumption(
        spark.read.schema(SCHEMAS["industry_records"]).parquet(options.records),
        build_zones(options),
    )
    daily.merge_consumption_changes(spark, build_zones(options))


@command(lake_options, service_options, output_option, _token_folder_option)
def meters_list(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update each account's meters and meter details, and report responses that listed no meters."""
    live_factory = partial(
        MeterService, options.url, FileTokenStore(options.token_folder)
    )
    service, sources_df = build_service(
        spark, options, _recorded_account_service, live_factory
    )
    accounts_df = sources_df.toDF("account")
    if options.recorded:
        responses_df = service.replies.join(accounts_df, "account", "left_semi")
    else:
        responses_df = service.fetch_accounts(accounts_df)
    meter_loads.update_meters(responses_df, build_zones(options))
    return (
        parse_meter_lists(responses_df)
        .filter("outcome != 'ok'")
        .select("account", "outcome")
    )


@command(
    lake_options,
    service_options,
    output_option,
    _token_folder_option,
    option("--step-days", type=int, default=1, help="the length of a window"),
    option(
        "--grain",
        choices=GRAINS,
        default=MeterService.grain,
        help="the grain to ask the live service for",
    ),
)
def meters_landing(spark: SparkSession, options: Namespace) -> LoadReport:
    """Ingest pending time series for each meter service account into the landing zone."""
    live_factory = partial(
        MeterService,
        options.url,
        FileTokenStore(options.token_folder),
        grain=options.grain,
    )
    service, accounts_df = build_service(
        spark, options, _recorded_account_service, live_factory
    )
    return meter_loads.land_time_series(
        service, accounts_df, build_zones(options), options.clock, options.step_days
    )


@command(lake_options)
def meters_daily(spark: SparkSession, options: Namespace) -> None:
    """Load newly landed time series into the readings and daily consumption tables."""
    meter_loads.update_daily_table(spark, build_zones(options), options.clock)


@command(
    option("source", help="the folder of the export"),
    option("target", help="the folder to replace"),
    option(
        "--files",
        type=int,
        default=1,
        help="the number of files to write; 0 lets Spark size them",
    ),
)
def persons(spark: SparkSession, options: Namespace) -> None:
    """Convert a JSON Lines export of person records to Parquet, overwriting the target."""
    convert_export(spark, options.source, options.target, options.files or None)


@command(_updates_option, _people_option, lake_options)
def people_merge(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch of updates into the people table. Updates without an id are inserted on every run."""
    table = updates.get_people_table(spark, build_zones(options))
    if not table.has_partitions():
        updates.store_people(_read_initial_people(spark, options), table)
    updates.merge_updates(
        spark.read.schema(SCHEMAS["people_updates"]).parquet(options.updates), table
    )


@command(
    option("--updates", metavar="PARQUET", help="a batch of updates to merge first"),
    _people_option,
    lake_options,
)
def people_audit(spark: SparkSession, options: Namespace) -> None:
    """Merge updates into a people table with change data capture, and append new changes to its audit trail."""
    zones = build_zones(options)
    if not audit.get_audited_table(spark, zones).changes.last_version():
        audit.store_audited(_read_initial_people(spark, options), zones)
    if options.updates:
        audit.merge_audited(
            spark.read.schema(SCHEMAS["people_updates"]).parquet(options.updates), zones
        )
    audit.extend_audit_trail(spark, zones)


@command(_updates_option, _people_option, lake_options)
def people_stream(spark: SparkSession, options: Namespace) -> None:
    """Apply unprocessed updates to the live people table. Late-arriving updates never overwrite newer ones."""
    updates_df = spark.readStream.schema(SCHEMAS["people_updates"]).parquet(
        options.updates
    )
    follow_updates(
        updates_df, _read_initial_people(spark, options), build_zones(options)
    )


@command(
    function_choice_option(
        "stream", {name: job for name, (job, _) in _STREAMS.items()}
    ),
    option("inbox", help="the folder in which Parquet files arrive"),
    lake_options,
)
def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on all unprocessed files, then stop."""
    job, dataset = _STREAMS[options.stream]
    job(
        spark.readStream.schema(SCHEMAS[dataset]).parquet(options.inbox),
        build_zones(options),
    )


def _read_initial_people(spark: SparkSession, options: Namespace) -> DataFrame:
    reader = spark.read.schema(SCHEMAS["people"])
    return reader.parquet(options.people) if options.people else reader.parquet()
