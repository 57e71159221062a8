"""Predefined queries on the ``industry_responses`` and ``industry_records`` datasets in a data directory.

The load queries replay recorded responses, write to a new temporary lake, and return the results read
back from it.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.datasets import create_temp_lake_with_cursors, read_dataset
from zoneflow.functions.times import as_utc
from zoneflow.industry import daily, intraday, loads, paging, replies, reports
from zoneflow.operators import keyed
from zoneflow.operators.changes import write_number
from zoneflow.sources.recorded import RecordedService
from zoneflow.tables.catalog import create_schema, register_table
from zoneflow.tables.changes import upsert_with_changes
from zoneflow.tables.table import Table
from zoneflow.zones import Zones

SECTOR_SUMMARY = """
    SELECT dataset,
           dk19_code,
           sum(n_rows) AS n_rows,
           count(DISTINCT batch_day) AS n_batches,
           count(DISTINCT hour_utc) AS n_hours,
           sum(mwh) AS total_mwh
    FROM (
        SELECT dataset, dk19_code, batch_day, hour_utc, count(*) AS n_rows, sum(consumption_mwh) AS mwh
        FROM bronze.industry_consumption
        GROUP BY dataset, dk19_code, batch_day, hour_utc
    )
    GROUP BY dataset, dk19_code
"""


def industry_records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid stored response into typed records, for reprocessing raw history."""
    records = replies.explode_typed_records(
        replies.with_items(_read_responses(spark, data_dir)),
        ["response_id", *replies.DAY_KEY],
    )
    return records.select(
        "response_id", "record_no", *records.drop("response_id", "record_no").columns
    )


def industry_paged_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the pages of each daily request add up to the declared total."""
    return paging.get_pagination_outcomes(_read_responses(spark, data_dir))


def industry_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the fields in each dataset that are added, are removed or change type from one day to the next."""
    return replies.detect_schema_drift(_read_responses(spark, data_dir))


def industry_stage_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses staged by a 2023-11-17 run from the stored cursors, with each dataset's updated cursor."""
    service = _build_recorded_service(spark, data_dir)
    zones = create_temp_lake_with_cursors(spark, data_dir)
    report = loads.stage_replies(
        service, service.sources(), zones, as_utc("2023-11-17")
    )
    cursors = report.sources.select(F.col("source").alias("dataset"), "cursor_after")
    return (
        loads.staged_table(spark, zones)
        .read()
        .drop("file_name")
        .join(cursors, "dataset")
    )


def industry_bronze_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records appended to bronze by a 2023-11-13 run from the stored cursors."""
    service = _build_recorded_service(spark, data_dir)
    zones = create_temp_lake_with_cursors(spark, data_dir)
    loads.append_records(service, service.sources(), zones, as_utc("2023-11-13"))
    return loads.appended_table(spark, zones).read()


def industry_bronze_upsert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed bronze table after a 2023-11-13 run from the stored cursors."""
    service = _build_recorded_service(spark, data_dir)
    zones = create_temp_lake_with_cursors(spark, data_dir)
    loads.upsert_records(service, service.sources(), zones, as_utc("2023-11-13"))
    stored_records = loads.upserted_table(spark, zones).read()
    return stored_records.select(
        *loads.RECORD_KEY, "hour_dk", "consumption_mwh", "window_day"
    )


def industry_scheduled_runs_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the progress of three scheduled append runs, each limited to the responses available at its run time."""
    service = _build_recorded_service(spark, data_dir)
    zones = Zones.temporary(spark)
    runs = []
    for run_no, run_time in enumerate(
        map(as_utc, ("2023-10-10T12:00", "2023-10-11T12:00", "2023-11-15T12:00")),
        start=1,
    ):
        report = loads.append_records(
            service.as_of(run_time), service.sources(), zones, run_time
        )
        runs.append(report.sources.withColumn("run_no", F.lit(run_no)))
    progress = reduce(DataFrame.unionByName, runs).withColumnsRenamed(
        {"source": "dataset", "n_items": "n_rows"}
    )
    return progress.select(
        "dataset", "run_no", "cursor_before", "cursor_after", "n_rows", "outcome"
    )


def industry_intraday_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest six-hour windows and then 90-minute windows in two runs, and return the totals per window."""
    service = intraday.ArchiveService(_read_records(spark, data_dir))
    zones = Zones.temporary(spark)
    step_by_end_time = {
        as_utc("2023-10-29T10:00"): timedelta(hours=6),
        as_utc("2023-11-06T01:00"): timedelta(minutes=90),
    }
    for end_time, step in step_by_end_time.items():
        intraday.ingest_windows(
            service,
            service.sources(),
            zones,
            end_time,
            step,
            origin=as_utc("2023-10-15T22:00"),
        )
    cursors = (
        zones.cursors(spark)
        .current()
        .selectExpr("from_dataset_name AS dataset", "delta_state AS cursor_after")
    )
    windows = intraday.compute_window_totals(
        intraday.landing_table(spark, zones).read()
    ).join(cursors, "dataset")
    run_no = (
        F.array_position(F.lit(list(step_by_end_time)), F.col("loaded_until"))
        .cast("int")
        .alias("run_no")
    )
    return windows.select(
        *intraday.WINDOW,
        "window_end",
        run_no,
        "file_name",
        "n_records",
        "mwh",
        "cursor_after",
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each daily batch to the latest record per key, dropping records with a null key column."""
    key_cols = ["batch_day", *loads.RECORD_KEY]
    valid_records = (
        _read_records(spark, data_dir)
        .dropna(subset=key_cols)
        .select(*key_cols, "record_id", "hour_dk", "consumption_mwh")
    )
    return keyed.latest_per_key(
        valid_records, key_cols, ["record_id"], count_as="n_candidates"
    )


def upsert_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the records into a keyed table in three batches, and return each row with its ``write_no``."""
    records = _read_records(spark, data_dir).withColumn(
        "write_no", _upsert_batch_number()
    )
    table = loads.upserted_table(spark, Zones.temporary(spark))
    for write_no in (1, 2, 3):
        table.upsert(
            records.filter(F.col("write_no") == write_no),
            reports.ARRIVAL_ORDER,
            f"write-{write_no}",
        )
    return table.read().select(
        *loads.RECORD_KEY, "record_id", "hour_dk", "consumption_mwh", "write_no"
    )


def change_capture_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each daily batch into a keyed table as one commit, and return the change feed."""
    table = loads.upserted_table(spark, Zones.temporary(spark))
    return upsert_with_changes(
        table, loads.build_daily_commits(_read_records(spark, data_dir))
    ).read()


def industry_bronze_to_silver_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily consumption per industry from three upserts, merged into silver after the first and the last."""
    records = _read_records(spark, data_dir)
    zones = Zones.temporary(spark)
    versions = []
    for write_group in ([1], [2, 3]):
        for write_no in write_group:
            versions.append(
                daily.upsert_consumption(
                    records.filter(_upsert_batch_number() == write_no),
                    zones,
                    f"write-{write_no}",
                )
            )
        silver = daily.merge_consumption_changes(spark, zones)
    last_write_no = write_number("last_version", versions).alias("last_write_no")
    return silver.read().select(
        *daily.DAILY_KEY, "n_hours", "n_missing", "mwh", "n_revisions", last_write_no
    )


def generated_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records partitioned by Danish local day, and return the validation result for each ``hour_dk``."""
    validated = loads.append_by_danish_day(
        _read_records(spark, data_dir), Zones.temporary(spark)
    )
    return validated.select("record_id", "hour_dk", "local_day", "verdict")


def bronze_register_and_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records partitioned by batch, register the table in the ``bronze`` schema, and summarise it in SQL."""
    zones = Zones.temporary(spark)
    table = Table(spark, f"{zones.bronze}/industry_consumption", ["batch_day"])
    table.overwrite(_read_records(spark, data_dir))
    create_schema(spark, "bronze", zones.bronze)
    register_table(table, "bronze", "industry_consumption", provisional=True)
    return spark.sql(SECTOR_SUMMARY)


def industry_hour_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days with gaps in an industry's hourly time series."""
    return reports.find_incomplete_days(_read_records(spark, data_dir))


def industry_append_upsert_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile append and upsert results, reporting double counting and the number of revised values."""
    return reports.reconcile_append_and_upsert(_read_records(spark, data_dir))


def industry_daily_sector_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's daily electricity consumption, its share of the total, and its value a week earlier."""
    return reports.compute_daily_sector_consumption(_read_records(spark, data_dir))


def _upsert_batch_number() -> Column:
    """Assign each record to one of three upsert batches by ``batch_day``."""
    batch_day = F.col("batch_day")
    return (
        F.when(batch_day < date(2023, 11, 8), 1)
        .when(batch_day <= date(2023, 11, 15), 2)
        .otherwise(3)
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "industry_responses")


def _build_recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    return RecordedService(_read_responses(spark, data_dir), "dataset")


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "industry_records")
