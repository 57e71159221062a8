"""Predefined cursor, request history and catalog queries over a directory of datasets.

Queries that write use a new temporary lake. Catalog queries register the datasets in place in the session's
current catalog, and fail rather than overwrite a table registered by someone else.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from zoneflow import scratch
from zoneflow.datasets import (
    SCHEMAS,
    dataset_path,
    create_temp_lake_with_cursors,
    read_dataset,
)
from zoneflow.functions.times import DANISH_TIME_ZONE, as_utc, utc_date_sql
from zoneflow.industry.loads import APPEND_LOAD, STAGE_LOAD
from zoneflow.lake import lineage, monitoring
from zoneflow.meters.loads import LANDING_LOAD
from zoneflow.operators.metadata import export_schema, import_schema
from zoneflow.operators.sketches import approximate_profile, frequent_values
from zoneflow.plans.calendar import plan_intervals, with_request_bounds
from zoneflow.session import small_frame
from zoneflow.tables import catalog
from zoneflow.tables.cursors import CURSOR_KEY, get_current_cursors

MONTHLY_ACTIVITY = f"""
    WITH activity AS (
        SELECT 'stock transactions' AS subject, {utc_date_sql("commit_timestamp")} AS day, instrument_navn AS entity
        FROM bronze.trade_changes WHERE change_type = 'insert'
        UNION ALL
        SELECT 'industry records', batch_day, dataset FROM bronze.industry_records
        UNION ALL
        SELECT 'meter readings', {utc_date_sql("received_at")}, meter_id FROM bronze.meter_readings
        UNION ALL
        SELECT 'people', NULL, CAST(id AS STRING) FROM silver.people
    )
    SELECT subject, trunc(day, :period) AS period_start, count(*) AS n_rows, count(DISTINCT entity) AS n_entities
    FROM activity
    GROUP BY ALL
"""


def cursor_get_or_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cursors, initializing one for each dataset and account that has none yet."""
    store = create_temp_lake_with_cursors(spark, data_dir).cursors(spark)
    datasets_df = read_dataset(spark, data_dir, "industry_responses").select(
        F.col("dataset").alias("source")
    )
    accounts_df = read_dataset(spark, data_dir, "meter_responses").select(
        F.col("account").alias("source")
    )
    keys_df = APPEND_LOAD.cursor_keys(datasets_df).unionByName(
        LANDING_LOAD.cursor_keys(accounts_df)
    )
    return store.get_or_init(
        keys_df.unionByName(store.log().select(*CURSOR_KEY), allowMissingColumns=True)
    )


def cursor_set_rewind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewind the silver layer to 2023-11-01 and return each cursor's state before and after."""
    store = create_temp_lake_with_cursors(spark, data_dir).cursors(spark)
    before_df = scratch.checkpoint(monitoring.cursor_histories(store.log()))
    store.rewind("silver", as_utc("2023-11-01"))
    after_df = store.current().withColumnRenamed("delta_state", "state_after")
    joined_df = before_df.withColumnRenamed("delta_state", "state_before").join(
        after_df, CURSOR_KEY
    )
    return joined_df.select(
        *CURSOR_KEY,
        "state_before",
        "state_after",
        F.col("n_rewinds").alias("n_earlier_rewinds"),
    )


def stalled_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cursors that have not changed for more than three days as of 2023-11-13."""
    return monitoring.find_stalled_cursors(
        _read_cursor_log(spark, data_dir), as_utc("2023-11-13"), timedelta(days=3)
    )


def plan_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the daily windows, in Danish time, that each API load would request on 2023-11-20."""
    lag_days_by_layer = {
        load.layer: load.lag_days for load in (LANDING_LOAD, APPEND_LOAD, STAGE_LOAD)
    }
    windows_df = monitoring.get_pending_windows(
        _read_cursor_log(spark, data_dir), as_utc("2023-11-20"), lag_days_by_layer
    )
    bounds_df = with_request_bounds(windows_df, DANISH_TIME_ZONE)
    return bounds_df.select(
        *CURSOR_KEY, "window_no", "start_text", "end_text", "start_utc", "n_hours"
    )


def plan_intraday_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan six-hour backfill windows for each landing job, from its cursor to 2023-11-13."""
    cursors_df = get_current_cursors(
        _read_cursor_log(spark, data_dir).filter(
            F.col("to_layer") == LANDING_LOAD.layer
        )
    )
    return plan_intervals(cursors_df, as_utc("2023-11-13"), timedelta(hours=6)).drop(
        "delta_state"
    )


def dataset_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all direct and transitive dependencies between datasets."""
    return lineage.closure(_read_cursor_log(spark, data_dir))


def dataset_upstream_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's effective freshness and the upstream dataset that limits it."""
    return lineage.upstream_freshness(_read_cursor_log(spark, data_dir))


def dataset_reload_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topological reload order of all datasets, grouping those in a dependency cycle."""
    return lineage.reload_waves(_read_cursor_log(spark, data_dir))


def api_outage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive failed requests for each consumption dataset and meter account."""

    def read_responses(service: str, source_col: str) -> DataFrame:
        responses_df = read_dataset(
            spark, data_dir, f"{service}_responses"
        ).withColumnRenamed(source_col, "source_name")
        return responses_df.withColumn("service", F.lit(service)).drop("page_offset")

    all_responses_df = read_responses("industry", "dataset").unionByName(
        read_responses("meter", "account")
    )
    return monitoring.find_outages(all_responses_df, ["service", "source_name"])


def list_catalog_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create one schema per zone and list the schemas with their table and row counts."""
    layout = {
        "zone_bronze": ["trade_changes", "industry_records"],
        "zone_silver": ["people"],
        "zone_gold": [],
        "zone_utility": ["cursor_log"],
    }
    _create_schemas(spark, layout)
    register_datasets(spark, data_dir, layout)
    return catalog.summarize_schemas(spark, "|".join(layout))


def bronze_catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registered tables and their columns in schemas whose names start with ``bronze``."""
    layout = {
        "bronze": ["trade_changes", "industry_records", "meter_readings"],
        "bronze_hr": ["people"],
        "raw_bronze": ["people_updates"],
        "utility": ["cursor_log"],
    }
    registered = register_datasets(spark, data_dir, layout)
    return catalog.build_column_inventory(
        spark,
        [name for name in catalog.find_tables(spark, "bronze.*") if name in registered],
    )


def bronze_catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every column of three registered bronze tables."""
    layout = {"bronze": ["trade_changes", "industry_records", "people"]}
    return catalog.profile_tables(
        spark, register_datasets(spark, data_dir, layout)
    ).drop("schema_name")


def adhoc_sql_over_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a dashboard query that counts rows and distinct entities per month across bronze and silver."""
    layout = {
        "bronze": ["trade_changes", "industry_records", "meter_readings"],
        "silver": ["people"],
    }
    register_datasets(spark, data_dir, layout)
    return catalog.run_query(spark, MONTHLY_ACTIVITY, {"period": "month"})


def table_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost approximate profile of every column in the three largest datasets."""
    return _describe_datasets(
        spark,
        data_dir,
        ["meter_readings", "trade_changes", "industry_records"],
        approximate_profile,
    )


def frequent_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys and common values that account for at least 1% of a string column."""
    return _describe_datasets(
        spark, data_dir, ["meter_readings", "trade_changes"], frequent_values
    )


def schema_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export two schemas with unit metadata on their measure columns and list the exported fields."""
    field_rows = []
    for name, measure_col, unit in (
        ("meter_readings", "quantity", "kWh"),
        ("industry_records", "consumption_mwh", "MWh"),
    ):
        df = spark.read.parquet(dataset_path(data_dir, name))
        schema_json = export_schema(df.withMetadata(measure_col, {"unit": unit}))
        field_rows += [
            (
                name,
                field.name,
                ordinal,
                field.dataType.simpleString(),
                field.metadata.get("unit"),
                schema_json,
            )
            for ordinal, field in enumerate(import_schema(schema_json), start=1)
        ]
    schema = "table_name string, column_name string, ordinal int, data_type string, unit string, schema_json string"
    return small_frame(spark, field_rows, schema)


def register_datasets(
    spark: SparkSession, data_dir: str, layout: Mapping[str, Sequence[str]]
) -> list[catalog.TableName]:
    """Create any missing schemas in ``layout`` and register their datasets as provisional tables."""
    _create_schemas(spark, layout)
    register = partial(catalog.register_files, spark, provisional=True)
    return [
        register(
            schema_name,
            name,
            dataset_path(data_dir, name),
            DataType.fromDDL(SCHEMAS[name]),
        )
        for schema_name, names in layout.items()
        for name in names
    ]


def _create_schemas(spark: SparkSession, names: Iterable[str]) -> None:
    root = scratch.new_scratch_path(spark, "schemas")
    for name in names:
        catalog.create_schema(spark, name, f"{root}/{name}")


def _describe_datasets(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    describe: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    summary_dfs = (
        describe(read_dataset(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in names
    )
    return reduce(DataFrame.unionByName, summary_dfs)


def _read_cursor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "cursor_log")
