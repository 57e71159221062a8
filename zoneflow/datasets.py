"""Input datasets for the predefined queries, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneflow.zones import Zones

_PERSON_SCHEMA = (
    "id BIGINT, first_name STRING, middle_name STRING, last_name STRING, gender STRING, "
    "birth_date DATE, ssn STRING, salary INT"
)
_RESPONSE_SCHEMA = "fetched_at TIMESTAMP, http_status INT, payload STRING"

SCHEMAS = {
    # Raw lines of a broker's CSV exports, delivered to date-partitioned landing directories.
    "trade_drop_lines": "file_uri STRING, line_no INT, arrived_at TIMESTAMP, line_text STRING",
    # The change feed of a bronze transaction table.
    "trade_changes": (
        "commit_version BIGINT, commit_timestamp TIMESTAMP, change_type STRING, status STRING, "
        "instrument_navn STRING, opdateret_den STRING, transaktionstype STRING, antal STRING, "
        "total STRING, dwh_filename STRING, dwh_updated_timestamp TIMESTAMP"
    ),
    # Recorded API responses for hourly electricity consumption by industry, one row per page.
    "industry_responses": f"response_id BIGINT, dataset STRING, window_day DATE, page_offset INT, {_RESPONSE_SCHEMA}",
    # Hourly electricity consumption by industry, in the daily batches passed to a table writer.
    "industry_records": (
        "record_id BIGINT, batch_day DATE, dataset STRING, hour_utc TIMESTAMP, hour_dk TIMESTAMP_NTZ, "
        "dk19_code STRING, dk36_code STRING, consumption_mwh DOUBLE"
    ),
    # Recorded time series responses from the meter service, one row per request.
    "meter_responses": f"response_id BIGINT, account STRING, window_day DATE, {_RESPONSE_SCHEMA}",
    # Recorded token, meter list and meter details responses from the meter service.
    "account_responses": f"response_id BIGINT, account STRING, endpoint STRING, {_RESPONSE_SCHEMA}",
    # Individual meter readings in arrival order, including redeliveries and corrections.
    "meter_readings": (
        "reading_id BIGINT, account STRING, meter_id STRING, reading_ts TIMESTAMP, resolution STRING, "
        "quantity DECIMAL(18,3), quality STRING, received_at TIMESTAMP"
    ),
    # The full write history of a cursor store.
    "cursor_log": (
        "from_dataset_name STRING, to_dataset_name STRING, to_layer STRING, delta_state TIMESTAMP, "
        "written_at TIMESTAMP"
    ),
    # Raw lines of a JSON Lines export of person records.
    "person_lines": "line_id BIGINT, line_text STRING",
    # Existing person records and their full-row updates.
    "people": _PERSON_SCHEMA,
    "people_updates": f"update_id BIGINT, changed_at TIMESTAMP, {_PERSON_SCHEMA}",
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def create_temp_lake_with_cursors(spark: SparkSession, data_dir: str) -> Zones:
    """Create a temporary lake and seed its cursor store from the ``cursor_log`` dataset."""
    zones = Zones.temporary(spark)
    zones.cursors(spark).import_log(read_dataset(spark, data_dir, "cursor_log"))
    return zones
