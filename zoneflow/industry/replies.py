"""Parse the consumption API's paginated responses: ``{"total": ..., "records": [...]}``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.expressions import once
from zoneflow.functions.json import (
    as_number,
    as_string,
    infer_type,
    get_json_type,
    parse_object,
)
from zoneflow.functions.times import parse_utc_timestamp, parse_timestamp_ntz
from zoneflow.operators.parallelism import spread_for_parsing
from zoneflow.sources.http import successful_payload
from zoneflow.sources.recorded import get_latest_responses

DAY_KEY = ["dataset", "window_day"]
PAGE_KEY = [*DAY_KEY, "page_offset"]

# VARIANT fields preserve their JSON type, so the string "6.5" is not coerced to the number 6.5.
_RECORD_SCHEMA = "STRUCT<HourUTC: STRING, HourDK: STRING, DK19Code: VARIANT, DK36Code: VARIANT, Consumption_MWh: VARIANT>"


def parse_records(payload: Column) -> Column:
    """Parse the ``records`` array, returning null unless the payload is a JSON object containing one."""
    return parse_object(payload, f"records ARRAY<{_RECORD_SCHEMA}>")["records"]


def explode_typed_records(
    pages_df: DataFrame, passthrough_cols: Sequence[str], outer: bool = False
) -> DataFrame:
    """Explode ``items`` into one typed row per record, with a 1-based ``record_no``.

    A missing or malformed value becomes null without affecting other columns. With ``outer``, a page with no
    items produces one row with null record fields.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    return pages_df.select(
        *passthrough_cols, explode("items").alias("position", "record")
    ).select(
        *passthrough_cols,
        (F.col("position") + 1).alias("record_no"),
        parse_utc_timestamp(F.col("record.HourUTC")).alias("hour_utc"),
        parse_timestamp_ntz(F.col("record.HourDK")).alias("hour_dk"),
        as_string(F.col("record.DK19Code")).alias("dk19_code"),
        as_string(F.col("record.DK36Code")).alias("dk36_code"),
        as_number(F.col("record.Consumption_MWh")).alias("consumption_mwh"),
    )


def with_items(responses_df: DataFrame) -> DataFrame:
    """Add an ``items`` column of parsed records, which is null for failed or unparseable responses."""
    return spread_for_parsing(responses_df).withColumn(
        "items", once(parse_records(successful_payload()))
    )


def detect_schema_drift(responses_df: DataFrame) -> DataFrame:
    """Return the fields whose type changed since the dataset's previous day with records.

    A field missing on either day is reported with type ``absent``. Days with a failed page are excluded.
    """
    # The window runs over one schema row per dataset and day.
    dataset_window = Window.partitionBy("dataset").orderBy("window_day")
    lagged_schemas_df = _infer_daily_schemas(responses_df).withColumns(
        {
            "previous_day": F.lag("window_day").over(dataset_window),
            "previous_types": F.lag("types").over(dataset_window),
        }
    )

    def pair_types(_name: Column, old_type: Column, new_type: Column) -> Column:
        absent = F.lit("absent")
        return F.struct(
            F.coalesce(old_type, absent).alias("old_type"),
            F.coalesce(new_type, absent).alias("new_type"),
        )

    field_types = F.explode(
        F.map_zip_with("previous_types", "types", pair_types)
    ).alias("field_name", "types")
    return (
        lagged_schemas_df.select(*DAY_KEY, "previous_day", field_types)
        .select(*DAY_KEY, "field_name", "previous_day", "types.*")
        .filter(F.col("old_type") != F.col("new_type"))
    )


def _infer_daily_schemas(responses_df: DataFrame) -> DataFrame:
    """Infer a field-to-type map (``types``) per dataset and day, skipping days with no records or a failed page."""
    records = parse_object(successful_payload(), "records ARRAY<MAP<STRING, VARIANT>>")[
        "records"
    ]
    values_df = (
        spread_for_parsing(get_latest_responses(responses_df, PAGE_KEY))
        .select(*DAY_KEY, once(records).alias("records"))
        .select(
            *DAY_KEY,
            F.array_size("records").alias("size"),
            F.explode_outer("records").alias("record"),
        )
        .select(
            *DAY_KEY, "size", F.explode_outer("record").alias("field_name", "value")
        )
    )
    fields_df = values_df.groupBy(*DAY_KEY, "field_name").agg(
        F.bit_or(get_json_type("value")).alias("kinds"),
        F.bool_or(F.col("size").isNull()).alias("failed"),
        F.max("size").alias("size"),
    )
    flat_type = F.regexp_replace(infer_type("kinds"), "^(struct|array)$", "string")
    map_entry = F.when(
        F.col("field_name").isNotNull(), F.struct("field_name", flat_type)
    )
    daily_schemas_df = fields_df.groupBy(*DAY_KEY).agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("types"),
        (~F.bool_or("failed") & (F.max("size") > 0)).alias("usable"),
    )
    return daily_schemas_df.filter("usable").drop("usable")
