"""Strict JSON Lines reader with schema inference."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from zoneflow.functions.expressions import column, once, quote_name
from zoneflow.functions.json import as_integer, as_number, parse_string_map, parse_value
from zoneflow.sources.text_files import scan_text_recursive

CORRUPT_RECORD = "corrupt_record"

_SUPPORTED_OVERRIDE_TYPES = ("bigint", "double", "string")


def read_json_lines(
    spark: SparkSession, path: str, pinned: Mapping[str, str] | None = None
) -> DataFrame:
    """Read one row per non-blank line, merging the schema across all lines, including nested fields.

    If a line is not exactly one JSON object, its text goes in ``corrupt_record`` and all other columns are null.
    ``pinned`` overrides top-level field types as ``bigint``, ``double`` or ``string``, so that one bad value
    cannot change a column type used downstream. Values that do not fit a numeric override become null, and
    non-string values under a string override become JSON text. Names that differ only in case are suffixed
    with underscores for Parquet compatibility.
    """
    pinned = pinned or {}
    if unsupported := sorted(set(pinned.values()) - set(_SUPPORTED_OVERRIDE_TYPES)):
        raise ValueError(
            f"fields can be pinned as {sorted(_SUPPORTED_OVERRIDE_TYPES)}, not as {unsupported}"
        )
    text = F.col("value")
    lines = scan_text_recursive(spark, path).select(text).filter(F.trim(text) != "")
    parsed = lines.withColumn(
        "object", once(F.when(text.rlike(r"\A\s*\{"), parse_value(text)))
    )

    (variant_schema,) = parsed.agg(F.schema_of_variant_agg("object")).first()
    inferred_fields = [
        field
        for field in _variant_schema_to_struct(variant_schema)
        if field.name not in pinned
    ]
    schema = StructType(
        [StructField(name, VariantType()) for name in pinned] + inferred_fields
    )
    record = F.col("object").try_cast(schema).cast(_with_unique_field_names(schema))
    corrupt_record = F.when(F.col("object").isNull(), text).alias(CORRUPT_RECORD)
    records = parsed.withColumn("record", once(record))

    # Variants do not preserve decimal formatting or object key order, so re-parse the raw text where needed.
    string_fields = [
        f"record.{quote_name(name)}"
        for name, data_type in pinned.items()
        if data_type == "string"
    ]
    needs_reparse = [
        f"schema_of_variant({ref}) NOT IN ('STRING', 'VOID', 'BIGINT')"
        for ref in string_fields
    ]
    records = records.withColumn(
        "texts",
        F.when(F.expr(" OR ".join(needs_reparse) or "false"), parse_string_map(text)),
    )
    names = records.schema["record"].dataType.names
    return records.select(
        *(_cast_field(name, pinned.get(name)).alias(name) for name in names),
        corrupt_record,
    )


def _cast_field(name: str, override_type: str | None) -> Column:
    value = F.col("record")[name]
    if override_type == "string":
        return F.coalesce(F.try_element_at("texts", F.lit(name)), value.cast("string"))
    return {"bigint": as_integer, "double": as_number, None: column}[override_type](
        value
    )


def _variant_schema_to_struct(variant_schema: str) -> StructType:
    """Convert a variant schema to a storable struct. Mixed-type and all-null fields become strings."""
    if not variant_schema.startswith("OBJECT"):
        return StructType()
    segments = variant_schema.split("`")
    segments[::2] = [segment.replace("OBJECT<", "STRUCT<") for segment in segments[::2]]
    fields = DataType.fromDDL("`".join(segments)).fields
    return StructType(
        [StructField(field.name, _to_storable_type(field.dataType)) for field in fields]
    )


def _to_storable_type(data_type: DataType) -> DataType:
    match data_type:
        case StructType(fields=fields) if fields:
            return StructType(
                [
                    StructField(field.name, _to_storable_type(field.dataType))
                    for field in fields
                ]
            )
        case ArrayType(elementType=element):
            return ArrayType(_to_storable_type(element))
        case DecimalType():
            return DoubleType()
        case StructType() | VariantType() | NullType():
            return StringType()
    return data_type


def _with_unique_field_names(data_type: DataType) -> DataType:
    match data_type:
        case StructType(fields=fields, names=names):
            renamed = zip(_make_names_unique(names), fields, strict=True)
            return StructType(
                [
                    StructField(name, _with_unique_field_names(field.dataType))
                    for name, field in renamed
                ]
            )
        case ArrayType(elementType=element):
            return ArrayType(_with_unique_field_names(element))
    return data_type


def _make_names_unique(names: list[str]) -> list[str]:
    used_names: dict[str, str] = {}
    for name in names:
        while name.lower() in used_names or name.lower() == CORRUPT_RECORD:
            name += "_"
        used_names[name.lower()] = name
    return list(used_names.values())
