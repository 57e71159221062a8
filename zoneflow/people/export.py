"""Conversion of the people JSON Lines export to Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneflow import storage
from zoneflow.sources.json_lines import CORRUPT_RECORD, read_json_lines
from zoneflow.tables.compaction import write_compact

# Maps each standard export field to its lake column name and data type.
FIELD_MAPPING = {
    "id": ("id", "bigint"),
    "firstName": ("first_name", "string"),
    "middleName": ("middle_name", "string"),
    "lastName": ("last_name", "string"),
    "gender": ("gender", "string"),
    "birthDate": ("birth_date", "string"),
    "ssn": ("ssn", "string"),
    "salary": ("salary", "double"),
}


def convert_export(
    spark: SparkSession, source: str, target: str, n_files: int | None = 1
) -> None:
    """Convert the export at ``source`` to Parquet, preserving all fields and overwriting the ``target`` directory.

    Pass ``None`` for ``n_files`` if the export is too large for one task to write.
    """
    if f"{storage.qualify_path(spark, source)}/".startswith(
        f"{storage.qualify_path(spark, target).rstrip('/')}/"
    ):
        raise ValueError(
            "the source lies in the target, and would be lost when that is replaced"
        )
    schema_hints = {field: data_type for field, (_, data_type) in FIELD_MAPPING.items()}
    write_compact(read_json_lines(spark, source, schema_hints), target, n_files)


def read_converted(spark: SparkSession, path: str) -> DataFrame:
    """Read a converted export's standard fields under their lake column names, plus the corrupt record column."""
    renames = {field: name for field, (name, _) in FIELD_MAPPING.items()}
    return (
        spark.read.parquet(path)
        .select(*FIELD_MAPPING, CORRUPT_RECORD)
        .withColumnsRenamed(renames)
    )
