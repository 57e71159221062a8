"""Column metadata with version history.

Metadata survives renames and Parquet round trips but is lost when a column is recomputed, so set it after transforming.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zoneflow.functions.expressions import column

PREVIOUS_VERSION_KEY = "source_meta_data"

Metadata = Mapping[str, Any]


def get_metadata(df: DataFrame, name: str) -> dict[str, Any]:
    """Return a column's metadata."""
    return dict(df.schema[name].metadata)


def set_metadata(df: DataFrame, name: str, metadata: Metadata) -> DataFrame:
    """Replace a column's metadata, nesting the previous version, even if empty, under ``source_meta_data``."""
    return set_metadata_many(df, {name: metadata})


def set_metadata_many(df: DataFrame, metadata: Mapping[str, Metadata]) -> DataFrame:
    """Apply :func:`set_metadata` to multiple columns in a single projection."""
    return df.withColumns(
        {
            name: column(name).alias(
                name, metadata={**values, PREVIOUS_VERSION_KEY: get_metadata(df, name)}
            )
            for name, values in metadata.items()
        }
    )


def get_metadata_history(df: DataFrame) -> DataFrame:
    """Return one row per column and metadata version, where ``depth`` 0 is the current version.

    ``entries`` holds that version's own metadata as a string map, and ``n_values`` is the column's non-null count.
    """
    versions = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(depth).alias("depth"),
            F.from_json(F.lit(json.dumps(entries)), "map<string,string>").alias(
                "entries"
            ),
            F.count(column(field.name)).alias("n_values"),
        )
        for field in df.schema
        for depth, entries in enumerate(_iter_versions(field.metadata))
    ]
    return df.agg(F.array(*versions).alias("versions")).select(F.inline("versions"))


def export_schema(df: DataFrame, export_format: str = "json") -> str:
    """Serialize the schema, including column metadata, to a string that :func:`import_schema` can read."""
    if export_format != "json":
        raise ValueError(f"schemas are exported as json, not as {export_format!r}")
    return df.schema.json()


def import_schema(schema_json: str) -> StructType:
    """Deserialize a schema produced by :func:`export_schema`."""
    return StructType.fromJson(json.loads(schema_json))


def _iter_versions(metadata: Metadata | None) -> Iterator[dict[str, Any]]:
    while metadata is not None:
        yield {
            name: value
            for name, value in metadata.items()
            if name != PREVIOUS_VERSION_KEY
        }
        metadata = metadata.get(PREVIOUS_VERSION_KEY)
