"""Audit columns, generated columns and other column-level transformations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from zoneflow import storage
from zoneflow.functions.expressions import column
from zoneflow.functions.paths import zone_relative_path
from zoneflow.functions.times import as_utc

SOURCE_FILE = "dwh_filename"
LOAD_TIME = "dwh_updated_timestamp"


class GeneratedColumn(NamedTuple):
    """A column computed from the table's other columns on every write."""

    name: str
    data_type: str
    sql: str

    def computed(self) -> Column:
        """Return the generation expression, cast to the column's data type."""
        return F.expr(self.sql).cast(self.data_type)

    def contradicted(self) -> Column:
        """Return whether a row supplies a non-null value that differs from the computed value."""
        supplied = column(self.name)
        return supplied.isNotNull() & ~supplied.eqNullSafe(self.computed())


def with_source_file(
    rows: DataFrame, zone: str, uri_column: str = "_metadata.file_path"
) -> DataFrame:
    """Add the source file path, relative to the ``zone`` directory. By default ``rows`` must come from a file scan."""
    zone_path = storage.absolute_path(rows.sparkSession, zone)
    return rows.withColumn(
        SOURCE_FILE, zone_relative_path(F.col(uri_column), zone_path)
    )


def with_load_time(rows: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Add the load timestamp, using ``clock`` if given and the current timestamp otherwise."""
    return rows.withColumn(
        LOAD_TIME, F.lit(as_utc(clock)) if clock else F.current_timestamp()
    )


def conform(
    rows: DataFrame,
    rename: Mapping[str, str],
    drop: Sequence[str] = (),
    clock: datetime | None = None,
) -> DataFrame:
    """Conform landed rows to a bronze table's schema: rename and drop columns, then add the load timestamp."""
    return with_load_time(rows.withColumnsRenamed(dict(rename)).drop(*drop), clock)


def serialize_nested_columns(rows: DataFrame) -> DataFrame:
    """Serialize nested columns to JSON strings so that every column can be sorted and hashed."""
    nested_types = ArrayType | MapType | StructType | VariantType
    nested_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, nested_types)
    ]
    return rows.withColumns({name: F.to_json(column(name)) for name in nested_columns})


def with_generated(
    rows: DataFrame, generated_columns: Sequence[GeneratedColumn]
) -> DataFrame:
    """Compute generated columns in order, so that each expression can reference earlier ones.

    A supplied value that conflicts with the computed value fails the job when the result is evaluated.
    """
    for spec in generated_columns:
        value = spec.computed()
        if spec.name in rows.columns:
            message = F.concat(
                F.lit(f"{spec.name} contradicts its rule: "),
                column(spec.name).cast("string"),
            )
            value = F.when(spec.contradicted(), F.raise_error(message)).otherwise(value)
        rows = rows.withColumn(spec.name, value)
    return rows


def validate_generated(
    rows: DataFrame, generated_columns: Sequence[GeneratedColumn]
) -> DataFrame:
    """Compute generated columns, recording the validation result in ``verdict`` instead of failing on conflicts.

    ``verdict`` is ``conflict`` if any supplied value differs from the computed value, ``matched`` if values were
    supplied and all match, and ``filled`` if none were supplied. Supplied values are kept in ``supplied_<name>``.
    """
    verdict = F.col("verdict")
    rows = rows.withColumn("verdict", F.lit("filled"))
    for spec in generated_columns:
        column_updates = {spec.name: spec.computed()}
        if spec.name in rows.columns:
            column_updates[f"supplied_{spec.name}"] = column(spec.name)
            column_updates["verdict"] = (
                F.when((verdict == "conflict") | spec.contradicted(), "conflict")
                .when(column(spec.name).isNotNull(), "matched")
                .otherwise(verdict)
            )
        rows = rows.withColumns(column_updates)
    return rows
