"""Register external tables in the Spark catalog and inspect its contents."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zoneflow import storage
from zoneflow.functions.expressions import quote_name
from zoneflow.operators.profile import profile_all
from zoneflow.session import small_frame
from zoneflow.tables.table import Table, refresh_after_writes

# Table property marking a provisional registration, which any caller may repoint to another location.
PROVISIONAL_PROPERTY = "zoneflow.provisional"


class TableName(NamedTuple):
    """A fully qualified table name. ``str()`` returns the quoted SQL identifier."""

    catalog_name: str
    schema_name: str
    table_name: str

    def __str__(self) -> str:
        return ".".join(map(quote_name, self))


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a schema at a storage location, unless one with that name already exists."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_name(name)} LOCATION {_location_sql(spark, location)}"
    )


def register_files(
    spark: SparkSession,
    schema_name: str,
    table_name: str,
    location: str,
    columns: StructType | None = None,
    replace: bool = False,
    provisional: bool = False,
) -> TableName:
    """Register existing Parquet files as an external table. No files are copied, moved or deleted.

    The schema is inferred if ``columns`` is omitted. Partitions are discovered from the folder layout rather than
    stored in the catalog, so later loads are visible without re-registering. Other applications that have already
    read the table must run ``REFRESH TABLE``.

    Raises ``ValueError`` if the name is registered at another location, unless ``replace`` is set or the existing
    registration is ``provisional``. Always raises if the name belongs to a managed table or a view.
    """
    name = TableName(spark.catalog.currentCatalog(), schema_name, table_name)
    if spark.catalog.tableExists(str(name)):
        details = _describe_table(spark, name)
        if details["type"] != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table, so replacing it could lose data"
            )
        location_changed = storage.qualify_path(
            spark, unquote(details["location"])
        ) != storage.qualify_path(spark, location)
        was_provisional = PROVISIONAL_PROPERTY in details.get("table_properties", {})
        if location_changed and not replace and not was_provisional:
            raise ValueError(f"{name} already stands for {details['location']}")
        if location_changed or was_provisional and not provisional:
            spark.sql(f"DROP TABLE {name}")
    columns = columns or spark.read.parquet(location).schema
    properties = (
        f"TBLPROPERTIES ('{PROVISIONAL_PROPERTY}' = 'true')" if provisional else ""
    )
    storage_clause = (
        f"USING parquet LOCATION {_location_sql(spark, location)} {properties}"
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns.toDDL()}) {storage_clause}")
    spark.catalog.refreshTable(str(name))
    refresh_after_writes(spark, location, str(name))
    return name


def register_table(
    table: Table,
    schema_name: str,
    table_name: str,
    replace: bool = False,
    provisional: bool = False,
) -> TableName:
    """Register an existing :class:`~zoneflow.tables.table.Table` using :func:`register_files`."""
    columns = table.definition.schema
    return register_files(
        table.spark,
        schema_name,
        table_name,
        table.data_path,
        columns,
        replace,
        provisional,
    )


def run_query(
    spark: SparkSession, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run ad hoc SQL against the registered tables, binding ``:name`` markers to ``parameters``.

    The query is wrapped in a subquery, so statements that modify a table fail with a syntax error. This
    guards against mistakes but is not access control.
    """
    return spark.sql(
        f"SELECT * FROM (\n{query.strip().rstrip(';')}\n)", args=dict(parameters or {})
    )


def find_schemas(spark: SparkSession, pattern: str = ".*") -> list[tuple[str, str]]:
    """Return the ``(catalog, schema)`` pairs, across all catalogs, whose schema name fully matches ``pattern``."""
    return [
        (catalog_name, schema_name)
        for (catalog_name,) in spark.sql("SHOW CATALOGS").collect()
        for (schema_name,) in spark.sql(
            f"SHOW SCHEMAS IN {quote_name(catalog_name)}"
        ).collect()
        if re.fullmatch(pattern, schema_name)
    ]


def find_tables(
    spark: SparkSession, schema_pattern: str, table_pattern: str = ".*"
) -> list[TableName]:
    """Return the tables whose schema and table names fully match the patterns, excluding temporary views."""
    return [
        TableName(catalog_name, schema_name, table.tableName)
        for catalog_name, schema_name in find_schemas(spark, schema_pattern)
        for table in spark.sql(
            f"SHOW TABLES IN {quote_name(catalog_name)}.{quote_name(schema_name)}"
        ).collect()
        if not table.isTemporary and re.fullmatch(table_pattern, table.tableName)
    ]


def summarize_schemas(spark: SparkSession, schema_pattern: str = ".*") -> DataFrame:
    """Return the catalog, table count and total row count for each matching schema."""
    schemas = small_frame(
        spark,
        find_schemas(spark, schema_pattern),
        "catalog_name string, schema_name string",
    )
    row_counts = [
        spark.table(str(name)).agg(
            F.lit(name.catalog_name).alias("catalog_name"),
            F.lit(name.schema_name).alias("schema_name"),
            F.count("*").alias("n_rows"),
        )
        for name in find_tables(spark, schema_pattern)
    ]
    return (
        reduce(
            DataFrame.unionByName,
            row_counts,
            schemas.withColumn("n_rows", F.lit(None).cast("long")),
        )
        .groupBy("catalog_name", "schema_name")
        .agg(
            F.count("n_rows").alias("n_tables"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        )
    )


def build_column_inventory(
    spark: SparkSession, names: Sequence[TableName]
) -> DataFrame:
    """Return one row per table column, with its ordinal position, data type and the table's row count."""
    tables = enumerate(_read_tables(spark, names))
    inventories = (
        _describe_columns(table).withColumn("table_no", F.lit(table_no))
        for table_no, table in tables
    )
    return _with_table_names(reduce(DataFrame.unionByName, inventories), names)


def profile_tables(spark: SparkSession, names: Sequence[TableName]) -> DataFrame:
    """Compute the exact :func:`~zoneflow.operators.profile.profile` of each table."""
    return _with_table_names(profile_all(_read_tables(spark, names)), names)


def _describe_table(spark: SparkSession, name: TableName) -> dict[str, Any]:
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])


def _describe_columns(df: DataFrame) -> DataFrame:
    columns = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    return df.agg(F.count("*").alias("n_rows")).select(
        F.inline(F.array(*columns)), "n_rows"
    )


def _read_tables(spark: SparkSession, names: Sequence[TableName]) -> list[DataFrame]:
    if not names:
        raise LookupError("there is no table to describe")
    return [spark.table(str(name)) for name in names]


def _with_table_names(df: DataFrame, names: Sequence[TableName]) -> DataFrame:
    """Replace ``table_no``, an index into ``names``, with the schema and table names."""
    _, schema_names, table_names = (
        F.lit(list(part))[F.col("table_no")] for part in zip(*names, strict=True)
    )
    return df.select(
        schema_names.alias("schema_name"), table_names.alias("table_name"), "*"
    ).drop("table_no")


def _location_sql(spark: SparkSession, path: str) -> str:
    """Return a fully qualified path as a SQL literal, since the catalog resolves relative paths against its warehouse."""
    return (
        "'"
        + storage.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )
