"""Spark session helpers. The library works with any session and never modifies its SQL configuration."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from zoneflow import scratch, storage

RECOMMENDED_SETTINGS = {
    # Spark's default, INT96, has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Refresh a catalog table's file listing on every query so that writes by other applications are visible.
    "spark.sql.filesourceTableRelationCacheSize": "0",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan and avoids a Python worker."""
    spark_schema = DataType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` and apply ``settings`` as overrides, leaving the original session unchanged."""
    # ``newSession`` would not inherit runtime configuration, such as storage credentials.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already shipped as a zip with ``--py-files``."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch.new_scratch_path(spark, package_dir.name)}.zip"
    storage.create_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(storage.qualify_path(spark, path))
    _shipped_contexts.add(spark.sparkContext)
