"""Materialize intermediate results on shared storage so that they survive executor loss.

All files are written under the folder configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from zoneflow import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
_intermediate_copies: ContextVar[list[DataFrame]] = ContextVar("copies_on_the_way")


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared scratch root. Falls back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="zoneflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch root."""
    return f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate their lineage."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet and return a DataFrame that reads them back.

    Unlike a checkpoint, the copy supports column pruning and has accurate size statistics: Spark
    broadcasts it in a join if it is below the broadcast threshold and shuffles it otherwise.
    """
    folder = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(folder)
    return _register_copy(
        rows.sparkSession.read.schema(rows.schema).parquet(folder), folder
    )


def materialize_bucketed(
    rows: DataFrame, label: str, key: str, n_buckets: int
) -> DataFrame:
    """Like :func:`materialize`, but bucketed by ``key`` so that later joins on it shuffle only the other side."""
    spark = rows.sparkSession
    table = f"scratch_{uuid.uuid4().hex}"
    folder = new_scratch_path(spark, label)
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key).saveAsTable(
        table, "parquet", path=folder
    )
    copy = spark.table(table)
    # Spark reads bucket metadata only from the catalog. The DataFrame retains it, and DROP TABLE keeps the files.
    spark.sql(f"DROP TABLE {table}")
    return _register_copy(copy, folder)


def _register_copy(copy: DataFrame, folder: str) -> DataFrame:
    _materialized_paths[copy] = folder
    _intermediate_copies.get([]).append(copy)
    return copy


def materialize_with_cleanup(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """:func:`materialize` the result of ``build``, then :func:`discard` the intermediate copies it created."""
    intermediates: list[DataFrame] = []
    token = _intermediate_copies.set(intermediates)
    try:
        rows = build()
    finally:
        _intermediate_copies.reset(token)
    result = materialize(rows, label)
    discard(*(copy for copy in intermediates if copy in _materialized_paths))
    return result


def materialize_with_metrics(
    rows: DataFrame, label: str, *aggregates: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Return a materialized copy followed by the aggregate values, observed during the write to save a job."""
    observation = Observation()
    metrics = [
        aggregate.alias(f"measure_{position}")
        for position, aggregate in enumerate(aggregates)
    ]
    copy = materialize(rows.observe(observation, *metrics), label)
    return copy, *(
        observation.get[f"measure_{position}"] for position in range(len(metrics))
    )


def keep_and_count(
    rows: DataFrame, label: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count all rows, or those matching ``condition``, during the write."""
    return materialize_with_metrics(
        rows, label, F.count("*") if condition is None else F.count_if(condition)
    )


def discard(*copies: DataFrame) -> None:
    """Delete the files of materialized copies. DataFrames derived from them can no longer be evaluated."""
    for copy in copies:
        file_system, path = storage.resolve_path(
            copy.sparkSession, _materialized_paths.pop(copy)
        )
        file_system.delete(path, True)


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy when the block succeeds. It is retained on failure."""
    copy = materialize(rows, label)
    try:
        yield copy
    except Exception as error:
        error.add_note(f"The staged rows are kept in {_materialized_paths[copy]}")
        raise
    discard(copy)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
