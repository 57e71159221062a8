"""Repartitioning to use all cores when rows are expensive to process relative to their size on disk."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_parsing(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition across all cores, unless the input already has at least one file per core.

    Spark sizes partitions by bytes on disk, and JSON compresses tenfold in Parquet. Freshly fetched responses have
    only as many partitions as the service's concurrency allows. Rows with equal ``partition_cols`` are co-located,
    so a task retry cannot mix two responses to the same request. Streaming DataFrames are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    # Count the input files in the JVM: fetching their names takes one Py4J call per file.
    return (
        df
        if df.isStreaming or len(df._jdf.inputFiles()) >= n_cores
        else df.repartition(n_cores, *partition_cols)
    )
