"""Training data tables read by the built-in queries, each stored as ``<data_dir>/<name>.parquet``.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id`` and ``quality`` (0 or 1) for a subset of the documents
- ``embeddings``: ``vec_id``, ``embedding``
- ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneflow.datasets import dataset_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table, including any extra columns."""
    return spark.read.parquet(dataset_path(data_dir, name))
