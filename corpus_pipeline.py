"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last preserve the input columns. Every stage handles null IDs,
sources and texts, duplicate rows, extra columns and empty input; see the stage docstrings for details.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zoneflow import scratch
from zoneflow.llm import recipe
from zoneflow.llm.datasets import read_table
from zoneflow.llm.jaccard_join import drop_near_duplicates
from zoneflow.llm.mixing import cyclic_weights, mix_sources
from zoneflow.llm.quality import drop_low_quality
from zoneflow.llm.secrets import redact_secrets
from zoneflow.session import RECOMMENDED_SETTINGS


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Null text is scored as empty; without labels, all rows are kept."""
    return drop_low_quality(docs, recipe.fit_quality_classifier(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest-ID row per cluster. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and rows with null text are unchanged."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including the null source, to its target size, emitting each row at most twice."""
    return mix_sources(
        docs,
        cyclic_weights(docs, recipe.SOURCE_WEIGHTS),
        recipe.TOTAL_EPOCHS,
        recipe.MAX_EPOCHS,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document piece to a sequence. Upsampled documents are packed once per occurrence."""
    return recipe.build_packing_plan(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("secrets", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each output in shared storage until the next is materialized."""
    docs = read_table(spark, sf_dir, "documents")
    materialized = []
    for name, stage in STAGES:
        docs = scratch.materialize_with_cleanup(
            partial(stage, spark, docs, sf_dir), name
        )
        scratch.discard(*materialized)
        materialized = [docs]
    return docs


def main() -> None:
    """Run the pipeline from the command line or with ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = SparkSession.builder.config(
        map={**RECOMMENDED_SETTINGS, "spark.ui.enabled": "false"}
    ).getOrCreate()
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
