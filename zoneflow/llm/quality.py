"""Document quality classifier: boosted trees that use only text statistics as features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.batches import configure_text_batching, to_contiguous_array
from zoneflow.llm.boosting import BoostedTrees, fit_boosted_trees
from zoneflow.llm.frames import with_join_hint, unnest_columns, nest_columns
from zoneflow.llm.text_statistics import STATISTICS, compute_text_statistics

MIN_SCORE = 0.3


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    n_trees: int = 50,
    depth: int = 4,
) -> BoostedTrees:
    """Train a model to predict ``labels.quality`` (0 or 1) from the document text, joined on ``doc_id``.

    Executors compute features for at most ``max_examples`` labelled texts, sampled by hash for reproducibility, and
    the trees are fitted on the driver. Null ids, null labels and ids with conflicting labels are skipped. Duplicate
    rows count once. With no training examples, the model scores every text 0.5.
    """
    configure_text_batching(docs.sparkSession)

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        values = compute_text_statistics(texts)
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1) * len(STATISTICS), values.ravel()
        )

    sampled_labels = (
        labels.filter(F.isnotnull("doc_id") & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(with_join_hint(sampled_labels, max_examples), "doc_id")
        .select(
            F.xxhash64("doc_id", "text").alias("lot"),
            "label",
            extract_features("text").alias("statistics"),
        )
        .distinct()
        .orderBy("lot")
        .limit(max_examples)
        .toArrow()
    )
    features = (
        to_contiguous_array(examples["statistics"])
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_boosted_trees(features, examples["label"].to_numpy(), n_trees, depth)


def score_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``min_score``, else 0) without a shuffle.

    Each row is scored on its full text, without truncation. Null text is treated as an empty string.
    """
    configure_text_batching(docs.sparkSession)

    @F.arrow_udf("double")
    def predict_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(compute_text_statistics(texts)))

    return docs.withColumn("score", predict_score("text")).withColumn(
        "predicted", (F.col("score") >= min_score).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the documents that :func:`score_quality` scores at least ``min_score``, with their columns unchanged."""
    return unnest_columns(
        score_quality(nest_columns(docs, text="text"), model, min_score).filter(
            "predicted = 1"
        )
    )
