"""Predefined queries that run the operators on full tables. They output digests for easy comparison and storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.llm import recipe
from zoneflow.llm.datasets import read_table
from zoneflow.llm.frames import text_or_empty
from zoneflow.llm.jaccard_join import cluster_near_duplicates
from zoneflow.llm.knn_join import top_inner_products
from zoneflow.llm.mixing import cyclic_weights, plan_mix
from zoneflow.llm.quality import score_quality
from zoneflow.llm.repeats import remove_repeats
from zoneflow.llm.secrets import BASE_RULES, find_secrets
from zoneflow.llm.sharding import assign_shards, shard_for_key

RECORD_HEADER_BYTES = 16
QUANTISATION_STEPS = 1024
QUERY_SAMPLE_INTERVAL = 100


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned if one more shard were added."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(
        scratch.materialize(records, "records"),
        recipe.N_SHARDS,
        tie_break=["text_crc32", "size"],
    )
    return sharded.withColumn(
        "grown_shard", shard_for_key("doc_id", recipe.N_SHARDS + 1)
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and Jaccard similarity >= 0.8."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cluster_near_duplicates(docs).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th vector, after quantising vectors to integers."""

    def quantise(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"),
            F.floor(component.cast("double") * QUANTISATION_STEPS),
        )

    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantise)
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, recipe.fit_quality_classifier(docs, data_dir))
    return scored.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs,
        cyclic_weights(docs, recipe.SOURCE_WEIGHTS),
        recipe.TOTAL_EPOCHS,
        recipe.MAX_EPOCHS,
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each piece of each document."""
    return recipe.build_packing_plan(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 400-byte substrings, and a digest of the remainder."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
