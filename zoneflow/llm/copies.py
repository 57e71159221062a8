"""Exact deduplication of a corpus, so that each distinct text is processed only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.llm.frames import (
    digest,
    fits_broadcast,
    with_join_hint,
    choose_group_count,
    text_or_empty,
    nest_columns,
)

BUCKET_BYTES = 128 << 20
# Per-row overhead in a bucket, excluding the text.
ROW_BYTES = 128


class DistinctTexts:
    """Assigns an id to each distinct text in ``docs``, shuffling only digests. Null text is treated as empty.

    ``classes`` has one row per distinct text: its ``digest``, its id ``node``, ``n_bytes``, ``n_copies``, and
    ``first_id``, the smallest ``doc_id`` with that text, which is null only if all of those ids are null.

    Texts are shuffled at most once, regardless of the number of lookups. If ``classes`` is small enough, lookups
    use a broadcast join. Otherwise they join against the documents bucketed by ``address``, a composite key of
    digest and id that spreads duplicates across buckets. The exception is when a single (text, id) pair repeats
    enough to overflow a bucket: every lookup then uses a shuffle join, whose skewed partitions Spark can split.
    """

    def __init__(self, docs: DataFrame) -> None:
        self.docs = nest_columns(
            docs, doc_id="doc_id", text=text_or_empty(), digest=digest(text_or_empty())
        )
        self.docs = self.docs.withColumn("address", _digest_id_key("doc_id"))
        first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "count"))
        classes = (
            self.docs.groupBy(
                "digest", F.octet_length("text").alias("n_bytes"), "doc_id"
            )
            .count()
            .groupBy("digest", "n_bytes")
            .agg(
                F.sum("count").alias("n_copies"),
                F.max("count").alias("most_with_one_id"),
                first_doc["doc_id"].alias("first_id"),
                (first_doc["count"] > 1).alias("first_is_repeated"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        row_bytes = F.col("n_bytes").cast("long") + ROW_BYTES
        (
            self.classes,
            self.n_texts,
            self.n_bytes,
            self._has_repeats,
            total_bytes,
            max_key_bytes,
        ) = scratch.materialize_with_metrics(
            classes,
            "texts",
            F.count("*"),
            F.coalesce(F.sum("n_bytes"), F.lit(0)),
            F.bool_or("first_is_repeated"),
            F.coalesce(F.sum(row_bytes * F.col("n_copies")), F.lit(0)),
            F.coalesce(F.max(row_bytes * F.col("most_with_one_id")), F.lit(0)),
        )
        self._buckets = None
        if not fits_broadcast(self.n_texts) and max_key_bytes <= BUCKET_BYTES:
            n_buckets = choose_group_count(docs, total_bytes, BUCKET_BYTES)
            self._buckets = scratch.materialize_bucketed(
                self.docs.drop("text"), "documents", "address", n_buckets
            )
            self.docs = self._buckets.withColumn(
                "text", text_or_empty(F.col("row.text"))
            )

    def first_copies(self, nodes: DataFrame | None = None) -> DataFrame:
        """Return one document (``node``, ``text``, struct ``row``) per distinct text, limited to ``nodes`` if given."""
        classes = (
            self.classes
            if nodes is None
            else self.classes.join(nodes.select("node"), "node", "left_semi")
        )
        if not self._has_repeats:
            return self._rows_with_first_id(classes)
        deduplicated = self._rows_with_first_id(
            classes.filter("first_is_repeated")
        ).dropDuplicates(["node"])
        return self._rows_with_first_id(
            classes.filter("NOT first_is_repeated")
        ).unionByName(deduplicated)

    def with_findings(self, results: DataFrame, n_results: int) -> DataFrame:
        """Left join the documents to the per-text ``results`` on ``digest``."""
        if self._buckets is None or fits_broadcast(n_results):
            return self.docs.join(with_join_hint(results, n_results), "digest", "left")
        results_by_address = (
            self.docs.select("address", "digest")
            .distinct()
            .join(results, "digest")
            .drop("digest")
        )
        return self.docs.join(
            results_by_address.hint("shuffle_hash"), "address", "left"
        )

    def _rows_with_first_id(self, classes: DataFrame) -> DataFrame:
        lookup_keys = classes.select(
            _digest_id_key("first_id").alias("address"), "node"
        )
        # Use a hash join: bucketing bounds each task's hash table, and a sort-merge join would sort the texts.
        lookup_keys = (
            with_join_hint(lookup_keys, self.n_texts)
            if self._buckets is None
            else lookup_keys.hint("shuffle_hash")
        )
        return self.docs.join(lookup_keys, "address").select("node", "text", "row")


def _digest_id_key(id_column: str) -> Column:
    """Build a non-null join key from the digest and id, distinguishing a null id from an empty one."""
    prefixed_id = F.concat(F.lit("#"), F.col(id_column).cast("string"))
    return F.coalesce(
        F.concat("digest", text_or_empty(prefixed_id).cast("binary")), F.lit(b"")
    )
