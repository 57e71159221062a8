"""An inverted index from trigrams to documents, using only Spark built-in functions."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.trigram_query import Query


def document_key() -> Column:
    """Return the hash that identifies a document in the postings. Collisions only add false-positive candidates."""
    return F.xxhash64("doc_id", "text")


def build_trigram_postings(
    docs: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build ``(trigram, doc_key)`` postings from the distinct trigrams of each text, converted to lowercase.

    Index and persist all trigrams to support arbitrary later searches. For a single search, pass its ``vocabulary``
    to build a much smaller index. Null texts and texts shorter than three characters have no postings.
    """
    pattern = "..." if vocabulary is None else _build_trie_pattern(sorted(vocabulary))
    trigrams = F.array_distinct(
        F.regexp_extract_all("text", F.lit(f"(?is)(?=({pattern}))"), 1)
    )
    keyed_docs = docs.select(document_key().alias("doc_key"), "text")
    return keyed_docs.select(
        F.explode(trigrams).alias("trigram"), "doc_key"
    ).withColumn("trigram", F.lower("trigram"))


def collect_vocabulary(queries: Mapping[str, Query]) -> set[str]:
    """Return all trigrams referenced by the queries."""
    return {
        trigram
        for query in queries.values()
        for alternative in query
        for trigram in alternative
    }


def find_matching_documents(
    postings: DataFrame, queries: Mapping[str, Query]
) -> DataFrame:
    """Return the ``doc_key`` and matching query ``names`` of each document that matches at least one query."""

    def matches_query(query: Query) -> Column:
        alternatives = F.array(*(F.lit(sorted(trigrams)) for trigrams in query))
        return F.exists(
            alternatives,
            lambda trigrams: F.size(F.array_except(trigrams, "trigrams")) == 0,
        )

    matched_names = F.array_compact(
        F.array(
            *(F.when(matches_query(query), name) for name, query in queries.items())
        )
    )
    return (
        postings.filter(F.col("trigram").isin(sorted(collect_vocabulary(queries))))
        .groupBy("doc_key")
        .agg(F.collect_set("trigram").alias("trigrams"))
        .select("doc_key", matched_names.cast("array<string>").alias("names"))
        .filter(F.size("names") > 0)
    )


def _build_trie_pattern(strings: list[str]) -> str:
    """Build a regex matching any of the sorted, equal-length ASCII strings, as a trie so that mismatches fail fast."""
    if strings == [""]:
        return ""
    suffixes = {
        rf"\x{ord(head):02x}": [s[1:] for s in group]
        for head, group in groupby(strings, lambda s: s[0])
    }
    return (
        "(?:"
        + (
            "|".join(
                head + _build_trie_pattern(rest) for head, rest in suffixes.items()
            )
            or "(?!)"
        )
        + ")"
    )
