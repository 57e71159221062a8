"""Exact deduplication of long substrings in a corpus, using run-length Burrows-Wheeler indexes.

A corpus is too large for a single index, so the distinct texts are split into *pieces* by anchor (see :mod:`anchors`)
and sharded so that all occurrences of a window are co-located. Text with a unique anchor cannot repeat and is pruned
before the shuffle. Each shard is indexed (see :mod:`run_length_index`), and its matching statistics identify the
long matches. Hashes are used only for partitioning: every match is compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.functions.expressions import bind
from zoneflow.llm.anchors import MIN_ANCHOR_BYTES, find_anchor_runs
from zoneflow.llm.batches import (
    get_bytes_and_offsets,
    to_contiguous_array,
    iter_text_slices,
)
from zoneflow.llm.copies import DistinctTexts
from zoneflow.llm.frames import (
    hash_bucket,
    digest,
    with_join_hint,
    choose_group_count,
    unnest_columns,
)
from zoneflow.llm.postings import Postings, find_repeated_postings
from zoneflow.llm.run_length_index import find_long_matches
from zoneflow.llm.spans import replace_spans
from zoneflow.operators.joins import skew_safe_join

SHARD_BYTES = 1 << 18
MAX_GROUP_BYTES = 1 << 20
# Maximum number of windows per piece, regardless of text length.
REGION_BYTES = 8192
# Anchors with at most this many occurrences are grouped by their first one, so adjacent anchors merge into one piece.
MAX_FOLLOWERS = 32
# Each re-split of an oversized group divides the difference between window and anchor length by this factor.
REFINEMENT_FACTOR = 6


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, max_group_bytes: int = MAX_GROUP_BYTES
) -> DataFrame:
    """Add ``repeats``, the spans covered by repeated substrings of ``min_bytes``, and ``kept``, the remaining bytes.

    Texts are compared as UTF-8 bytes, with null treated as empty. A substring is repeated if it also starts at any
    other position in any text, including overlapping positions in the same text, and every occurrence is removed.
    ``repeats`` holds the maximal covered spans as ``(start, end)`` with exclusive ends. ``kept`` is binary because a
    span may end inside a multi-byte character. Each row is a separate document regardless of its id, so the text of
    a duplicate row counts as repeated.
    """
    if min_bytes < 2 * MIN_ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * MIN_ANCHOR_BYTES}")
    corpus = DistinctTexts(docs)
    spans = scratch.materialize_with_cleanup(
        partial(_find_repeated_spans, corpus, min_bytes, max_group_bytes), "repeats"
    )
    scratch.discard(corpus.classes)
    [n_spans] = spans.agg(F.sum(F.size("repeats"))).first()

    repeats = F.col("repeats")
    data = F.col("text").cast("binary")
    deduplicated = F.when(repeats.isNull(), data).otherwise(
        replace_spans(data, repeats["start"], repeats["end"])
    )
    annotated = corpus.with_findings(spans, n_spans or 0)
    return unnest_columns(
        annotated.withColumns(
            {"repeats": F.coalesce(repeats, F.array()), "kept": deduplicated}
        ),
        "repeats",
        "kept",
    )


def _find_repeated_spans(
    corpus: DistinctTexts, min_bytes: int, max_group_bytes: int
) -> DataFrame:
    """Return ``digest`` and ``repeats`` for each text that has repeated spans.

    Exact duplicates are indexed only once, so those of at least ``min_bytes`` are added as full-length spans.
    """
    matches = _find_all_match_ranges(corpus, min_bytes, max_group_bytes)
    duplicate_texts = corpus.classes.filter(
        (F.col("n_copies") > 1) & (F.col("n_bytes") >= min_bytes)
    )
    return (
        _merge_ranges(
            matches.unionByName(
                duplicate_texts.selectExpr("node", "0 AS start", "n_bytes AS end")
            ),
            ["node"],
        )
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("repeats"))
        .join(corpus.classes, "node")
        .select("digest", "repeats")
    )


def _find_all_match_ranges(
    corpus: DistinctTexts, min_bytes: int, max_group_bytes: int
) -> DataFrame:
    """Partition the candidate pieces into groups of bounded size and run :func:`_find_match_ranges` on them.

    Identical pieces count once. A group can still be oversized at the boundary of a passage shared by many distinct
    texts. Its pieces are re-split with increasingly long anchors, up to the window length, at which point all pieces
    of an anchor are identical.
    """

    def load_full_texts(required: DataFrame | None) -> DataFrame:
        texts = corpus.first_copies(
            None if required is None else required.select(F.col("region").alias("node"))
        )
        return texts.selectExpr(
            "node AS region", "node", "0 AS offset", "CAST(text AS BINARY) AS data"
        )

    load_regions = load_full_texts
    n_bytes = corpus.n_bytes
    slack = min_bytes // 2
    final_pieces = []
    final_bytes = 0
    duplicate_pieces = []
    while True:
        pieces, piece_bytes = _extract_candidate_pieces(
            load_regions, n_bytes, min_bytes, min_bytes - slack
        )
        by_variant = pieces.groupBy("group", "variant", "n_bytes")
        variants = by_variant.agg(
            F.count("*").alias("n"), F.min("region").alias("first")
        )
        oversized = variants.groupBy("group").agg(F.sum("n_bytes").alias("total"))
        oversized = oversized.filter(
            (F.col("total") > max_group_bytes) & F.lit(slack > 0)
        )
        oversized, n_oversized, n_bytes = scratch.materialize_with_metrics(
            oversized, "crowded", F.count("*"), F.sum("total")
        )
        final_pieces.append(
            pieces.join(with_join_hint(oversized, n_oversized), "group", "left_anti")
        )
        final_bytes += (piece_bytes or 0) - (n_bytes or 0)
        if not n_oversized:
            break
        variants = scratch.materialize(
            variants.join(with_join_hint(oversized, n_oversized), "group", "left_semi"),
            "variants",
        )
        duplicate_pieces.append(
            skew_safe_join(
                pieces, variants.filter("n > 1"), ["group", "variant", "n_bytes"]
            )
        )
        to_split = scratch.materialize(
            pieces.join(variants.selectExpr("first AS region"), "region", "left_semi"),
            "regions",
        )
        load_regions = lambda _, df=to_split: df.select(
            "region", "node", "offset", "data"
        )
        slack = slack // REFINEMENT_FACTOR

    matches = _find_match_ranges(
        reduce(DataFrame.unionByName, final_pieces), final_bytes, min_bytes
    )
    duplicate_ranges = (
        df.selectExpr("node", "offset AS start", "offset + n_bytes AS end")
        for df in duplicate_pieces
    )
    return reduce(DataFrame.unionByName, duplicate_ranges, matches)


def _extract_candidate_pieces(
    load_regions: Callable[[DataFrame | None], DataFrame],
    n_bytes: int,
    min_bytes: int,
    anchor_bytes: int,
) -> tuple[DataFrame, int | None]:
    """Extract the windows whose anchor repeats, and return them as pieces along with their total size in bytes.

    Identical windows get the same ``group``. ``load_regions`` returns ``(region, node, offset, data)`` rows: all
    regions when given ``None``, otherwise at least those listed in its argument.
    """

    def extract_postings(batch: pa.RecordBatch) -> Iterator[Postings]:
        for text_slice in iter_text_slices(batch["data"]):
            runs = find_anchor_runs(
                *get_bytes_and_offsets(batch["data"][text_slice]),
                min_bytes,
                anchor_bytes,
                REGION_BYTES,
            )
            region = batch["region"][text_slice].to_numpy()[runs.texts]
            yield {
                "key": runs.anchors,
                "pinned": runs.recurs,
                "region": region,
                "start": runs.starts,
                "end": runs.ends,
            }

    fields = {"region": np.int64, "start": np.int32, "end": np.int32}
    n_runs = 2 * n_bytes / (min_bytes - anchor_bytes + 2)
    chunk_index = F.floor(F.col("start") / REGION_BYTES)
    runs = find_repeated_postings(
        load_regions(None).select("region", "data"), extract_postings, fields, n_runs
    )
    first_occurrence_hash = F.xxhash64(F.min("region"), F.min_by(chunk_index, "region"))
    group = F.when(F.count("*") <= MAX_FOLLOWERS, first_occurrence_hash).otherwise(
        F.col("key")
    )
    # Materialize so that all occurrences get the same group, even if a retried task would break a tie differently.
    groups = scratch.materialize(
        runs.groupBy("key").agg(group.alias("group")), "anchors"
    )
    grouped_runs = skew_safe_join(runs, groups, ["key"]).withColumn(
        "stretch", chunk_index
    )
    candidates, n_candidates = scratch.keep_and_count(
        _merge_ranges(grouped_runs, ["region", "stretch", "group"]), "windows"
    )
    scratch.discard(runs, groups)

    def slice_pieces(data: Column) -> Column:
        def build_piece(span: Column) -> Column:
            text = data.substr(span.start + 1, span.end - span.start + min_bytes - 1)
            return F.struct(
                span.group.alias("group"),
                (F.col("offset") + span.start).alias("offset"),
                text.alias("data"),
            )

        return F.transform("ranges", build_piece)

    by_region = candidates.groupBy("region").agg(
        F.collect_list(F.struct("group", "start", "end")).alias("ranges")
    )
    metadata_columns = {
        "region": F.monotonically_increasing_id(),
        "variant": digest("data"),
        "n_bytes": F.length("data"),
    }
    pieces = (
        load_regions(candidates)
        .join(with_join_hint(by_region, n_candidates), "region")
        .select("node", F.inline(bind(F.col("data"), slice_pieces)))
        .withColumns(metadata_columns)
    )
    return scratch.materialize_with_metrics(pieces, "pieces", F.sum("n_bytes"))


def _find_match_ranges(pieces: DataFrame, n_bytes: int, min_bytes: int) -> DataFrame:
    """Return ``(node, start, end)`` for matches of at least ``min_bytes``.

    Identical pieces are deduplicated before indexing and reported as full-length matches.
    """

    def find_shard_matches(shard: pa.Table) -> pa.Table:
        data, offsets = get_bytes_and_offsets(to_contiguous_array(shard["data"]))
        piece_indices, starts, ends = find_long_matches(data, offsets, min_bytes)
        is_unique = shard["count"].to_numpy() == 1
        unique_mask = is_unique[piece_indices]
        duplicates = np.flatnonzero(~is_unique)
        matches = shard.select(["group", "variant"]).take(
            np.concatenate([piece_indices[unique_mask], duplicates])
        )
        matches = matches.append_column(
            "start",
            pa.array(
                np.concatenate([starts[unique_mask], np.zeros_like(duplicates)]),
                pa.int32(),
            ),
        )
        return matches.append_column(
            "end",
            pa.array(
                np.concatenate([ends[unique_mask], np.diff(offsets)[duplicates]]),
                pa.int32(),
            ),
        )

    matches = (
        pieces.groupBy("group", "variant", "data")
        .count()
        .withColumn(
            "shard",
            hash_bucket(choose_group_count(pieces, n_bytes, SHARD_BYTES), "group"),
        )
        .groupBy("shard")
        .applyInArrow(
            find_shard_matches, "group long, variant binary, start int, end int"
        )
    )
    joined = skew_safe_join(
        pieces.select("group", "variant", "node", "offset"),
        matches,
        ["group", "variant"],
    )
    return joined.selectExpr("node", "offset + start AS start", "offset + end AS end")


def _merge_ranges(ranges: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``(start, end)`` ranges for each key."""
    window = Window.partitionBy(*key).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("after_gap", F.col("start") > previous_max_end)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy(*key, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )
