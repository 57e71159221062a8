"""Near-duplicate clustering with an exact Jaccard similarity join on word shingles, using count-vector R-trees.

A corpus is too large for one tree, so distinct texts are first assigned to candidate groups (*cells*) such that
any two similar texts share a cell. Cells are split into work units of bounded size (*tiles*). For each tile, an
R-tree (see :mod:`count_tree`) prunes pairs by an overlap bound and the remaining pairs are verified. The edges
from all tiles are merged into connected components.

Nothing is capped or sampled. Shingles are compared by 64-bit hashes, which is the only approximation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.llm.batches import (
    sizes_to_offsets,
    iter_run_slices,
    to_contiguous_array,
    iter_text_slices,
)
from zoneflow.llm.components import label_connected_components
from zoneflow.llm.copies import DistinctTexts
from zoneflow.llm.count_tree import find_spanning_edges
from zoneflow.llm.frames import (
    hash_bucket,
    with_join_hint,
    choose_group_count,
    unnest_columns,
)
from zoneflow.llm.postings import Postings, find_repeated_postings
from zoneflow.llm.shingles import compute_shingle_sets
from zoneflow.operators.joins import skew_safe_join

TILE_BYTES = 4 << 20
# Per-text overhead in a tile: the maximum size of its count vector.
POINT_BYTES = 4096
# Fraction of each set indexed beyond the minimum prefix. The longer prefix allows boilerplate shingles to be skipped.
SURPLUS = Fraction(1, 8)


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the document's connected component.

    Two documents are connected if the Jaccard similarity of their shingle sets (see :func:`compute_shingle_sets`)
    is at least ``threshold``. A document with null text or no words is its own component. Every row counts as a
    document, even if its id is duplicated or null. ``component_id`` is null if all ids in the component are null.
    """
    corpus = DistinctTexts(docs)
    clusters = scratch.materialize_with_cleanup(
        _JaccardJoin(
            corpus, Fraction(str(threshold)), shingle_size, tile_bytes
        ).classes,
        "classes",
    )
    scratch.discard(corpus.classes)
    clustered_docs = corpus.with_findings(
        clusters.drop("node", "is_first"), corpus.n_texts
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return unnest_columns(
        clustered_docs.withColumn("component_id", component_id),
        "n_shingles",
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Keep one row with the smallest id per cluster (see :func:`cluster_near_duplicates`) and all blank documents."""
    corpus = DistinctTexts(docs)
    clusters = scratch.materialize_with_cleanup(
        _JaccardJoin(
            corpus, Fraction(str(threshold)), shingle_size, tile_bytes
        ).classes,
        "classes",
    )
    representatives = corpus.first_copies(
        clusters.filter("is_first AND n_shingles > 0")
    )
    blank_docs = corpus.docs.filter(~F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return unnest_columns(
        representatives.select("row").unionByName(blank_docs.select("row"))
    )


@dataclass(frozen=True)
class _JaccardJoin:
    corpus: DistinctTexts
    threshold: Fraction
    n_words: int
    tile_bytes: int

    def classes(self) -> DataFrame:
        """Return ``digest``, ``node``, ``n_shingles``, ``component_id`` and ``is_first`` for each distinct text."""
        if (
            not 0 < self.threshold <= 1
            or self.threshold.denominator > 10**6
            or self.n_words < 1
        ):
            raise ValueError(
                "threshold must be in (0, 1] with at most six decimals, and n_words positive"
            )
        postings = self._postings(
            self.corpus.first_copies(), self.corpus.n_bytes, SURPLUS
        )
        labelled = (
            self.corpus.classes.join(
                postings.filter("pinned").select("node", "n_shingles"), "node", "left"
            )
            .join(self._labels(postings), "node", "left")
            .withColumn("label", F.coalesce("label", "node"))
        )
        representative = F.min(
            F.struct(F.isnull("first_id"), "first_id", "digest")
        ).alias("first")
        return skew_safe_join(
            labelled, labelled.groupBy("label").agg(representative), ["label"]
        ).select(
            "digest",
            "node",
            F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"),
            F.col("first.first_id").alias("component_id"),
            (F.col("digest") == F.col("first.digest")).alias("is_first"),
        )

    def _labels(self, postings: DataFrame) -> DataFrame:
        """Label the connected components of the similarity graph. Cells larger than a tile take up to three passes."""
        cells, oversized_bytes = self._cells(postings)
        small_cell_tiles = cells.filter("n_blocks = 1").select(
            F.col("cell").alias("tile"), "node", "weight"
        )
        if not oversized_bytes:
            return label_connected_components(
                self._links(small_cell_tiles.withColumn("label", F.col("node")))
            )

        # Reindex oversized cells using all shingles, which separates texts that only share long boilerplate.
        oversized_cell_texts = self.corpus.first_copies(cells.filter("n_blocks > 1"))
        cells, _ = self._cells(
            self._postings(oversized_cell_texts, oversized_bytes, Fraction(1))
        )

        # Two independent hash partitionings overlap enough to connect a large near-duplicate cluster in linear work.
        # Near duplicates may match only their original, so replicate the cell's most typical text (hub) to all blocks.
        blocks = [
            hash_bucket(F.col("n_blocks"), "cell", "node", F.lit(salt))
            + salt * F.col("n_blocks")
            for salt in (0, 1)
        ]
        all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
        assigned_blocks = F.when(
            (F.col("n_blocks") == 1) | (F.col("node") == F.col("hub")), all_blocks
        ).otherwise(F.array(*blocks))
        block_members = cells.withColumn("block", F.explode(assigned_blocks))
        tiles = small_cell_tiles.unionByName(
            block_members.select(
                F.xxhash64("cell", "block").alias("tile"), "node", "weight"
            )
        )
        labels = label_connected_components(
            self._links(tiles.withColumn("label", F.col("node")))
        )

        # Compare texts still outside their cell's largest component against every block of the cell.
        extra_edges = self._links(
            self._tiles_of_strays(cells.filter("n_blocks > 1"), labels)
        )
        extra_edges, n_extra_edges = scratch.keep_and_count(extra_edges, "links")
        return (
            label_connected_components(labels.toDF("a", "b").unionByName(extra_edges))
            if n_extra_edges
            else labels
        )

    def _postings(self, texts: DataFrame, n_bytes: int, surplus: Fraction) -> DataFrame:
        """Return postings for the shingles that occur in the prefix (lowest hashes) of more than one text.

        Each text's lowest hash is always retained (``pinned``) so that its set size is available.

        This is prefix filtering: a similar text lacks at most ``1 - threshold`` of a set. If both prefixes cover
        that fraction plus a surplus, they overlap by at least the smaller surplus, reported as ``n_common``.
        """
        threshold = self.threshold
        shingle_size = self.n_words

        def compute_min_overlap(sizes: np.ndarray) -> np.ndarray:
            return -(-sizes * threshold.numerator // threshold.denominator)

        def compute_surplus_length(sizes: np.ndarray) -> np.ndarray:
            return np.minimum(
                sizes * surplus.numerator // surplus.denominator + 1,
                compute_min_overlap(sizes),
            )

        def extract_postings(batch: pa.RecordBatch) -> Iterator[Postings]:
            for text_slice in iter_text_slices(batch["text"]):
                sets = compute_shingle_sets(batch["text"][text_slice], shingle_size)
                sizes = np.array([len(shingles) for shingles in sets])
                prefix_lengths = (
                    sizes - compute_min_overlap(sizes) + compute_surplus_length(sizes)
                )
                n_common = (
                    compute_min_overlap(sizes)
                    if surplus >= threshold
                    else compute_surplus_length(compute_min_overlap(sizes))
                )
                pinned = np.zeros(prefix_lengths.sum(), bool)
                pinned[sizes_to_offsets(prefix_lengths)[:-1][prefix_lengths > 0]] = True
                yield {
                    "key": np.concatenate(
                        [
                            shingles[:length]
                            for shingles, length in zip(
                                sets, prefix_lengths, strict=True
                            )
                        ]
                    ),
                    "pinned": pinned,
                    "node": np.repeat(
                        batch["node"][text_slice].to_numpy(), prefix_lengths
                    ),
                    "n_shingles": np.repeat(sizes, prefix_lengths),
                    "n_unposted": np.repeat(sizes - prefix_lengths, prefix_lengths),
                    "n_common": np.repeat(n_common, prefix_lengths),
                }

        fields = {
            "node": np.int64,
            "n_shingles": np.int32,
            "n_unposted": np.int32,
            "n_common": np.int32,
        }
        # Assume about six bytes per word, including the trailing space.
        n_postings = n_bytes / 6 * min(1, 1 - threshold + surplus)
        return find_repeated_postings(
            texts.select("node", "text"), extract_postings, fields, n_postings
        )

    def _cells(self, postings: DataFrame) -> tuple[DataFrame, int | None]:
        """Return cell members ``(cell, node, weight, n_blocks, hub)`` and the total weight of multi-block cells.

        The rarest shingle shared by the prefixes of two similar texts cannot be among the ``n_common - 1`` most
        frequent of either, so those are skipped. A shingle's cell id is the smallest node that contains it, so the
        many shingles shared by two near duplicates map to the same cell. A text is pruned from a cell if it has
        too many unique shingles to reach the threshold even with the smallest member.
        """
        shingles = postings.groupBy("key").agg(
            F.count("*").alias("n_texts"), F.min("node").alias("cell")
        )
        frequency_window = Window.partitionBy("node").orderBy(F.desc("n_texts"), "key")
        weights = self.corpus.classes.select(
            "node", (F.col("n_bytes").cast("long") + POINT_BYTES).alias("weight")
        )
        members = (
            skew_safe_join(
                postings.drop("pinned"), shingles.filter("n_texts > 1"), ["key"]
            )
            .withColumn("rank", F.row_number().over(frequency_window))
            .groupBy("node")
            .agg(
                F.max("n_shingles").alias("size"),
                (F.max("n_unposted") + F.count("*")).alias("most_shared"),
                (F.sum("n_texts") / F.max("n_shingles")).alias("typicality"),
                F.collect_set(
                    F.when(F.col("rank") >= F.col("n_common"), F.col("cell"))
                ).alias("cell"),
            )
            .withColumn("cell", F.explode("cell"))
            .join(weights, "node")
        )
        max_overlap = F.col("most_shared")
        min_union = F.col("size") + F.col("smallest") - F.col("most_shared")
        is_candidate = (
            max_overlap * self.threshold.denominator
            >= min_union * self.threshold.numerator
        )
        with scratch.staged(members, "members") as members:
            min_sizes = members.groupBy("cell").agg(F.min("size").alias("smallest"))
            members = skew_safe_join(members, min_sizes, ["cell"]).filter(is_candidate)
            cell_stats = members.groupBy("cell").agg(
                F.count("*").alias("n_members"),
                F.ceil(F.sum("weight") / self.tile_bytes).alias("n_blocks"),
                F.max(F.struct("typicality", "node"))["node"].alias("hub"),
            )
            cells = skew_safe_join(
                members.select("cell", "node", "weight"),
                cell_stats.filter("n_members > 1"),
                ["cell"],
            )
            return scratch.materialize_with_metrics(
                cells, "cells", F.sum(F.when(F.col("n_blocks") > 1, F.col("weight")))
            )

    def _tiles_of_strays(self, cells: DataFrame, labels: DataFrame) -> DataFrame:
        """Build tiles pairing each block of texts outside a cell's largest component with every block of the cell."""
        members = cells.join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )
        largest_component = F.max(F.struct("weight", "label"))
        block_counts = (
            members.groupBy("cell", "label")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("cell")
            .agg(
                largest_component["label"].alias("main_label"),
                F.ceil(largest_component["weight"] / self.tile_bytes).alias("n_main"),
                F.ceil(
                    (F.sum("weight") - largest_component["weight"]) / self.tile_bytes
                ).alias("n_stray"),
            )
            .filter("n_stray > 0")
        )
        is_residual = F.col("label") != F.col("main_label")
        n_main = F.col("n_main")
        n_residual = F.col("n_stray")
        tile_id = F.xxhash64(
            "cell", F.least("block", "partner"), F.greatest("block", "partner")
        )
        return (
            skew_safe_join(members, block_counts, ["cell"])
            .withColumn(
                "block",
                F.when(is_residual, hash_bucket(n_residual, "node")).otherwise(
                    n_residual + hash_bucket(n_main, "node")
                ),
            )
            .withColumn(
                "partner",
                F.explode(
                    F.sequence(
                        F.lit(0),
                        n_residual + F.when(is_residual, n_main).otherwise(0) - 1,
                    )
                ),
            )
            .select(tile_id.alias("tile"), "node", "weight", "label")
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` between the labels of similar texts in each tile, batching small tiles per task."""
        threshold = self.threshold
        shingle_size = self.n_words

        def find_edges(batch: pa.Table) -> pa.Table:
            texts = to_contiguous_array(batch["text"])
            tile_ids = batch["tile"].to_numpy()
            labels = batch["label"].to_numpy()
            sets = [
                shingles
                for text_slice in iter_text_slices(texts)
                for shingles in compute_shingle_sets(texts[text_slice], shingle_size)
            ]
            order = np.lexsort((labels, [len(shingles) for shingles in sets], tile_ids))
            edges = []
            for members in (
                order[tile_slice] for tile_slice in iter_run_slices(tile_ids[order])
            ):
                edges += find_spanning_edges(
                    [sets[member] for member in members], labels[members], threshold
                )
            return pa.table(
                list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
            )

        tiles, n_rows, total_bytes = scratch.materialize_with_metrics(
            tiles, "tiles", F.count("*"), F.sum("weight")
        )
        if not n_rows:
            return tiles.select(F.col("node").alias("a"), F.col("label").alias("b"))
        batch_id = hash_bucket(
            choose_group_count(tiles, total_bytes, TILE_BYTES), "tile"
        )
        texts = self.corpus.first_copies(tiles).join(
            with_join_hint(tiles, n_rows), "node"
        )
        batches = texts.select(
            batch_id.alias("bundle"), "tile", "label", "text"
        ).groupBy("bundle")
        return batches.applyInArrow(find_edges, "a long, b long")
