"""Hierarchical best-fit bin packing of token pieces into training sequences.

Each group of pieces is packed with best-fit decreasing. Nearly full bins are final. Underfull bins are passed up a
merge tree as single items and packed again together with those of other groups.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.llm.frames import hash_bucket, unnest_columns, nest_columns
from zoneflow.session import ship_package

ITEMS_PER_GROUP = 20_000
FAN_IN = 8
NEARLY_FULL_RATIO = 0.99


def pack_pieces(
    pieces: DataFrame, capacity: int, items_per_group: int = ITEMS_PER_GROUP
) -> DataFrame:
    """Pack rows contiguously into sequences of at most ``capacity``, adding ``sequence_id`` and ``offset``.

    Requires a ``length`` column. Null counts as 0, and a row longer than ``capacity`` gets its own sequence.
    Duplicate rows are packed separately. The packing passes shuffle only ids and sizes, with about
    ``items_per_group`` items per task.
    """
    ship_package(pieces.sparkSession)
    indexed = nest_columns(
        pieces,
        item=F.monotonically_increasing_id(),
        size=F.greatest("length", F.lit(0)).cast("long"),
    )
    indexed, n_items = scratch.keep_and_count(indexed, "pieces")
    n_groups = max(1, -(-n_items // items_per_group))
    items = indexed.select("item", "size", hash_bucket(n_groups, "item").alias("group"))
    assignments = _assign_bins(
        items, n_groups, capacity, max(1, items_per_group // FAN_IN)
    )
    return unnest_columns(
        indexed.join(assignments.withColumnRenamed("bin", "sequence_id"), "item"),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    ids = F.aggregate(pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x))
    columns = (
        ids.alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )
    return packed.groupBy("sequence_id").agg(*columns)


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the fullest bin it fits in.

    Returns the bin and offset of each item. A bin is identified by the index of its first item.
    """
    free_spaces: list[int] = []
    bins_by_free_space: defaultdict[int, list[int]] = defaultdict(list)
    bins, offsets = [], []
    for item, size in enumerate(sizes):
        bin_id = item
        free_space = capacity
        position = bisect_left(free_spaces, size)
        if position < len(free_spaces):
            free_space = free_spaces[position]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[position]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bins, offsets


def _assign_bins(
    items: DataFrame, n_groups: int, capacity: int, max_passed_up: int
) -> DataFrame:
    """Recursively pack the items at one level of the tree and return their final ``(item, bin, offset)``."""
    pack = partial(
        _pack_group,
        capacity=capacity,
        max_passed_up=max_passed_up if n_groups > 1 else 0,
    )
    schema = (
        "group long, item long, bin long, offset long, fill long, passed_up boolean"
    )
    packed = items.groupBy("group").applyInArrow(lambda group: pack(group), schema)
    packed, n_passed_up = scratch.keep_and_count(packed, "bins", F.col("passed_up"))
    if not n_passed_up:
        return packed.select("item", "bin", "offset")
    underfull = packed.filter("passed_up").selectExpr(
        "item", "fill AS size", f"group DIV {FAN_IN} AS group"
    )
    parent_bins = _assign_bins(
        underfull, -(-n_groups // FAN_IN), capacity, max_passed_up
    ).toDF("bin", "merged_bin", "shift")
    merged = packed.join(
        parent_bins.filter("bin != merged_bin OR shift > 0"), "bin", "left"
    )
    return merged.selectExpr(
        "item",
        "coalesce(merged_bin, bin) AS bin",
        "offset + coalesce(shift, 0) AS offset",
    )


def _pack_group(group: pa.Table, capacity: int, max_passed_up: int) -> pa.Table:
    """Pack one group with best-fit decreasing, setting ``fill`` and ``passed_up`` on the first item of each bin.

    At most ``max_passed_up`` underfull bins are passed up, emptiest first, so that the parent group stays within
    the same size limit. The remaining bins are final.
    """
    group = group.sort_by([("size", "descending"), ("item", "ascending")])
    sizes = group["size"].to_numpy()
    bins, offsets = best_fit(sizes.tolist(), capacity)
    fills = np.bincount(bins, sizes, len(sizes)).astype(np.int64)
    underfull = np.flatnonzero(
        (bins == np.arange(len(sizes))) & (fills < NEARLY_FULL_RATIO * capacity)
    )
    passed_up = np.zeros(len(sizes), bool)
    passed_up[
        underfull[np.argsort(fills[underfull], kind="stable")[:max_passed_up]]
    ] = True
    assignments = {
        "bin": group["item"].take(bins),
        "offset": offsets,
        "fill": fills,
        "passed_up": passed_up,
    }
    return pa.table({"group": group["group"], "item": group["item"], **assignments})
