"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow import scratch


def label_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for undirected edges ``(a, b)``, where the label is the smallest reachable node.

    The smallest node of each component is omitted. In each iteration, every node takes its smallest neighbour as
    its parent, points to its grandparent, and moves its other edges to the parents. This pointer jumping halves
    the depth until every component is a star graph.
    """
    directed_edges = input_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label")
    )
    edges, n_changed = scratch.keep_and_count(
        directed_edges.filter("node != label").distinct(), "components"
    )
    while n_changed:
        parents = edges.groupBy("node").agg(F.min("label").alias("parent"))
        src = F.when(F.col("label") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        dst = F.coalesce("far_parent", "label")
        updated_edges = (
            edges.join(parents, "node")
            .join(parents.toDF("label", "far_parent"), "label", "left")
            .filter(src != dst)
            .withColumn("moved", (src != F.col("node")) | (dst != F.col("label")))
            .groupBy(
                F.greatest(src, dst).alias("node"), F.least(src, dst).alias("label")
            )
            .agg(F.bool_or("moved").alias("moved"))
        )
        previous_edges, (edges, n_changed) = edges, scratch.keep_and_count(
            updated_edges, "components", F.col("moved")
        )
        scratch.discard(previous_edges)
    return edges.select("node", "label")
