"""Reachability algorithms for directed graphs of any depth, given as distinct ``(src, dst)`` edges.

Cycles are allowed, but self-loops are not. Each operator materializes its state to the shared scratch
directory between iterations and runs until convergence.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.operators.joins import skew_safe_join

HOPS_PER_PASS = 4
# Budget of candidate paths per known path in each iteration.
MAX_CANDIDATES_PER_PATH = 8

# Walk lengths are unbounded on a cycle, so they are capped at this value.
_INFINITE_LENGTH = 2**61


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum number of ``hops`` for every reachable ``(src, dst)`` pair of distinct nodes.

    A shortest path longer than the current ``reach`` is found by extending a path of exactly that length with
    a known path. Each iteration can therefore double the reach, so a chain of 1,000 nodes takes ten. Around
    high-degree nodes this would generate many duplicate candidates, so a smaller stride is used. Each iteration
    materializes only the newly discovered pairs.
    """
    paths = scratch.materialize(
        edges.select("src", "dst", F.lit(1).alias("hops")), "paths"
    )
    # A few paths can fan out massively at a high-degree node, so repartition the frontier even when it is small.
    n_partitions = edges.sparkSession.sparkContext.defaultParallelism
    reach = 1
    while stride := _choose_stride(paths, reach):
        candidates = (
            paths.filter(F.col("hops") == reach)
            .select("src", F.col("dst").alias("via"))
            .repartition(n_partitions, "src")
            .join(
                paths.filter(F.col("hops") <= stride).withColumnRenamed("src", "via"),
                "via",
            )
            .filter(F.col("src") != F.col("dst"))
            .select("src", "dst", (F.col("hops") + reach).alias("hops"))
        )
        shortest = (
            paths.unionByName(candidates)
            .groupBy("src", "dst")
            .agg(F.min("hops").alias("hops"))
        )
        paths = paths.unionByName(
            scratch.materialize(shortest.filter(F.col("hops") > reach), "paths")
        )
        reach += stride
    return paths


def min_upstream_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """For each ``(node, label)``, return the minimum label among the node and its ancestors.

    Unlabeled nodes are excluded from the graph.
    """
    return _propagate_labels(labels, edges, until_steady="label").select(
        "node", "label"
    )


def strongly_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``component``: the minimum node ID in its strongly connected component.

    Nodes on a cycle share the same minimum ancestor and minimum descendant, so an edge whose endpoints
    differ in either is not on a cycle. Such edges are pruned until the two minima are equal for every node.
    """
    components = nodes.select("node", F.col("node").alias("component"))
    # A checkpoint would keep Spark's size estimate, which multiplies with each join until query planning stalls.
    while not (
        edges := scratch.materialize(_prune_dead_ends(edges), "links")
    ).isEmpty():
        min_labels = scratch.materialize(_min_ancestor_and_descendant(edges), "ends")
        is_resolved = F.col("ends.ancestor") == F.col("ends.descendant")
        components = components.unionByName(
            min_labels.filter(is_resolved).select(
                "node", F.col("ends.ancestor").alias("component")
            )
        )
        unresolved = min_labels.filter(~is_resolved)
        edges = edges.join(unresolved.withColumnRenamed("node", "src"), "src")
        edges = edges.join(
            unresolved.withColumnRenamed("node", "dst"), ["dst", "ends"]
        ).select("src", "dst")
        edges = scratch.materialize(edges, "links")
    return components.groupBy("node").agg(F.min("component").alias("component"))


def compute_depths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each ``node``'s ``depth``: the length of the longest path to it. The graph must be acyclic."""
    walks = _propagate_labels(
        nodes.select("node", F.lit(0).alias("label")), edges, until_steady="length"
    )
    return walks.select("node", F.col("length").cast("int").alias("depth"))


def _choose_stride(paths: DataFrame, reach: int) -> int:
    """Use candidate counts to choose how many hops to add to paths of length ``reach``; 0 if none can be extended."""
    frontier_counts = (
        paths.filter(F.col("hops") == reach).groupBy(F.col("dst").alias("src")).count()
    )
    counts_by_length = (
        paths.join(frontier_counts, "src", "left")
        .groupBy("hops")
        .agg(F.count("*"), F.zeroifnull(F.sum("count")))
    )
    length_stats = sorted(counts_by_length.collect())
    cumulative_counts = list(
        accumulate(n_candidates for _, _, n_candidates in length_stats)
    )
    budget = MAX_CANDIDATES_PER_PATH * sum(n_paths for _, n_paths, _ in length_stats)
    return (
        max(sum(n_candidates <= budget for n_candidates in cumulative_counts), 1)
        if any(cumulative_counts)
        else 0
    )


def _propagate_labels(
    labels: DataFrame, edges: DataFrame, until_steady: str
) -> DataFrame:
    """Propagate the minimum ``label`` and longest walk ``length`` until the ``until_steady`` column converges.

    Uses pointer jumping: each node tracks a ``landmark``, a node ``distance`` hops back on its walk, and receives
    its state in the first hop of an iteration. It then adopts that node's landmark, doubling the shortcut, so a
    chain of 1,000 nodes takes about ten iterations. With only one landmark per node, the work stays linear even
    when the number of reachable pairs is quadratic.
    """
    self_loops = labels.selectExpr("node AS src", "node AS dst", "0L AS hops")
    base_edges = scratch.materialize(
        self_loops.unionByName(edges.selectExpr("src", "dst", "1L AS hops")), "routes"
    )
    length_sql, distance_sql = (
        f"least({name} + hops, {_INFINITE_LENGTH}) AS {name}"
        for name in ("length", "distance")
    )
    extend_sql = f"struct({length_sql}, {distance_sql}, landmark)"
    # Drop a shortcut that cannot be extended and restart from a direct predecessor.
    restart_sql = f"struct({length_sql}, hops AS distance, src AS landmark)"
    first_hop_sql = f"CASE WHEN hops <= 1 THEN {restart_sql} WHEN distance > 0 THEN {extend_sql} END"
    previous_value = F.expr(f"min({until_steady}) FILTER (WHERE hops = 0) AS former")

    def propagate_one_hop(
        state: DataFrame, hop_edges: DataFrame, walk_sql: str
    ) -> DataFrame:
        # Join on structs, as in skew_safe_join, so that AQE can split the edges of a high-degree node.
        return (
            hop_edges.join(state, F.expr("struct(src) = struct(node)"))
            .groupBy("dst")
            .agg(
                F.min("label").alias("label"),
                F.expr(f"max({walk_sql}) AS walk"),
                previous_value,
            )
            .filter("former IS NOT NULL")
            .selectExpr("dst AS node", "label", "walk.*", "former")
        )

    state = labels.selectExpr(
        "node", "label", "0L AS length", "0L AS distance", "node AS landmark"
    )
    first_hop_edges, stale_states = base_edges, []
    while True:
        state = propagate_one_hop(state, first_hop_edges, first_hop_sql)
        for _ in range(1, HOPS_PER_PASS):
            state = propagate_one_hop(state, base_edges, extend_sql)
        state, n_changed = scratch.keep_and_count(
            state, "graph-pass", F.col(until_steady) != F.col("former")
        )
        scratch.discard(*stale_states)
        if not n_changed:
            scratch.discard(base_edges)
            return state
        stale_states = [state]
        first_hop_edges = base_edges.union(
            state.filter("distance > 1").select("landmark", "node", "distance")
        )


def _prune_dead_ends(edges: DataFrame) -> DataFrame:
    """Keep edges whose source has an in-edge and whose destination has an out-edge; no others can be on a cycle."""
    nodes_with_in_edges = edges.select(F.col("dst").alias("src")).distinct()
    nodes_with_out_edges = edges.select(F.col("src").alias("dst")).distinct()
    return skew_safe_join(
        skew_safe_join(edges, nodes_with_in_edges, ["src"]),
        nodes_with_out_edges,
        ["dst"],
    )


def _min_ancestor_and_descendant(edges: DataFrame) -> DataFrame:
    """Find each node's minimum ancestor and descendant in one traversal of the graph and a reversed copy."""

    def tag_direction(name: str, forward: bool) -> Column:
        return F.struct(F.lit(forward).alias("forward"), F.col(name).alias("id"))

    forward_edges = edges.select(
        tag_direction("src", True).alias("src"), tag_direction("dst", True).alias("dst")
    )
    reverse_edges = edges.select(
        tag_direction("dst", False).alias("src"),
        tag_direction("src", False).alias("dst"),
    )
    all_edges = forward_edges.unionByName(reverse_edges)
    nodes = all_edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    min_labels = min_upstream_labels(
        nodes.withColumn("label", F.col("node.id")), all_edges
    )
    label_pair = F.struct(
        F.min(F.when(F.col("node.forward"), F.col("label"))).alias("ancestor"),
        F.min(F.when(~F.col("node.forward"), F.col("label"))).alias("descendant"),
    )
    return (
        min_labels.groupBy(F.col("node.id").alias("id"))
        .agg(label_pair.alias("ends"))
        .withColumnRenamed("id", "node")
    )
