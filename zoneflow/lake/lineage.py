"""Dataset lineage derived from the cursor store's keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.operators import graph
from zoneflow.operators.joins import skew_safe_join
from zoneflow.tables.cursors import get_current_cursors


def closure(cursor_log: DataFrame) -> DataFrame:
    """Return the lineage's transitive closure: every upstream/downstream pair with its minimum hop count."""
    paths_df = graph.shortest_paths(_links(_get_lineage_edges(cursor_log)))
    return paths_df.withColumnsRenamed(
        {"src": "upstream_name", "dst": "downstream_name", "hops": "n_hops"}
    )


def upstream_freshness(cursor_log: DataFrame) -> DataFrame:
    """Return each target dataset's oldest cursor, the oldest including its upstreams, and that cursor's dataset."""
    cursors_df = scratch.checkpoint(get_current_cursors(cursor_log))
    nodes_df = cursors_df.groupBy(F.col("to_dataset_name").alias("node")).agg(
        F.min("delta_state").alias("own_cursor")
    )
    label = F.struct(
        F.col("own_cursor").alias("effective_cursor"),
        F.col("node").alias("held_back_by"),
    )
    oldest_df = graph.min_upstream_labels(
        nodes_df.select("node", label.alias("label")),
        _links(_get_lineage_edges(cursors_df)),
    )
    return nodes_df.join(oldest_df, "node").select(
        F.col("node").alias("dataset_name"), "own_cursor", "label.*"
    )


def reload_waves(cursor_log: DataFrame) -> DataFrame:
    """Assign each dataset to the earliest ``wave`` (topological level) of a full reload where its inputs are ready.

    Datasets in a dependency cycle share a wave and form one group, named after the member that sorts first.
    """
    edges_df = scratch.materialize(_get_lineage_edges(cursor_log), "links")
    nodes_df = edges_df.select(F.explode(F.array("src", "dst")).alias("node"))
    membership_df = scratch.materialize(
        graph.strongly_connected_components(nodes_df, _links(edges_df)), "groups"
    )
    components_df = membership_df.groupBy("component").agg(
        F.count("*").alias("group_size")
    )

    component_edges_df = edges_df
    for endpoint in ("src", "dst"):
        joined_df = component_edges_df.join(
            membership_df.withColumnRenamed("node", endpoint), endpoint
        )
        component_edges_df = joined_df.withColumn(endpoint, F.col("component")).drop(
            "component"
        )
    depths_df = graph.compute_depths(
        components_df.withColumnRenamed("component", "node"),
        _links(component_edges_df).distinct(),
    )
    components_df = components_df.join(
        depths_df.withColumnsRenamed({"node": "component", "depth": "wave"}),
        "component",
    )
    return skew_safe_join(membership_df, components_df, ["component"]).select(
        F.col("node").alias("dataset_name"),
        F.col("component").alias("group_name"),
        "group_size",
        "wave",
    )


def _get_lineage_edges(cursors_df: DataFrame) -> DataFrame:
    return cursors_df.select(
        F.col("from_dataset_name").alias("src"), F.col("to_dataset_name").alias("dst")
    ).distinct()


def _links(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, since a dataset that keeps its name across zones does not depend on itself."""
    return edges_df.filter(F.col("src") != F.col("dst"))
