"""Check the pagination of recorded responses for completeness against the declared record total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.functions.expressions import once
from zoneflow.functions.json import as_integer, parse_object
from zoneflow.industry.replies import DAY_KEY, PAGE_KEY
from zoneflow.operators.graph import min_upstream_labels
from zoneflow.operators.hot_keys import transform_by_key_size
from zoneflow.operators.joins import skew_safe_join
from zoneflow.operators.keyed import latest_per_key
from zoneflow.operators.parallelism import spread_for_parsing
from zoneflow.sources.http import successful_payload
from zoneflow.sources.recorded import RESPONSE_ORDER

# Collecting the offsets and sizes of this many pages produces a row of a few megabytes.
MAX_PAGES_PER_ROW = 100_000


def get_pagination_outcomes(
    replies: DataFrame, max_pages_per_row: int = MAX_PAGES_PER_ROW
) -> DataFrame:
    """Traverse each day's pages from offset 0 as a client would, and report whether all records were received.

    The outcome is ``complete``, ``incomplete`` if pagination stops before the declared total, or
    ``failed`` if there is no valid first page.
    """
    page_stats = transform_by_key_size(
        replies,
        DAY_KEY,
        _traverse_pages_as_array,
        _traverse_pages_as_graph,
        max_pages_per_row,
    )
    is_incomplete = F.col("n_records") < F.col("declared_total")
    outcome = (
        F.when(F.col("n_pages") == 0, "failed")
        .when(is_incomplete, "incomplete")
        .otherwise("complete")
    )
    return page_stats.withColumn("outcome", outcome)


def _traverse_pages_as_array(replies: DataFrame) -> DataFrame:
    valid_page = F.when(F.col("size").isNotNull(), F.struct("page_offset", "size"))
    daily_pages = (
        _get_latest_pages(replies)
        .groupBy(*DAY_KEY)
        .agg(_declared_total(), F.sort_array(F.collect_list(valid_page)).alias("pages"))
    )

    def build_counts(n_pages: Column, n_records: Column) -> Column:
        return F.struct(
            n_pages.cast("long").alias("n_pages"),
            n_records.cast("long").alias("n_records"),
        )

    def accumulate_page(acc: Column, page: Column) -> Column:
        is_next_page = (page.page_offset == acc.n_records) & _has_more_pages(
            page.page_offset
        )
        return F.when(
            is_next_page, build_counts(acc.n_pages + 1, acc.n_records + page.size)
        ).otherwise(acc)

    page_stats = daily_pages.withColumn(
        "received",
        F.aggregate("pages", build_counts(F.lit(0), F.lit(0)), accumulate_page),
    )
    return page_stats.select(*DAY_KEY, "declared_total", "received.*")


def _traverse_pages_as_graph(replies: DataFrame) -> DataFrame:
    """Count the pages and records reachable from the first page, with an edge from each page to the next offset."""
    offset = F.col("page_offset").cast("long")
    size = F.col("size")

    def build_node(page_offset: Column) -> Column:
        return F.struct(*DAY_KEY, page_offset.alias("offset"))

    pages = scratch.materialize(_get_latest_pages(replies), "pages")
    declared_totals = pages.groupBy(*DAY_KEY).agg(_declared_total())
    candidate_pages = (
        skew_safe_join(pages, declared_totals, DAY_KEY)
        .filter(size.isNotNull() & _has_more_pages(offset))
        .withColumn("node", build_node(offset))
    )
    edges = candidate_pages.filter(size > 0).select(
        F.col("node").alias("src"), build_node(offset + size).alias("dst")
    )
    reachable_nodes = min_upstream_labels(
        candidate_pages.select("node", offset.alias("label")), edges
    ).filter(F.col("label") == 0)
    agg_exprs = F.count("*").alias("n_pages"), F.sum(size).alias("n_records")
    page_stats = (
        candidate_pages.join(reachable_nodes, "node", "left_semi")
        .groupBy(*DAY_KEY)
        .agg(*agg_exprs)
    )
    return declared_totals.join(page_stats, DAY_KEY, "left").fillna(
        0, ["n_pages", "n_records"]
    )


def _get_latest_pages(replies: DataFrame) -> DataFrame:
    """Return the latest response per page with its ``total`` and ``size``. ``size`` is null for invalid responses."""
    parsed = parse_object(
        successful_payload(), "total VARIANT, records ARRAY<STRUCT<HourUTC: STRING>>"
    )
    page_sizes = (
        spread_for_parsing(replies)
        .withColumn("parsed", once(parsed))
        .select(
            *PAGE_KEY,
            *RESPONSE_ORDER,
            F.array_size("parsed.records").alias("size"),
            as_integer(F.col("parsed.total")).alias("total"),
        )
    )
    return latest_per_key(page_sizes, PAGE_KEY, RESPONSE_ORDER)


def _declared_total() -> Column:
    is_valid_first_page = F.col("size").isNotNull() & (F.col("page_offset") == 0)
    return F.max(F.when(is_valid_first_page, F.col("total"))).alias("declared_total")


def _has_more_pages(offset: Column) -> Column:
    """Return whether a client that has received ``offset`` records would request another page."""
    return (offset == 0) | ((offset > 0) & (offset < F.col("declared_total")))
