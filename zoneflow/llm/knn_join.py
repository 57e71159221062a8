"""Exact top-k inner product search using a Voronoi-partitioned kNN join (Lu, Shen, Chen and Ooi, 2012).

Adding one dimension maps all vectors onto a sphere, where a higher inner product means a shorter distance. Queries
and data are then partitioned into cells by nearest pivot. Per-cell summaries bound the distance from a query cell
to its nearest neighbours, so each data row is replicated only to the query blocks that may need it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from zoneflow import scratch
from zoneflow.llm.batches import sizes_to_offsets, to_contiguous_array
from zoneflow.llm.frames import hash_bucket, choose_group_count
from zoneflow.session import ship_package

# Margin added to the pruning bounds, well above the floating-point error of a distance on the unit sphere.
SLACK = 1e-6
SCORES_AT_ONCE = 1 << 21

_ANSWER_KEY = "query_id long, version long, vec_id long"


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    n_pivots: int = 256,
    queries_per_block: int = 8192,
    rows_per_block: int = 32768,
) -> DataFrame:
    """Return the top ``k`` data rows by inner product for each query, as ``query_id, rank, vec_id, score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``. Scores are longs if both embeddings are integral,
    otherwise doubles. Ties go to the smaller id, and a query with fewer than ``k`` candidates returns them all.
    Rows with the query's own id are excluded. Duplicate data rows count separately; queries are deduplicated.
    Rows with a null id or vector, or a null or non-finite component, are dropped. Short vectors are zero-padded.

    Only ``n_pivots`` vectors and ``k + 2`` summary rows per pivot are collected to the driver.
    """
    ship_package(data.sparkSession)
    component_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, data)
    ]
    is_integral = all(isinstance(dtype, IntegralType) for dtype in component_types)
    element_type = "long" if is_integral else "double"
    queries, data = _filter_valid_vectors(
        queries, element_type
    ).distinct(), _filter_valid_vectors(data, element_type)

    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    n_rows, n_dims, radius = data.agg(
        F.count("*"), F.max(F.size("embedding")), F.sqrt(F.max(squared_norm))
    ).first()
    sample = (
        data.orderBy(F.xxhash64("vec_id", "embedding"))
        .limit(n_pivots)
        .toArrow()["embedding"]
    )
    pivots = np.unique(
        _project_to_unit_sphere(sample, n_dims or 0, radius or 1.0), axis=0
    )
    data = scratch.materialize(_assign_cells(data, pivots, radius or 1.0), "knn-data")
    queries = scratch.materialize(_assign_cells(queries, pivots, None), "knn-queries")

    cell_sizes, needed_from = _compute_pruning_bounds(queries, data, pivots, k)
    # Order queries by cell and split them into blocks, so a skewed cell spans several blocks.
    offsets = sizes_to_offsets(cell_sizes)
    slot = F.lit(offsets)[F.col("cell")] + hash_bucket(
        F.lit(cell_sizes)[F.col("cell")], "vec_id", "embedding"
    )
    n_slices = choose_group_count(data, n_rows, rows_per_block)
    query_blocks = queries.select(
        F.floor(slot / queries_per_block).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_slices - 1))).alias(
            "slice"
        ),
        F.col("vec_id").alias("query_id"),
        F.xxhash64("embedding").alias("version"),
        "embedding",
    )
    data_slices = data.withColumn("slice", hash_bucket(n_slices, "vec_id", "embedding"))
    candidates = (
        query_blocks.groupBy("block", "slice")
        .cogroup(
            _replicated(data_slices, needed_from, offsets, queries_per_block).groupBy(
                "block", "slice"
            )
        )
        .applyInArrow(
            lambda left, right: _compute_block_top_k(left, right, k),
            f"{_ANSWER_KEY}, score {element_type}",
        )
    )
    rank_window = Window.partitionBy("query_id", "version").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = candidates.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame, number: str) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{number}>")
    )
    return vectors.filter(
        F.isnotnull("vec_id")
        & F.forall("embedding", lambda x: F.abs(x.cast("double")) < np.inf)
    )


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the longest vector or ``min_width``, whichever is larger."""
    values = to_contiguous_array(vectors).flatten().to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _project_to_unit_sphere(
    vectors: pa.Array | pa.ChunkedArray, n_dims: int, radius: float | None
) -> np.ndarray:
    """Project vectors onto the unit sphere in ``n_dims + 1`` dimensions.

    For data vectors, ``radius`` is an upper bound on the norm. For queries, pass ``None``: they are normalised and
    their extra coordinate is zero.
    """
    points = _to_padded_matrix(vectors, n_dims)[:, :n_dims].astype(np.float64)
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    if radius is None:
        return np.hstack([points / np.where(norms > 0, norms, 1), np.zeros_like(norms)])
    return np.hstack(
        [points / radius, np.sqrt(np.maximum(1 - (norms / radius) ** 2, 0))]
    )


def _compute_pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _assign_cells(df: DataFrame, pivots: np.ndarray, radius: float | None) -> DataFrame:
    """Add ``cell`` (the index of the nearest pivot) and the ``distance`` to it. With no pivots, return no rows."""

    def assign_nearest_pivot(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(pivots):
                distances = _compute_pivot_distances(
                    _project_to_unit_sphere(
                        batch["embedding"], pivots.shape[1] - 1, radius
                    ),
                    pivots,
                )
                with_cell = batch.append_column(
                    "cell", pa.array(distances.argmin(axis=1), pa.int32())
                )
                yield with_cell.append_column(
                    "distance", pa.array(distances.min(axis=1))
                )

    return df.mapInArrow(
        assign_nearest_pivot, f"{df.schema.toDDL()}, cell int, distance double"
    )


def _compute_pruning_bounds(
    queries: DataFrame, data: DataFrame, pivots: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each query cell and a distance lower bound for each (query cell, data cell) pair.

    A data row that is closer to its own pivot than the bound can be pruned for that query cell.
    """
    distance_rank = F.row_number().over(
        Window.partitionBy("cell").orderBy("distance", "vec_id")
    )
    closest_rows = data.select(
        "cell", "distance", "vec_id", distance_rank.alias("rank")
    ).filter(F.col("rank") <= k + 1)
    cells, distances, ids, _ = (
        column.to_numpy() for column in closest_rows.toArrow().columns
    )
    pivot_distances = _compute_pivot_distances(pivots, pivots)
    cell_sizes = np.zeros(len(pivots), np.int64)
    lower_bounds = np.full(pivot_distances.shape, np.inf)
    for cell, size, cell_radius in (
        queries.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        upper_bounds = cell_radius + pivot_distances[cell, cells] + distances
        order = np.argsort(upper_bounds)
        # One of the nearest ids may be the query's own, so the search radius must cover k + 1 distinct ids.
        nearest = order[np.sort(np.unique(ids[order], return_index=True)[1])]
        search_radius = upper_bounds[nearest[k]] if len(nearest) > k else np.inf
        cell_sizes[cell], lower_bounds[cell] = (
            size,
            pivot_distances[cell] - cell_radius - search_radius - SLACK,
        )
    return cell_sizes, lower_bounds


def _replicated(
    data: DataFrame,
    needed_from: np.ndarray,
    offsets: np.ndarray,
    queries_per_block: int,
) -> DataFrame:
    """Replicate each data row to every query ``block`` that may need it, based on the ``needed_from`` lower bounds."""

    def replicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch["cell"].to_numpy()
            distances = batch["distance"].to_numpy()
            for block, start in enumerate(range(0, offsets[-1], queries_per_block)):
                in_block = (offsets[:-1] < start + queries_per_block) & (
                    offsets[1:] > start
                )
                candidates = batch.filter(
                    distances >= needed_from[in_block].min(axis=0)[cells]
                )
                yield candidates.append_column(
                    "block", pa.array(np.full(len(candidates), block, np.int64))
                )

    return data.mapInArrow(replicate, f"{data.schema.toDDL()}, block long")


def _compute_block_top_k(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` rows of one data slice for each query in one block."""
    data = data.sort_by("vec_id")
    ids = data["vec_id"].to_numpy()
    query_ids = queries["query_id"].to_numpy()
    vectors = _to_padded_matrix(data["embedding"])
    query_vectors = _to_padded_matrix(queries["embedding"], vectors.shape[1])[
        :, : vectors.shape[1]
    ]
    score_dtype = vectors.dtype
    # Matrix multiplication is much faster on doubles than on integers, and is exact for integers below 2**53.
    if (
        float(np.abs(query_vectors).max(initial=0))
        * float(np.abs(vectors).max(initial=0))
        * vectors.shape[1]
        < 2**53
    ):
        query_vectors = query_vectors.astype(np.float64)
        vectors = vectors.astype(np.float64)
    min_score = -np.inf if vectors.dtype.kind == "f" else np.iinfo(np.int64).min

    matches = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, vectors.dtype))
    ]
    batch_size = max(1, SCORES_AT_ONCE // max(len(ids), 1))
    for start in range(0, len(query_vectors) if len(ids) else 0, batch_size):
        is_candidate = query_ids[start : start + batch_size, None] != ids
        scores = np.where(
            is_candidate,
            query_vectors[start : start + batch_size] @ vectors.T,
            min_score,
        )
        kth_score = np.partition(scores, -min(k, len(ids)), axis=1)[
            :, [-min(k, len(ids))]
        ]
        above = scores > kth_score
        tied = (scores == kth_score) & is_candidate
        rows, columns = np.nonzero(
            above | tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
        )
        matches.append((start + rows, columns, scores[rows, columns]))
    rows, columns, scores = map(np.concatenate, zip(*matches, strict=True))
    top_k = (
        queries.select(["query_id", "version"])
        .take(rows)
        .append_column("vec_id", pa.array(ids[columns]))
    )
    return top_k.append_column("score", pa.array(scores.astype(score_dtype)))
