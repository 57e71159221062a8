import math

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from zoneflow.llm import knn_join
from zoneflow.llm.knn_join import top_inner_products


def brute_force_top_k(queries, data, k):
    def filter_valid(rows):
        non_null = [
            (vec_id, vec)
            for vec_id, vec in rows
            if vec_id is not None and vec is not None
        ]
        return [
            (vec_id, tuple(vec))
            for vec_id, vec in non_null
            if all(x is not None and math.isfinite(x) for x in vec)
        ]

    results = []
    for query_id, query in set(filter_valid(queries)):
        candidates = [
            (vec_id, vec) for vec_id, vec in filter_valid(data) if vec_id != query_id
        ]
        scores = [
            (-sum(a * b for a, b in zip(query, vec)), vec_id)
            for vec_id, vec in candidates
        ]
        results += [
            (query_id, rank, vec_id, 0 - score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def make_clustered_vectors():
    rng = np.random.default_rng(3)
    centroids = 1000 * np.vstack([np.eye(4, dtype=int), -np.eye(4, dtype=int)])
    return [
        (vec_id, (centroids[vec_id % 8] + rng.integers(-3, 4, 4)).tolist())
        for vec_id in range(800)
    ]


@pytest.mark.parametrize("scale", [1, 10**8 + 1])
def test_top_k_is_exact_with_ties_skew_and_mixed_norms(frame, scale):
    rng = np.random.default_rng(4)
    rows = [
        (vec_id, (rng.integers(-3, 4, 5) * rng.integers(1, 4) * scale).tolist())
        for vec_id in range(300)
    ]
    rows += [(vec_id, [2 * scale] * 5) for vec_id in range(300, 450)] + [(450, [0] * 5)]
    schema = "vec_id long, embedding array<long>"
    result = top_inner_products(
        frame(rows[::5], schema), frame(rows, schema), 7, 12, 16, 40
    )
    assert_rows_equal(result, brute_force_top_k(rows[::5], rows, 7))


def test_pruning_limits_replication_across_query_blocks(frame, monkeypatch):
    replicated, replicate = [], knn_join._replicated
    monkeypatch.setattr(
        knn_join,
        "_replicated",
        lambda *args: replicated.append(replicate(*args)) or replicated[-1],
    )
    rows = make_clustered_vectors()
    schema = "vec_id long, embedding array<int>"
    result = top_inner_products(
        frame(rows[:160], schema),
        frame(rows, schema),
        5,
        n_pivots=64,
        queries_per_block=20,
    )
    assert_rows_equal(result, brute_force_top_k(rows[:160], rows, 5))
    assert replicated[0].count() < 8 * len(rows) / 2


def test_skips_invalid_rows_and_handles_duplicates_and_mixed_dimensions(frame):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [0.5, 0.25]),
        (3, []),
        (None, [9.0, 9.0]),
        (4, None),
    ]
    rows += [
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (8, [1.0, 1.0, 4.0]),
    ]
    vectors = frame(rows, "vec_id long, embedding array<double>").selectExpr(
        "*", "'x' AS cell", "'y' AS score"
    )
    expected = [
        (*neighbor[:3], float(neighbor[3]))
        for neighbor in brute_force_top_k(rows, rows, 10)
    ]
    assert_rows_equal(top_inner_products(vectors, vectors), expected)


def test_empty_queries_or_data_return_no_neighbors(frame):
    vectors = frame([(1, [1.0]), (2, [2.0])], "vec_id long, embedding array<float>")
    assert top_inner_products(vectors.limit(0), vectors).isEmpty()
    assert top_inner_products(vectors, vectors.limit(0)).isEmpty()
