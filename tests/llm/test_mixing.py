from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.llm.corpora import assert_columns_preserved, documents, make_edge_case_rows
from zoneflow.llm import cube
from zoneflow.llm.mixing import cyclic_weights, mix_sources, plan_mix

WEIGHTS_SCHEMA = "source string, weight int"


@pytest.mark.parametrize(
    "sizes", [np.arange(500) ** 2, np.full(500, 7), np.array([10**6] + [3] * 499)]
)
def test_flight_phase_preserves_totals_and_leaves_few_units_for_landing_phase(sizes):
    rng = np.random.default_rng(1)
    probs = rng.random(500)
    flight_probs = cube.run_flight_phase(probs, sizes, rng)
    assert (flight_probs.sum(), flight_probs @ sizes) == pytest.approx(
        (probs.sum(), probs @ sizes)
    )
    assert np.count_nonzero(flight_probs % 1) <= cube.N_LANDING_UNITS
    selected = cube.run_landing_phase(flight_probs, sizes)
    assert set(selected) == {0, 1} and abs(selected.sum() - probs.sum()) <= 1


def test_flight_phase_preserves_inclusion_probabilities():
    rng = np.random.default_rng(2)
    probs = np.linspace(0.1, 0.9, 120)
    sizes = rng.integers(1, 1000, 120)
    assert np.mean(
        [cube.run_flight_phase(probs, sizes, rng) for _ in range(250)], axis=0
    ) == pytest.approx(probs, abs=0.12)


def test_draw_relaxes_count_constraint_for_oversized_unit():
    probs = np.full(60, 0.5)
    sizes = np.array([2000, *range(50, 109)])
    assert (
        abs(
            (cube.draw(probs, sizes, np.random.default_rng(3), tolerance=10) - probs)
            @ sizes
        )
        <= 10
    )


def test_weights_cycle_over_sources_in_code_point_order_with_null_last(spark):
    docs = documents(
        spark,
        [(1, "", source) for source in ("é", None, "a", "", "Z", "a10", "a2", "a")],
    )
    expected = [
        ("", 5.0),
        ("Z", 2.0),
        ("a", 1.0),
        ("a10", 5.0),
        ("a2", 2.0),
        ("é", 1.0),
        (None, 5.0),
    ]
    assert_rows_equal(cyclic_weights(docs, (5, 2, 1)), expected)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark, frame):
    sizes = {
        "tiny": 10,
        "small": 140,
        "large": 600,
        None: 200,
        "wordless": 0,
        "unweighed": 50,
    }
    docs = documents(
        spark, [(1, "word " * size, source) for source, size in sizes.items()]
    )
    weights = frame(
        [("tiny", 5), ("small", 3), ("large", 1), (None, 1), ("wordless", 2)],
        WEIGHTS_SCHEMA,
    )
    targets = dict(to_sorted_rows(plan_mix(docs, weights).select("source", "target")))
    assert targets == {
        "tiny": 20,
        "small": 280,
        "large": 350,
        None: 350,
        "wordless": 0,
        "unweighed": 0,
    }


def test_multilevel_sampling_of_skewed_source_meets_targets_regardless_of_partitioning(
    spark, frame
):
    rows = [
        (doc_id, "w " * (doc_id * 37 % 211), "hot" if doc_id % 3 else f"s{doc_id % 2}")
        for doc_id in range(1500)
    ]
    rows += [(7, "equal rows", "hot")] * 200
    weights = frame([("hot", 2), ("s0", 1), ("s1", 1)], WEIGHTS_SCHEMA)
    plans = [
        plan_mix(documents(spark, rows, n), weights, units_per_block=64) for n in (2, 7)
    ]
    assert to_sorted_rows(plans[0].select("doc_id", "copies")) == to_sorted_rows(
        plans[1].select("doc_id", "copies")
    )
    agg_exprs = F.sum(F.col("copies") * F.col("size")), F.sum("copies"), F.count("*")
    totals = plans[0].groupBy("source", "target", "source_size").agg(*agg_exprs)
    for _, target, source_size, n_words, n_sampled, n_docs in totals.collect():
        assert (
            abs(n_words - target) <= 105
            and abs(n_sampled - n_docs * target / source_size) <= 1.001
        )


def test_copies_are_distributed_evenly_across_duplicate_rows(
    spark, frame, without_broadcasts
):
    docs = documents(spark, [(None, "equal rows")] * 1000, n_partitions=5)
    plan = plan_mix(docs, frame([("web", 1)], WEIGHTS_SCHEMA), total_epochs=1.25)
    assert_rows_equal(plan.groupBy("copies").count(), [(1, 750), (2, 250)])


def test_mix_handles_edge_case_rows_and_matches_plan(spark):
    docs = documents(spark, make_edge_case_rows())
    weights = cyclic_weights(docs, (5, 2, 1))
    plan = plan_mix(docs, weights, 1.5)
    assert_columns_preserved(plan, docs, ["size", "source_size", "target", "copies"])
    plan_rows = to_sorted_rows(plan.select("doc_id", "text", "size", "copies"))
    assert len(plan_rows) == len(make_edge_case_rows())
    assert all(
        size == len((text or "").split()) and 0 <= copies <= 2
        for _, text, size, copies in plan_rows
    )
    mixed = mix_sources(docs, weights, 1.5)
    assert mixed.columns == docs.columns
    assert Counter(to_sorted_rows(mixed.select("doc_id", "text"))) == Counter(
        row[:2] for row in plan_rows for _ in range(row[3])
    )


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, cyclic_weights(docs, (1,))).isEmpty()
