import itertools
import math
import random
from datetime import datetime, timedelta
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, assert_tables_equal, to_sorted_rows
from zoneflow import scratch
from zoneflow.functions.times import as_utc
from zoneflow.operators import changes, graph, metadata, ordered
from zoneflow.operators.chain import Step, apply_steps
from zoneflow.operators.columns import (
    GeneratedColumn,
    conform,
    validate_generated,
    with_generated,
)
from zoneflow.operators.history import build_version_history
from zoneflow.operators.keyed import latest_per_key, upsert
from zoneflow.operators.merge import AmbiguousMergeError, merge_into

DOUBLED_COLUMN = GeneratedColumn("doubled", "int", "n * 2")


@pytest.fixture
def sequences(frame):
    """Return rows with a hot key, a null key, unique sort positions (one null) and some null values."""
    rng = random.Random(1)
    keys = ["hot"] * 5 + ["a", None]
    values = [None, *range(-20, 20)]
    rows = [(rng.choice(keys), position, rng.choice(values)) for position in range(300)]
    return frame(
        [*rows, ("hot", None, 1), ("single", 5, 5)], "key string, place int, value int"
    )


def test_latest_per_key_returns_whole_row_including_nulls(frame):
    df = frame(
        [("a", 1, "old"), ("a", 2, None), (None, 1, "x")],
        "key string, version int, value string",
    )
    assert_rows_equal(
        latest_per_key(df, ["key"], ["version"], count_as="n"),
        [("a", 2, None, 2), (None, 1, "x", 1)],
    )


def test_latest_per_key_breaks_ties_deterministically(frame):
    for values in itertools.permutations("xyz"):
        df = frame(
            [("a", 1, value) for value in values],
            "key string, version int, `the.value` string",
        )
        assert_rows_equal(latest_per_key(df, ["key"], ["version"]), [("a", 1, "z")])


def test_latest_per_key_preserves_non_orderable_columns(frame):
    df = frame(
        [("a", 1, {"x": 1}), ("a", 2, {"y": 2})],
        "key string, version int, value map<string,int>",
    )
    assert_rows_equal(latest_per_key(df, ["key"], ["version"]), [("a", 2, [("y", 2)])])


@pytest.mark.parametrize(
    ("keep_newer", "winner"), [(False, ("a", 1)), (True, ("a", 5))]
)
def test_upsert_overwrites_newer_rows_unless_keep_newer_is_set(
    frame, keep_newer, winner
):
    target_df, batch_df = (
        frame(rows, "key string, version int")
        for rows in ([("a", 5), ("b", 5)], [("a", 1), ("c", 1)])
    )
    assert_rows_equal(
        upsert(target_df, batch_df, ["key"], ["version"], keep_newer),
        [winner, ("b", 5), ("c", 1)],
    )


@pytest.mark.parametrize("on", [["id"], "target.id = source.id"])
def test_merge_updates_and_inserts_without_matching_null_keys(frame, on):
    target_df = frame(
        [(1, 10, "kept"), (2, 20, "kept"), (None, 30, "kept")],
        "id int, n int, note string",
    )
    source_df = frame([(1, 5), (3, 6), (3, 7), (None, 8)], "id int, n int")
    update_exprs = {"n": "target.n + source.n"}
    insert_exprs = {"id": "source.id", "n": F.col("source.n")}
    merged_df = merge_into(target_df, source_df, on, update_exprs, insert_exprs)
    expected_existing = [(1, 15, "kept"), (2, 20, "kept"), (None, 30, "kept")]
    assert_rows_equal(
        merged_df, [*expected_existing, (3, 6, None), (3, 7, None), (None, 8, None)]
    )


@pytest.mark.parametrize("on", [["id"], "target.id = source.id"])
def test_merge_rejects_ambiguous_matches_and_unknown_columns(frame, on):
    unique_df = frame([(1,)], "id int")
    duplicates_df = frame([(1,), (1,)], "id int")
    with pytest.raises(AmbiguousMergeError):
        merge_into(unique_df, duplicates_df, on, {}, {})
    with pytest.raises(ValueError, match="colour"):
        merge_into(unique_df, unique_df, on, {"colour": "1"}, {})
    assert_rows_equal(merge_into(duplicates_df, unique_df, on, {}, {}), [(1,), (1,)])


def test_repeat_rows_produces_exact_counts_across_chunks(frame):
    counts = {
        "none": 0,
        "negative": -1,
        "one": 1,
        "full chunk": 4,
        "over": 5,
        "two chunks": 8,
        "many": 23,
    }
    repeated_df = changes.repeat_rows(
        frame(counts.items(), "name string, n bigint"), "n", chunk=4
    )
    assert_rows_equal(
        repeated_df, [(name,) for name, n in counts.items() for _ in range(n)]
    )


def test_compute_upsert_changes_emits_only_inserts_and_changed_rows(frame):
    target_df = frame(
        [("same", 1), ("changed", 1), ("nulled", 1)], "key string, value int"
    )
    rows = [(1, "same", 1), (1, "changed", 2), (2, "changed", 1)]
    rows += [(2, "nulled", None), (2, "new", None), (3, "new", None)]
    commits_df = frame(rows, "commit_version bigint, key string, value int").withColumn(
        "commit_timestamp", F.now()
    )
    assert_rows_equal(
        changes.compute_upsert_changes(target_df, commits_df, ["key"]).drop(
            "commit_timestamp"
        ),
        [
            (1, "update_preimage", "changed", 1),
            (1, "update_postimage", "changed", 2),
            (2, "update_preimage", "changed", 2),
            (2, "update_postimage", "changed", 1),
            (2, "update_preimage", "nulled", 1),
            (2, "update_postimage", "nulled", None),
            (2, "insert", "new", None),
        ],
    )


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_blocked_windows_match_native_window_functions(sequences, block_size):
    block = F.floor(F.col("place") / block_size)
    window_spec = Window.partitionBy("key").orderBy("place")
    lagged_df = sequences.withColumn(
        "previous", F.lag(F.struct("value")).over(window_spec)
    )
    assert to_sorted_rows(
        ordered.with_previous(sequences, ["key"], block, ["place"], ["value"])
    ) == to_sorted_rows(lagged_df)

    is_increase = F.col("value") > F.col("previous.value")
    filtered_df = ordered.with_previous(
        sequences, ["key"], block, ["place"], ["value"], keep=is_increase
    )
    assert to_sorted_rows(filtered_df) == to_sorted_rows(lagged_df.filter(is_increase))

    amount = F.zeroifnull("value")
    totals_df = ordered.with_running_total(
        sequences, ["key"], block, ["place"], amount, "total"
    )
    assert_tables_equal(
        totals_df, sequences.withColumn("total", F.sum(amount).over(window_spec))
    )


def test_values_at_ranks_match_sorted_list(sequences):
    ranks = {
        "least": lambda n: F.lit(1),
        "high": lambda n: F.ceil(n * 95 / 100),
        "greatest": lambda n: n,
    }
    actual_df = ordered.values_at_ranks(
        sequences, ["key"], ordered.magnitude_block("value"), "value", ranks
    )
    rows = to_sorted_rows(sequences.dropna(subset="value"))
    expected = []
    for key in {key for key, _, _ in rows}:
        values = sorted(value for row_key, _, value in rows if row_key == key)
        expected.append(
            (key, values[0], values[math.ceil(len(values) * 95 / 100) - 1], values[-1])
        )
    assert_rows_equal(actual_df, expected)


def test_graph_operators_match_breadth_first_search(frame):
    rng, nodes = random.Random(3), range(30)
    edges = {tuple(rng.sample(nodes, 2)) for _ in range(36)} | {(28, 29), (29, 28)}
    hops = {(node, node): 0 for node in nodes}
    for distance in nodes:
        frontier = [pair for pair, n in hops.items() if n == distance]
        reached = [
            (start, dst) for start, end in frontier for src, dst in edges if src == end
        ]
        hops = dict.fromkeys(reached, distance + 1) | hops

    edges_df = frame(edges, "src int, dst int")
    nodes_df = frame([(node,) for node in nodes], "node int")
    assert_rows_equal(
        graph.shortest_paths(edges_df), [(*pair, n) for pair, n in hops.items() if n]
    )
    components = [
        (
            node,
            min(
                other
                for other in nodes
                if {(node, other), (other, node)} <= hops.keys()
            ),
        )
        for node in nodes
    ]
    assert_rows_equal(
        graph.strongly_connected_components(nodes_df, edges_df), components
    )


def test_compute_depths_uses_longest_path(frame):
    edges_df = frame([*itertools.pairwise(range(8)), (0, 7)], "src int, dst int")
    nodes_df = frame([(node,) for node in range(9)], "node int")
    assert_rows_equal(
        graph.compute_depths(nodes_df, edges_df),
        [(node, node % 8) for node in range(9)],
    )


def test_compute_depths_converges_quickly_on_long_chain_with_shared_root(spark):
    nodes_df = spark.range(400).toDF("node")
    chain_df = nodes_df.filter("node > 1").selectExpr("node - 1 AS src", "node AS dst")
    edges_df = chain_df.union(nodes_df.filter("node > 0").selectExpr("0L", "node"))
    with mock.patch.object(
        scratch, "keep_and_count", wraps=scratch.keep_and_count
    ) as materialize_spy:
        assert_rows_equal(
            graph.compute_depths(nodes_df, edges_df),
            [(node, node) for node in range(400)],
        )
    assert materialize_spy.call_count <= 12


def test_shortest_paths_uses_single_hop_stride_on_cyclic_star_graph(spark):
    spokes_df = spark.range(1, 41)
    edges_df = spokes_df.selectExpr("id AS src", "0L AS dst").union(
        spokes_df.selectExpr("0L", "id")
    )
    paths_df = graph.shortest_paths(edges_df)
    assert_rows_equal(paths_df.groupBy("hops").count(), [(1, 2 * 40), (2, 40 * 39)])
    assert graph._choose_stride(paths_df, reach=2) == 1


def test_graph_operators_handle_empty_graph(frame):
    nodes_df = frame([], "node int")
    edges_df = frame([], "src int, dst int")
    assert graph.shortest_paths(edges_df).isEmpty()
    assert graph.compute_depths(nodes_df, edges_df).isEmpty()
    assert graph.strongly_connected_components(nodes_df, edges_df).isEmpty()


@pytest.mark.parametrize("max_rows_per_key", [100, 1000])
def test_version_history_matches_reference_with_and_without_hot_keys(
    frame, max_rows_per_key
):
    rng = random.Random(2)
    timestamps = [
        None,
        *(as_utc("2024-01-01") + timedelta(seconds=20 * n) for n in range(90)),
    ]
    keys = ["hot"] * 4 + ["a", None]
    values = [None, 1]
    rows = [
        (rng.choice(keys), rng.choice(timestamps), arrival, rng.choice(values))
        for arrival in range(300)
    ]
    expected = []
    for key in ("hot", "a", None):
        latest_value_by_ts = {
            ts: value for row_key, ts, _, value in rows if row_key == key
        }
        runs = itertools.groupby(
            sorted(latest_value_by_ts, key=timestamps.index), latest_value_by_ts.get
        )
        starts = [next(run) for _, run in runs]
        intervals = enumerate(itertools.pairwise([*starts, None]), start=1)
        expected += [
            (key, version_no, latest_value_by_ts[start], start, end)
            for version_no, (start, end) in intervals
        ]
    df = frame(rows, "key string, valid_from timestamp, arrival int, value int")
    assert_rows_equal(
        build_version_history(df, ["key"], ["value"], "arrival", max_rows_per_key),
        expected,
    )


def test_conform_renames_and_drops_columns_and_adds_audit_timestamp(frame):
    conformed_df = conform(
        frame([(1, 2)], "`a b` int, day int"),
        {"a b": "a_b"},
        ["day"],
        datetime(2024, 1, 1),
    )
    assert conformed_df.columns == ["a_b", "dwh_updated_timestamp"]
    assert_rows_equal(conformed_df, [(1, as_utc("2024-01-01"))])


def test_supplied_value_must_match_generated_column_expression(frame):
    df = frame([(1, 2), (2, None), (3, 7), (None, 0)], "n int, doubled int")
    assert_rows_equal(
        with_generated(df.filter("n < 3"), [DOUBLED_COLUMN]), [(1, 2), (2, 4)]
    )
    with pytest.raises(Exception, match="doubled contradicts its rule: 7"):
        with_generated(df.filter("n = 3"), [DOUBLED_COLUMN]).collect()
    expected = [
        (1, 2, "matched", 2),
        (2, 4, "filled", None),
        (3, 6, "conflict", 7),
        (None, None, "conflict", 0),
    ]
    assert_rows_equal(validate_generated(df, [DOUBLED_COLUMN]), expected)


def test_set_metadata_nests_previous_versions_without_mutating_input(frame):
    input_metadata = {"zone": "bronze"}
    df = metadata.set_metadata_many(
        frame([(1, 2)], "a int, b int"), {"a": input_metadata, "b": input_metadata}
    )
    df = metadata.set_metadata(df, "a", {"unit": "kWh"})
    assert input_metadata == {"zone": "bronze"}
    assert metadata.get_metadata(df, "b") == {"zone": "bronze", "source_meta_data": {}}
    assert metadata.get_metadata(df, "a") == {
        "unit": "kWh",
        "source_meta_data": metadata.get_metadata(df, "b"),
    }


def test_schema_export_round_trips(frame):
    df = metadata.set_metadata(
        frame([], "a decimal(18,3), b array<struct<c: date>>"), "a", {"unit": "kWh"}
    )
    assert metadata.import_schema(metadata.export_schema(df)) == df.schema
    with pytest.raises(ValueError, match="yaml"):
        metadata.export_schema(df, "yaml")


def scaled(rows, factor, offset=0):
    return rows.withColumn("n", F.col("n") * factor + offset)


def test_steps_run_in_order_with_their_own_arguments(frame):
    steps = [Step(scaled, factor=2, offset=1), Step(scaled, factor=10)]
    assert_rows_equal(apply_steps(frame([(1,)], "n int"), steps), [(30,)])


@pytest.mark.parametrize(
    ("arguments", "named"), [({}, "factor"), ({"factor": 1, "colour": 2}, "colour")]
)
def test_step_rejects_missing_and_unknown_arguments(arguments, named):
    with pytest.raises(TypeError, match=named):
        Step(scaled, **arguments)
