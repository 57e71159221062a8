from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.stops import (
    INJECTED_FAILURE_MESSAGE,
    failing,
    fail_first_task_attempt,
    stopped_at,
)
from zoneflow.functions.times import as_utc
from zoneflow.operators.changes import live_rows
from zoneflow.operators.columns import GeneratedColumn
from zoneflow.operators.merge import AmbiguousMergeError
from zoneflow.tables.changes import LoadFeed, TrackedTable, upsert_with_changes
from zoneflow.tables.feed import ChangeFeed
from zoneflow.tables.keyed import KeyedTable, RangePartitionedTable
from zoneflow.tables.loads import LoadTable, VersionedTable
from zoneflow.tables.snapshot import SnapshotTable
from zoneflow.tables.table import InterruptedWriteError, SchemaMismatchError, Table

DECADE_COLUMN = GeneratedColumn("decade", "bigint", "id div 10")
MONDAY = as_utc("2024-01-01")
TUESDAY = as_utc("2024-01-02")


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "a table")


@pytest.fixture
def rows(frame):
    return lambda *values: frame(values, "id int, value string")


def list_data_files(table):
    return set(Path(table.data_path).rglob("*.parquet"))


def test_first_write_defines_schema_partitioning_and_generated_columns(
    spark, path, rows
):
    table = Table(spark, path, ["decade"], [DECADE_COLUMN])
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.create_if_absent(rows().schema)
    assert not Table(spark, path).create_if_absent(rows().drop("value").schema)
    assert table.read().dtypes == [
        ("id", "int"),
        ("value", "string"),
        ("decade", "bigint"),
    ]

    Table(spark, path).append(rows((15, "a"), (None, "b")).select("value", "id"))
    assert_rows_equal(table.read(), [(15, "a", 1), (None, "b", None)])
    assert table.partition_values("decade") == {"1", None}


def test_schema_mismatch_rejects_batch_and_lists_all_mismatched_columns(
    spark, path, rows, frame
):
    table = Table(spark, path)
    table.append(rows((1, "a")))
    with pytest.raises(
        SchemaMismatchError,
        match="value is missing; id is string instead of int; extra is not in",
    ):
        table.overwrite(frame([("1", 2)], "id string, extra int"))
    assert_rows_equal(table.read(), [(1, "a")])


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(
    spark, path, rows, setting
):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table = Table(spark, path, ["value"])
    table.overwrite(rows((1, "old")))
    table.overwrite(rows((2, "007"), (3, "a/b=c%")))
    assert_rows_equal(table.read(), [(2, "007"), (3, "a/b=c%")])
    assert_rows_equal(
        table.read_partitions("value", {"a/b=c%", "old"}), [(3, "a/b=c%")]
    )


@pytest.mark.parametrize("partition_by", [[], ["id"]])
def test_overwrite_can_read_from_target_and_preserves_data_on_failure(
    spark, path, rows, partition_by
):
    table = Table(spark, path, partition_by)
    table.append(rows((1, "a"), (2, "b")))
    table.overwrite(table.read().filter("id = 2"))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.overwrite(failing(table.read(), "value"))
    assert_rows_equal(table.read(), [(2, "b")])


def test_snapshot_overwrite_is_atomic_and_accepts_empty_input(spark, path, rows):
    table = SnapshotTable(spark, path)
    table.overwrite(rows((1, "a"), (2, "b")))
    table.overwrite(table.read().filter("id = 2"))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.overwrite(failing(rows((3, "c")), "value"))
    assert_rows_equal(table.read(), [(2, "b")])
    table.overwrite(table.read().filter("id = 3"))
    assert_rows_equal(table.read(), [])


def test_retried_load_replaces_previous_attempt_in_all_partitions(spark, path, rows):
    table = LoadTable(spark, path, ["decade"], [DECADE_COLUMN])
    table.write_load(rows((1, "other load")), "first")
    table.write_load(rows((1, "attempt"), (11, "attempt")), "second")
    table.write_load(rows((21, "repeat")), "second")
    assert_rows_equal(
        table.read(), [(1, "other load", "first", 0), (21, "repeat", "second", 2)]
    )
    with pytest.raises(ValueError, match="load id"):
        table.write_load(rows(), "../elsewhere")


def test_append_once_skips_completed_load_but_not_failed_load(spark, path, rows):
    table = LoadTable(spark, path)
    assert table.append_once(rows((1, "a")), "a") == "created"
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.append_once(failing(rows((2, "b")), "value"), "b")
    assert table.append_once(rows((2, "b")), "b") == "appended"
    assert table.append_once(rows((3, "c")), "b") == "replayed"
    assert_rows_equal(table.read().select("id"), [(1,), (2,)])


def test_copy_on_write_and_versioned_upserts_produce_same_rows(spark, tmp_path, rows):
    keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), ["id"], DECADE_COLUMN)
    versioned_table = VersionedTable(spark, str(tmp_path / "versioned"), ["id"])
    batches = [
        rows((1, "b"), (1, "a"), (2, "a"), (11, "a")),
        rows(),
        rows((1, None), (21, "c")),
    ]
    for write_no, batch in enumerate(batches):
        files_before = list_data_files(versioned_table)
        keyed_table.upsert(batch, ["value"])
        versioned_table.upsert(batch, ["value"], write_no)
        assert files_before <= list_data_files(versioned_table)
    expected = [(1, None), (2, "a"), (11, "a"), (21, "c")]
    assert_rows_equal(
        spark.read.parquet(keyed_table.data_path).select("id", "value"), expected
    )
    assert_rows_equal(versioned_table.snapshot().select("id", "value"), expected)


def test_upsert_rewrites_only_affected_partitions_and_quarantines_null_keys_once(
    spark, path, rows
):
    table = KeyedTable(spark, path, ["id"], DECADE_COLUMN)
    table.upsert(rows((11, "a")), ["value"])
    files_before = list_data_files(table)
    for _ in range(2):
        assert table.upsert(
            rows((1, "b"), (None, "no key")), ["value"], load_id="monday"
        ) == {"0"}
    assert files_before < list_data_files(table)
    assert_rows_equal(table.read(), [(1, "b", 0), (11, "a", 1)])
    assert_rows_equal(
        table.rejected.read().select("value", "load_id"), [("no key", "monday")]
    )


def test_failed_upserts_and_merges_leave_table_unchanged(spark, path, rows):
    table = RangePartitionedTable(spark, path, ["id"])
    table.upsert(rows((1, "a")), ["value"])
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.upsert(failing(rows((1, "b")), "value"), ["value"])
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.merge(failing(rows((1, "b")), "value"), {"value": "source.value"}, {})
    with pytest.raises(AmbiguousMergeError):
        table.merge(rows((1, "b"), (1, "c")), {"value": "source.value"}, {})
    with pytest.raises(Exception, match="cannot update the key"):
        table.merge(rows((1, "b")), {"id": "2"}, {})
    assert_rows_equal(table.read().select("id", "value"), [(1, "a")])


def test_task_retries_do_not_lose_or_duplicate_rows(spark, tmp_path, rows):
    batch = rows((1, "a"), (11, "b"), (21, None)).repartition(2)
    keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), ["id"], DECADE_COLUMN)
    tracked_table = TrackedTable(spark, str(tmp_path / "tracked"), rebalance=False)
    keyed_table.upsert(fail_first_task_attempt(batch), ["value"])
    tracked_table.commit_load(fail_first_task_attempt(batch), "first")
    for actual in (
        keyed_table.read(),
        tracked_table.read(),
        tracked_table.changes.read(),
    ):
        assert to_sorted_rows(actual.select("id", "value")) == to_sorted_rows(batch)


@pytest.fixture
def half_swapped(spark, path, rows):
    """Return a table that crashed during a partition swap: one partition missing, one stale, both replacements staged."""
    table = KeyedTable(spark, path, ["id"], DECADE_COLUMN)
    table.upsert(rows((11, "old")), ["value"])
    staged_df = table.conform(rows((1, "stranded"), (11, "stranded")))
    staged_df.write.partitionBy("decade").parquet(f"{table.data_path}/.spark-staging-1")
    return table


def test_read_raises_after_interrupted_partition_swap(half_swapped):
    with pytest.raises(InterruptedWriteError, match="half done"):
        half_swapped.read()


@pytest.mark.parametrize(
    "write",
    [
        lambda table, batch: table.upsert(batch, ["value"]),
        lambda table, batch: table.merge(
            batch, {"value": "source.value"}, {"value": "source.value"}
        ),
        KeyedTable.replace,
    ],
)
def test_next_write_completes_interrupted_partition_swap_once(
    half_swapped, rows, write
):
    write(half_swapped, rows((2, "next")))
    write(half_swapped, rows((21, "later")))
    assert_rows_equal(
        half_swapped.read().drop("decade"),
        [(1, "stranded"), (2, "next"), (11, "stranded"), (21, "later")],
    )


def test_replace_overwrites_all_rows_per_key_and_appends_when_possible(
    spark, path, rows
):
    table = KeyedTable(spark, path, ["id"], DECADE_COLUMN)
    table.replace(rows((1, "a"), (1, "b"), (2, "a"), (11, "a")))
    second_decade_files = {
        file for file in list_data_files(table) if file.parent.name == "decade=1"
    }
    table.replace(rows((1, "c"), (1, "c"), (12, "c")))
    assert second_decade_files < list_data_files(table)
    assert_rows_equal(
        table.read().drop("decade"),
        [(1, "c"), (1, "c"), (2, "a"), (11, "a"), (12, "c")],
    )


def test_consecutive_change_feed_reads_return_each_commit_once(spark, path, rows):
    table = TrackedTable(spark, path)
    table.commit_load(rows((1, "a")), "first", MONDAY)
    table.commit_overwrite(rows((1, "a"), (2, "b")), "second", TUESDAY)

    def read_changes(start, end):
        return table.changes.between(start, end).select(
            "commit_version", "change_type", "id"
        )

    assert_rows_equal(
        read_changes(MONDAY - timedelta(microseconds=1), MONDAY), [(1, "insert", 1)]
    )
    assert_rows_equal(
        read_changes(MONDAY, TUESDAY),
        [(2, "delete", 1), (2, "insert", 1), (2, "insert", 2)],
    )
    assert_rows_equal(read_changes(as_utc("2030-01-01"), as_utc("2031-01-01")), [])
    assert table.changes.versions(2, 9).count() == 3


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize(
    ("write", "commit"),
    [
        (TrackedTable.commit_load, "commit_in_place"),
        (TrackedTable.commit_overwrite, "commit"),
    ],
)
def test_change_feed_matches_table_after_retrying_interrupted_commit(
    spark, path, rows, write, commit, after
):
    table = TrackedTable(spark, path, ["decade"], [DECADE_COLUMN])
    table.commit_load(rows((1, "a"), (1, "a")), "first", MONDAY)
    with stopped_at(LoadFeed, commit, after=after):
        write(table, rows((11, "attempt")), "second", MONDAY)
    write(table, rows((21, "repeat")), "second", TUESDAY)
    assert to_sorted_rows(live_rows(table.changes.read())) == to_sorted_rows(
        table.read()
    )
    assert_rows_equal(table.read_load("second").select("value"), [("repeat",)])


def test_overwrite_records_deletes_only_for_live_rows(spark, path, rows):
    table = TrackedTable(spark, path)
    table.commit_load(rows((1, "a"), (1, "a")), "first")
    table.commit_overwrite(rows((2, "b")), "second")
    table.commit_load(rows((3, "c")), "second")
    table.commit_overwrite(rows((4, "d")), "first")
    assert_rows_equal(
        table.changes.versions(4, 4).select("change_type", "id"),
        [("delete", 3), ("insert", 4)],
    )
    assert (
        to_sorted_rows(table.recorded_rows())
        == to_sorted_rows(live_rows(table.changes.read()))
        == to_sorted_rows(table.read())
    )


def test_consumer_cursor_does_not_skip_in_flight_commit(spark, path, rows):
    table = TrackedTable(spark, path)
    wednesday = TUESDAY + timedelta(days=1)
    table.create_if_absent(rows().schema)
    assert table.changes.settled_until(wednesday) < MONDAY
    table.commit_load(rows((1, "seen")), "first", MONDAY)
    cursor = table.changes.settled_until(wednesday)
    table.commit_load(
        rows((2, "started earlier, but appears only now")), "second", TUESDAY
    )
    assert_rows_equal(table.changes.between(cursor, wednesday).select("id"), [(2,)])
    assert table.changes.settled_until(MONDAY) == MONDAY


def test_failed_tracked_overwrite_leaves_table_and_feed_unchanged(spark, path, rows):
    table = TrackedTable(spark, path)
    table.commit_load(rows((1, "a")), "first", MONDAY)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.commit_overwrite(failing(rows((2, "b")), "value"), "second", TUESDAY)
    assert_rows_equal(table.read(), [(1, "a", "first")])
    assert table.changes.last_version() == 1


@pytest.mark.parametrize("n_calls", [1, 2])
def test_upsert_with_changes_diffs_against_existing_rows_and_is_idempotent(
    spark, path, rows, n_calls
):
    table = KeyedTable(spark, path, ["id"], DECADE_COLUMN)
    for version, batch in enumerate(
        [rows((1, "a"), (2, "a")), rows((1, None), (2, "a"), (3, "a"))], start=1
    ):
        commit_columns = {
            "commit_version": F.lit(version).cast("long"),
            "commit_timestamp": F.lit(MONDAY),
        }
        for _ in range(n_calls):
            feed = upsert_with_changes(table, batch.withColumns(commit_columns))
    expected = [
        ("update_preimage", 1, "a"),
        ("update_postimage", 1, None),
        ("insert", 3, "a"),
    ]
    assert_rows_equal(
        feed.versions(2, 2).select("change_type", "id", "value"), expected
    )
    assert to_sorted_rows(live_rows(feed.read())) == to_sorted_rows(
        table.read().drop("decade")
    )


def test_replaying_upserts_leaves_change_feed_unchanged(spark, path, frame):
    table = KeyedTable(spark, path, ["id"], DECADE_COLUMN)
    versions = [(1, MONDAY, 1, "a"), (2, TUESDAY, 1, "b")]
    commits = frame(
        versions,
        "commit_version bigint, commit_timestamp timestamp, id int, value string",
    )
    changes_before = to_sorted_rows(upsert_with_changes(table, commits).read())
    assert to_sorted_rows(upsert_with_changes(table, commits).read()) == changes_before


@pytest.fixture
def scattered(spark, path):
    """Return a table with four files in each of two partitions (one of them null) and one file in a third."""
    table = Table(spark, path, ["day"])
    duplicates = spark.range(500, numPartitions=1).select(F.lit("same").alias("value"))
    for _ in range(4):
        table.append(
            duplicates.withColumn(
                "day", F.explode(F.array(F.lit(date(2024, 1, 1)), F.lit(None)))
            )
        )
    table.append(duplicates.withColumn("day", F.lit(date(2024, 1, 2))))
    return table


def test_failed_replay_preserves_committed_load(spark, path, rows):
    table = TrackedTable(spark, path, ["decade"], [DECADE_COLUMN])
    table.commit_load(rows((1, "a")), "first")
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.commit_load(failing(rows((2, "b")), "value"), "first")
    assert (
        to_sorted_rows(table.read())
        == to_sorted_rows(live_rows(table.changes.read()))
        == [(1, "a", "first", 0)]
    )


def test_append_stores_rows_once_and_keeps_commit_history_when_load_is_replaced(
    spark, path, rows
):
    table = TrackedTable(spark, path)
    table.commit_load(rows((1, "a")), "first", MONDAY)
    assert set(Path(path).rglob("*.parquet")) == list_data_files(table)
    table.commit_load(rows(), "empty", MONDAY)
    changes_before = to_sorted_rows(table.changes.versions(1, 2))
    for load_id in ("first", "empty"):
        table.commit_load(rows((2, "b")), load_id, TUESDAY)
    assert (
        to_sorted_rows(table.changes.versions(1, 2))
        == changes_before
        == [(1, MONDAY, "insert", 1, "a", "first")]
    )


@pytest.mark.parametrize(("key_type", "n_upserts"), [("long", 10), ("string", 3)])
def test_small_upserts_preserve_most_files_and_do_not_increase_file_count(
    spark, path, key_type, n_upserts
):
    def make_batch(ids, value):
        return ids.select(F.col("id").cast(key_type), F.lit(value).alias("value"))

    table = RangePartitionedTable(spark, path, ["id"])
    table.upsert(make_batch(spark.range(100_000), -1), [])
    n_files = len(list_data_files(table))
    for batch_no in range(n_upserts):
        files_before = list_data_files(table)
        table.upsert(make_batch(spark.range(batch_no, 100_000, 10_000), batch_no), [])
        assert len(files_before & list_data_files(table)) > n_files / 2
    assert len(list_data_files(table)) <= n_files
    expected = [
        (-1, 100_000 - 10 * n_upserts),
        *((batch_no, 10) for batch_no in range(n_upserts)),
    ]
    assert_rows_equal(table.read().groupBy("value").count(), expected)


def test_range_partitions_split_on_growth_without_losing_or_duplicating_keys(
    spark, path
):
    table = RangePartitionedTable(spark, path, ["id"])
    table.overwrite(spark.range(9000, 9005).withColumn("batch", F.lit(0)))
    table.upsert(spark.range(0, 9000, 2).withColumn("batch", F.lit(1)), [])
    table.replace(spark.range(0, 9000, 3).withColumn("batch", F.lit(2)))
    assert len(table.partition_values(table.partition)) > 3
    assert_rows_equal(
        table.read().groupBy("batch").count(), [(0, 5), (1, 3000), (2, 3000)]
    )


@pytest.mark.parametrize("condition", [None, "target.id = source.id"])
def test_merge_allows_key_column_in_update_assignments(spark, path, rows, condition):
    table = RangePartitionedTable(spark, path, ["id"])
    assignments = {"id": "source.id", "value": "source.value"}
    table.overwrite(rows((1, "a"), (2, "a")))
    table.merge(rows((1, "b"), (3, "b")), assignments, assignments, condition)
    assert_rows_equal(table.read(), [(1, "b"), (2, "a"), (3, "b")])


def test_change_feed_records_all_write_types_including_interrupted_writes(
    spark, path, rows
):
    table = KeyedTable(spark, path, ["id"], DECADE_COLUMN)
    table.upsert(rows((1, "a"), (2, "a")), [])
    table.publish_changes()
    table.upsert(rows((1, "b"), (2, "a")), [])
    table.replace(rows((11, "twice"), (11, "twice")))
    with stopped_at(ChangeFeed, "commit"):
        table.merge(rows((3, "merged")), {}, {"value": "source.value"})
    KeyedTable(spark, path, ["id"], DECADE_COLUMN).replace(rows((11, "once")))
    expected = [
        (1, "insert", 1, "a"),
        (1, "insert", 2, "a"),
        (2, "update_preimage", 1, "a"),
    ]
    expected += [
        (2, "update_postimage", 1, "b"),
        *[(3, "insert", 11, "twice"), (5, "delete", 11, "twice")] * 2,
    ]
    expected += [(4, "insert", 3, "merged"), (5, "insert", 11, "once")]
    assert_rows_equal(table.changes.read().drop("commit_timestamp"), expected)


def get_last_commit_changes(table):
    version = table.changes.last_version()
    return table.changes.versions(version, version).drop("commit_timestamp")


@pytest.mark.parametrize("ranged", [False, True])
def test_upsert_change_feed_excludes_superseded_unchanged_and_null_key_rows(
    spark, path, rows, ranged
):
    table = (
        RangePartitionedTable(spark, path, ["id"])
        if ranged
        else KeyedTable(spark, path, ["id"], DECADE_COLUMN)
    )
    table.publish_changes()
    table.upsert(rows((1, None), (2, None), (3, "m"), (4, "m")), ["value"])
    batch = rows(
        (1, None), (2, "a"), (2, "b"), (3, "a"), (5, None), (5, None), (None, "a")
    )
    for source_df in (batch, batch, rows()):
        table.upsert(source_df, ["value"], keep_newer=True)
    expected = [
        (2, "update_preimage", 2, None),
        (2, "update_postimage", 2, "b"),
        (2, "insert", 5, None),
    ]
    assert_rows_equal(get_last_commit_changes(table), expected)
    assert_rows_equal(
        table.read().select("id", "value"),
        [(1, None), (2, "b"), (3, "m"), (4, "m"), (5, None)],
    )


def test_upsert_change_feed_records_deletes_for_existing_duplicate_keys(
    spark, path, rows
):
    table = RangePartitionedTable(spark, path, ["id"])
    table.overwrite(rows((1, "a"), (1, "b"), (2, "a"), (None, "a"), (None, "a")))
    table.publish_changes()
    table.upsert(rows((1, "c"), (2, "c")), [])
    expected = [
        (2, "delete", 1, "a"),
        (2, "delete", 1, "b"),
        (2, "insert", 1, "c"),
        (2, "delete", None, "a"),
    ]
    assert_rows_equal(
        get_last_commit_changes(table),
        [*expected, (2, "update_preimage", 2, "a"), (2, "update_postimage", 2, "c")],
    )


def test_upsert_change_feed_supports_table_with_only_key_columns(spark, path):
    table = KeyedTable(spark, path, ["id", "side"], "side")
    table.publish_changes()
    for n_keys in (1, 2):
        table.upsert(spark.range(n_keys).withColumn("side", F.lit("left")), [])
    assert_rows_equal(get_last_commit_changes(table), [(2, "insert", 1, "left")])


def test_snapshot_overwrite_publishes_only_changed_rows(spark, path, rows):
    table = SnapshotTable(spark, path)
    table.publish_changes()
    for snapshot in (rows((1, "a"), (2, "a")), rows((1, "a"), (2, "b"))):
        table.overwrite(snapshot)
    assert_rows_equal(
        table.changes.versions(2, 2).select("change_type", "value"),
        [("delete", "a"), ("insert", "b")],
    )
