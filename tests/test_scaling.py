"""Test execution plan properties that only matter at scale and are not visible in query results."""

import re
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.drops import drop
from zoneflow import scratch, storage
from zoneflow.datasets import read_dataset
from zoneflow.functions.times import as_utc
from zoneflow.industry import daily
from zoneflow.industry import queries as industry
from zoneflow.lake import queries as lake
from zoneflow.meters import queries as meters
from zoneflow.meters.readings import current_readings
from zoneflow.operators import task_size
from zoneflow.operators.changes import repeat_rows, row_differences
from zoneflow.operators.graph import compute_depths
from zoneflow.operators.joins import skew_safe_join
from zoneflow.operators.keyed import upsert
from zoneflow.operators.ordered import with_previous, with_running_total
from zoneflow.operators.parallelism import spread_for_parsing
from zoneflow.operators.profile import profile
from zoneflow.tables.keyed import RangePartitionedTable
from zoneflow.tables.loads import VersionedTable
from zoneflow.trades import queries as trades
from zoneflow.trades.bronze import bronze_table, load_bronze
from zoneflow.zones import Zones

N_ROWS = 40_000


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_size(df):
    return (
        df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .task.value_counts()
        .max()
    )


@pytest.fixture
def one_hot_key(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    return spark.range(N_ROWS, numPartitions=8).withColumn(
        "key", F.greatest(F.col("id") - N_ROWS + 9, F.lit(0))
    )


def test_blocked_windows_distribute_hot_key_across_partitions(one_hot_key):
    block = F.floor(F.col("id") / 100)
    assert (
        get_max_partition_size(
            with_previous(one_hot_key, ["key"], block, ["id"], ["id"])
        )
        < N_ROWS / 4
    )
    assert (
        get_max_partition_size(
            with_running_total(one_hot_key, ["key"], block, ["id"], "id", "total")
        )
        < N_ROWS / 4
    )


def test_join_to_aggregate_splits_skewed_partition(one_hot_key, setting):
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    assert (
        get_max_partition_size(
            skew_safe_join(one_hot_key, one_hot_key.groupBy("key").count(), ["key"])
        )
        < N_ROWS / 4
    )


def test_versioned_table_partition_size_stays_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(task_size, "ROWS_PER_TASK", 200)
    table = VersionedTable(spark, str(tmp_path), ["key"])
    for write_no, n_rows in enumerate((6000, 1000), start=1):
        table.upsert(
            spark.range(n_rows).selectExpr("nullif(id % 5000, 0) AS key", "id"),
            ["id"],
            write_no,
        )
    assert (
        table.read()
        .groupBy("_metadata.file_path")
        .count()
        .where("count >= 300")
        .isEmpty()
    )
    assert get_max_partition_size(table.snapshot()) < 300
    expected = [
        (key or None, key, 1 + (key < 1000), 1 + (key < 1000)) for key in range(5000)
    ]
    assert_rows_equal(table.snapshot(), expected)


def test_current_readings_partition_size_stays_bounded(spark, monkeypatch):
    monkeypatch.setattr(task_size, "ROWS_PER_TASK", 200)
    columns = ("meter_id", "reading_ts", "received_at", "reading_id", "quantity")
    assert (
        get_max_partition_size(
            current_readings(
                spark.range(5000).selectExpr(*(f"id AS {name}" for name in columns))
            )
        )
        < 300
    )


def test_hot_keys_are_preaggregated_before_repartitioning_by_key(
    one_hot_key, monkeypatch
):
    monkeypatch.setattr(task_size, "ROWS_PER_TASK", 200)
    aggregated_df, n_rows = task_size.preaggregate_hot_keys(
        one_hot_key.select("key"), ["key"], lambda df: df.distinct()
    )
    assert n_rows == N_ROWS
    assert_rows_equal(aggregated_df, [(key,) for key in range(9)])


def test_repeat_rows_distributes_copies_across_all_cores(spark, one_hot_key, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "true")
    repeated_df = repeat_rows(one_hot_key.groupBy("key").count(), "count", chunk=100)
    assert (
        get_max_partition_size(repeated_df)
        < 1.5 * N_ROWS / spark.sparkContext.defaultParallelism
    )


def test_payloads_are_repartitioned_for_parsing_only_with_few_input_files(
    spark, one_hot_key, tmp_path
):
    assert (
        get_max_partition_size(spread_for_parsing(one_hot_key.coalesce(1), "id"))
        < N_ROWS / 4
    )
    one_hot_key.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        str(tmp_path / "files")
    )
    multi_file_df = spark.read.parquet(str(tmp_path / "files"))
    assert spread_for_parsing(multi_file_df) is multi_file_df


@pytest.mark.parametrize(
    "query", [trades.top_instruments_by_month, meters.meter_fetch_with_retries]
)
def test_rank_limits_apply_before_shuffle(spark, odd_dir, query):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in get_physical_plan(query(spark, odd_dir)).splitlines()
    )


@pytest.mark.parametrize(
    "query", [industry.industry_records_to_table, meters.meter_timeseries_flatten]
)
def test_filter_on_parsed_values_does_not_reparse_json(spark, odd_dir, query):
    assert get_physical_plan(query(spark, odd_dir).dropna()).count("from_json(") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)
    assert "GreaterThan(commit_timestamp" in get_physical_plan(
        trades.change_feed_scan(spark, odd_dir)
    )
    assert "payload" not in get_physical_plan(lake.api_outage_spans(spark, odd_dir))
    assert "quality" not in get_physical_plan(
        meters.meter_rollup_calendar(spark, odd_dir)
    )


def test_job_count_does_not_grow_with_pending_days(spark, tmp_path):
    def count_load_jobs(n_days):
        zones = Zones.under(str(tmp_path / str(n_days)))
        job_group = uuid.uuid4().hex
        for day in range(2, 2 + n_days):
            drop(zones, f"2023-12-{day:02}", "a")
        spark.sparkContext.setJobGroup(job_group, "")
        load_bronze(spark, zones, as_utc("2024-01-01"))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_load_jobs(25) <= count_load_jobs(2) + 1


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [(meters.meter_rollup_intraday, 1), (meters.meter_reading_gaps, 2)],
)
def test_readings_shuffle_once_and_only_day_boundaries_reshuffle(
    spark, odd_dir, query, n_shuffles
):
    assert (
        len(re.findall(r"\bExchange ", get_physical_plan(query(spark, odd_dir))))
        == n_shuffles
    )


def test_upsert_with_change_feed_compares_only_replaced_rows(
    spark, tmp_path, monkeypatch
):
    table = RangePartitionedTable(spark, str(tmp_path), ["id"])
    compared_counts = []

    def row_differences_spy(old_df, new_df):
        compared_counts.append(old_df.count() + new_df.count())
        return row_differences(old_df, new_df)

    monkeypatch.setattr("zoneflow.tables.feed.row_differences", row_differences_spy)
    table.publish_changes()
    for start_id in (0, 97):
        table.upsert(
            spark.range(start_id, start_id + 100).withColumn("value", F.lit(start_id)),
            [],
        )
    assert sum(compared_counts) == 6
    change_counts_df = table.changes.read().groupBy("change_type").count()
    assert_rows_equal(
        change_counts_df,
        [("insert", 197), ("update_preimage", 3), ("update_postimage", 3)],
    )


def test_traced_upsert_adds_second_shuffle_only_to_preaggregate_hot_keys(
    one_hot_key, frame, monkeypatch
):
    monkeypatch.setattr(task_size, "ROWS_PER_TASK", 200)
    target_df = frame([(-1, 0)], "id long, key long")
    for batch_df, n_shuffles in (
        (one_hot_key.where(F.col("id") >= N_ROWS - 9), 1),
        (one_hot_key, 2),
    ):
        traced_df = upsert(target_df, batch_df, ["key"], ["id"], traced=True)
        assert (
            len(re.findall(r"\bExchange ", get_physical_plan(traced_df))) == n_shuffles
        )
        assert_rows_equal(
            traced_df.where("_n_stored = 1").selectExpr("id", "_replaced.id AS old_id"),
            [(N_ROWS - 9, -1)],
        )


def test_daily_rollup_of_hourly_changes_uses_one_shuffle(spark, odd_dir, zones):
    daily.upsert_consumption(read_dataset(spark, odd_dir, "industry_records"), zones)
    with mock.patch.object(scratch, "staged", wraps=scratch.staged) as staged_spy:
        daily.merge_consumption_changes(spark, zones)
    [daily_df] = [
        call.args[0] for call in staged_spy.call_args_list if call.args[1] == "days"
    ]
    assert len(re.findall(r"\bExchange ", get_physical_plan(daily_df))) == 1


def test_profile_scans_table_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(50).selectExpr(
        "id", "CAST(id AS STRING) AS text", "id / 2 AS half"
    )
    assert len(profile(df.mapInArrow(count_rows, df.schema)).collect()) == 3
    assert rows_read.value == 50


def test_listed_folder_count_does_not_grow_with_load_history(spark, zones):
    def load_and_count_listed_folders(day):
        drop(zones, day, "a")
        listings, list_folders = [], storage.list_folders
        with mock.patch.object(
            storage,
            "list_folders",
            lambda *args: listings.append(list_folders(*args)) or listings[-1],
        ):
            load_bronze(spark, zones, as_utc(day))
        return sum(zones.bronze in folder for folders in listings for folder in folders)

    feed = bronze_table(spark, zones).changes
    baseline_count = [
        load_and_count_listed_folders(f"2023-12-0{day}") for day in (2, 3, 4)
    ][-1]
    for load_no in range(200):
        feed.commit_in_place(
            f"load-{load_no}", datetime.now(UTC) + timedelta(days=min(load_no, 50))
        )
    assert load_and_count_listed_folders("2023-12-05") <= baseline_count
    assert feed.last_version() == 204


def test_graph_iterations_retain_only_final_checkpoint(spark):
    scratch_root = Path(scratch.get_shared_root(spark))
    nodes_df = spark.range(20).toDF("node")
    existing_dirs = set(scratch_root.glob("graph-pass-*"))
    assert (
        compute_depths(
            nodes_df,
            nodes_df.where("node > 0").selectExpr("node - 1 AS src", "node AS dst"),
        ).count()
        == 20
    )
    assert len(set(scratch_root.glob("graph-pass-*")) - existing_dirs) == 1


def test_shared_root_does_not_fall_back_to_local_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(mock_spark)


def test_staged_data_is_deleted_on_success_and_retained_on_failure(spark):
    scratch_root = Path(scratch.get_shared_root(spark))
    with scratch.staged(spark.range(1), "succeeding"):
        assert list(scratch_root.glob("succeeding-*"))
    with pytest.raises(KeyError), scratch.staged(spark.range(1), "failing"):
        raise KeyError
    assert not list(scratch_root.glob("succeeding-*"))
    assert list(scratch_root.glob("failing-*"))


def test_materialize_with_cleanup_deletes_intermediate_results(spark):
    scratch_root = Path(scratch.get_shared_root(spark))
    assert (
        scratch.materialize_with_cleanup(
            lambda: scratch.materialize(spark.range(3), "on-the-way"), "in-the-end"
        ).count()
        == 3
    )
    assert not list(scratch_root.glob("on-the-way-*"))
