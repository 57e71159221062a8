"""Tests that streaming jobs match their batch equivalents despite out-of-order input and a restart after a write."""

import json
import os
from datetime import date
from functools import partial
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.drops import drop
from tests.stops import stopped_at
from zoneflow.datasets import SCHEMAS, read_dataset
from zoneflow.functions.times import as_utc, utc_date
from zoneflow.industry.loads import RECORD_KEY
from zoneflow.industry.replies import explode_typed_records, with_items
from zoneflow.meters.readings import current_readings, compute_hourly_totals
from zoneflow.operators import task_size
from zoneflow.operators.changes import live_rows, weight
from zoneflow.operators.keyed import latest_per_key
from zoneflow.people.updates import latest_updates
from zoneflow.streaming import industry, meters, people, trades
from zoneflow.tables.changes import LoadFeed
from zoneflow.tables.keyed import KeyedTable
from zoneflow.tables.loads import LoadTable
from zoneflow.tables.table import Table
from zoneflow.trades.bronze import drops
from zoneflow.trades.silver import typed_transactions

NOON = as_utc("2023-11-01T12:00")


@pytest.fixture
def dataset(spark, odd_dir):
    return partial(read_dataset, spark, odd_dir)


@pytest.fixture
def stream_with_stop(spark, zones, tmp_path):
    """Return a helper that runs a job over three micro-batches, fails it after a write and restarts it."""

    def run(df, job, target_class, method_name, call_number):
        input_dir = str(tmp_path / "inbox")
        df.repartition(3).write.parquet(input_dir)
        stream = (
            spark.readStream.schema(df.schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(input_dir)
        )
        with stopped_at(target_class, method_name, call_number, after=True):
            job(stream, zones=zones)
        return job(stream, zones=zones)

    return run


def test_files_are_loaded_exactly_once_including_late_arrivals(spark, zones):
    def run():
        return trades.stream_drops_to_bronze(drops(spark, zones), zones)

    assert run().read().isEmpty()
    drop(zones, "2023-12-20", "first", "first")
    drop(zones, "2023-12-32", "no such day")
    drop(zones, "2023-12-20", "nested", name="old/export.csv")
    drop(zones, "2023-12-20", "hidden", name="_export.csv")
    with stopped_at(LoadFeed, "commit_in_place", after=True):
        run()
    run()
    os.utime(drop(zones, "2019-01-01", "late"), (1e9, 1e9))
    run()
    table = run()
    expected = [(name, 2023) for name in ("first", "first", "hidden", "late")]
    assert_rows_equal(table.read().select("instrument_navn", "year"), expected)
    assert to_sorted_rows(live_rows(table.changes.read())) == to_sorted_rows(
        table.read()
    )


def test_instrument_totals(dataset, stream_with_stop):
    changes = dataset("trade_changes")
    totals = stream_with_stop(
        changes, trades.track_instrument_totals, Table, "replace_partitions", 2
    )
    transactions = typed_transactions(changes).dropna(
        subset=["instrument_name", "updated_on"]
    )
    batch_totals = transactions.groupBy("instrument_name", F.year("updated_on")).agg(
        F.sum(weight()).alias("n"), F.zeroifnull(F.sum(weight() * F.col("total")))
    )
    assert to_sorted_rows(totals) == to_sorted_rows(batch_totals.where("n > 0"))


def test_consumption_upserts(spark, dataset, stream_with_stop):
    responses = dataset("industry_responses").where(
        "window_day BETWEEN '2023-09-15' AND '2023-09-20'"
    )
    table = stream_with_stop(
        responses, industry.upsert_replies, Table, "replace_partitions", 2
    )
    records = explode_typed_records(
        with_items(responses), ["dataset", "fetched_at", "response_id"]
    )
    valid_records = records.dropna(subset=RECORD_KEY)
    latest_records = latest_per_key(
        valid_records, RECORD_KEY, ["fetched_at", "response_id", "record_no"]
    )
    assert to_sorted_rows(table.read().drop("utc_day")) == to_sorted_rows(
        latest_records
    )
    assert table.rejected.read().count() == records.count() - valid_records.count()
    bad_responses = LoadTable(spark, f"{table.path}/bad_replies").read()
    assert bad_responses.count() == with_items(responses).where("items IS NULL").count()


@pytest.fixture
def land(spark, frame, tmp_path):
    """Return a helper that appends (id, status, payload) responses to an input directory and returns its stream."""
    input_dir = str(tmp_path / "inbox")
    schema = SCHEMAS["industry_responses"]

    def append_responses(*responses):
        rows = [
            (response_id, "use", NOON.date(), 0, NOON, status, payload)
            for response_id, status, payload in responses
        ]
        frame(rows, schema).write.mode("append").parquet(input_dir)
        return spark.readStream.schema(schema).parquet(input_dir)

    return append_responses


def make_payload(*codes):
    record = {"HourUTC": "2023-11-01T12:00:00", "DK19Code": "C", "Consumption_MWh": 1.5}
    return json.dumps({"records": [{**record, "DK36Code": code} for code in codes]})


def test_response_batch_is_cached_only_once(zones, land, monkeypatch):
    plans, upsert = [], KeyedTable.upsert

    def spy_upsert(table, records, *args, **kwargs):
        plans.append(records._jdf.queryExecution().optimizedPlan().toString())
        return upsert(table, records, *args, **kwargs)

    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    assert (
        industry.upsert_replies(
            land((1, 200, make_payload("CX")), (2, 503, None)), zones
        )
        .read()
        .count()
        == 1
    )
    assert [plan.count("InMemoryRelation") for plan in plans] == [1]


def test_ignores_empty_responses_and_quarantines_bad_responses_intact(
    spark, zones, land
):
    # These payloads are synthetic, and one is deliberately truncated.
    failures = {
        (1, 200, '{"records": ['): "malformed",
        (2, 200, None): "malformed",
        (3, None, make_payload("CY")): "no_reply",
    }
    duplicates = [(4, 200, make_payload("CX", None, "CX"))] * 2
    for batch in (
        [],
        failures,
        [*duplicates, (5, 200, make_payload()), (6, 200, '{"records": [null]}')],
    ):
        table = industry.upsert_replies(land(*batch), zones)
    assert_rows_equal(
        table.read().select("dk36_code", "response_id", "record_no"), [("CX", 4, 3)]
    )
    assert_rows_equal(
        table.rejected.read().select("response_id", "record_no"),
        [(4, 2), (4, 2), (6, 1)],
    )
    expected = [
        (response_id, "use", NOON.date(), 0, NOON, *response, failure)
        for (response_id, *response), failure in failures.items()
    ]
    assert_rows_equal(
        LoadTable(spark, f"{table.path}/bad_replies").read().drop("load_id"), expected
    )


def test_person_updates(dataset, stream_with_stop):
    people_df = dataset("people")
    updates = dataset("people_updates")
    table = stream_with_stop(
        updates,
        partial(people.follow_updates, people=people_df),
        Table,
        "replace_partitions",
        2,
    )
    expected = people_df.join(updates, "id", "left_anti").unionByName(
        latest_updates(updates).select(*people_df.columns)
    )
    assert to_sorted_rows(table.read().select(*people_df.columns)) == to_sorted_rows(
        expected
    )
    assert table.rejected.read().count() == updates.where("id IS NULL").count()


def test_deduplicates_redelivered_readings(dataset, stream_with_stop):
    readings = dataset("meter_readings")
    table = stream_with_stop(
        readings, meters.append_new_readings, LoadTable, "write_load", 2
    )
    assert to_sorted_rows(table.read().select(*readings.columns)) == to_sorted_rows(
        readings.distinct()
    )


def test_task_count_scales_with_batch_size(spark, zones, tmp_path, monkeypatch):
    monkeypatch.setattr(task_size, "ROWS_PER_TASK", 200)
    input_dir = str(tmp_path / "inbox")
    task_sizes = []
    write_load = LoadTable.write_load

    def spy_write_load(table, df, load_id):
        task_sizes.extend(
            df.withColumn("task", F.spark_partition_id()).toPandas().task.value_counts()
        )
        write_load(table, df, load_id)

    monkeypatch.setattr(LoadTable, "write_load", spy_write_load)
    for id_expr in ("id", "least(id + 2000, 6999)"):
        readings = spark.range(6000).selectExpr(
            f"{id_expr} AS reading_id", "timestamp_seconds(0) AS reading_ts"
        )
        readings.write.mode("append").parquet(input_dir)
        table = meters.append_new_readings(
            spark.readStream.schema(readings.schema).parquet(input_dir), zones
        )
    assert_rows_equal(
        table.read().select("reading_id"), [(reading_id,) for reading_id in range(7000)]
    )
    assert max(task_sizes) < 300


@pytest.fixture
def deliver(spark, frame, tmp_path):
    """Return a helper that appends (id, timestamp) readings to an input directory and returns its stream."""
    input_dir = str(tmp_path / "inbox")
    schema = "reading_id long, reading_ts timestamp"

    def append_readings(*readings):
        frame(readings, schema).write.mode("append").parquet(input_dir)
        return spark.readStream.schema(schema).parquet(input_dir)

    return append_readings


def test_readings_batch_is_scanned_once_to_plan_and_once_to_append(
    spark, zones, deliver
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    stream = deliver(*((reading_id, NOON) for reading_id in range(50)))
    assert (
        meters.append_new_readings(stream.mapInArrow(count_rows, stream.schema), zones)
        .read()
        .count()
        == 50
    )
    assert rows_read.value == 100


def test_existing_id_lookup_pushes_down_batch_id_range(zones, deliver, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)
    meters.append_new_readings(
        deliver((1, NOON), (3, NOON), (5, NOON), (7, NOON)), zones
    )
    with mock.patch.object(
        LoadTable, "write_load", autospec=True, side_effect=LoadTable.write_load
    ) as write_load:
        table = meters.append_new_readings(
            deliver((3, NOON), (4, NOON), (5, NOON)), zones
        )
    assert_rows_equal(table.read().select("reading_id"), [(1,), (3,), (4,), (5,), (7,)])
    plan = write_load.call_args.args[1]._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(reading_id,3), LessThanOrEqual(reading_id,5)" in plan


def test_handles_empty_batches_and_readings_with_null_id_or_timestamp(zones, deliver):
    batches = [
        [(1, NOON), (1, NOON), (None, NOON), (2, None)],
        [],
        [(None, NOON)] * 2,
        [(1, NOON), (None, None)],
    ]
    for batch in batches:
        table = meters.append_new_readings(deliver(*batch), zones)
    expected = [(1, NOON), (2, None), (None, NOON), (None, NOON), (None, None)]
    assert_rows_equal(table.read().select("reading_id", "reading_ts"), expected)


def test_hourly_totals(dataset, stream_with_stop):
    readings = dataset("meter_readings")
    totals = stream_with_stop(
        readings, meters.track_hourly_totals, LoadTable, "write_load", 2
    )
    expected = compute_hourly_totals(current_readings(readings, "account"), "account")
    assert to_sorted_rows(totals.read().select(*expected.columns)) == to_sorted_rows(
        expected
    )


def test_landing_cursors(spark, zones, dataset, stream_with_stop):
    responses = dataset("meter_responses").where("account != 'flaky'")
    progress = stream_with_stop(
        responses, meters.track_landing_cursors, Table, "replace_partitions", 2
    )
    stalled_rows = [
        (account, date(2023, 10, 20), 0, 0) for account in ("broken", "down")
    ]
    assert_rows_equal(
        progress,
        [
            ("steady", date(2023, 11, 6), 17, 0),
            ("gap", date(2023, 10, 24), 16, 12),
            *stalled_rows,
        ],
    )
    stored_cursors = (
        zones.cursors(spark)
        .current()
        .select("from_dataset_name", utc_date("delta_state"))
    )
    assert to_sorted_rows(stored_cursors) == to_sorted_rows(
        progress.select("account", "cursor_date")
    )
