from datetime import UTC, date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.drops import drop
from tests.stops import stopped_at
from zoneflow.datasets import read_dataset
from zoneflow.functions.times import as_utc
from zoneflow.industry import loads as industry
from zoneflow.meters import loads as meters
from zoneflow.operators.chain import Step
from zoneflow.operators.changes import changes_between, live_rows
from zoneflow.plans import calendar
from zoneflow.plans.window_load import WindowLoad
from zoneflow.sources.calls import FunctionService, Page
from zoneflow.sources.recorded import RecordedService
from zoneflow.tables.changes import LoadFeed
from zoneflow.tables.cursors import CursorStore
from zoneflow.tables.feed import ChangeFeed
from zoneflow.tables.table import Table
from zoneflow.trades import bronze, flow, landing, silver
from zoneflow.zones import Zones


@pytest.fixture
def load(spark, zones):
    return lambda run_time, **options: bronze.load_bronze(
        spark, zones, as_utc(run_time), **options
    )


@pytest.fixture
def table(spark, zones):
    return bronze.bronze_table(spark, zones)


def get_instrument_names(table):
    return sorted(name for (name,) in table.read().select("instrument_navn").collect())


def test_calendar_steps_clamp_to_month_end():
    periods = calendar.complete_periods(date(2023, 11, 30), date(2024, 4, 28), "month")
    assert [str(period.end) for period in periods] == [
        "2023-12-30",
        "2024-01-30",
        "2024-02-29",
        "2024-03-29",
    ]
    assert calendar.add_calendar_step(date(2024, 2, 29), "year") == date(2025, 2, 28)
    with pytest.raises(ValueError, match="week"):
        calendar.last_period_end(date(2024, 1, 1), date(2023, 1, 1), "week")


def test_plan_windows_excludes_windows_ending_after_cutoff(frame):
    states = [
        (as_utc(state),) for state in ("2023-10-20T23:00", "2023-10-25", "2023-12-01")
    ]
    cutoff = calendar.lag_cutoff(date(2023, 10, 28), lag_days=1)
    windows_df = calendar.plan_windows(
        frame(states, "delta_state timestamp"), cutoff, step_days=3
    )
    expected = [
        (1, date(2023, 10, 20), date(2023, 10, 23)),
        (2, date(2023, 10, 23), date(2023, 10, 26)),
    ]
    assert_rows_equal(windows_df.drop("delta_state"), expected)


def test_incremental_load_reads_after_cursor_and_advances_to_last_nonempty_day(
    zones, load, table
):
    assert load("2023-12-10").n_rows == table.read().count() == 0
    drop(zones, "2023-12-01", "at the cursor")
    drop(zones, "2023-12-03", "twice", "twice")
    drop(zones, "2023-12-05")
    drop(zones, "2023-12-11", "after the clock")
    assert load("2023-12-10").cursor_after == date(2023, 12, 3)
    assert load("2023-12-10").n_rows == 0
    assert get_instrument_names(table) == ["twice", "twice"]

    drop(zones, "2023-12-02", "behind the cursor")
    drop(zones, "2023-12-05", "filled later", name="second.csv")
    assert load("2023-12-11").n_rows == 2
    assert get_instrument_names(table) == [
        "after the clock",
        "filled later",
        "twice",
        "twice",
    ]
    assert to_sorted_rows(live_rows(table.changes.read())) == to_sorted_rows(
        table.read()
    )


def test_unreadable_file_fails_load_without_advancing_cursor(spark, zones, load):
    # Synthetic corrupt file: plain text with a gzip extension triggers a read error.
    drop(zones, "2023-12-02", "x", name="damaged.csv.gz")
    drop(zones, "2023-12-03", "later")
    with pytest.raises(Exception, match="damaged"):
        load("2023-12-10")
    assert bronze.bronze_cursor(spark, zones).get() == bronze.INITIAL_CURSOR


def test_restart_replaces_rows_from_run_interrupted_before_cursor_commit(
    zones, load, table
):
    drop(zones, "2023-12-02", "withdrawn", year=2019)
    with stopped_at(CursorStore, "set", call_no=2):
        load("2023-12-02")
    assert get_instrument_names(table) == ["withdrawn"]
    drop(zones, "2023-12-02", "corrected")
    drop(zones, "2023-12-03", "new")
    load("2023-12-03")
    assert get_instrument_names(table) == ["corrected", "new"]
    assert to_sorted_rows(live_rows(table.changes.read())) == to_sorted_rows(
        table.read()
    )


def test_full_load_reloads_all_days_and_deletes_rows_before_origin(
    spark, zones, load, table
):
    drop(zones, "2023-11-20", "before the origin", year=2019)
    load("2024-01-01", origin=as_utc("2023-11-01"))
    drop(zones, "2023-12-02", "first")
    drop(zones, "2023-12-04", "second")
    load("2024-01-01", full_load=True)
    assert get_instrument_names(table) == ["first", "second"]
    assert table.partition_values("year") == {"2023"}
    assert bronze.bronze_cursor(spark, zones).get() == as_utc("2023-12-04")
    assert_rows_equal(
        table.changes.versions(2, 2).groupBy("change_type").count(),
        [("delete", 1), ("insert", 2)],
    )


@pytest.mark.parametrize(
    ("owner", "method"),
    [(ChangeFeed, "commit"), (Table, "overwrite"), (CursorStore, "set")],
)
def test_incremental_load_after_interrupted_full_load_adds_no_duplicates(
    zones, load, table, owner, method
):
    drop(zones, "2023-12-02", "first")
    load("2023-12-02")
    drop(zones, "2023-12-03", "second")
    with stopped_at(owner, method):
        load("2023-12-03", full_load=True)
    drop(zones, "2023-12-04", "third")
    assert load("2023-12-04").cursor_after == date(2023, 12, 4)
    assert load("2023-12-04").n_rows == 0
    assert get_instrument_names(table) == ["first", "second", "third"]
    assert to_sorted_rows(live_rows(table.changes.read())) == to_sorted_rows(
        table.read()
    )


def test_backfill_loads_each_missed_file_once_after_interruption(
    spark, odd_dir, zones, table
):
    lines_df = read_dataset(spark, odd_dir, "trade_drop_lines")
    missed_df = landing.find_missed_files(
        lines_df, bronze.INITIAL_CURSOR.date(), run_hour=23
    )
    with stopped_at(LoadFeed, "commit_in_place"):
        bronze.backfill(lines_df, missed_df, table, as_utc("2024-03-01"))
    assert (
        bronze.backfill(lines_df, missed_df, table, as_utc("2024-03-02"))
        == missed_df.count()
        == 2
    )
    assert bronze.backfill(lines_df, missed_df, table, as_utc("2024-03-03")) == 0
    assert (
        table.read().count()
        == table.changes.read().count()
        == missed_df.agg(F.sum("n_rows")).first()[0]
    )
    assert zones.cursors(spark).log().isEmpty()


def test_late_arriving_files_are_detected_by_name_and_loaded_once(
    spark, zones, load, table
):
    def backfill():
        return [
            path.rpartition("day=")[2]
            for (path,) in bronze.load_late_drops(spark, zones, run_time).collect()
        ]

    run_time = as_utc("2023-12-09")
    drop(zones, "2023-12-05", "on time")
    load("2023-12-05")
    assert backfill() == []
    drop(zones, "2023-12-03", "late")
    drop(zones, "2023-12-04", name="only a header.csv")
    drop(zones, "2023-12-06", "not passed yet")
    with stopped_at(LoadFeed, "commit_in_place"):
        backfill()
    drop(zones, "2023-12-05", "later", name="100% more.csv")
    assert sorted(backfill()) == ["03/export 1.csv", "05/100% more.csv"]
    assert backfill() == []
    assert get_instrument_names(table) == ["late", "later", "on time"]
    assert to_sorted_rows(live_rows(table.changes.read())) == to_sorted_rows(
        table.read()
    )


def test_rewind_reprocesses_days_after_cursor_without_adding_duplicates(
    spark, zones, load, table
):
    drop(zones, "2023-12-02", "before the rewind")
    drop(zones, "2023-12-04", "wrong", year=2019)
    load("2023-12-04")
    drop(zones, "2023-12-06", "twice", "twice")
    load("2023-12-06")
    drop(zones, "2023-12-05", "backfilled")
    bronze.load_late_drops(spark, zones, as_utc("2023-12-07"))

    drop(zones, "2023-12-02", "not to be read again")
    drop(zones, "2023-12-04", "corrected")
    drop(zones, "2023-12-07", "new")
    zones.cursors(spark).rewind("bronze", as_utc("2023-12-03"))
    with stopped_at(ChangeFeed, "commit"):
        load("2023-12-07")
    assert load("2023-12-07").cursor_after == date(2023, 12, 7)
    assert get_instrument_names(table) == [
        "backfilled",
        "before the rewind",
        "corrected",
        "new",
        "twice",
        "twice",
    ]
    assert to_sorted_rows(live_rows(table.changes.read())) == to_sorted_rows(
        table.read()
    )


def test_cursor_reset_by_full_load_does_not_exceed_run_time(zones, load, table):
    drop(zones, "2023-12-02", "first")
    drop(zones, "2023-12-20", "last")
    load("2023-12-20")
    load("2023-12-05", full_load=True)
    assert load("2023-12-06").cursor_after == date(2023, 12, 2)
    drop(zones, "2023-12-07", "between")
    assert load("2023-12-07").cursor_after == date(2023, 12, 7)
    assert get_instrument_names(table) == ["between", "first"]


def test_rewind_rolls_back_days_after_next_run_time(spark, zones, load, table):
    for day in ("2023-12-02", "2023-12-10", "2023-12-20"):
        drop(zones, day, day)
    load("2023-12-20")
    zones.cursors(spark).rewind("bronze", as_utc("2023-12-05"))
    load("2023-12-06")
    assert get_instrument_names(table) == ["2023-12-02"]
    load("2023-12-10")
    load("2023-12-20")
    assert get_instrument_names(table) == ["2023-12-02", "2023-12-10", "2023-12-20"]
    assert to_sorted_rows(live_rows(table.changes.read())) == to_sorted_rows(
        table.read()
    )


def test_rewind_repairs_future_dated_silver_cursor(spark, odd_dir, zones):
    read_changes = partial(
        changes_between, read_dataset(spark, odd_dir, "trade_changes")
    )
    silver.load_silver_changes(spark, read_changes, zones, as_utc("2033-01-01"))
    zones.cursors(spark).rewind("silver", as_utc("2023-12-15"))
    for run_time in map(as_utc, ("2024-01-01", "2024-03-01")):
        loaded_df = silver.load_silver_changes(
            spark, read_changes, zones, run_time
        ).read()
        assert to_sorted_rows(loaded_df.select("commit_version")) == to_sorted_rows(
            read_changes(silver.ORIGIN, run_time).select("commit_version")
        )
        assert (
            to_sorted_rows(zones.cursors(spark).current().select("delta_state"))[0][0]
            <= run_time
        )


def test_pipeline_writes_incrementally_and_keeps_instrument_master_in_sync(
    spark, zones, load, table
):
    def run_pipeline(run_time):
        totals_df = flow.landing_to_yearly_totals(
            spark, zones, as_utc(run_time), provisional=True
        )
        return to_sorted_rows(totals_df.select("n_transactions"))

    def list_parquet_files():
        return set(Path(zones.silver).parent.rglob("*.parquet"))

    def get_instrument_counts():
        instruments_df = silver.silver_table(spark, zones, silver.INSTRUMENTS).read()
        return to_sorted_rows(
            instruments_df.select("instrument_name", "n_transactions")
        )

    drop(zones, "2023-12-02", "a", "b")
    assert run_pipeline("2023-12-02") == [(2,)]
    initial_files = list_parquet_files()
    assert (
        run_pipeline("2023-12-03") == [(2,)] and list_parquet_files() == initial_files
    )
    drop(zones, "2023-12-04", "a")
    assert run_pipeline("2023-12-04") == [(3,)] and get_instrument_counts() == [
        ("a", 2),
        ("b", 1),
    ]
    assert {
        file for file in initial_files if "stock_transactions" in file.parts
    } < list_parquet_files()

    drop(zones, "2023-12-02", "c")
    load("2023-12-04", full_load=True)
    assert run_pipeline("2023-12-04") == [(2,)] and get_instrument_counts() == [
        ("a", 1),
        ("c", 1),
    ]
    drop(zones, "2023-12-05", "d")
    load("2023-12-05")
    silver.reload_silver(spark, table.changes.between, zones, datetime.now(UTC))
    assert get_instrument_counts() == [("a", 1), ("c", 1), ("d", 1)]


def test_intraday_windows_resume_from_cursor_timestamp(spark, zones, frame):
    def get_pages(start: datetime, end: datetime, source: str):
        return [Page(0, 200, f"{start:%d %H:%M} {end:%d %H:%M}")]

    payloads, cursors = [], zones.cursors(spark)
    load = WindowLoad(
        "landing",
        date(2023, 3, 12),
        lag_days=0,
        parse=F.array,
        raw=True,
        step=timedelta(hours=2.5),
    )
    for run_time in ("2023-03-12T06:00", "2023-03-12T10:00"):
        report = load.run(
            FunctionService(get_pages),
            frame([("east",)], "source string"),
            cursors,
            as_utc(run_time),
            lambda pages_df: payloads.extend(
                payload for (payload,) in to_sorted_rows(pages_df.select("payload"))
            ),
        )
    assert payloads == [
        "12 00:00 12 02:30",
        "12 02:30 12 05:00",
        "12 05:00 12 07:30",
        "12 07:30 12 10:00",
    ]
    assert_rows_equal(
        cursors.current().select("delta_state"), [(as_utc("2023-03-12T10:00"),)]
    )
    assert_rows_equal(
        report.sources.select("cursor_before"), [(datetime(2023, 3, 12, 5),)]
    )


def labelled(rows, label):
    return rows.withColumn("label", F.lit(label))


def test_silver_load_consumes_bronze_change_feed_without_duplicates(
    spark, zones, load, table
):
    run = partial(
        silver.load_silver_changes,
        spark,
        table.changes.between,
        zones,
        steps=[Step(labelled, label="x")],
    )
    drop(zones, "2023-12-02", "first")
    load("2023-12-02")
    with stopped_at(CursorStore, "set", call_no=2):
        run(datetime.now(UTC))
    drop(zones, "2023-12-03", "second")
    load("2023-12-03")
    restarted_at = datetime.now(UTC)
    run(restarted_at)
    changes_df = run(datetime.now(UTC)).read()
    assert_rows_equal(
        changes_df.select("instrument_name", "label"), [("first", "x"), ("second", "x")]
    )
    cursor_df = (
        zones.cursors(spark)
        .current()
        .filter("to_layer = 'silver'")
        .select("delta_state")
    )
    assert_rows_equal(cursor_df, [(restarted_at,)])


def test_silver_rewind_replaces_reprocessed_loads(spark, odd_dir, zones):
    changes_df = read_dataset(spark, odd_dir, "trade_changes")

    def load_silver(run_time, label):
        read_changes = partial(changes_between, changes_df)
        steps = [Step(labelled, label=label)]
        return silver.load_silver_changes(
            spark, read_changes, zones, as_utc(run_time), steps
        ).read()

    load_silver("2024-01-01", "old")
    load_silver("2025-01-01", "old")
    zones.cursors(spark).rewind("silver", as_utc("2024-01-02"))
    label_col = F.when(
        F.col("commit_timestamp") <= F.lit(as_utc("2024-01-01")), "old"
    ).otherwise("new")
    expected = to_sorted_rows(
        changes_between(changes_df, silver.ORIGIN, as_utc("2025-01-01")).select(
            "commit_version", label_col
        )
    )
    assert {label for _, label in expected} == {"old", "new"}
    assert (
        to_sorted_rows(
            load_silver("2025-01-01", "new").select("commit_version", "label")
        )
        == expected
    )


def test_merge_replayed_over_wider_window_does_not_double_count(spark, odd_dir, zones):
    changes_df = read_dataset(spark, odd_dir, "trade_changes")
    run_merge = partial(
        silver.merge_instrument_activity,
        spark,
        partial(changes_between, changes_df),
        zones,
    )
    run_merge(as_utc("2023-12-01"), run_no=1)
    with stopped_at(CursorStore, "set"):
        run_merge(as_utc("2024-01-01"), run_no=2)
    run_merge(as_utc("2025-01-01"), run_no=2)
    zones.cursors(spark).rewind("silver", as_utc("2023-11-01"))
    merged_df = run_merge(as_utc("2025-01-01"), run_no=3).read()
    additions_df = silver.typed_transactions(
        changes_df.filter("change_type IN ('insert', 'update_postimage')")
    )
    expected_df = silver.instruments(additions_df).drop("instrument_key")
    assert to_sorted_rows(
        merged_df.select("instrument_name", "first_seen", "last_seen", "n_changes")
    ) == to_sorted_rows(expected_df)


@pytest.mark.parametrize(
    ("run", "stored"),
    [
        (industry.stage_replies, industry.staged_table),
        (industry.append_records, industry.appended_table),
        (industry.upsert_records, industry.upserted_table),
    ],
)
def test_api_load_restarted_after_failed_cursor_commit_matches_clean_run(
    spark, odd_dir, zones, run, stored
):
    service = RecordedService(
        read_dataset(spark, odd_dir, "industry_responses"), "dataset"
    )
    baseline_zones = Zones.temporary(spark)
    run(service, service.sources(), baseline_zones, as_utc("2023-10-03"))
    with stopped_at(CursorStore, "set", call_no=2):
        run(service, service.sources(), zones, as_utc("2023-09-30"))
    assert not stored(spark, zones).read().isEmpty()
    run(service, service.sources(), zones, as_utc("2023-10-03"))
    rerun_report = run(service, service.sources(), zones, as_utc("2023-10-03"))
    assert rerun_report.windows.filter("outcome = 'loaded'").isEmpty()
    assert to_sorted_rows(stored(spark, zones).read()) == to_sorted_rows(
        stored(spark, baseline_zones).read()
    )
    assert to_sorted_rows(zones.cursors(spark).current()) == to_sorted_rows(
        baseline_zones.cursors(spark).current()
    )


def test_incremental_daily_meter_totals_match_full_rebuild(spark, odd_dir, zones):
    service = RecordedService(
        read_dataset(spark, odd_dir, "meter_responses"), "account"
    )

    def run_pipeline(run_time, accounts_df):
        meters.land_time_series(service, accounts_df, zones, as_utc(run_time))
        return meters.update_daily_table(spark, zones, as_utc(run_time))

    assert (
        not run_pipeline("2023-10-25", service.sources().filter("source = 'steady'"))
        .read()
        .isEmpty()
    )
    daily_table = run_pipeline("2023-11-06", service.sources())
    files = daily_table.read().inputFiles()
    assert (
        meters.update_daily_table(spark, zones, as_utc("2023-11-07"))
        .read()
        .inputFiles()
        == files
    )
    rebuilt_table = meters.build_daily_table(
        meters.get_landing_table(spark, zones).read(), Zones.temporary(spark)
    )
    assert to_sorted_rows(daily_table.read()) == to_sorted_rows(rebuilt_table.read())


def test_load_report_identifies_failed_or_empty_window_per_source(
    spark, odd_dir, zones
):
    service = RecordedService(
        read_dataset(spark, odd_dir, "industry_responses"), "dataset"
    )
    report = industry.append_records(
        service, service.sources(), zones, as_utc("2023-10-13")
    )
    failed_or_empty_df = report.windows.filter("outcome IN ('failed', 'empty')").select(
        "source", "window_day", "outcome", "failure"
    )
    assert_rows_equal(
        failed_or_empty_df,
        [
            ("broken", date(2023, 9, 15), "failed", "malformed"),
            ("gap", date(2023, 9, 18), "failed", "no_reply"),
            ("paged", date(2023, 9, 18), "empty", None),
            ("empty", date(2023, 10, 1), "empty", None),
        ],
    )
    assert_rows_equal(
        report.windows.filter("source = 'steady'").select("outcome", "n_items"),
        [("loaded", 5)] * 19,
    )
