"""Test incremental loads between zones with handwritten rows, covering interruptions, reruns and cursor rewinds."""

import json
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tests.comparison import assert_rows_equal
from tests.drops import drop
from tests.stops import stopped_at
from zoneflow.datasets import SCHEMAS
from zoneflow.functions.times import as_utc
from zoneflow.industry import daily, intraday
from zoneflow.operators.changes import live_rows, write_number
from zoneflow.people import audit
from zoneflow.tables.cursors import Cursor
from zoneflow.trades import bronze, flow

DAY = date(2023, 11, 1)


def hour(offset):
    return as_utc(DAY) + timedelta(hours=offset)


def list_parquet_files(*directories):
    return {
        file for directory in directories for file in Path(directory).rglob("*.parquet")
    }


@pytest.fixture
def trade_names(spark):
    """Drop the transaction tables on teardown so later tests can reuse their names."""
    yield
    spark.sql("DROP TABLE IF EXISTS bronze.stock_transactions")
    for table_name in ("stock_transactions", "instruments", "transaction_types"):
        spark.sql(f"DROP TABLE IF EXISTS silver.{table_name}")


@pytest.fixture
def records(frame):
    """Return a factory that builds one dataset's records from (hour, industry, consumption) tuples in arrival order."""

    def make_records(*values):
        rows = [
            (record_id, DAY, "use", hour(offset), None, "C", code, mwh)
            for record_id, (offset, code, mwh) in enumerate(values)
        ]
        return frame(rows, SCHEMAS["industry_records"])

    return make_records


def test_write_without_commit_does_not_shift_later_write_numbers(frame):
    commits_df = frame([(1,), (2,)], "version long")
    assert_rows_equal(
        commits_df.select("version", write_number("version", [0, 1, 1, 2])),
        [(1, 2), (2, 4)],
    )


def test_daily_totals_apply_revisions_exactly_once_without_precision_loss(
    spark, zones, run, records, tmp_path
):
    initial_df = records(
        (1, "CX", 1e300),
        (2, "CX", 0.25),
        (3, "CX", 4.0),
        (3, None, 9.0),
        (30, "CX", None),
    )
    initial_df.write.parquet(str(tmp_path / "batch"))
    run("industry-daily", str(tmp_path / "batch"))
    next_day_partition = (
        f"{daily.daily_table(spark, zones).data_path}/local_day=2023-11-02"
    )
    files_before = list_parquet_files(next_day_partition)

    revisions_df = records(
        (1, "CX", 7.0), (1, "CX", 1.5), (2, "CX", 0.25), (3, "CX", None)
    )
    assert daily.upsert_consumption(revisions_df, zones) == 2
    with stopped_at(Cursor, "set"):
        daily.merge_consumption_changes(spark, zones)
    daily_df = daily.merge_consumption_changes(spark, zones).read()
    daily_df = daily_df.select(
        "local_day", "n_hours", "n_missing", "mwh", "n_revisions", "last_version"
    )
    assert_rows_equal(
        daily_df, [(DAY, 3, 1, 1.75, 2, 2), (date(2023, 11, 2), 1, 1, None, 0, 1)]
    )
    assert files_before and list_parquet_files(next_day_partition) == files_before
    assert_rows_equal(
        daily.hourly_table(spark, zones).rejected.read().select("consumption_mwh"),
        [(9.0,)],
    )


def test_audit_trail_records_each_match_once_and_reconciles_with_table(
    spark, zones, run, frame, tmp_path
):
    null_fields = (None,) * 6
    frame(
        [(1, *null_fields, 10), (2, *null_fields, 20), (3, *null_fields, 30)],
        SCHEMAS["people"],
    ).write.parquet(f"{tmp_path}/old")
    run("people-audit", "--people", f"{tmp_path}/old")
    salaries = [(1, 10), (2, 21), (2, None), (None, 5), (None, 5)]
    updates = [
        (i, hour(i), person_id, *null_fields, salary)
        for i, (person_id, salary) in enumerate(salaries)
    ]
    assert audit.merge_audited(frame(updates, SCHEMAS["people_updates"]), zones) == 2
    with stopped_at(Cursor, "set"):
        audit.extend_audit_trail(spark, zones)
    for _ in range(2):
        audit_df = (
            audit.extend_audit_trail(spark, zones)
            .read()
            .select("commit_version", "change_type", "id", "salary")
        )

    expected = [
        (2, "update_preimage", 1, 10),
        (2, "update_postimage", 1, 10),
        *[(2, "insert", None, 5)] * 2,
    ]
    expected += [(2, "update_preimage", 2, 20), (2, "update_postimage", 2, None)]
    assert_rows_equal(audit_df.filter("commit_version > 1"), expected)
    for people_df in (
        live_rows(audit_df),
        audit.get_audited_table(spark, zones).read().select("id", "salary"),
    ):
        assert_rows_equal(
            people_df, [(1, 10), (2, None), (3, 30), (None, 5), (None, 5)]
        )


def test_windows_resume_from_intraday_cursor_and_are_overwritten_after_rewind(
    spark, zones, run, records, tmp_path
):
    records((0, "CX", 8.0), (1, "CX", 1.0), (2, "CX", 2.0)).write.parquet(
        f"{tmp_path}/archive"
    )
    options = [
        "--recorded",
        f"{tmp_path}/archive",
        "--step-minutes",
        "90",
        "--origin",
        "2023-11-01T00:30",
    ]
    assert run("industry-windows", *options, "--clock", "2023-11-01T04:59") == 0
    zones.cursors(spark).rewind("landing", hour(2))

    service = intraday.ArchiveService(
        records((3, None, None), *[(2, "CX", 0.5)] * 20), page_size=5
    )
    table = intraday.landing_table(spark, zones)
    files_per_run = []
    for _ in range(2):
        intraday.ingest_windows(
            service, service.sources(), zones, hour(5), timedelta(minutes=90), hour(0)
        )
        files_per_run.append(list_parquet_files(table.path))
    assert files_per_run[0] == files_per_run[1]
    totals_df = intraday.compute_window_totals(table.read()).select(
        "window_start", "n_records", "mwh"
    )
    assert_rows_equal(
        totals_df, [(hour(0.5), 1, 1.0), (hour(2), 21, 10.0), (hour(3.5), 0, None)]
    )
    pages = (
        table.read()
        .filter("file_name = 'use_20231101T020000_20231101T033000.json'")
        .collect()
    )
    assert len(pages) > 1
    timestamps = {
        record["HourUTC"]
        for page in pages
        for record in json.loads(page.payload)["records"]
    }
    assert timestamps == {"2023-11-01T02:00:00", "2023-11-01T03:00:00"}


def test_load_by_header_maps_reordered_columns_and_preserves_source_partition(
    spark, zones, run
):
    reordered_file = drop(zones, "2023-12-05", "usual").with_name("swapped.csv")
    reordered_file.write_text(
        "\ufeffTotal;Valuta;Instrument navn;Opdateret den\n7;DKK;other;31-12-2021\n",
        encoding="utf-8",
    )
    for _ in range(2):
        run("trades-bronze", "--by-header", "--clock", "2023-12-09")
    changes_df = bronze.bronze_table(
        spark, zones, bronze.BY_HEADER_TABLE_NAME
    ).changes.read()
    loaded_df = changes_df.select(
        "change_type", "instrument_navn", "total", "year", "folder_year", "folder_day"
    )
    assert_rows_equal(
        loaded_df,
        [
            ("insert", "usual", "-10,50", 2023, 2023, 5),
            ("insert", "other", "7", 2021, 2023, 5),
        ],
    )
    assert bronze.bronze_cursor(
        spark, zones, name=bronze.BY_HEADER_TABLE_NAME
    ).get() == as_utc("2023-12-05")


def test_registered_tables_reflect_full_reload_and_noop_run_writes_nothing(
    spark, zones, run, trade_names
):
    drop(zones, "2023-12-05", " a", "a", " ")
    drop(zones, "2023-12-20", "b")
    run("trades-refresh", "--clock", "2023-12-31")
    flow.refresh_tables(spark, zones, as_utc("2023-12-10"), full_load=True)
    expected = [
        ("a", 2, 2, date(2023, 6, 1), Decimal("-21.00")),
        (None, 1, 1, None, Decimal("-10.50")),
    ]
    assert_rows_equal(flow.instrument_counts(spark), expected)
    assert_rows_equal(
        spark.sql(
            "SELECT transaction_type, n_transactions FROM silver.transaction_types"
        ),
        [("Køb", 3)],
    )

    files_before = list_parquet_files(zones.bronze, zones.silver)
    flow.refresh_tables(spark, zones, as_utc("2023-12-15"))
    assert list_parquet_files(zones.bronze, zones.silver) == files_before
