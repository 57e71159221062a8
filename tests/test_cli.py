import os
from decimal import Decimal

import pytest

from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.drops import drop
from zoneflow.cli import EXIT_SOURCE_FAILED, main
from zoneflow.datasets import dataset_path, read_dataset
from zoneflow.functions.times import as_utc
from zoneflow.people.export import read_converted
from zoneflow.ready_made import QUERIES
from zoneflow.tables.table import Table
from zoneflow.trades.bronze import bronze_table


def test_trades_pipeline_end_to_end_with_backfill(spark, zones, run, tmp_path, capsys):
    for day, arrival_date in (
        ("2023-12-05", "2023-12-05"),
        ("2023-12-03", "2023-12-08"),
    ):
        os.utime(drop(zones, day, day), (as_utc(arrival_date).timestamp(),) * 2)
        assert run("trades-bronze", "--clock", f"{arrival_date}T23:00") == 0
    assert run("trades-backfill", "--clock", "2023-12-09") == 0
    assert run("trades-silver") == 0
    assert Table(spark, f"{zones.silver}/stock_transaction_changes").read().count() == 2
    assert run("trades-yearly-totals", "--output", str(tmp_path / "totals")) == 0
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "totals")), [(2023, 2, 0, Decimal("-21.00"))]
    )
    spark.sql("DROP TABLE silver.stock_transactions")

    register_args = [
        "--register",
        "from_cli",
        "instruments",
        f"{zones.silver}/instruments",
    ]
    main(
        [
            "sql",
            "SELECT concat('stocks: ', count(*)) FROM from_cli.instruments",
            *register_args,
        ]
    )
    assert "stocks: 2" in capsys.readouterr().out
    main(["profile", "from_cli"])
    assert "first_seen" in capsys.readouterr().out


def test_zone_paths_can_be_overridden(spark, zones, tmp_path):
    drop(zones, "2023-12-05", "a")
    main(
        [
            "trades-stream",
            "--lake",
            str(tmp_path / "other"),
            "--landing",
            zones.landing,
            "--bronze",
            zones.bronze,
        ]
    )
    assert main(["compact", bronze_table(spark, zones).path]) == 0
    assert bronze_table(spark, zones).read().count() == 1


def test_exit_code_reports_source_failure(spark, zones, run, odd_dir):
    landing_args = [
        "meters-landing",
        "--recorded",
        dataset_path(odd_dir, "meter_responses"),
        "--clock",
        "2023-10-23",
    ]
    assert run(*landing_args, "--source", "steady") == 0
    assert run("rewind", "landing", "2023-10-21") == 0
    assert run(*landing_args) == EXIT_SOURCE_FAILED
    assert (
        Table(spark, f"{zones.landing}/meter_timeseries")
        .read()
        .filter("account = 'steady'")
        .count()
        == 2
    )
    assert run("meters-daily") == 0


def test_trades_check_and_cursor_status_print_reports(zones, run, capsys):
    drop(zones, "2023-12-05", "a", " ")
    drop(zones, "2023-12-07", " ", "a", name="again.csv")
    run("trades-bronze")
    run("consolidate-cursors")
    for args, expected_output in [
        (["trades-check", "resent"], "again.csv"),
        (["trades-check", "days"], "missing"),
        (
            ["trades-check", "bad-lines", "--folder", "year=2023/month=12/day=05"],
            "no_instrument",
        ),
        (["cursors", "status"], "broker/stock_transactions"),
    ]:
        assert run(*args) == 0
        assert expected_output in capsys.readouterr().out


def test_loads_meters_and_readings_into_bronze(spark, zones, run, odd_dir, tmp_path):
    run("meters-list", "--recorded", dataset_path(odd_dir, "account_responses"))
    meters_df = Table(spark, f"{zones.bronze}/meters").read().drop("key_range")
    assert to_sorted_rows(meters_df) == to_sorted_rows(
        QUERIES["meter_details_lookup"](spark, odd_dir)
    )

    readings_df = (
        read_dataset(spark, odd_dir, "meter_readings").orderBy("reading_id").limit(5)
    )
    readings_df.union(readings_df).write.parquet(str(tmp_path / "inbox"))
    run("stream", "meter-readings", str(tmp_path / "inbox"))
    assert (
        Table(spark, f"{zones.bronze}/meter_readings").read().count()
        == readings_df.distinct().count()
    )


@pytest.mark.parametrize(
    ("command", "name"), [("people-merge", "people"), ("people-stream", "people_live")]
)
def test_upserts_into_empty_people_table(
    spark, zones, run, odd_dir, tmp_path, command, name
):
    updates_df = read_dataset(spark, odd_dir, "people_updates")
    updates_df.write.parquet(str(tmp_path / "inbox"))
    main(["publish-changes", f"{zones.silver}/{name}"])
    run(command, str(tmp_path / "inbox"))
    people_df = Table(spark, f"{zones.silver}/{name}").read()
    assert to_sorted_rows(people_df.select("id").dropna()) == to_sorted_rows(
        updates_df.select("id").dropna().distinct()
    )
    assert to_sorted_rows(
        Table(spark, f"{zones.silver}/{name}/changes").read().select("id")
    ) == to_sorted_rows(people_df.select("id"))


def test_lists_and_runs_predefined_queries_by_name(spark, odd_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert QUERIES.keys() <= set(capsys.readouterr().out.splitlines())
    main(["query", "commit_row_counts", odd_dir, "--output", str(tmp_path / "commits")])
    assert not spark.read.parquet(str(tmp_path / "commits")).isEmpty()


def test_live_service_requires_source_option(run):
    with pytest.raises(SystemExit, match="--source"):
        run("industry", "append", "--url", "https://use.example")


def test_persons_export_overwrites_target_with_single_file(spark, tmp_path):
    source = tmp_path / "export.json"
    target = tmp_path / "persons"
    for person_id in (1, 2):
        source.write_text(f'{{"id": {person_id}, "address": {{"town": "Ry"}}}}\n')
        main(["persons", str(source), str(target)])
    assert len(list(target.glob("*.parquet"))) == 1
    assert_rows_equal(
        read_converted(spark, str(target)).select("id", "first_name"), [(2, None)]
    )
    assert_rows_equal(spark.read.parquet(str(target)).select("address.town"), [("Ry",)])
    with pytest.raises(ValueError, match="source lies in the target"):
        main(["persons", str(source), str(tmp_path)])
