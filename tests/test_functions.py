from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparison import to_sorted_rows
from zoneflow.functions import json, paths, text, times
from zoneflow.functions.times import DANISH_TIME_ZONE, as_utc


@pytest.fixture
def check(frame):
    """Return a helper asserting that an expression on column ``value`` maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases, data_type="string"):
        input_df = frame(list(enumerate(cases)), f"place int, value {data_type}")
        results = dict(to_sorted_rows(input_df.select("place", expression)))
        assert {input_value: results[i] for i, input_value in enumerate(cases)} == cases

    return assert_cases


def test_trimming_removes_spaces_only(check):
    check(
        text.trim_to_null("value"),
        {" a b ": "a b", "  ": None, "": None, "\ta": "\ta", None: None},
    )


def test_day_first_date_parsing_rejects_invalid_formats_and_dates(check):
    invalid_inputs = [
        "31-02-2023",
        "5-12-2023",
        "2023-12-05",
        "05-12-2023 10:00",
        "05-12-2023\n",
        "01-01-0000",
        "",
        None,
    ]
    check(
        text.parse_day_first_date("value"),
        {"29-02-2024": date(2024, 2, 29), **dict.fromkeys(invalid_inputs)},
    )


def test_decimal_parsing_rounds_half_away_from_zero_and_rejects_other_formats(check):
    valid_cases = {
        "1.234,50": "1234.50",
        " -0,005 ": "-0.01",
        "2,675": "2.68",
        "999.999.999.999,9999": "1000000000000",
    }
    invalid_inputs = [
        "1,234.50",
        "12.34",
        "1234567890123",
        "1,23456",
        "+1",
        "1 kr.",
        "1\n",
        "-",
        "",
        None,
    ]
    check(
        text.parse_localized_decimal("value", 2),
        {raw: Decimal(expected) for raw, expected in valid_cases.items()}
        | dict.fromkeys(invalid_inputs),
    )


def test_decimal_and_thousands_separators_are_configurable(check):
    check(
        text.parse_localized_decimal("value", 2, ".", ","),
        {"1,234.50": Decimal("1234.50"), "1.234,50": None},
    )


def test_normalizes_case_spaces_and_unicode_form_but_preserves_accents(check):
    combining_ring = "\N{COMBINING RING ABOVE}"
    check(
        text.normalize_name("value"),
        {
            f"A{combining_ring}L   A/S": "ål a/s",
            "Ål A/S": "ål a/s",
            "Al": "al",
            None: None,
        },
    )


def test_as_utc_localizes_naive_and_converts_aware_datetimes():
    noon = datetime(2023, 12, 1, 12, tzinfo=UTC)
    assert as_utc(datetime(2023, 12, 1, 12)) == as_utc("2023-12-01T12:00") == noon
    assert as_utc(noon.astimezone(timezone(timedelta(hours=2)))).hour == 12
    assert as_utc(date(2023, 12, 1)) == noon - timedelta(hours=12)


def test_timestamp_to_date_uses_specified_time_zone(check):
    year_end = as_utc("2023-12-31T23:00")
    before_epoch = as_utc("1969-12-31T23:59:59.999999")
    check(
        times.utc_date("value"),
        {year_end: date(2023, 12, 31), before_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    check(
        times.local_date("value", DANISH_TIME_ZONE),
        {year_end: date(2024, 1, 1), None: None},
        "timestamp",
    )


def test_dst_overlap_timestamps_map_to_same_local_time(check):
    timestamps = [as_utc("2023-10-29T00:00"), as_utc("2023-10-29T01:00")]
    local_timestamp = F.expr(times.local_timestamp_sql("value", DANISH_TIME_ZONE))
    check(
        local_timestamp,
        dict.fromkeys(timestamps, datetime(2023, 10, 29, 2)),
        "timestamp",
    )
    check(
        times.local_hour("value", DANISH_TIME_ZONE),
        dict.fromkeys(timestamps, 2),
        "timestamp",
    )


def test_hours_between_accounts_for_dst_transitions(check):
    hours = times.hours_between("value", F.date_add("value", 1), DANISH_TIME_ZONE)
    check(
        hours,
        {date(2023, 3, 26): 23, date(2023, 10, 29): 25, date(2023, 10, 30): 24},
        "date",
    )


def test_timestamp_ntz_is_unaffected_by_session_time_zone_dst_gap(check):
    dst_gap_time = datetime(2023, 3, 12, 2, 30)
    check(
        times.parse_timestamp_ntz("value"),
        {"2023-03-12T02:30:00": dst_gap_time, "2023-03-12": None},
    )
    check(
        times.format_timestamp_ntz("value", "yyyy-MM-ddTHH:mm"),
        {dst_gap_time: "2023-03-12T02:30"},
        "timestamp_ntz",
    )


def test_parse_offset_timestamp_requires_utc_offset(check):
    expected = as_utc("2023-10-19T22:00")
    valid_cases = dict.fromkeys(
        ["2023-10-19T22:00:00Z", "2023-10-20T00:00:00+02:00"], expected
    )
    check(
        times.parse_offset_timestamp("value"),
        valid_cases | dict.fromkeys(["2023-10-19T22:00:00", "2023-02-30T00:00:00Z"]),
    )


def test_formats_and_parses_date_partition_paths(check):
    check(
        paths.date_partition_path("value"),
        {date(2023, 2, 5): "year=2023/month=02/day=05"},
        "date",
    )
    invalid_paths = [
        "x/year=2023/month=12/day=32/a.csv",
        "x/year=2023/month=12/day=05/old/a.csv",
        "x/a.csv",
    ]
    check(
        paths.folder_date("value"),
        {"x/year=2023/month=02/day=05/a.csv": date(2023, 2, 5)}
        | dict.fromkeys(invalid_paths),
    )


def test_zone_paths_are_decoded_and_relative(check):
    zone_uris = [
        "file:/lake/a%20b+c.csv",
        "file:///lake/a%20b+c.csv",
        "abfss://landing@host/lake/a%20b+c.csv",
    ]
    external_uri = "file:/lakeside/a.csv"
    check(
        paths.zone_relative_path("value", "/lake"),
        dict.fromkeys(zone_uris, "a b+c.csv") | {external_uri: external_uri},
    )
    check(
        paths.zone_relative_path("value", "/lake"),
        {"file:/lake/%C3%A6+%20%2520.csv": "æ+ %20.csv"},
    )


def test_window_file_name(check):
    file_name = paths.window_file_name("use", "value", F.date_add("value", 1))
    check(
        file_name,
        {date(2023, 10, 31): "use_20231031T000000_20231101T000000.json"},
        "date",
    )


def test_parse_object_accepts_only_a_single_well_formed_json_object(check):
    # The malformed strings are synthetic test data.
    invalid_inputs = [
        '{"a":[1',
        '{"a":[1]',
        '{"a":[1]} x',
        '{"a":[1]},{}',
        '[{"a":[1]}]',
    ]
    invalid_inputs += ["{'a':[1]}", '{"a":[1],"b":NaN}', "", None]
    valid_cases = {
        ' {"a":[1]}\n': [1],
        '{"a":[0],"a":[1]}': [1],
        '{"a":[1,{},3]}': [1, None, 3],
    }
    check(
        json.parse_object("value", "a ARRAY<INT>")["a"],
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_value_preserves_json_types(check):
    value = json.parse_value("value")
    check(
        json.as_number(value),
        {
            "1": 1.0,
            "6.769": 6.769,
            "1e2": 100.0,
            '"1"': None,
            "true": None,
            "null": None,
        },
    )
    check(
        json.as_integer(value),
        {"9007199254740993": 9007199254740993, "1.0": None, '"1"': None},
    )
    check(json.as_string(value), {'"x"': "x", '""': "", "1": None, "null": None})
    expected_types = {
        "1": "bigint",
        "1" * 25: "bigint",
        "1.0": "double",
        "[]": "array",
        "{}": "struct",
        "null": "void",
    }
    check(json.infer_type(json.get_json_type(value)), expected_types)
