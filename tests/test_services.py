"""Tests for the web service clients, using stub transports that need no network. All tokens are fake."""

import json
import pickle
import sys
import time
from datetime import date, datetime
from pathlib import Path
from unittest import mock
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import TaskContext, cloudpickle

from tests.comparison import assert_rows_equal, to_sorted_rows
from zoneflow.functions.times import as_utc
from zoneflow.industry import loads as industry_loads
from zoneflow.industry.service import ConsumptionService
from zoneflow.meters import loads as meter_loads
from zoneflow.meters import replies
from zoneflow.meters.service import MeterService, FileTokenStore
from zoneflow.sources import http
from zoneflow.sources.calls import FunctionService, IntervalFunction, Page
from zoneflow.sources.http import HttpClient, Request, Response, RetryPolicy

cloudpickle.register_pickle_by_value(sys.modules[__name__])

START = datetime(2023, 1, 1)
END = datetime(2023, 10, 1)
NO_BACKOFF_POLICY = RetryPolicy(first_wait_seconds=0)
METERS_RESPONSE = {
    "result": [
        {"meteringPointId": "02"},
        {"meteringPointId": "01"},
        {"meteringPointId": None},
    ]
}


class StubTransport:
    """A transport that returns canned responses in order, then repeats the last one."""

    def __init__(self, *responses):
        self.script = [
            Response(r, None) if isinstance(r, int) else Response(200, json.dumps(r))
            for r in responses
        ]
        self.requests = []

    def __call__(self, request):
        self.requests.append(request)
        return self.script[min(len(self.requests), len(self.script)) - 1]


def meter_transport(request):
    """Simulate a meter service that rejects the account ``locked`` and returns one reading per meter and window."""
    if request.url.endswith("/token"):
        is_locked = request.headers["Authorization"].endswith("locked")
        return (
            Response(401, None)
            if is_locked
            else Response(200, '{"result": "secret-data-token"}')
        )
    if request.body is None:
        return Response(200, json.dumps(METERS_RESPONSE))
    meter_ids = json.loads(request.body)["meteringPoints"]["meteringPoint"]
    if request.url.endswith("/getdetails"):
        details = [
            {"meteringPointId": meter_id, "gridArea": f"G{meter_id}"}
            for meter_id in meter_ids
        ]
        return Response(200, json.dumps({"result": details}))
    interval = {"start": f"{request.url.split('/')[-3]}T10:00:00Z"}
    period = {
        "resolution": "PT1H",
        "timeInterval": interval,
        "Point": [{"position": "1", "quantity": "2"}],
    }
    series = [{"mRID": meter_id, "Period": [period]} for meter_id in meter_ids]
    return Response(200, json.dumps({"result": [{"TimeSeries": series}]}))


def consumption_transport(request):
    """Simulate a consumption service with three records per day, a page size of two and one unreachable dataset."""
    if "/unreachable?" in request.url:
        raise ConnectionError("no route")
    query = {
        name: value for name, (value,) in parse_qs(urlsplit(request.url).query).items()
    }
    records = [{"HourUTC": f"{query['start']}:00", "DK36Code": code} for code in "ABC"][
        int(query["offset"]) :
    ][:2]
    return Response(200, json.dumps({"total": 3, "records": records}))


def make_meter_service(transport, **options):
    return MeterService(
        "https://meters.example",
        "secret-{}".format,
        HttpClient(transport, NO_BACKOFF_POLICY),
        **options,
    )


@pytest.fixture
def sleeps(monkeypatch):
    """Install a fake clock that only advances on ``time.sleep`` and return the list of sleep durations."""
    durations = []
    monkeypatch.setattr(time, "sleep", durations.append)
    monkeypatch.setattr(time, "time", lambda: 1000 + sum(durations))
    return durations


@pytest.mark.parametrize(
    ("script", "status", "waits"),
    [
        ([429, {}], 200, [12]),
        ([503], 503, [12, 24]),
        ([500, {}], 500, []),
        ([429, 503, 429, {}], 429, [12, 24]),
    ],
)
def test_retries_only_429_and_503_with_exponential_backoff(
    sleeps, script, status, waits
):
    assert HttpClient(StubTransport(*script)).send(Request("x")).status == status
    assert sleeps == waits


def test_retries_connection_errors_and_raises_last_error(sleeps):
    assert (
        HttpClient(mock.Mock(side_effect=[TimeoutError, Response(200, "")]))
        .send(Request("x"))
        .status
        == 200
    )
    with pytest.raises(ConnectionResetError):
        HttpClient(mock.Mock(side_effect=ConnectionResetError)).send(Request("x"))
    assert sleeps == [12, 12, 24]


def test_backoff_is_capped_at_max_wait():
    assert RetryPolicy(
        max_attempts=5, first_wait_seconds=1, max_wait_seconds=3
    ).waits() == [1, 2, 3, 3]


def test_rate_limit_is_split_across_tasks(sleeps):
    client = HttpClient(StubTransport({}), max_parallel=4, requests_per_second=2)
    for _ in range(3):
        client.send(Request("x"))
    assert sleeps == [0, 2, 2]


def test_rate_limiter_corrects_sleep_drift_and_does_not_burst_after_idle(
    sleeps, monkeypatch
):
    monkeypatch.setattr(
        time, "sleep", lambda seconds: sleeps.append(seconds and seconds + 0.5)
    )
    client = HttpClient(StubTransport({}), max_parallel=4, requests_per_second=2)
    for _ in range(11):
        client.send(Request("x"))
    assert sum(sleeps) == 20.5
    time.sleep(100)
    for _ in range(2):
        client.send(Request("x"))
    assert sleeps[-2:] == [0, 2.5]


def test_token_refresh_keeps_cached_meter_ids(sleeps):
    transport = StubTransport(
        {"result": "first"},
        METERS_RESPONSE,
        {"result": "second"},
        {"result": "other"},
        {"result": []},
    )
    service = make_meter_service(transport)
    assert service.meter_ids("a") == ["01", "02"]
    time.sleep(23.5 * 3600)
    assert (
        service.meter_ids("a"),
        service.data_token("a"),
        len(transport.requests),
    ) == (["01", "02"], "second", 3)
    assert service.meter_ids("b") == []


def test_responses_fetched_on_all_cores_are_parsed_without_shuffle(spark, zones, frame):
    client = HttpClient(
        consumption_transport,
        NO_BACKOFF_POLICY,
        max_parallel=spark.sparkContext.defaultParallelism,
    )
    service = ConsumptionService("https://use.example", client)
    datasets = frame([("fine",)], "source string")
    with mock.patch(
        "zoneflow.plans.window_load.spread_for_parsing", side_effect=AssertionError
    ):
        report = industry_loads.stage_replies(
            service, datasets, zones, as_utc("2023-09-30")
        )
    assert_rows_equal(
        report.sources.select("source", "n_items", "outcome"),
        [("fine", 6, "caught_up")],
    )


def test_stored_token_is_exchanged_for_data_token_once():
    transport = StubTransport({"result": "data-token"}, METERS_RESPONSE)
    service = make_meter_service(transport)
    assert service.data_token("a") == "data-token"
    assert service.meter_ids("a") == service.meter_ids("a") == ["01", "02"]
    assert [req.headers["Authorization"] for req in transport.requests] == [
        "Bearer secret-a",
        "Bearer data-token",
    ]


def test_token_is_refreshed_before_expiry_and_on_401(sleeps):
    service = make_meter_service(
        StubTransport(
            {"result": "first"},
            {"result": "second"},
            401,
            {"result": "third"},
            METERS_RESPONSE,
        )
    )
    assert service.data_token("a") == "first"
    time.sleep(23.5 * 3600)
    assert service.data_token("a") == "second"
    assert service.meter_ids("a") == ["01", "02"]
    assert service.data_token("a") == "third"


def test_data_token_is_excluded_from_repr_and_pickle():
    service = make_meter_service(meter_transport)
    token = service.data_token("a")
    assert token not in repr(service) + repr(Request("x", {"Authorization": token}))
    assert token.encode() not in pickle.dumps(service)


def test_file_token_store_reads_token_from_directory(tmp_path):
    (tmp_path / "account%201").write_text("made-up\n")
    assert FileTokenStore(str(tmp_path))("account 1") == "made-up"


@pytest.mark.parametrize(
    ("status", "error"),
    [
        (429, http.TooManyRequestsError),
        (503, http.ServiceUnavailableError),
        (500, http.ServiceError),
    ],
)
def test_meter_ids_raises_status_specific_error(status, error):
    with pytest.raises(http.ServiceError) as exc_info:
        make_meter_service(StubTransport({"result": "token"}, status)).meter_ids("a")
    assert exc_info.type is error


def test_time_series_are_requested_by_date_and_returned_unchanged():
    transport = StubTransport(
        {"result": "token"}, METERS_RESPONSE, {"result": ["anything"]}
    )
    pages = make_meter_service(
        transport, grain="Hour", meters_per_request=1
    ).get_time_series(START, END, "a")
    assert pages == [
        (0, 200, '{"result": ["anything"]}'),
        (1, 200, '{"result": ["anything"]}'),
    ]
    assert transport.requests[-1].url.endswith(
        "/api/meterdata/gettimeseries/2023-01-01/2023-10-01/Hour"
    )
    assert json.loads(transport.requests[-1].body) == {
        "meteringPoints": {"meteringPoint": ["02"]}
    }
    with pytest.raises(ValueError, match="Week"):
        make_meter_service(transport, grain="Week")


@pytest.mark.parametrize(
    ("second", "statuses"),
    [
        ({"records": [3]}, [200, 200]),
        ({"records": []}, [200, None]),
        (500, [200, 500]),
        ({"other": 1}, [200, 200]),
    ],
)
def test_pagination_stops_at_total_or_invalid_page(second, statuses):
    transport = StubTransport({"total": 3, "records": [1, 2]}, second)
    pages = ConsumptionService(
        "https://use.example", HttpClient(transport), page_size=2
    ).get_pages(START, END, "a b")
    assert [(page.page_offset, page.http_status) for page in pages] == list(
        zip([0, 2], statuses, strict=True)
    )
    query = (
        "offset=2&start=2023-01-01T00%3A00&end=2023-10-01T00%3A00&timezone=dk&limit=2"
    )
    assert transport.requests[-1].url == f"https://use.example/dataset/a%20b?{query}"


def test_live_load_paginates_on_executors_and_tolerates_unreachable_dataset(
    spark, zones, frame
):
    service = ConsumptionService(
        "https://use.example", HttpClient(consumption_transport, NO_BACKOFF_POLICY)
    )
    datasets = frame([("fine",), ("unreachable",)], "source string")
    report = industry_loads.append_records(
        service, datasets, zones, as_utc("2023-09-26")
    )
    expected = [
        ("fine", date(2023, 9, 17), 6, "caught_up"),
        ("unreachable", date(2023, 9, 15), 0, "failed"),
    ]
    assert_rows_equal(
        report.sources.select("source", "cursor_after", "n_items", "outcome"), expected
    )
    assert "no route" in report.sources.filter("source = 'unreachable'").first().failure
    assert industry_loads.appended_table(spark, zones).read().distinct().count() == 6


def test_skips_remaining_windows_of_source_after_failure(frame):
    def get_pages(start, end, source):
        return [
            Page(0, 500 if (source, start.day) == ("a", 2) else 200, f"until {end}")
        ]

    window_rows = [
        (source, date(2023, 1, day), date(2023, 1, day + 1))
        for source in "ab"
        for day in (1, 2, 3)
    ]
    windows = frame(window_rows, "source string, window_day date, window_end date")
    pages = FunctionService(get_pages, max_parallel=1).fetch(windows)
    assert_rows_equal(
        pages.selectExpr("source", "day(window_day)"),
        [("a", 1), ("a", 2), ("b", 1), ("b", 2), ("b", 3)],
    )


def test_live_meter_load_lands_responses_and_builds_daily_totals_without_leaking_tokens(
    spark, zones, frame
):
    service = make_meter_service(meter_transport, meters_per_request=1)
    accounts = frame([("open",), ("locked",)], "source string")
    report = meter_loads.land_time_series(
        service, accounts, zones, as_utc("2023-10-26"), step_days=2
    )
    expected = [
        ("open", date(2023, 10, 24), None),
        ("locked", date(2023, 10, 20), "error"),
    ]
    assert_rows_equal(
        report.sources.select("source", "cursor_after", "failure"), expected
    )
    landing_df = meter_loads.get_landing_table(spark, zones).read()
    assert "secret" not in str(to_sorted_rows(landing_df))
    daily_df = (
        meter_loads.build_daily_table(landing_df, zones)
        .read()
        .select("meter_id", "local_day", "kwh")
    )
    assert_rows_equal(
        daily_df,
        [(meter, date(2023, 10, day), 2) for meter in ("01", "02") for day in (20, 22)],
    )


def test_meter_lists_and_details_are_fetched_on_executors(frame):
    responses = make_meter_service(meter_transport).fetch_accounts(
        frame([("open",), ("locked",)], "account string")
    )
    assert "secret" not in str(to_sorted_rows(responses))
    outcomes = (
        replies.parse_meter_lists(responses).select("account", "outcome").distinct()
    )
    assert_rows_equal(outcomes, [("open", "ok"), ("locked", "no_token")])
    meters = replies.listed_meters_with_details(responses)
    assert_rows_equal(
        meters.select("meter_id", "grid_area"), [("01", "G01"), ("02", "G02")]
    )


class Prices:
    def between(
        self, start: datetime, end: datetime, area: str, currency: str = "DKK"
    ) -> str:
        if start.day == 2:
            raise LookupError("a holiday")
        return f"{area} {currency} {end - start}"

    def reversed_bounds(self, end: datetime, start: datetime) -> None: ...

    def bounds_as_text(self, start: str, end: str) -> None: ...


@pytest.mark.parametrize(
    ("method", "constants", "error"),
    [
        ("absent", {}, AttributeError),
        ("reversed_bounds", {}, ValueError),
        ("bounds_as_text", {}, TypeError),
        ("between", {"area": "west", "colour": "red"}, TypeError),
        ("between", {"currency": "EUR"}, TypeError),
    ],
)
def test_invalid_interval_function_is_rejected_on_construction(
    method, constants, error
):
    with pytest.raises(error):
        IntervalFunction.of_method(Prices(), method, "text STRING", constants=constants)


@pytest.fixture
def windows(frame):
    days = [(date(2021, 1, day), date(2021, 1, day + 1)) for day in range(1, 7)]
    return frame(days, "window_start date, window_end date")


def test_scan_isolates_errors_per_call(windows):
    function = IntervalFunction.of_method(
        Prices(), "between", "text STRING", constants={"area": "west"}
    )
    results = function.scan(windows, max_parallel=2).select("text", "error")
    assert_rows_equal(
        results,
        [("west DKK 1 day, 0:00:00", None)] * 5 + [(None, "LookupError: a holiday")],
    )


def test_scan_respects_max_parallel_and_is_not_recomputed_on_read(windows, tmp_path):
    def record_call(start: datetime, end: datetime, folder: str) -> int:
        Path(folder, f"{start:%d}-{end:%d}-{time.time_ns()}").touch()
        return TaskContext.get().partitionId()

    results = IntervalFunction(
        record_call, "task INT", constants={"folder": str(tmp_path)}
    ).scan(windows, max_parallel=2)
    assert results.count() == 6
    assert results.select("task").distinct().count() == 2
    assert len(list(tmp_path.iterdir())) == 6
