"""Small datasets full of awkward rows. All of it, broken text and personal data included, is made up for the tests."""

from __future__ import annotations

import itertools
import json
import random
from collections.abc import Iterable, Iterator
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from zoneflow.datasets import SCHEMAS, dataset_path
from zoneflow.functions.text import BYTE_ORDER_MARK
from zoneflow.functions.times import as_utc
from zoneflow.trades.export import HEADER

LANDING_URI = "abfss://landing@lake.dfs.example/broker/stock_transactions"
MICROSECOND = timedelta(microseconds=1)

NAMES = [
    "Å A/S",
    "A\u030a A/S",
    "å  a/s",
    " Å A/S ",
    "Å A/S B",
    "Zeta; udloddende",
    "\U0001d400",
    "ｚ",
    " ",
    None,
]
DATES = [
    "05-12-2023",
    "29-02-2024",
    "31-12-2019",
    "29-02-2023",
    "5-12-2023",
    " 05-12-2023",
    "01-01-0000",
    "x",
    None,
]
NUMBERS = ["1.234,50", "-0,005", "2,675", " 7 ", "999.999.999.999,9999", "0"]
NUMBERS += ["1,234.50", "12.34", "1234567890123", "-", None]
TYPES = ["Køb", "Køb", " Salg", "Salg", "KØB", "Udbytte", " ", None]
STATUSES = ["Gennemført", "Gennemført", "Gennemført ", "gennemført", "Annulleret", None]

MALFORMED_PAYLOADS = [
    None,
    "",
    "<html>Bad gateway</html>",
    '{"ARRAY":[{"mRID":"cut',
    '{"ARRAY":[]',
    '{"ARRAY":[]} trailing',
    '{"ARRAY":[]},{"ARRAY":[]}',
    '{"ARRAY":[]}],"closed":true}',
    '[{"ARRAY":[]}]',
    "{'ARRAY':[]}",
    '{"ARRAY":null}',
    '{"ARRAY":"text"}',
    '{"ARRAY":{}}',
    '{"other":[]}',
]


def write_datasets(folder: Path, empty: bool = False) -> str:
    """Write all datasets, or all of them without a row, and return the folder. Needs an active session."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(DataType.fromDDL(ddl))
        rows = [] if empty else _BUILDERS[name](random.Random(name))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, dataset_path(str(folder), name))
    return str(folder)


def _days(first: str, count: int) -> list[date]:
    return [
        date.fromisoformat(first) + timedelta(days=offset) for offset in range(count)
    ]


def _add_row_numbers(rows: Iterable[tuple]) -> list[tuple]:
    return [(number, *row) for number, row in enumerate(rows, start=1)]


def _generate_transaction(pick: random.Random) -> tuple:
    dates = DATES + 3 * DATES[:3]
    numbers = NUMBERS + 2 * NUMBERS[:6]
    return tuple(map(pick.choice, (STATUSES, NAMES, dates, TYPES, numbers, numbers)))


def _generate_trade_drop_lines(pick: random.Random) -> Iterator[tuple]:
    def lines(count: int) -> list[str]:
        rows = (_generate_transaction(pick) for _ in range(count))
        return [
            ";".join(
                f'"{field}"' if ";" in (field or "") else field or "" for field in row
            )
            for row in rows
        ]

    ragged = ["", "  ", ";;;;;", "short;line", HEADER, '"";"";"";"";"";""']
    ragged += [r"a\;b\;05-12-2023;Køb;1;2", "#;x;05-12-2023;;;1;"]
    marked_header = BYTE_ORDER_MARK + HEADER
    wide_header = f"{HEADER};Valuta"
    sent_twice = lines(6) + ["same", "same"]
    files = [
        (
            "year=2023/month=11/day=30/early.csv",
            "2023-11-30T08:00",
            [HEADER, *lines(4)],
        ),
        (
            "year=2023/month=12/day=01/at origin.csv",
            "2023-12-01T08:00",
            [HEADER, *lines(4)],
        ),
        (
            "year=2023/month=12/day=02/_under.csv",
            "2023-12-02T08:00",
            [HEADER, "under;;;;;1"],
        ),
        (
            "year=2023/month=12/day=02/.dot 1.csv",
            "2023-12-02T08:00",
            [HEADER, "dot;;;;;2"],
        ),
        (
            "year=2023/month=12/day=02/blank first.csv",
            "2023-12-02T08:00",
            ["", "second;;;;;3", "third;;;;;4"],
        ),
        (
            "year=2023/month=12/day=02/tab.csv",
            "2023-12-02T08:00",
            [HEADER, "\t", "after a tab;;;;;5"],
        ),
        (
            "year=2023/month=12/day=02/a b+c%20d (1) [æ].csv",
            "2023-12-02T08:00",
            [marked_header, *lines(30), *ragged],
        ),
        ("year=2023/month=12/day=03/header only.csv", "2023-12-03T08:00", [HEADER]),
        (
            "year=2023/month=12/day=03/late but ahead.csv",
            "2023-12-05T23:00",
            [HEADER, *sent_twice],
        ),
        (
            "year=2023/month=12/day=04/just too late.csv",
            "2023-12-05T23:00:00.000001",
            [HEADER, *lines(3)],
        ),
        (
            "year=2023/month=12/day=05/again.csv",
            "2023-12-05T23:00",
            ["other", "", *reversed(sent_twice)],
        ),
        (
            "year=2023/month=12/day=05/overlapping.csv",
            "2023-12-05T09:00",
            [HEADER, *sent_twice[:-1], sent_twice[0]],
        ),
        (
            "year=2023/month=12/day=05/nested/deeper.csv",
            "2023-12-05T09:00",
            [HEADER, *lines(2)],
        ),
        (
            "year=2023/month=12/day=10/weeks late.csv",
            "2024-01-20T08:00",
            [HEADER, *lines(5)],
        ),
        (
            "year=2023/month=12/day=30/wide.csv",
            "2023-12-30T08:00",
            [wide_header, *(f"{it};DKK" for it in lines(9))],
        ),
        ("year=2023/month=12/day=31/blank.csv", "2023-12-31T08:00", [HEADER, " "]),
        (
            "year=2023/month=12/day=32/no such day.csv",
            "2023-12-31T08:00",
            [HEADER, *lines(2)],
        ),
        (
            "year=2024/month=01/day=15/ahead of time.csv",
            "2023-12-20T08:00",
            ["TOTAL;Antal;;Total;Status", *lines(5)],
        ),
        (
            "year=2024/month=03/day=01/at the clock.csv",
            "2024-03-01T00:00",
            [HEADER, *lines(3)],
        ),
        (
            "year=2024/month=03/day=02/after the clock.csv",
            "2024-03-02T08:00",
            [HEADER, *lines(3)],
        ),
        ("manual/by hand.csv", "2023-12-12T08:00", [HEADER, *sent_twice]),
    ]
    for path, arrived_at, texts in files:
        for line_no, text in enumerate(texts, start=1):
            yield f"{LANDING_URI}/{path}", line_no, as_utc(arrived_at), text


def _generate_trade_changes(pick: random.Random) -> Iterator[tuple]:
    bounds = list(
        map(
            as_utc,
            [
                "2023-11-28",
                "2023-12-01",
                "2024-01-01",
                "2024-02-01",
                "2024-03-01",
                "2024-03-05",
            ],
        )
    )
    rows = [
        (*_generate_transaction(pick), f"file {number % 3}.csv", bounds[0])
        for number in range(150)
    ]
    kinds = ["insert"] * 4 + ["update_postimage", "update_preimage", "delete"]
    for version, committed in enumerate(
        bound + nudge for bound in bounds for nudge in (timedelta(), MICROSECOND)
    ):
        for row in pick.choices(rows, k=60):
            yield version * 70_000, committed, pick.choice(kinds), *row


def _generate_industry_responses(pick: random.Random) -> list[tuple]:
    def record(day: date) -> object:
        hour = f"{day - timedelta(days=pick.randrange(2))}T{pick.randrange(3):02}:00:00"
        fields = {
            "HourUTC": pick.choice(
                [hour] * 8 + [f"{hour}Z", "2023-02-30T00:00:00", 5, None]
            ),
            "HourDK": pick.choice([hour, hour, "2023-03-12T02:30:00", "yesterday"]),
            "DK19Code": pick.choice(["C", "C", "C", "c", "", 7, None]),
            "DK36Code": "CX",
            "Consumption_MWh": pick.choice(
                [1.5, 2.0, 3, 1e-7, "4.5", True, None, [1], {"a": 1}]
            ),
            pick.choice(["extra", "Extra"]): pick.choice([None, 1, True]),
        }
        return pick.choice([fields] * 15 + [{}, None, 7])

    def page(day: date, size: int, total: object) -> str:
        return json.dumps(
            {"total": total, "records": [record(day) for _ in range(size)]}
        )

    def reply(
        dataset: str,
        day: date,
        payload: str | None,
        offset: int = 0,
        status: int = 200,
        late: int = 9,
    ) -> tuple:
        return dataset, day, offset, as_utc(day + timedelta(days=late)), status, payload

    rows = []
    for day in _days("2023-09-01", 66):
        rows += [
            reply("steady", day, None, status=503),
            reply("steady", day, page(day, 3, 5)),
        ]
        rows.append(reply("steady", day, page(day, 2, 5), offset=3))
        rows.append(
            reply(
                "a/b c",
                day,
                page(day, 0, 0) if day == date(2023, 9, 20) else page(day, 2, 2),
            )
        )
        rows += [] if day == date(2023, 9, 18) else [reply("gap", day, page(day, 1, 1))]
        rows.append(
            reply(
                "empty",
                day,
                page(day, 0, 0) if day == date(2023, 10, 1) else page(day, 1, 1),
            )
        )
    rows.append(
        reply("a/b c", date(2023, 9, 20), page(date(2023, 9, 20), 2, 2), late=21)
    )
    for day, payload in zip(_days("2023-09-15", 99), MALFORMED_PAYLOADS):
        rows.append(reply("broken", day, page(day, 1, 1)))
        rows.append(
            reply("broken", day, payload and payload.replace("ARRAY", "records"))
        )
    chains = [
        [(0, 2, 6), (1, 1, 6), (2, 2, 9), (4, 2, 6), (6, 1, 6)],
        [(0, 2, 6), (4, 2, 6)],
        [(0, 2, 6), (2, 0, 6)],
    ]
    chains += [[(0, 0, 6)], [(2, 2, 4)], [(0, 2, "4"), (2, 2, 4)]]
    chains += [[(0, 2, 4.0)], [(0, 2, -1)], [(-1, 1, 1), (0, 1, None)]]
    for day, chain in zip(_days("2023-09-15", 99), chains):
        rows += [
            reply("paged", day, page(day, size, total), offset)
            for offset, size, total in chain
        ]
    return _add_row_numbers(rows)


def _generate_industry_records(pick: random.Random) -> list[tuple]:
    batch_days = [
        date(2023, 10, 31),
        date(2023, 11, 1),
        date(2023, 11, 8),
        date(2023, 11, 15),
        date(2023, 11, 16),
    ]
    long_day = [
        as_utc("2023-10-28T22:00") + timedelta(hours=hour) for hour in range(25)
    ]
    hours = [
        *long_day[1:4],
        as_utc("2023-10-22T10:00"),
        as_utc("2023-10-24T22:00"),
        None,
    ]
    wall_times = [None, datetime(2023, 10, 29, 2), datetime(2023, 3, 12, 2, 30)]
    rows = [(batch_days[0], "full", hour, None, "C", "CX", 0.0) for hour in long_day]
    rows.append((date(2023, 11, 3), "only rejected", None, None, "C", "CX", 1.0))
    codes = (["C", "D", "", None], ["CX", "CY", None])
    choices = (
        batch_days,
        ["x", "X"],
        hours,
        wall_times,
        *codes,
        [0.0, 0.25, -1.5, None],
    )
    return _add_row_numbers(
        rows + [tuple(map(pick.choice, choices)) for _ in range(400)]
    )


def _generate_meter_responses(pick: random.Random) -> list[tuple]:
    def point() -> dict:
        return {
            "position": pick.choice(
                ["1", "2", "3", "30", "007", "0", "1234567", "1\n", None]
            ),
            "quantity": pick.choice(
                ["1.250", "-2", "999999999999999.999", "1.2345", "n/a", "1\n", None]
            ),
            "quality": pick.choice(["measured", None]),
        }

    def period(day: date) -> dict:
        start = f"{day - timedelta(days=1)}T22:00:00Z"
        return {
            "resolution": pick.choice(["PT1H", "PT1H", "PT15M", "P1D", "P1M", None]),
            "timeInterval": pick.choice(
                [{"start": start}] * 6 + [{"start": "?"}, None, 5]
            ),
            "Point": pick.choice(
                [[point() for _ in range(4)]] * 5 + [[], None, "none"]
            ),
        }

    def result(day: date) -> str:
        meter_id = pick.choice(["001", "001", "002", None])
        series = [
            {"mRID": meter_id, "Period": [period(day), period(day)]},
            {"mRID": "3"},
        ]
        documents = [{"mRID": "doc", "TimeSeries": series}, {}, {"TimeSeries": series}]
        return json.dumps({"result": pick.choice([documents] * 5 + [[]])})

    rows = []
    for day in _days("2023-10-18", 19):
        fetched_at = as_utc(day + timedelta(days=1))
        rows += [
            ("steady", day, fetched_at, 429, None),
            ("steady", day, fetched_at, 200, result(day)),
        ]
        if day.day != 24:
            rows.append(
                (
                    "gap",
                    day,
                    as_utc("2023-11-10") - timedelta(days=day.day % 19),
                    200,
                    result(day),
                )
            )
        for _ in range(pick.randrange(1, 6)):
            status = pick.choice([200, 200, 429, 429, 503, 503, 401])
            rows.append(
                (
                    "flaky",
                    day,
                    fetched_at + timedelta(minutes=pick.randrange(3) * 45),
                    status,
                    result(day),
                )
            )
    for day, payload in zip(_days("2023-10-20", 99), MALFORMED_PAYLOADS):
        rows.append(
            (
                "broken",
                day,
                as_utc(day),
                200,
                payload and payload.replace("ARRAY", "result"),
            )
        )
    return _add_row_numbers(
        [*rows, ("down", date(2023, 10, 20), as_utc("2023-10-21"), 500, None)]
    )


def _generate_account_responses(pick: random.Random) -> list[tuple]:
    def meters() -> str:
        ids = ["m0", "m1", "m2", "007", 7, None]
        areas = ["G1", "G2", "unknown", None]
        entries = [
            {"meteringPointId": pick.choice(ids), "gridArea": pick.choice(areas)}
            for _ in range(pick.randrange(5))
        ]
        return json.dumps(
            {"result": entries + pick.choice([[], [], [None], [{}], [3]])}
        )

    times = [as_utc("2023-10-20"), as_utc("2023-10-21")]
    rows = [
        ("a", "token", times[0], status, '{"result":"made-up-token"}')
        for status in (200, 401, 429)
    ]
    for account, endpoint in itertools.product("abc", ["meteringpoints", "getdetails"]):
        rows += [
            (account, endpoint, pick.choice(times), status, meters())
            for status in (200, 200, 200, 429, 503, 500)
        ]
    rows += [
        ("d", "meteringpoints", times[0], 200, it and it.replace("ARRAY", "result"))
        for it in MALFORMED_PAYLOADS
    ]
    return _add_row_numbers(rows)


def _generate_meter_readings(pick: random.Random) -> list[tuple]:
    spans = [(as_utc("2023-10-28T20:00"), 30), (as_utc("2023-12-23"), 260)]
    rows = []
    for meter, (start, n_hours) in itertools.product(range(7), spans):
        for hour in range(n_hours if meter < 6 else 3):
            time = start + timedelta(
                hours=hour, minutes=pick.choice([0] * 30 + [15, 20])
            )
            usual = (
                Decimal(
                    1000 + 3000 * (time.hour // 6 == meter % 4) + pick.randrange(50)
                )
                / 1000
            )
            for _ in range(pick.choice([1] * 12 + [0, 2, 3])):
                quantity = pick.choice(
                    [usual] * 80
                    + [None, None, Decimal(0), Decimal("-0.001"), Decimal(25)]
                )
                resolution = pick.choice(["PT1H"] * 12 + ["PT15M", "P1D", None])
                received_at = time + pick.choice(
                    [timedelta(days=1)] * 2 + [timedelta(days=60), -MICROSECOND]
                )
                account = pick.choice([f"account {meter // 3}"] * 20 + ["moved"])
                quality = pick.choice(["measured", None])
                rows.append(
                    (
                        account,
                        f"m{meter}",
                        time,
                        resolution,
                        quantity,
                        quality,
                        received_at,
                    )
                )
    mid_november = as_utc("2023-11-15")
    rows.append(
        (
            "huge",
            "m9",
            mid_november,
            "PT1H",
            Decimal("999999999999999.999"),
            None,
            mid_november,
        )
    )
    readings = _add_row_numbers(rows)
    return readings + pick.choices(readings, k=100)


def _generate_cursor_log(pick: random.Random) -> list[tuple]:
    chain = list(
        itertools.pairwise(f"step {number:02}" for number in pick.sample(range(14), 14))
    )
    loops = [
        "ab",
        "bc",
        "ca",
        "cd",
        "de",
        "ed",
        "ef",
        "Za",
        "fg",
        "gh",
        "hi",
        "if",
        "xx",
        "ad",
    ]
    keys = [
        (*pair, pick.choice(["silver", "gold"]))
        for pair in [*chain, *loops, *loops[:3], ("f", chain[0][0])]
    ]
    states = list(
        map(
            as_utc,
            [
                "2023-10-28T23:59:59",
                "2023-11-01",
                "2023-11-01T00:00:00.000001",
                "2023-11-09",
            ],
        )
    )
    times = [
        as_utc("2023-11-09T22:00") + timedelta(minutes=40 * step) for step in range(5)
    ]
    rows = [
        (*key, pick.choice(states), pick.choice(times))
        for key in keys
        for _ in range(pick.randrange(1, 8))
    ]
    loads = [
        ("steady", "steady", "bronze", "2023-10-28T23:30"),
        ("steady", "steady", "stage", "2023-11-30"),
        ("gap", "gap", "stage", "2023-09-19"),
        ("gap", "gap", "gold", "2023-10-19"),
        ("steady", "meter_timeseries", "landing", "2023-10-18T12:00"),
        ("gap", "meter_timeseries", "bronze", "2023-10-26"),
    ]
    rows += [(*key, as_utc(state), times[1]) for *key, state in loads]
    return [*rows, ("steady", "steady", "bronze", as_utc("2023-11-02"), times[0])]


def _generate_person_lines(_pick: random.Random) -> list[tuple]:
    texts = [
        '{"id": 1, "firstName": "\\u00c5se", "ssn": "000-00-0001", "salary": 10, "address": {"geo": {"lat": 1}}}',
        '{"id": 1, "firstName": "", "ssn": 1, "salary": 10.5, "address": {"geo": {"lat": 1e3, "deep": {"er": null}}}}',
        '{"id": "2", "firstName": {"a":[1,"}"]}, "gender": true, "salary": "9", "tags": [{"in": 1}], "address": null}',
        '{"id": 3.0, "FirstName": "other case", "tags": [], "mixed": {"a": 1, "A": 2}, "empty": {}, "never": null}',
        ' {"id": 9007199254740993, "mixed": 5, "a b": "{{", "corrupt_record": "just a field", "lastName": "x "} ',
        "{}",
        "",
        "   ",
        '{"id": 4, "firstName": "cut',
        "{'id': 5, 'salary': None}",
        '{"id": 6} trailing',
        '{"id": 7}, {"id": 8}',
        '[{"id": 9}]',
        "null",
        "10",
    ]
    return _add_row_numbers((text,) for text in [*texts, texts[0]])


def _generate_person(pick: random.Random) -> tuple:
    first_name = pick.choice(["Åse", "åse", None])
    birth_date = pick.choice([date(1970, 1, 1), None])
    return first_name, None, "", None, birth_date, None, pick.choice([1, 1, None])


def _generate_people(pick: random.Random) -> list[tuple]:
    return [
        (person_id, *_generate_person(pick))
        for person_id in (-1, 1, 2, 3, 2**53, 2**53 + 1)
    ]


def _generate_people_updates(pick: random.Random) -> list[tuple]:
    times = [
        as_utc(day) + timedelta(minutes=minutes)
        for day in _days("2023-12-03", 9)
        for minutes in (-1, 0, 20)
    ]
    ids = [1] * 12 + [2, 2, 50, 50, 50, 51, None]
    return _add_row_numbers(
        (pick.choice(times), pick.choice(ids), *_generate_person(pick))
        for _ in range(120)
    )


_BUILDERS = {
    "trade_drop_lines": _generate_trade_drop_lines,
    "trade_changes": _generate_trade_changes,
    "industry_responses": _generate_industry_responses,
    "industry_records": _generate_industry_records,
    "meter_responses": _generate_meter_responses,
    "account_responses": _generate_account_responses,
    "meter_readings": _generate_meter_readings,
    "cursor_log": _generate_cursor_log,
    "person_lines": _generate_person_lines,
    "people": _generate_people,
    "people_updates": _generate_people_updates,
}
