import gzip
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from zoneflow.functions.text import BYTE_ORDER_MARK
from zoneflow.sources.csv_files import PartitionedCsvSource, CsvFormat, read_by_header
from zoneflow.sources.json_lines import read_json_lines
from zoneflow.sources.text_lines import read_lines

DAY_05_PARTITION_PATH = "drops/year=2023/month=12/day=05"


@pytest.fixture
def zone(tmp_path):
    return str(tmp_path / "landing zone")


@pytest.fixture
def land(zone):
    def write_file(relative_path, *lines):
        file_path = Path(zone, relative_path)
        file_path.parent.mkdir(parents=True, exist_ok=True)
        file_path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")

    return write_file


@pytest.fixture
def drops(spark, zone):
    return PartitionedCsvSource(
        spark, zone, "drops", "a STRING, b STRING", CsvFormat(";")
    )


def test_reads_fields_by_position_as_raw_strings(drops, land):
    land(
        f"{DAY_05_PARTITION_PATH}/æ 1+1.csv",
        "b;a",
        ' æøå ;"x;y"',
        "short",
        "1;2;3",
        "",
        ";",
        "a;b",
    )
    expected_fields = [
        (" æøå ", "x;y"),
        ("short", None),
        ("1", "2"),
        (None, None),
        ("a", "b"),
    ]
    assert_rows_equal(
        drops.read_all(),
        [
            (*fields, 2023, 12, 5, f"{DAY_05_PARTITION_PATH}/æ 1+1.csv")
            for fields in expected_fields
        ],
    )


def test_header_and_separator_are_configurable(spark, zone, land):
    land(f"{DAY_05_PARTITION_PATH}/a.csv", "1|2")
    source = PartitionedCsvSource(
        spark, zone, "drops", "a INT, b INT", CsvFormat("|", header=False)
    )
    assert_rows_equal(source.read_all().select("a", "b"), [(1, 2)])


def test_partition_pruning_lists_only_requested_files(drops, land):
    for day in ("04", "05", "06", "32"):
        land(f"drops/year=2023/month=12/day={day}/a.csv", "a;b", f"{day};x")
    partition_df = drops.read_partition({"year": "2023", "month": "12", "day": "05"})
    assert [file.split("/")[-2] for file in partition_df.inputFiles()] == ["day=05"]
    later_partitions = drops.folders_between(date(2023, 12, 4), date(2024, 1, 5))
    assert_rows_equal(drops.read(later_partitions).select("a"), [("05",), ("06",)])
    assert drops.read([]).schema.names == partition_df.schema.names


def test_reads_only_files_directly_under_date_partitions(drops, land):
    for path in (
        f"{DAY_05_PARTITION_PATH}/a.csv",
        f"{DAY_05_PARTITION_PATH}/archive/a.csv",
        "drops/manual/a.csv",
        "drops/year=2023/a.csv",
    ):
        land(path, "a;b", "1;2")
    assert_rows_equal(
        drops.read_all().select("dwh_filename"), [(f"{DAY_05_PARTITION_PATH}/a.csv",)]
    )


def test_hidden_files_and_whitespace_do_not_cause_data_loss(
    spark, zone, drops, land, setting
):
    setting("spark.sql.files.maxPartitionBytes", 64)
    for name in ("_under.csv", ".dot %1.csv", "_a=b.csv", "_old/nested.csv"):
        land(f"{DAY_05_PARTITION_PATH}/{name}", "a;b", *[name] * 9)
    land(f"{DAY_05_PARTITION_PATH}/blank first.csv", "", "second", "\t", "  ")
    Path(zone, DAY_05_PARTITION_PATH, "_packed.csv.gz").write_bytes(
        gzip.compress(b"a;b\npacked")
    )
    expected = [
        (name, f"{DAY_05_PARTITION_PATH}/{name}")
        for name in ("_under.csv", ".dot %1.csv", "_a=b.csv")
    ] * 9
    expected += [
        ("packed", f"{DAY_05_PARTITION_PATH}/_packed.csv.gz"),
        *(
            (value, f"{DAY_05_PARTITION_PATH}/blank first.csv")
            for value in ("second", "\t")
        ),
    ]
    assert_rows_equal(drops.read_all().select("a", "dwh_filename"), expected)
    assert_rows_equal(
        drops.files(drops.folders_of([date(2023, 12, 5)])),
        list({row[1:] for row in expected}),
    )
    assert read_by_header(spark, zone).count() == len(expected) + 9
    assert read_lines(spark, zone).count() == 46


def test_reads_date_partitions_by_header(spark, zone, land):
    land(f"{DAY_05_PARTITION_PATH}/a.csv", "A,B", "1,2")
    land("drops/year=2024/month=01/day=02/a.csv", "B,A,C", "3,4,5")
    df = PartitionedCsvSource(spark, zone, "drops").read_all().drop("dwh_filename")
    assert df.columns == ["a", "b", "c", "year", "month", "day"]
    assert_rows_equal(df, [("1", "2", None, 2023, 12, 5), ("4", "3", "5", 2024, 1, 2)])


def test_applies_per_file_header_to_all_splits(spark, zone, land, setting):
    setting("spark.sql.files.maxPartitionBytes", 64)
    land("one.csv", f"{BYTE_ORDER_MARK}First Name,Age", *["Åse,30"] * 40)
    land("more/two.csv", "AGE,first name,Town,Age", "40,Bo,Ry,99,beyond", "50")
    df = read_by_header(spark, zone)
    assert df.columns == ["dwh_filename", "age", "first_name", "town"]
    second_file_rows = [
        ("more/two.csv", "40", "Bo", "Ry"),
        ("more/two.csv", "50", None, None),
    ]
    assert_rows_equal(df, [("one.csv", "30", "Åse", None)] * 40 + second_file_rows)


def test_split_preserves_empty_fields_and_respects_quotes(frame):
    cases = {
        "a;;": ["a", "", ""],
        '"a;b";"";"say ""hi"""': ["a;b", "", 'say "hi"'],
        "": [""],
    }
    df = frame([(line,) for line in cases], "line string")
    assert_rows_equal(
        df.select("line", CsvFormat(";").split("line")), list(cases.items())
    )


def test_line_numbers_are_sequential_across_file_splits(spark, zone, land, setting):
    setting("spark.sql.files.maxPartitionBytes", 100)
    lines = ["" if i % 7 == 0 else f"line {i}" for i in range(150)]
    land("a/large.txt", *lines)
    land("small.txt", "only")
    expected = [
        ("a/large.txt", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    assert_rows_equal(
        read_lines(spark, zone).drop("arrived_at"),
        [*expected, ("small.txt", 1, "only")],
    )


def test_json_lines_schema_includes_fields_from_all_records(spark, zone, land):
    # The malformed lines are synthetic test data.
    malformed_lines = ['{"id": 3', '[{"id": 4}]', '{"id": 5} {"id": 6}']
    land(
        "a.json",
        '{"id": 1, "n": 1, "home": {"town": "Ry", "Town": 1}, "odd name": null, "mixed": 1}',
        " ",
        *malformed_lines,
    )
    land(
        "b.json", '{"id": "2", "ID": true, "n": 1.5, "tags": ["x"], "mixed": {"a": 1}}'
    )
    df = read_json_lines(spark, zone, pinned={"id": "bigint"})
    assert dict(df.dtypes) == {
        "id": "bigint",
        "ID_": "boolean",
        "home": "struct<Town:bigint,town_:string>",
        "mixed": "string",
        "n": "double",
        "odd name": "string",
        "tags": "array<string>",
        "corrupt_record": "string",
    }
    valid_df = df.filter(F.col("corrupt_record").isNull()).select(
        "id", "ID_", "n", "home.town_", "tags", "mixed"
    )
    assert_rows_equal(
        valid_df,
        [(1, None, 1.0, "Ry", None, "1"), (None, True, 1.5, None, ["x"], '{"a":1}')],
    )
    assert_rows_equal(
        df.dropna(subset="corrupt_record").select("id", "corrupt_record"),
        [(None, line) for line in malformed_lines],
    )


def test_json_lines_preserves_raw_values_and_flags_malformed_objects(spark, zone, land):
    # The malformed line is synthetic test data.
    malformed_line = '{"v":7}],"closed":true}'
    values = ["120.0", "1e3", '{"b":1.5,"a":[true]}', "false"]
    land(
        "a.json",
        *(f'{{"other": {{"v": 1}}, "v": {value}}}' for value in values),
        '{"v": 1, "v": "last"}',
        malformed_line,
    )
    df = read_json_lines(spark, zone, pinned={"v": "string"}).select(
        "v", "corrupt_record"
    )
    assert_rows_equal(
        df, [*((value, None) for value in [*values, "last"]), (None, malformed_line)]
    )
