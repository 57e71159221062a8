import random
import statistics
import uuid
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.comparison import assert_rows_equal
from zoneflow.functions.times import as_utc
from zoneflow.operators import sketches
from zoneflow.operators.profile import profile, profile_all
from zoneflow.operators.sketches import approximate_profile, frequent_values
from zoneflow.tables import catalog
from zoneflow.tables.loads import LoadTable
from zoneflow.tables.table import Table


@pytest.fixture
def schema(spark, tmp_path):
    name = f"test_{uuid.uuid4().hex}"
    catalog.create_schema(spark, name, str(tmp_path / "it's a schema"))
    return name


def test_create_schema_preserves_existing_location(spark, schema, tmp_path):
    catalog.create_schema(spark, schema, str(tmp_path / "elsewhere"))
    assert "schema" in spark.catalog.getDatabase(schema).locationUri.rpartition("/")[2]
    assert_rows_equal(
        catalog.summarize_schemas(spark, schema), [("spark_catalog", schema, 0, 0)]
    )


def test_reregistering_discovers_new_partitions_without_changing_files(
    spark, schema, frame, tmp_path
):
    table = Table(spark, str(tmp_path / "numbers"), ["part"])
    for partition_value in ("007", None):
        table.append(frame([(partition_value, 1)], "part string, n int"))
        files_before = set(Path(table.path).rglob("*"))
        table_name = catalog.register_table(table, schema, "numbers")
        assert set(Path(table.path).rglob("*")) == files_before
    assert_rows_equal(
        spark.sql(f"SELECT part, n FROM {table_name}"), [("007", 1), (None, 1)]
    )
    assert (
        spark.table(
            str(catalog.register_files(spark, schema, "inferred", table.data_path))
        ).count()
        == 2
    )


def test_reregistering_reflects_overwrite_and_new_location(
    spark, schema, frame, tmp_path
):
    for directory, partition_value in (
        ("a b", "old"),
        ("a b", "new"),
        ("elsewhere", "moved"),
    ):
        table = Table(spark, str(tmp_path / directory), ["part"])
        table.overwrite(frame([(1, partition_value)], "n int, part string"))
        assert_rows_equal(
            spark.table(
                str(catalog.register_table(table, schema, "numbers", replace=True))
            ),
            [(1, partition_value)],
        )
    assert_rows_equal(Table(spark, str(tmp_path / "a b")).read(), [(1, "new")])


def test_load_table_reflects_loads_and_overwrites_without_reregistering(
    spark, schema, frame, tmp_path
):
    table = LoadTable(spark, str(tmp_path / "numbers"), ["part"])
    df = frame([(1, "007")], "n int, part string")
    table.create_if_absent(df.schema)
    query = f"SELECT n, load_id FROM {catalog.register_table(table, schema, 'numbers')} WHERE part = '007'"
    assert_rows_equal(spark.sql(query), [])
    for expected_count, load_id in enumerate(("1", "2"), start=1):
        table.write_load(df, load_id)
        assert spark.sql(query).count() == expected_count
    table.overwrite(frame([(5, "007", "3")], "n int, part string, load_id string"))
    assert_rows_equal(spark.sql(query), [(5, "3")])


def test_only_provisional_table_can_change_location_without_replace(
    spark, schema, tmp_path
):
    def register(directory, **options):
        catalog.register_files(
            spark,
            schema,
            "numbers",
            str(tmp_path / directory),
            spark.range(0).schema,
            **options,
        )

    register("trial", provisional=True)
    register("real")
    with pytest.raises(ValueError, match="already stands for .*real"):
        register("trial", provisional=True)


def test_managed_table_is_never_replaced(spark, schema, tmp_path):
    spark.range(3).write.saveAsTable(f"{schema}.managed")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_files(spark, schema, "managed", str(tmp_path))
    assert spark.table(f"{schema}.managed").count() == 3


def test_patterns_match_whole_names_and_skip_temporary_views(spark, schema):
    spark.range(3).write.saveAsTable(f"{schema}.numbers")
    spark.range(1).createOrReplaceTempView("temporary_numbers")
    assert (
        catalog.find_tables(spark, schema[:-1])
        == catalog.find_tables(spark, schema, "number")
        == []
    )
    inventory_df = catalog.build_column_inventory(
        spark, catalog.find_tables(spark, schema)
    )
    assert_rows_equal(inventory_df, [(schema, "numbers", "id", 1, "bigint", 3)])


def test_run_query_is_read_only(spark, schema):
    spark.range(3).write.saveAsTable(f"{schema}.numbers")
    assert_rows_equal(
        catalog.run_query(
            spark, f"SELECT id FROM {schema}.numbers WHERE id > :least;", {"least": 1}
        ),
        [(2,)],
    )
    for statement in (
        f"DROP TABLE {schema}.numbers",
        f"INSERT INTO {schema}.numbers VALUES (4)",
    ):
        with pytest.raises(AnalysisException):
            catalog.run_query(spark, statement)


def test_profile_supports_any_column_type(frame):
    utc_time = as_utc("2023-03-12T02:30:00.9")
    local_time = datetime(2023, 3, 12, 2, 30)
    df = frame(
        [
            (2**53, Decimal("1.5"), None, "", utc_time, local_time, True, [1]),
            (2**53 + 1, None, None, "é", None, None, None, [1]),
        ],
        "id bigint, `a.b` decimal(5,1), nothing int, text string, "
        "at timestamp, wall timestamp_ntz, flag boolean, list array<int>",
    )
    assert_rows_equal(
        profile(df).select(
            "column_name",
            "n_nulls",
            "n_distinct",
            "median_value",
            "min_text",
            "max_text",
        ),
        [
            ("id", 0, 2, 2.0**53, None, None),
            ("a.b", 1, 1, 1.5, None, None),
            ("nothing", 2, 0, None, None, None),
            ("text", 0, 2, None, "", "é"),
            ("at", 1, 1, None, "2023-03-12 02:30:00", "2023-03-12 02:30:00"),
            ("wall", 1, 1, None, "2023-03-12 02:30:00", "2023-03-12 02:30:00"),
            ("flag", 1, 1, None, "true", "true"),
            ("list", 0, 1, None, "[1]", "[1]"),
        ],
    )
    estimates_df = approximate_profile(df.select("nothing", "list"))
    assert_rows_equal(
        estimates_df, [("nothing", 2, 2, 0, None), ("list", 2, 0, 1, None)]
    )
    assert_rows_equal(frequent_values(df.selectExpr("CAST(nothing AS STRING)")), [])


def test_profile_all_handles_empty_tables_and_infinite_values(frame):
    infinity = float("inf")
    dfs = [
        frame([], "n int"),
        frame([("x",)], "n string"),
        frame([(-infinity,), (2.0,), (infinity,)], "n double"),
    ]
    assert_rows_equal(
        profile_all(dfs).select(
            "table_no",
            "column_name",
            "n_rows",
            "n_distinct",
            "median_value",
            "max_text",
        ),
        [
            (0, "n", 0, 0, None, None),
            (1, "n", 1, 1, None, "x"),
            (2, "n", 3, 3, 2.0, None),
        ],
    )


def test_medians_of_large_columns_are_exact(frame):
    rng = random.Random(1)
    columns = {
        "skewed": [rng.paretovariate(1) for _ in range(20_000)],
        "two_halves": [0.0] * 10_000 + [1e9] * 10_000,
        "one_value": [7.0] * 19_999 + [None],
    }
    df = frame(
        zip(*columns.values(), strict=True),
        ", ".join(f"{name} double" for name in columns),
    ).repartition(5)
    expected = [
        (name, statistics.median(x for x in values if x is not None))
        for name, values in columns.items()
    ]
    assert_rows_equal(profile(df).select("column_name", "median_value"), expected)


def test_daily_sketches_estimate_distinct_count_over_date_range(frame):
    rows = [
        (date(2024, 1, day), value)
        for day in (1, 2, 9)
        for value in (str(day), "daily", None)
    ]
    df = frame(rows, "d date, v string")
    sketches_df = sketches.build_daily_sketches(df, df.d, df.v)
    assert_rows_equal(
        sketches.approx_distinct_between(
            sketches_df, date(2024, 1, 2), date(2024, 1, 9)
        ),
        [(3,)],
    )
