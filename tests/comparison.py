"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from zoneflow.datasets import SCHEMAS, dataset_path
from zoneflow.functions.times import as_utc


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = dataset_path(data_dir, name)
            files = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timezone-aware timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        (tuple(map(_normalize_value, row)) for row in rows), key=_row_sort_key
    )


def assert_rows_equal(result: DataFrame, expected: list[tuple]) -> None:
    """Assert that the result contains exactly the expected rows, ignoring order."""
    assert to_sorted_rows(result) == sorted(expected, key=_row_sort_key)


def assert_tables_equal(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing floats within a tolerance."""
    result, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (result, expected)
    )
    assert _column_types(result) == _column_types(expected)
    result_rows = to_sorted_rows(result)
    expected_rows = to_sorted_rows(expected)
    if len(result_rows) != len(expected_rows) or not all(
        map(_rows_approx_equal, result_rows, expected_rows)
    ):
        surplus = list(Counter(result_rows) - Counter(expected_rows))[:3]
        lacking = list(Counter(expected_rows) - Counter(result_rows))[:3]
        raise AssertionError(
            f"{len(result_rows)} rows for {len(expected_rows)}; {surplus=}; {lacking=}"
        )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def type_name(data_type: pa.DataType) -> str:
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type).removeprefix("large_")
        )

    return [(field.name, type_name(field.type)) for field in table.schema]


def _normalize_value(value: object) -> object:
    return as_utc(value) if isinstance(value, datetime) and value.tzinfo else value


def _row_sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return ["" if isinstance(value, float) else str(value) for value in row], floats


def _rows_approx_equal(row: tuple, other: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(row, other, strict=True)
    )
