"""Compare each built-in query that has an exact result with its reference SQL, on sample and edge-case data."""

import importlib

import pytest

from tests.comparison import assert_tables_equal, run_sql
from zoneflow.datasets import read_dataset
from zoneflow.industry.expected_sql import INDUSTRY_PAGED_FETCH
from zoneflow.industry.paging import get_pagination_outcomes
from zoneflow.meters.expected_sql import METER_OUTLIER_READINGS
from zoneflow.meters.quality import find_outliers
from zoneflow.ready_made import QUERIES

# These queries are approximate or their output columns are not fully specified; see test_estimates.py.
NON_EXACT_QUERIES = {
    "adhoc_sql_over_zones",
    "delivery_lag_quantiles_approx",
    "distinct_instruments_approx",
    "frequent_values_approx",
    "meter_load_forecast",
    "meter_load_shape_clusters",
    "schema_export",
    "table_profile_approx",
}


def exact_query_params():
    for name, query in QUERIES.items():
        if name not in NON_EXACT_QUERIES:
            sql_module = importlib.import_module("..expected_sql", query.__module__)
            yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("query", "sql"), list(exact_query_params()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert_tables_equal(query(spark, data_dir), expected)


def test_outliers_match_reference_sql_when_max_rows_per_key_is_exceeded(
    spark, data_dir
):
    outliers_df = find_outliers(
        read_dataset(spark, data_dir, "meter_readings"), max_rows_per_key=10
    )
    assert_tables_equal(outliers_df, run_sql(METER_OUTLIER_READINGS, data_dir))


def test_pagination_outcomes_match_reference_sql_when_max_pages_per_row_is_exceeded(
    spark, data_dir
):
    outcomes_df = get_pagination_outcomes(
        read_dataset(spark, data_dir, "industry_responses"), max_pages_per_row=1
    )
    assert_tables_equal(outcomes_df, run_sql(INDUSTRY_PAGED_FETCH, data_dir))
