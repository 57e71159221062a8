"""Test approximate aggregations and models against exact results and held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import (
    assert_rows_equal,
    assert_tables_equal,
    to_sorted_rows,
    run_sql,
)
from zoneflow.datasets import read_dataset
from zoneflow.functions.times import as_utc
from zoneflow.lake import queries as lake
from zoneflow.meters import models
from zoneflow.meters import queries as meters
from zoneflow.meters.expected_sql import DAILY_SHAPES, FORECAST_BASELINE_AND_ACTUALS
from zoneflow.operators.metadata import import_schema
from zoneflow.trades import queries as trades
from zoneflow.trades.expected_sql import EXACT_DISTINCT_INSTRUMENTS

NEW_YEAR = as_utc("2024-01-01")
NUMERIC_COLUMNS = {
    "reading_id",
    "quantity",
    "commit_version",
    "record_id",
    "consumption_mwh",
}


def whole(data_dir, table_name):
    return run_sql(f"SELECT * FROM {table_name}", data_dir).to_pandas()


def roughly(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approximate_distinct_instruments(spark, data_dir):
    exact_rows = to_sorted_rows(run_sql(EXACT_DISTINCT_INSTRUMENTS, data_dir))
    expected = [
        (day, n_rows, *map(roughly, counts)) for day, n_rows, *counts in exact_rows
    ]
    assert (
        to_sorted_rows(trades.distinct_instruments_approx(spark, data_dir)) == expected
    )


def test_approximate_delivery_lag_quantiles(spark, data_dir):
    readings_pdf = whole(data_dir, "meter_readings")
    all_lags = (readings_pdf.received_at - readings_pdf.reading_ts) // np.timedelta64(
        1, "s"
    )
    result = to_sorted_rows(meters.delivery_lag_quantiles_approx(spark, data_dir))
    assert len(result) == readings_pdf.account.nunique()
    for account, n_rows, *estimates, max_lag in result:
        lags = all_lags[readings_pdf.account == account]
        assert (n_rows, max_lag) == (len(lags), lags.max())
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert estimate in set(lags)
            assert (
                (lags < estimate).mean() - 0.005
                <= quantile
                <= (lags <= estimate).mean() + 0.005
            )


def test_approximate_profile(spark, data_dir):
    tables = {
        name: whole(data_dir, name)
        for name in ("meter_readings", "trade_changes", "industry_records")
    }
    result = to_sorted_rows(lake.table_profile_approx(spark, data_dir))
    assert len(result) == sum(len(table.columns) for table in tables.values())
    for table_name, column_name, n_rows, n_nulls, n_distinct, median in result:
        values = tables[table_name][column_name]
        assert (n_rows, n_nulls, n_distinct) == (
            len(values),
            values.isna().sum(),
            roughly(values.nunique()),
        )
        assert (median is not None) == (column_name in NUMERIC_COLUMNS)
        if median is not None:
            numeric_values = values.dropna().astype(float)
            assert (
                (numeric_values < median).mean() - 0.01
                <= 0.5
                <= (numeric_values <= median).mean() + 0.01
            )


def test_approximate_frequent_values(spark, data_dir):
    frequent_values = {
        tuple(row[:3]): row[3:]
        for row in to_sorted_rows(lake.frequent_values_approx(spark, data_dir))
    }
    for table_name in ("meter_readings", "trade_changes"):
        table = whole(data_dir, table_name)
        for column_name in (
            name
            for name, data_type in read_dataset(spark, data_dir, table_name).dtypes
            if data_type == "string"
        ):
            n_values = table[column_name].count()
            for value, count in table[column_name].value_counts().items():
                if count >= 0.01 * n_values or (
                    count >= 0.005 * n_values
                    and (table_name, column_name, value) in frequent_values
                ):
                    expected_count = pytest.approx(count, abs=0.005 * n_values)
                    assert frequent_values.pop((table_name, column_name, value)) == (
                        expected_count,
                        n_values,
                    )
    assert not frequent_values


def test_forecast_outperforms_mean_baseline_on_holdout_week(spark, data_dir):
    forecast = meters.meter_load_forecast(spark, data_dir).toArrow()
    assert_tables_equal(
        forecast.drop_columns("predicted_kwh"),
        run_sql(FORECAST_BASELINE_AND_ACTUALS, data_dir),
    )
    forecast_pdf = forecast.to_pandas()
    assert forecast_pdf.predicted_kwh.between(0, 1e9).all()
    actual = forecast_pdf.actual_kwh.astype(float)
    assert (forecast_pdf.predicted_kwh - actual).abs().mean() <= 0.75 * (
        forecast_pdf.baseline_kwh - actual
    ).abs().mean()


def test_forecast_has_no_data_leakage_from_holdout_week(spark, odd_dir):
    readings_df = read_dataset(spark, odd_dir, "meter_readings")
    train_only_forecast_df = models.forecast_week(
        readings_df.where(F.col("reading_ts") < F.lit(NEW_YEAR)), NEW_YEAR
    )
    assert to_sorted_rows(train_only_forecast_df.drop("actual_kwh")) == to_sorted_rows(
        models.forecast_week(readings_df, NEW_YEAR).drop("actual_kwh")
    )


def test_clusters_explain_most_load_shape_variance(spark, data_dir):
    assignments = to_sorted_rows(meters.meter_load_shape_clusters(spark, data_dir))
    expected = to_sorted_rows(run_sql(DAILY_SHAPES, data_dir))
    assert [row[:2] for row in assignments] == [row[:2] for row in expected]
    shapes = np.array([row[2] for row in expected])
    labels = np.array([row[2] for row in assignments])
    distances = np.linalg.norm(
        shapes - [shapes[labels == label].mean(axis=0) for label in labels], axis=1
    )
    assert set(labels) == {0, 1, 2, 3}
    assert [row[3] for row in assignments] == pytest.approx(distances)
    assert (distances**2).sum() <= 0.3 * ((shapes - shapes.mean(axis=0)) ** 2).sum()


def test_clusters_do_not_depend_on_partitioning(spark, sample_dir):
    readings_df = read_dataset(spark, sample_dir, "meter_readings")
    first_df, second_df = (
        models.cluster_daily_shapes(readings_df.repartition(n)).select(
            "meter_id", "cluster_no"
        )
        for n in (1, 7)
    )
    assert to_sorted_rows(first_df) == to_sorted_rows(second_df)


def test_fewer_meters_than_clusters_yields_singleton_clusters(spark, odd_dir):
    readings_df = read_dataset(spark, odd_dir, "meter_readings").where(
        "meter_id IN ('m0', 'm1')"
    )
    assignments = to_sorted_rows(
        models.cluster_daily_shapes(readings_df).drop("n_hours")
    )
    assert sorted(row[1:] for row in assignments) == [(0, 0.0), (1, 0.0)]
    swapped_df = models.cluster_daily_shapes(
        readings_df.withColumn("meter_id", F.translate("meter_id", "01", "10"))
    )
    assert [row[1:] for row in to_sorted_rows(swapped_df.drop("n_hours"))] == [
        row[1:] for row in reversed(assignments)
    ]


def test_forecast_weights_training_weeks_equally(spark):
    readings_df = spark.range(1, 11 * 168 + 1).selectExpr(
        "'m' AS meter_id",
        f"timestamp_seconds({NEW_YEAR.timestamp():.0f} - 3600 * id) AS reading_ts",
        "reading_ts AS received_at",
        "id AS reading_id",
        "CAST(if(id <= 4 * 168, 9, 1) AS DECIMAL(18,3)) AS quantity",
    )
    assert_rows_equal(
        models.forecast_week(readings_df, NEW_YEAR).select("predicted_kwh").distinct(),
        [(1.0,)],
    )


def test_schema_export_round_trip_preserves_units(spark, sample_dir):
    columns_df = lake.schema_export(spark, sample_dir)
    assert_rows_equal(
        columns_df.dropna().select("column_name", "unit"),
        [("quantity", "kWh"), ("consumption_mwh", "MWh")],
    )
    for (
        table_name,
        column_name,
        ordinal,
        data_type,
        unit,
        exported_schema,
    ) in to_sorted_rows(columns_df):
        assert read_dataset(spark, sample_dir, table_name).dtypes[ordinal - 1] == (
            column_name,
            data_type,
        )
        assert import_schema(exported_schema)[column_name].metadata == (
            {"unit": unit} if unit else {}
        )


def test_dashboard_query_counts_all_rows_in_registered_tables(spark, data_dir):
    totals_df = (
        lake.adhoc_sql_over_zones(spark, data_dir).groupBy("subject").sum("n_rows")
    )
    table_names = ("industry_records", "meter_readings", "people")
    expected_counts = [
        (name.replace("_", " "), len(whole(data_dir, name))) for name in table_names
    ]
    n_inserts = (whole(data_dir, "trade_changes").change_type == "insert").sum()
    assert_rows_equal(totals_df, [*expected_counts, ("stock transactions", n_inserts)])
