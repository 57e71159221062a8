"""Monitor load progress, outages and pending windows using the cursor and request logs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.times import HOUR_SECONDS, as_utc, floor_timestamp, utc_date
from zoneflow.operators.ordered import with_previous, with_running_total
from zoneflow.plans.calendar import lag_cutoff, plan_windows
from zoneflow.sources.http import OK, TOO_MANY_REQUESTS, UNAVAILABLE
from zoneflow.sources.recorded import RESPONSE_ORDER
from zoneflow.tables.cursors import CURSOR_KEY, get_current_cursors


def get_pending_windows(
    cursor_log: DataFrame, as_of: datetime, lag_days_by_layer: Mapping[str, int]
) -> DataFrame:
    """Return the daily windows still to be loaded for each cursor in the given layers."""
    layer = F.col("to_layer")
    lag_days = F.coalesce(
        *(F.when(layer == name, days) for name, days in lag_days_by_layer.items())
    )
    cursors_df = get_current_cursors(
        cursor_log.filter(layer.isin(list(lag_days_by_layer)))
    )
    return plan_windows(cursors_df, lag_cutoff(as_of, lag_days))


def get_cursor_changes(cursor_log: DataFrame) -> DataFrame:
    """Return the writes that changed a cursor's ``delta_state``, with ``former_state`` (null for the first write)."""
    writes_df = cursor_log.groupBy(*CURSOR_KEY, "written_at").agg(
        F.max("delta_state").alias("delta_state")
    )
    previous_state = F.col("previous.delta_state")
    hour_bucket = floor_timestamp("written_at", HOUR_SECONDS)
    has_changed = ~F.col("delta_state").eqNullSafe(previous_state)
    changes_df = with_previous(
        writes_df,
        CURSOR_KEY,
        hour_bucket,
        ["written_at"],
        ["delta_state"],
        keep=has_changed,
    )
    return changes_df.withColumn("former_state", previous_state).drop("previous")


def cursor_histories(cursor_log: DataFrame) -> DataFrame:
    """Return each cursor's current ``delta_state``, last change time (``moved_at``) and ``n_rewinds``."""
    is_rewind = F.col("delta_state") < F.col("former_state")
    return (
        get_cursor_changes(cursor_log)
        .groupBy(*CURSOR_KEY)
        .agg(
            F.max_by("delta_state", "written_at").alias("delta_state"),
            F.max("written_at").alias("moved_at"),
            F.count_if(is_rewind).alias("n_rewinds"),
        )
    )


def find_stalled_cursors(
    cursor_log: DataFrame, as_of: datetime, max_idle_time: timedelta
) -> DataFrame:
    """Return the cursors unchanged for longer than ``max_idle_time``, with ``days_behind`` relative to ``as_of``."""
    stalled_df = cursor_histories(cursor_log).filter(
        F.col("moved_at") < F.lit(as_utc(as_of) - max_idle_time)
    )
    return stalled_df.withColumn(
        "days_behind", F.datediff(F.lit(as_utc(as_of).date()), utc_date("delta_state"))
    )


def find_outages(responses_df: DataFrame, source_cols: Sequence[str]) -> DataFrame:
    """Find runs of consecutive failed requests per source, with failure counts by cause and the recovery time.

    Uses gaps-and-islands grouping: a run's failures and the success that ends it share a count of prior successes.
    """
    status = F.col("http_status")
    fetched_at = F.col("fetched_at")
    is_failure = status != OK
    success_flag = F.when(is_failure, 0).otherwise(1)
    requests_df = responses_df.select(*source_cols, *RESPONSE_ORDER, status)
    hour_bucket = floor_timestamp(fetched_at, HOUR_SECONDS)
    return (
        with_running_total(
            requests_df,
            source_cols,
            hour_bucket,
            RESPONSE_ORDER,
            success_flag,
            "n_successes",
        )
        .groupBy(*source_cols, (F.col("n_successes") - success_flag).alias("run"))
        .agg(
            F.min_by("response_id", F.struct(*RESPONSE_ORDER)).alias(
                "first_response_id"
            ),
            F.min(fetched_at).alias("started_at"),
            F.max(F.when(is_failure, fetched_at)).alias("last_failed_at"),
            F.max(F.when(~is_failure, fetched_at)).alias("recovered_at"),
            F.count_if(is_failure).alias("n_failures"),
            F.count_if(status == TOO_MANY_REQUESTS).alias("n_rate_limited"),
            F.count_if(status == UNAVAILABLE).alias("n_unavailable"),
        )
        .filter(F.col("n_failures") > 0)
        .drop("run")
    )
