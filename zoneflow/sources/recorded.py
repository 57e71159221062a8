"""Replay recorded responses to backfill history without calling the live service."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.times import as_utc
from zoneflow.operators.keyed import latest_per_key
from zoneflow.sources.http import RetryPolicy

RESPONSE_ORDER = ("fetched_at", "response_id")


def get_latest_responses(
    responses: DataFrame, request_key: Sequence[str], filter_df: DataFrame | None = None
) -> DataFrame:
    """Return the latest response per ``request_key``, optionally limited to those matching ``filter_df``.

    Ranking uses only keys, IDs and timestamps to avoid sorting the payloads.
    """
    metadata = responses.select(*request_key, *RESPONSE_ORDER)
    if filter_df is not None:
        metadata = metadata.join(filter_df, filter_df.columns, "left_semi")
    return responses.join(
        latest_per_key(metadata, request_key, RESPONSE_ORDER).select("response_id"),
        "response_id",
        "left_semi",
    )


def get_final_attempts(
    responses: DataFrame, request_key: Sequence[str], retry: RetryPolicy
) -> DataFrame:
    """Return each request's final response under the retry policy, with its ``n_attempts``.

    A request's ordered responses are treated as successive attempts. Spark applies the attempt limit
    before the shuffle, so requests with many responses do not cause skew.
    """
    attempt_no = F.row_number().over(
        Window.partitionBy(*request_key).orderBy(*RESPONSE_ORDER)
    )
    attempts = responses.withColumn("n_attempts", attempt_no).filter(
        F.col("n_attempts") <= retry.max_attempts
    )
    request_window = Window.partitionBy(*request_key)
    first_non_retryable = F.min(
        F.when(~F.col("http_status").isin(list(retry.statuses)), F.col("n_attempts"))
    )
    final_attempt_no = F.coalesce(
        first_non_retryable.over(request_window),
        F.max("n_attempts").over(request_window),
    )
    return (
        attempts.withColumn("_stop", final_attempt_no)
        .filter(F.col("n_attempts") == F.col("_stop"))
        .drop("_stop")
    )


@dataclass(frozen=True)
class RecordedService:
    """A :class:`~zoneflow.plans.window_load.WindowService` that serves one-day windows from recorded responses.

    ``replies`` must have ``response_id``, ``source_column``, ``window_day``, ``fetched_at``, ``http_status``,
    ``payload`` and, for paginated services, ``page_offset``.
    """

    replies: DataFrame
    source_column: str

    def sources(self) -> DataFrame:
        """Return the distinct ``source`` values in the recorded responses."""
        return self.replies.select(F.col(self.source_column).alias("source")).distinct()

    def as_of(self, cutoff: datetime) -> RecordedService:
        """Return a service limited to responses fetched at or before ``cutoff``."""
        return RecordedService(
            self.replies.filter(F.col("fetched_at") <= F.lit(as_utc(cutoff))),
            self.source_column,
        )

    def fetch(self, windows: DataFrame) -> DataFrame:
        """Return the latest response per window and page. Multi-day windows were never recorded and are skipped."""
        responses = self.replies.withColumnRenamed(self.source_column, "source")
        if "page_offset" not in responses.columns:
            responses = responses.withColumn("page_offset", F.lit(0))
        daily_windows = windows.filter(
            F.datediff("window_end", "window_day") == 1
        ).select("source", "window_day")
        latest = get_latest_responses(
            responses, ["source", "window_day", "page_offset"], daily_windows
        )
        null_error = F.lit(None).cast("string").alias("error")
        return latest.select(
            "source", "window_day", "page_offset", "http_status", "payload", null_error
        )
