"""Incrementally load multiple sources from a service in time windows, with one cursor per source."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.functions.expressions import once
from zoneflow.functions.times import as_utc, ntz_to_utc_timestamp, local_timestamp_sql
from zoneflow.operators.parallelism import spread_for_parsing
from zoneflow.plans.calendar import lag_cutoff, plan_intervals, plan_windows
from zoneflow.sources.http import successful_payload, response_failure_reason
from zoneflow.tables.cursors import CursorStore

WINDOW_KEY = ["source", "window_day"]


class WindowService(Protocol):
    """A live or recorded service that returns data for time windows.

    Implementations that fetch with a fixed number of tasks may expose it as a ``max_parallel`` attribute.
    """

    def fetch(self, windows: DataFrame) -> DataFrame:
        """Fetch the responses for each ``source``, ``window_day`` and ``window_end``.

        The result has one row per page: ``source``, ``window_day``, ``page_offset``, ``http_status``,
        ``payload``, and ``error`` for requests that got no response. A window may have no rows.
        A load evaluates the result only once.
        """


@dataclass(frozen=True)
class LoadReport:
    """Per-window and per-source results of a run.

    ``windows`` lists each due window with its ``n_items``, ``failure`` and ``outcome``: ``loaded`` on success,
    ``failed`` or ``empty`` for the window that blocked its source, or ``waiting`` for the windows after it.
    ``sources`` lists each source with ``cursor_before``, ``cursor_after``, the ``n_items`` loaded, and the
    ``outcome`` and ``failure`` of its blocking window, or ``caught_up`` if there was none.
    """

    windows: DataFrame
    sources: DataFrame


@dataclass(frozen=True)
class WindowLoad:
    """Configuration for a windowed incremental load from a service.

    Attributes:
        layer: The target zone, as named in the cursor keys.
        default_start: The start date for a source that has no cursor yet.
        lag_days: The delay between a window's end and its publication by the service.
        parse: Parses a payload into an array of items, or null if it is malformed.
        raw: Whether to store payloads unparsed. Only a raw load advances past an empty window; other loads
            treat it as not yet published and retry it on the next run.
        target: The target dataset, as named in the cursor keys. Defaults to the source name.
        step_days: The window length in whole days.
        step: An arbitrary window length to use instead, such as six hours. Windows then start at the cursor's time
            of day, and ``window_day``, ``window_end`` and the reported cursors are UTC wall-clock times, not dates.
    """

    layer: str
    default_start: date
    lag_days: int
    parse: Callable[[Column], Column]
    raw: bool = False
    target: str | None = None
    step_days: int = 1
    step: timedelta | None = None

    def run(
        self,
        service: WindowService,
        sources: DataFrame,
        store: CursorStore,
        as_of: datetime | date,
        write: Callable[[DataFrame], None],
    ) -> LoadReport:
        """Fetch the due windows of all sources in one pass, write the usable ones, then advance the cursors.

        Each source stops at its first unusable window, as if its windows had been fetched sequentially,
        and never blocks other sources. ``write`` receives the pages, with ``payload`` in a raw load and
        ``items`` otherwise. It may receive the same windows again after a restart.
        """
        cursors = store.get_or_init(self.cursor_keys(sources)).withColumn(
            "source", F.col("from_dataset_name")
        )
        due_windows = self._due_windows(cursors, as_of).select(
            *WINDOW_KEY, "window_end"
        )
        with scratch.staged(
            self._parse_pages(_fetch_for_parsing(service, due_windows)), "pages"
        ) as pages:
            windows = scratch.materialize(
                self._judge_windows(due_windows, pages), "windows"
            )
            loaded = windows.filter(F.col("outcome") == "loaded").select(
                *WINDOW_KEY, "window_end"
            )
            write(pages.drop("n_items", "failure").join(loaded, WINDOW_KEY))
        new_cursors = loaded.groupBy("source").agg(
            ntz_to_utc_timestamp(F.max("window_end")).alias("delta_state")
        )
        store.set(self.cursor_keys(new_cursors))
        return LoadReport(windows, _summarize_progress(cursors, windows))

    def cursor_keys(self, sources: DataFrame) -> DataFrame:
        """Add the cursor key columns and ``default_state`` for each ``source``."""
        source = F.col("source")
        return sources.select(
            "*",
            source.alias("from_dataset_name"),
            (F.lit(self.target) if self.target else source).alias("to_dataset_name"),
            F.lit(self.layer).alias("to_layer"),
            F.lit(as_utc(self.default_start)).alias("default_state"),
        )

    def _due_windows(self, cursors: DataFrame, as_of: datetime | date) -> DataFrame:
        if self.step is None:
            return plan_windows(
                cursors, lag_cutoff(as_of, self.lag_days), self.step_days
            )
        intervals = plan_intervals(
            cursors, as_utc(as_of) - timedelta(days=self.lag_days), self.step
        )
        return intervals.withColumnRenamed("window_start", "window_day")

    def _parse_pages(self, responses: DataFrame) -> DataFrame:
        return responses.withColumn(
            "items", once(self.parse(successful_payload()))
        ).select(
            *WINDOW_KEY,
            "page_offset",
            "payload" if self.raw else "items",
            F.array_size("items").alias("n_items"),
            F.coalesce(
                "error", response_failure_reason(F.col("items").isNotNull())
            ).alias("failure"),
        )

    def _judge_windows(self, due_windows: DataFrame, pages: DataFrame) -> DataFrame:
        failure = F.col("failure")
        day = F.col("window_day")
        first_failure = F.min_by(
            failure, F.when(failure.isNotNull(), F.col("page_offset"))
        )
        window_stats = (
            due_windows.unionByName(pages, allowMissingColumns=True)
            .groupBy(*WINDOW_KEY)
            .agg(
                F.max("window_end").alias("window_end"),
                F.sum("n_items").alias("n_items"),
                F.when(F.count("page_offset") == 0, "no_reply")
                .otherwise(first_failure)
                .alias("failure"),
            )
        )
        stop_reason = F.when(failure.isNotNull(), "failed")
        if not self.raw:
            stop_reason = stop_reason.when(F.col("n_items") == 0, "empty")
        # Each source has one row per due window here, so partition size is bounded by the date range.
        stop_day = F.min(F.when(stop_reason.isNotNull(), day)).over(
            Window.partitionBy("source")
        )
        outcome = (
            F.when(day == stop_day, stop_reason)
            .when(day > stop_day, "waiting")
            .otherwise("loaded")
        )
        return window_stats.withColumn("outcome", outcome)


def _fetch_for_parsing(service: WindowService, due_windows: DataFrame) -> DataFrame:
    """Fetch and repartition responses. If all cores already fetch, skip the shuffle to overlap parsing with I/O."""
    responses = service.fetch(due_windows)
    if (
        getattr(service, "max_parallel", 0)
        >= due_windows.sparkSession.sparkContext.defaultParallelism
    ):
        return responses
    return spread_for_parsing(responses, *WINDOW_KEY)


def _summarize_progress(cursors: DataFrame, windows: DataFrame) -> DataFrame:
    is_loaded = F.col("outcome") == "loaded"
    is_blocking = F.col("outcome").isin("failed", "empty")
    totals = windows.groupBy("source").agg(
        F.max(F.when(is_loaded, F.col("window_end"))).alias("loaded_until"),
        F.sum(F.when(is_loaded, F.col("n_items"))).alias("n_items"),
        F.max(F.when(is_blocking, F.struct("outcome", "failure"))).alias("stop"),
    )
    cursor_before = F.expr(local_timestamp_sql("delta_state")).cast(
        windows.schema["window_end"].dataType
    )
    return cursors.join(totals, "source", "left").select(
        "source",
        cursor_before.alias("cursor_before"),
        F.coalesce("loaded_until", cursor_before).alias("cursor_after"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("stop.outcome", F.lit("caught_up")).alias("outcome"),
        "stop.failure",
    )
