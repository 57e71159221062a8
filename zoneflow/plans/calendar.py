"""Plan the pending time windows and calendar periods of an incremental load."""

from __future__ import annotations

from calendar import monthrange
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.times import (
    as_utc,
    format_timestamp_ntz,
    hours_between,
    local_midnight,
    utc_date,
    local_timestamp_sql,
)

STEPS = ("day", "month", "year")


class Period(NamedTuple):
    """A date range from ``start`` (exclusive) to ``end`` (inclusive)."""

    start: date
    end: date


def add_calendar_step(day: date, step: str) -> date:
    """Add one day, month or year to a date, clamping to the end of the month if needed."""
    if step not in STEPS:
        raise ValueError(f"the step must be one of {STEPS}, not {step!r}")
    if step == "day":
        return day + timedelta(days=1)
    year, month = (
        (day.year + 1, day.month)
        if step == "year"
        else (day.year + day.month // 12, day.month % 12 + 1)
    )
    return date(year, month, min(day.day, monthrange(year, month)[1]))


def complete_periods(start: date, cutoff: date, step: str) -> list[Period]:
    """Return the consecutive periods from ``start`` that end on or before ``cutoff``."""
    periods = []
    while (end := add_calendar_step(start, step)) <= cutoff:
        periods.append(Period(start, end))
        start = end
    return periods


def last_period_end(start: date, cutoff: date, step: str) -> date:
    """Return the end of the last period in :func:`complete_periods`, or ``start`` if there is none."""
    if step == "day":
        return max(start, cutoff)
    return max(
        (period.end for period in complete_periods(start, cutoff, step)), default=start
    )


def containing_period_end(day: date, start: date, step: str) -> date:
    """Return the end of the period containing ``day``, counting consecutive periods from an earlier ``start``."""
    return add_calendar_step(
        last_period_end(start, day - timedelta(days=1), step), step
    )


def lag_cutoff(as_of: datetime | date, lag_days: Column | int) -> Column:
    """Return the latest allowed window end date for a source with a publication lag of ``lag_days``."""
    return F.date_sub(F.lit(as_utc(as_of).date()), lag_days)


def plan_windows(cursors: DataFrame, cutoff: Column, step_days: int = 1) -> DataFrame:
    """Explode each cursor into consecutive windows ending by ``cutoff``. Up-to-date cursors produce no rows.

    Adds a 1-based ``window_no``, ``window_day`` and the exclusive ``window_end``. The first window starts
    on the UTC date of ``delta_state``.
    """
    if step_days < 1:
        raise ValueError("a window must be at least one day long")
    first_day = utc_date("delta_state")
    n_windows = F.floor(F.datediff(cutoff, first_day) / step_days).cast("int")
    windows = cursors.withColumn(
        "window_no", F.explode(F.when(n_windows > 0, F.sequence(F.lit(1), n_windows)))
    )
    window_end = F.date_add(first_day, F.col("window_no") * step_days)
    return windows.withColumns(
        {"window_day": F.date_sub(window_end, step_days), "window_end": window_end}
    )


def plan_intervals(cursors: DataFrame, cutoff: datetime, step: timedelta) -> DataFrame:
    """Like :func:`plan_windows`, but for any ``step``, from the exact ``delta_state`` timestamp to ``cutoff``.

    Adds ``window_no``, plus ``window_start`` and ``window_end`` as UTC wall-clock times.
    """
    step_micros = step // timedelta(microseconds=1)
    start_micros = F.unix_micros("delta_state")
    if step_micros < 1:
        raise ValueError("a window must have a length")
    n_windows = F.call_function(
        "div", F.unix_micros(F.lit(as_utc(cutoff))) - start_micros, F.lit(step_micros)
    ).cast("int")
    windows = cursors.withColumn(
        "window_no", F.explode(F.when(n_windows > 0, F.sequence(F.lit(1), n_windows)))
    )
    offsets = {"window_start": "window_no - 1", "window_end": "window_no"}
    bounds = {
        name: f"timestamp_micros(unix_micros(delta_state) + ({n}) * {step_micros}L)"
        for name, n in offsets.items()
    }
    return windows.withColumns(
        {
            name: F.expr(local_timestamp_sql(bound_sql))
            for name, bound_sql in bounds.items()
        }
    )


def with_request_bounds(windows: DataFrame, time_zone: str) -> DataFrame:
    """Add each window's wall-clock bounds in ``time_zone``, its UTC start and its actual duration in hours."""
    return windows.withColumns(
        {
            "start_text": format_timestamp_ntz("window_day", "yyyy-MM-ddTHH:mm"),
            "end_text": format_timestamp_ntz("window_end", "yyyy-MM-ddTHH:mm"),
            "start_utc": local_midnight("window_day", time_zone),
            "n_hours": hours_between("window_day", "window_end", time_zone),
        }
    )
