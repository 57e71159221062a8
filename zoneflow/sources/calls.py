"""Run a user-supplied Python function as a parallel data source."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StringType, StructField, StructType

from zoneflow import scratch
from zoneflow.operators.chain import check_arguments
from zoneflow.session import ship_package
from zoneflow.sources.http import OK, HttpClient

CALLS_PER_BATCH = 32


def call_per_row(
    args_df: DataFrame,
    function: Callable[..., Any],
    returns: str,
    max_parallel: int,
    constants: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Call ``function`` on the executors, once per row, passing the row's columns as keyword arguments.

    The function returns the columns declared in ``returns`` (DDL) as a scalar, a tuple, or a list of tuples
    for multiple rows. The result contains the arguments, those columns, and an ``error`` column for calls
    that raised; a failed call does not affect the others. Every action and task retry repeats the calls,
    so they should be read-only.

    At most ``max_parallel`` calls run concurrently. Each task gets a sorted range of the arguments and
    its own copy of ``function``, which may reuse sessions or tokens across calls.
    """
    if max_parallel < 1:
        raise ValueError("max_parallel must be at least 1")
    constants = dict(constants or {})
    check_arguments(function, 0, [*args_df.columns, *constants])
    return_schema = DataType.fromDDL(returns)
    schema = StructType(
        [*args_df.schema, *return_schema, StructField("error", StringType())]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    result_names = return_schema.names

    def process_row(kwargs: dict[str, Any]) -> list[dict[str, Any]]:
        try:
            result = function(**kwargs, **constants)
        except Exception as error:
            return [{**kwargs, "error": f"{type(error).__name__}: {error}"}]
        rows = (
            result
            if isinstance(result, list)
            else [result if isinstance(result, tuple) else (result,)]
        )
        return [{**kwargs, **dict(zip(result_names, row, strict=True))} for row in rows]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CALLS_PER_BATCH):
                rows = [
                    row
                    for kwargs in batch.slice(start, CALLS_PER_BATCH).to_pylist()
                    for row in process_row(kwargs)
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    ship_package(args_df.sparkSession)
    partitioned = args_df.repartitionByRange(
        max_parallel, *args_df.columns
    ).sortWithinPartitions(*args_df.columns)
    return partitioned.mapInArrow(process_batches, schema)


class IntervalFunction:
    """Wrap a function of ``start`` and ``end`` as a time-windowed source.

    ``per_window`` names extra arguments taken from the window columns, and ``constants`` holds those
    shared by all calls. The signature is validated on construction: ``ValueError`` is raised if the
    first two parameters are not ``start`` and ``end``, and ``TypeError`` if they are not annotated as
    ``datetime`` or if an argument is unknown or missing.
    """

    def __init__(
        self,
        function: Callable[..., Any],
        returns: str,
        per_window: Sequence[str] = (),
        constants: Mapping[str, Any] | None = None,
    ) -> None:
        self.function = function
        self.returns = returns
        self.per_window = tuple(per_window)
        self.constants = dict(constants or {})

        interval_params = list(
            inspect.signature(function, eval_str=True).parameters.values()
        )[:2]
        if [param.name for param in interval_params] != ["start", "end"]:
            raise ValueError(
                "the function's first two parameters must be start and end"
            )
        check_arguments(
            function, len(interval_params), [*self.per_window, *self.constants]
        )
        if any(param.annotation is not datetime for param in interval_params):
            raise TypeError("the function must declare start and end as datetime")

    @classmethod
    def of_method(
        cls, instance: object, method_name: str, returns: str, **options: Any
    ) -> IntervalFunction:
        """Wrap the named method of ``instance``. Raises ``AttributeError`` if it does not exist."""
        return cls(getattr(instance, method_name), returns, **options)

    def scan(self, windows: DataFrame, max_parallel: int) -> DataFrame:
        """Materialize the results of :meth:`calls` so that later actions do not repeat the calls."""
        return scratch.materialize(self.calls(windows, max_parallel), "calls")

    def calls(self, windows: DataFrame, max_parallel: int) -> DataFrame:
        """Apply :func:`call_per_row` to each ``window_start`` and ``window_end``, passed as wall-clock times."""
        bounds = {"start": "window_start", "end": "window_end"}
        ntz_bounds = (
            windows[name].cast("timestamp_ntz").alias(param)
            for param, name in bounds.items()
        )
        args_df = windows.select(*self.per_window, *ntz_bounds)
        results = call_per_row(
            args_df, self.function, self.returns, max_parallel, self.constants
        )
        return results.withColumnsRenamed(bounds)


class Page(NamedTuple):
    """One response page for a window. ``page_offset`` is the number of preceding items in that window."""

    page_offset: int
    http_status: int | None
    payload: str | None


@dataclass(frozen=True)
class FunctionService:
    """A :class:`~zoneflow.plans.window_load.WindowService` that calls ``get_pages(start, end, source)``."""

    get_pages: Callable[[datetime, datetime, str], list[Page]]
    max_parallel: int = HttpClient.max_parallel

    def __post_init__(self) -> None:
        check_arguments(self.get_pages, 3, [])

    def fetch(self, windows: DataFrame) -> DataFrame:
        """Fetch pages on the executors. A call that raises produces a page with a null status and an ``error``.

        A load cannot advance past a failed window, so the task skips the remaining windows of that source.
        """
        failed_source = None

        def get_until_failure(
            start: datetime, end: datetime, source: str
        ) -> list[Page]:
            nonlocal failed_source
            if source == failed_source:
                return []
            failed_source = source
            window_pages = self.get_pages(start, end, source)
            if all(page.http_status == OK for page in window_pages):
                failed_source = None
            return window_pages

        function = IntervalFunction(
            get_until_failure,
            "page_offset INT, http_status INT, payload STRING",
            ["source"],
        )
        pages = function.calls(
            windows.withColumnRenamed("window_day", "window_start"), self.max_parallel
        )
        window_day = (
            F.col("window_start")
            .cast(windows.schema["window_day"].dataType)
            .alias("window_day")
        )
        return pages.fillna(0, "page_offset").select(
            "source", window_day, *Page._fields, "error"
        )
