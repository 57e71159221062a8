"""Fault injection helpers that simulate a crash at a chosen step of a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stopped_at(
    owner: type, method: str, call_no: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject and expect a failure just before the ``call_no``-th call to ``method``, or just after it if ``after``."""
    original, calls = getattr(owner, method), []

    def inject_failure(*args: object, **kwargs: object) -> object:
        calls.append(None)
        if len(calls) < call_no:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield


def failing(df: DataFrame, column_name: str) -> DataFrame:
    """Return ``df`` with ``column_name`` replaced by an expression that fails any task that evaluates it."""
    error = F.when(
        F.spark_partition_id() >= 0, F.raise_error(F.lit(INJECTED_FAILURE_MESSAGE))
    )
    return df.repartition(2).withColumn(
        column_name, error.otherwise(F.col(column_name))
    )


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so each task fails after emitting all its rows on the first attempt, then succeeds on retry."""

    def yield_then_fail_once(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    return df.mapInArrow(yield_then_fail_once, df.schema)
