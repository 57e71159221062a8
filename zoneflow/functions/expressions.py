"""Helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quote_name(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Return a column unchanged, or resolve a literal column name. Dots do not select nested fields."""
    return F.col(quote_name(value)) if isinstance(value, str) else value


def all_not_null(column_names: Sequence[str]) -> Column:
    """Return whether all the named columns are non-null."""
    return reduce(operator.and_, (column(name).isNotNull() for name in column_names))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def count_at_most(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements <= ``value`` by binary search. The array must be sorted and no longer than ``max_size``."""
    strides = F.lit([1 << bit for bit in range(max_size.bit_length(), -1, -1)])

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)


def once(value: Column) -> Column:
    """Evaluate an expensive expression once per row. Use directly in ``select`` or ``withColumn``.

    Predicate pushdown inlines a projected expression into every downstream filter on it, which would
    reparse a payload for each condition. Spark cannot inline the output of a generator.
    """
    return F.explode(F.array(value))
