"""Registry of the built-in queries from all packages, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from zoneflow.industry import queries as industry
from zoneflow.lake import queries as lake
from zoneflow.meters import queries as meters
from zoneflow.people import queries as people
from zoneflow.trades import queries as trades

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (trades, industry, meters, people, lake)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
