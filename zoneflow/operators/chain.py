"""Chain user-defined DataFrame transformations."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame


class Step:
    """A ``DataFrame -> DataFrame`` function with bound keyword arguments.

    Unknown or missing arguments raise ``TypeError`` at construction, so a misconfigured job fails
    before it reads any data.
    """

    def __init__(self, function: Callable[..., DataFrame], /, **arguments: Any) -> None:
        check_arguments(function, 1, arguments)
        self.function = function
        self.arguments = arguments

    def __call__(self, df: DataFrame) -> DataFrame:
        return df.transform(self.function, **self.arguments)


def apply_steps(df: DataFrame, steps: Iterable[Step]) -> DataFrame:
    """Apply the steps to ``df`` in order."""
    for step in steps:
        df = step(df)
    return df


def check_arguments(
    function: Callable[..., Any], n_positional: int, keyword_names: Iterable[str]
) -> None:
    """Raise ``TypeError`` unless ``function`` can be called with these positional and keyword arguments."""
    try:
        inspect.signature(function).bind(
            *[None] * n_positional, **dict.fromkeys(keyword_names)
        )
    except TypeError as error:
        raise TypeError(
            f"cannot call {getattr(function, '__name__', function)}: {error}"
        ) from None
