"""Helpers for composing large column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def built_once[**P, T](build: Callable[P, T]) -> Callable[P, T]:
    """Memoize the column expressions returned by ``build`` per SparkContext.

    Building the parser's expressions takes thousands of JVM calls, which a streaming query would
    otherwise repeat for every micro-batch.
    """

    @lru_cache
    def build_cached(_: SparkContext, *args: P.args, **kwargs: P.kwargs) -> T:
        return build(*args, **kwargs)

    return wraps(build)(
        lambda *args, **kwargs: build_cached(
            SparkContext.getOrCreate(), *args, **kwargs
        )
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def int_array_literal(values: Iterable[int]) -> Column:
    """Create an integer array literal."""
    return F.expr(f"array({', '.join(map(str, values))})")


def string_array_literal(values: Iterable[str]) -> Column:
    """Create a string array literal. Values must not contain newlines."""
    return F.split(F.lit("\n".join(values)), "\n")
