"""Memoize column expression builders.

Every column operation is a call from Python into the JVM, and reading an export takes thousands.
Columns are immutable and not bound to a DataFrame, so a backfill or a stream can reuse them across
snapshots and batches.
"""

from collections.abc import Callable, Hashable
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql.utils import get_active_spark_context

Built = TypeVar("Built")


def built_once(builder: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a builder per Spark application. Callers must not mutate the cached result."""

    @cache
    def build_cached(_spark_context: SparkContext, *args: Hashable) -> Built:
        return builder(*args)

    @wraps(builder)
    def wrapper(*args: Hashable) -> Built:
        return build_cached(get_active_spark_context(), *args)

    return wrapper
