"""Helpers for running batched Python UDFs and managing intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def make_batched_udf(
    func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Wrap a row-wise Python function in a UDF that processes Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns):
        return pa.array(list(map(func, *map(_to_python_list, columns))), arrow_type)

    return F.arrow_udf(apply, return_type)


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    Spark inlines a regular column's expression into filters on it, and may defer evaluation into
    the loop of a later `explode`. A generator blocks both, even if it emits only one row.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(values)))


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, for steps that materialize their results.

    A multi-step job then needs only enough local disk for its largest step, not for all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _to_python_list(column: pa.Array) -> list:
    # Converting integer lists to Python is many times faster through NumPy.
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        if not column.null_count and not column.values.null_count:
            return [values.tolist() for values in column.to_numpy(zero_copy_only=False)]
    return column.to_pylist()
