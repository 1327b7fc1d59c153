"""Partition per-order aggregations so that task memory does not grow with the input size.

An aggregation task holds an entry for every invoice or order that it processes. Spark sizes tasks
by compressed bytes, and these rows compress very well, so tasks are sized by row count instead.
"""

import math
from collections.abc import Callable
from statistics import median
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.functions.order_codes import before_first_hyphen, order_key_of
from acerto.operators.conversion import parse_rows
from acerto.operators.frames import union_by_name
from acerto.operators.ledgers import order_number
from acerto.sources.tables import Ledgers

# Target number of input rows per aggregation task.
ROWS_PER_TASK_SETTING = "acerto.totals.rowsPerTask"
ROWS_PER_TASK = 300_000

# Rows are counted per hash bucket of their order number, so the number of counters is fixed.
_HASH_SLOTS = 4096


class Workload(NamedTuple):
    """The number of `tasks` needed, and the hash buckets skewed by large orders (`crowded`)."""

    tasks: int
    crowded: list[int]


def measure_workload(erp_lines: DataFrame, ledgers: Ledgers) -> Workload:
    """Count the exports' raw rows to size tasks and detect skew, reading only order numbers."""
    spark = erp_lines.sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    sources = [(erp_lines, order_key_of(F.col("order_code")))]
    sources += [
        (parse_rows(raw_ledger, market.layout), order_number(market))
        for market, raw_ledger in ledgers.items()
    ]
    buckets = union_by_name(df.select(_slot(key).alias("slot")) for df, key in sources)
    counts = dict(buckets.groupBy("slot").count().collect())
    median_count = median(counts.get(bucket, 0) for bucket in range(_HASH_SLOTS))
    return Workload(
        max(
            math.ceil(sum(counts.values()) / rows_per_task),
            spark.sparkContext.defaultParallelism,
        ),
        sorted(
            bucket
            for bucket, count in counts.items()
            if count > median_count + rows_per_task / 4
        ),
    )


def aggregate_per_order(
    df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    workload: Workload | None,
) -> DataFrame:
    """Compute `aggregate(df)`, where `aggregate` combines only rows with the same `order_key`.

    Non-skewed orders are repartitioned by key and need no further shuffle. The few in skewed
    buckets keep their partitioning, so that each task partially aggregates them before the shuffle.
    """
    if workload is None:
        return aggregate(df)
    is_skewed = _slot(F.col("order_key")).isin(workload.crowded)
    non_skewed = aggregate(
        df.filter(~is_skewed).repartition(workload.tasks, "order_key")
    )
    return (
        union_by_name([non_skewed, aggregate(df.filter(is_skewed))])
        if workload.crowded
        else non_skewed
    )


def _slot(order_key: Column) -> Column:
    """Return the hash bucket shared by an order and its sub-orders; never null."""
    return F.xxhash64(before_first_hyphen(order_key)).bitwiseAND(_HASH_SLOTS - 1)
