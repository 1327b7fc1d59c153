"""Distributed row numbers and running aggregates for groups too large for a single task.

A standard window processes each group in one task. These operators range-partition the rows,
process each partition independently, and apply per-partition offsets for the preceding rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from acerto.functions.money import or_zero
from acerto.workspace import checkpoint_eagerly

Ordering = Sequence[Column | str]


def with_row_number(
    df: DataFrame, order: Ordering, name: str, group: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive, 1-based row numbers within each group. Group columns must not be null."""
    indexed_df = checkpoint_eagerly(
        _range_partition(df, group, order)
        .sortWithinPartitions(*group, *order)
        .withColumn("_place", F.monotonically_increasing_id())
    )
    partition_stats = indexed_df.groupBy(*group, "_slice").agg(
        F.count("*").alias("_rows"), F.min("_place").alias("_first_place")
    )
    preceding_count = or_zero(F.sum("_rows").over(_preceding_partitions_window(group)))
    offsets = partition_stats.select(
        *group, "_slice", (preceding_count - F.col("_first_place")).alias("_shift")
    )
    row_number = F.col("_place") + F.col("_shift") + 1
    return _join_partition_offsets(indexed_df, offsets, group).select(
        *df.columns, row_number.alias(name)
    )


def with_running_aggregates(
    df: DataFrame,
    order: Ordering,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add running sums and maxima up to and including the current row.

    Args:
        df: Input DataFrame.
        order: Sort order within each group.
        sums: Mapping of output column to input column for each running sum.
        maxima: Mapping of output column to input column for each running maximum.
        group: Non-null grouping columns. The aggregates reset for each group.
    """
    sums, maxima = sums or {}, maxima or {}
    partitioned_df = checkpoint_eagerly(_range_partition(df, group, order))
    partition_stats = partitioned_df.groupBy(*group, "_slice").agg(
        *[F.sum(column).alias(name) for name, column in sums.items()],
        *[F.max(column).alias(name) for name, column in maxima.items()],
    )
    preceding_window = _preceding_partitions_window(group)
    offsets = partition_stats.select(
        *group,
        "_slice",
        *[
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in sums
        ],
        *[
            F.max(name).over(preceding_window).alias(f"_carried_{name}")
            for name in maxima
        ],
    )
    running_window = (
        Window.partitionBy(*group, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Repartition by ID: hash partitioning would give some tasks several ranges and others none.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined_df = _join_partition_offsets(partitioned_df, offsets, group).repartitionById(
        num_partitions, "_slice"
    )
    return joined_df.select(
        *df.columns,
        *[
            (
                or_zero(F.sum(column).over(running_window))
                + or_zero(f"_carried_{name}")
            ).alias(name)
            for name, column in sums.items()
        ],
        *[
            F.greatest(F.max(column).over(running_window), f"_carried_{name}").alias(
                name
            )
            for name, column in maxima.items()
        ],
    )


def _range_partition(df: DataFrame, group: Sequence[str], order: Ordering) -> DataFrame:
    # Range boundaries are sampled and can vary, so callers must checkpoint the result before reuse.
    return df.repartitionByRange(*group, *order).withColumn(
        "_slice", F.spark_partition_id()
    )


def _preceding_partitions_window(group: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_partition_offsets(
    df: DataFrame, offsets: DataFrame, group: Sequence[str]
) -> DataFrame:
    # Without groups there is one offset row per shuffle partition, so broadcasting is safe. With
    # groups the row count is unbounded, so let Spark decide based on the table's measured size.
    return df.join(offsets if group else F.broadcast(offsets), [*group, "_slice"])
