"""Skew-resistant joins and group aggregates.

Standing orders and placeholder order numbers make hot keys common in this data. Adaptive query
execution (AQE) does not help: it cannot split a full outer join, and it detects skew from input
bytes rather than from the number of output rows a duplicate key produces.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Keys that produce more joined rows than this are salted into buckets (cells) of about this size.
ROWS_PER_CELL = 50_000

# Salt only the hottest keys to bound the broadcast size. Any hot key beyond this limit is joined
# unsalted and accounts for at most 1 / MAX_SALTED_KEYS of the output.
MAX_SALTED_KEYS = 10_000

# Maximum estimated size of a key set to broadcast, including per-row overhead.
BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 48


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Compute `left.join(right, keys, how)` with salting, for an inner, left, right or full join.

    Each hot key gets a grid of salt buckets sized by its row counts. A left row is replicated
    across one grid row and a right row across one grid column, so each pair joins in exactly one
    cell.
    """
    left = _with_salt(left, "_left")
    right = _with_salt(right, "_right")
    grids = F.broadcast(_build_salt_grids(left, right, keys, rows_per_cell))
    joined_df = _salt_and_replicate(left, grids, keys, "_left", "_right").join(
        _salt_and_replicate(right, grids, keys, "_right", "_left"),
        [*keys, "_left_part", "_right_part"],
        how,
    )
    # A row is replicated only if its key exists on the other side. A replica with no match in its
    # own cell has matches in other cells, so it must not be emitted as an unmatched row.
    left_replicated = F.col("_left_copied")
    right_replicated = F.col("_right_copied")
    is_matched = left_replicated.isNotNull() & right_replicated.isNotNull()
    return joined_df.filter(
        is_matched | ~F.coalesce(left_replicated, right_replicated)
    ).drop("_left_part", "_right_part", "_left_copied", "_right_copied")


def lookup_join(
    rows: DataFrame,
    entries: DataFrame,
    key: str,
    uses: str,
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Compute `rows.join(entries, key)`, salting hot keys based on precomputed counts.

    `entries` must have one row per key, with the key's frequency in the column named by `uses`.
    Hot entries are replicated across salt buckets, and their matching rows are distributed over
    those buckets. Since the counts are known, `rows` is scanned only once. `entries` is scanned
    twice and should be materialised.
    """
    required_buckets = F.least(
        F.ceil(F.col(uses) / rows_per_cell), F.lit(_get_max_salt_buckets(rows))
    )
    hot_keys = F.broadcast(
        entries.filter(F.col(uses) > rows_per_cell)
        .orderBy(F.desc(uses), key)
        .limit(MAX_SALTED_KEYS)
        .select(key, required_buckets.cast("int").alias("_parts"))
    )
    num_buckets = F.coalesce("_parts", F.lit(1))

    def assign_buckets(df: DataFrame, bucket: Column) -> DataFrame:
        return (
            df.join(hot_keys, key, "left")
            .withColumn("_cell", bucket)
            .drop("_parts", "_row_salt")
        )

    salted_df = assign_buckets(
        _with_salt(rows, "_row"), F.col("_row_salt") % num_buckets
    )
    replicated_df = assign_buckets(
        entries, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [key, "_cell"]).drop("_cell")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Add the named group-level `aggregates` to each row. Grouping keys must not be null.

    Ordinary groups use a window. Hot keys are pre-aggregated and broadcast so that their rows can
    be salted across partitions. `rows` is scanned twice and should be materialised.
    """
    hot_key_aggregates = (
        rows.groupBy(*keys)
        .agg(
            F.count("*").alias("_rows"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .filter(F.col("_rows") > rows_per_cell)
        .orderBy(F.desc("_rows"), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    is_hot_key = F.col("_rows").isNotNull()
    group_window = Window.partitionBy(*keys, "_cell")
    aggregate_exprs = {
        name: F.when(is_hot_key, F.col(name)).otherwise(aggregate.over(group_window))
        for name, aggregate in aggregates.items()
    }
    return (
        _with_salt(rows, "_row")
        .join(F.broadcast(hot_key_aggregates), list(keys), "left")
        .withColumn("_cell", F.when(is_hot_key, F.col("_row_salt")))
        .select(
            *rows.columns, *[expr.alias(name) for name, expr in aggregate_exprs.items()]
        )
    )


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Semi-join `rows` to `keys_df`, which holds only the key columns and may contain duplicates.

    The size of `keys_df` is estimated first. If small, it is broadcast to avoid shuffling `rows`.
    """
    keys = keys_df.columns
    row_bytes = F.octet_length(F.concat_ws("", *keys)) + _ROW_OVERHEAD_BYTES
    if (keys_df.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_bytes:
        matched_df = rows.join(F.broadcast(keys_df), keys, "left_semi")
    else:
        matched_df = salted_join(rows, keys_df.distinct(), keys)
    return matched_df.select(*rows.columns)


def prefilter_by_key_hash(
    rows: DataFrame,
    key: Column,
    keys_df: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return a superset of the rows whose `key` is in the single-column `keys_df`.

    Use this before an exact join. The keys are counted first, and if there are few enough, their
    hashes are broadcast to filter `rows`. Otherwise `rows` is returned unchanged, since a filter
    that needs a shuffle would cost as much as it saves.
    """
    if keys_df.count() * _ROW_OVERHEAD_BYTES > broadcast_bytes:
        return rows
    hashes = F.broadcast(keys_df.select(F.xxhash64("*").alias("_key_hash")))
    return rows.join(hashes, F.xxhash64(key) == F.col("_key_hash"), "left_semi")


def _get_max_salt_buckets(rows: DataFrame) -> int:
    return 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_salt(rows: DataFrame, prefix: str) -> DataFrame:
    # Including the partition ID spreads duplicate rows across buckets. Unlike a random number or
    # a row's position, it is stable across task retries.
    salt = F.pmod(F.xxhash64("*", F.spark_partition_id()), F.lit(2**31 - 1))
    return rows.withColumn(f"{prefix}_salt", salt.cast("int"))


def _build_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_cell: int
) -> DataFrame:
    """Return the hottest keys with the number of salt buckets for each side of the join."""
    salts = left.select(*keys, "_left_salt").unionByName(
        right.select(*keys, "_right_salt"), allowMissingColumns=True
    )
    # Counting on the salt makes this branch depend on the same columns as the join itself, so
    # Spark reuses the shuffle exchanges of both sides instead of rescanning their sources.
    counts = salts.groupBy(*keys).agg(
        F.greatest(F.count_if(F.col("_left_salt") >= 0), F.lit(1.0)).alias(
            "_left_rows"
        ),
        F.greatest(F.count_if(F.col("_right_salt") >= 0), F.lit(1.0)).alias(
            "_right_rows"
        ),
    )
    left_count = F.col("_left_rows")
    right_count = F.col("_right_rows")

    def compute_num_buckets(row_count: Column, other_count: Column) -> Column:
        other_rows_per_cell = F.least(other_count, F.lit(math.sqrt(rows_per_cell)))
        required_buckets = F.ceil(row_count * other_rows_per_cell / rows_per_cell)
        return F.least(required_buckets, F.lit(_get_max_salt_buckets(left))).cast("int")

    return (
        counts.filter(left_count * right_count > rows_per_cell)
        .orderBy((left_count * right_count).desc(), *keys)
        .limit(MAX_SALTED_KEYS)
        .select(
            *keys,
            compute_num_buckets(left_count, right_count).alias("_left_parts"),
            compute_num_buckets(right_count, left_count).alias("_right_parts"),
        )
    )


def _salt_and_replicate(
    rows: DataFrame,
    grids: DataFrame,
    keys: Sequence[str],
    prefix: str,
    other_prefix: str,
) -> DataFrame:
    """Assign each row to a salt bucket and replicate it for every bucket of the other side."""
    num_buckets = F.coalesce(f"{prefix}_parts", F.lit(1))
    other_num_buckets = F.coalesce(f"{other_prefix}_parts", F.lit(1))
    return (
        rows.join(grids, list(keys), "left")
        .select(
            "*",
            (F.col(f"{prefix}_salt") % num_buckets).alias(f"{prefix}_part"),
            (other_num_buckets > 1).alias(f"{prefix}_copied"),
            F.explode(F.sequence(F.lit(0), other_num_buckets - 1)).alias(
                f"{other_prefix}_part"
            ),
        )
        .drop(f"{prefix}_salt", "_left_parts", "_right_parts")
    )
