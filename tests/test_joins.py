"""Tests that salted joins match plain joins and distribute rows evenly across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from acerto.operators.frames import create_literal_df
from acerto.operators.joins import (
    filter_by_keys,
    lookup_join,
    prefilter_by_key_hash,
    salted_join,
    with_group_aggregates,
)
from tests.support import to_multiset


def make_join_input(spark, value_col, rows_per_key):
    rng = random.Random(value_col)
    rows = [
        (key, rng.choice((None, 0, rng.randrange(1000))))
        for key, count in rows_per_key.items()
        for _ in range(count)
    ]
    return create_literal_df(spark, rows, f"key string, {value_col} int")


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
@pytest.mark.parametrize("rows_per_cell", [1, 16])
def test_salted_join_matches_plain_join(spark, many_partitions, how, rows_per_cell):
    left = make_join_input(
        spark, "a", {"both": 40, "left": 60, "right": 2, "only a": 50, "": 1, None: 30}
    )
    right = make_join_input(
        spark, "b", {"both": 30, "left": 1, "right": 70, "only b": 50, "": 1, None: 30}
    )
    salted_df = salted_join(left, right, ["key"], how, rows_per_cell)
    plain_df = left.join(right, "key", how)
    assert salted_df.columns == plain_df.columns
    assert to_multiset(salted_df.collect()) == to_multiset(plain_df.collect())


@pytest.mark.parametrize(
    "copies", [False, True], ids=["distinct rows", "identical rows"]
)
def test_salted_join_spreads_skewed_key_across_partitions(
    spark, settings, many_partitions, copies
):
    settings("spark.sql.shuffle.partitions", "32")
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    payload = key if copies else F.col("id")
    left = spark.range(0, 90_000, numPartitions=64).select(
        key.alias("key"), payload.alias("a")
    )
    right = spark.range(-1, 1000).select(F.col("id").alias("key"))
    joined_df = salted_join(left, right, ["key"], "full", rows_per_cell=500)
    sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) < sum(sizes) / 10


@pytest.mark.parametrize("rows_per_cell", [1, 16, 1000])
def test_lookup_join_matches_plain_join(spark, many_partitions, rows_per_cell):
    df = make_join_input(
        spark, "a", {"heavy": 200, "light": 10, "": 1, "no entry": 50, None: 30}
    )
    lookup = [("heavy", 200), ("light", 10), ("", 1), ("unused", 0), (None, 30)]
    lookup = create_literal_df(spark, lookup, "key string, uses long")
    actual_df = lookup_join(df, lookup, "key", "uses", rows_per_cell)
    plain_df = df.join(lookup, "key")
    assert actual_df.dtypes == plain_df.dtypes
    assert to_multiset(actual_df.collect()) == to_multiset(plain_df.collect())


def test_lookup_join_spreads_skewed_key_across_partitions(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.shuffle.partitions", "32")
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(9000).withColumn("key", key)
    joined_df = lookup_join(
        df, df.groupBy("key").count(), "key", "count", rows_per_cell=30
    )
    row_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert len(row_partitions) == 9000
    assert max(to_multiset(row_partitions).values()) < 500


@pytest.mark.parametrize("rows_per_cell", [0, 10, 1000])
def test_group_aggregates_match_window_functions(spark, many_partitions, rows_per_cell):
    df = make_join_input(spark, "a", {"heavy": 200, "light": 10, "": 1})
    aggregates = {"size": F.count("*"), "least": F.min("a"), "total": F.sum("a")}
    window = Window.partitionBy("key")
    expected_df = df.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
    actual_df = with_group_aggregates(df, ["key"], aggregates, rows_per_cell)
    assert actual_df.dtypes == expected_df.dtypes
    assert to_multiset(actual_df.collect()) == to_multiset(expected_df.collect())


def test_group_aggregates_spread_skewed_group_across_partitions(spark, many_partitions):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(9000).withColumn("key", key)
    aggregated_df = with_group_aggregates(
        df, ["key"], {"size": F.count("*")}, rows_per_cell=500
    )
    row_partitions = aggregated_df.select("size", F.spark_partition_id()).collect()
    assert (
        max(to_multiset(row for row in row_partitions if row.size == 3000).values())
        < 500
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6], ids=["shuffled", "broadcast"])
def test_filter_by_keys_is_a_semi_join(spark, broadcast_bytes):
    df = make_join_input(spark, "a", {"x": 20, "y": 3, "": 2, None: 2}).select(
        "a", "key"
    )
    keys_df = make_join_input(spark, "b", {"x": 3, "": 1, None: 1, "z": 1}).select(
        "key"
    )
    expected = [row for row in df.collect() if row.key in ("x", "")]
    assert to_multiset(
        filter_by_keys(df, keys_df, broadcast_bytes).collect()
    ) == to_multiset(expected)


def test_prefilter_applies_only_when_keys_fit_broadcast_threshold(spark):
    df = make_join_input(spark, "a", {"x": 20, "y": 3, "": 2})
    keys_df = make_join_input(spark, "b", {"x": 3, "": 1, None: 1, "z": 1}).select(
        "key"
    )
    expected = [row for row in df.collect() if row.key != "y"]
    assert to_multiset(
        prefilter_by_key_hash(df, F.col("key"), keys_df).collect()
    ) == to_multiset(expected)
    assert prefilter_by_key_hash(df, F.col("key"), keys_df, broadcast_bytes=100) is df
