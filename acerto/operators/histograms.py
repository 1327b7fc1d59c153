"""Exact quantiles and tiers from histograms, for low-cardinality values such as days and rates.

Pre-aggregating to frequencies reduces each group to one row per distinct value.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def build_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Count the occurrences of each value per group as `frequency`."""
    return df.groupBy(*group_cols, value_col).agg(F.count("*").alias("frequency"))


def with_quantile(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    percent: int,
    output_col: str,
) -> DataFrame:
    """Add each group's quantile: the smallest value whose cumulative share reaches `percent`."""
    group_window = Window.partitionBy(*group_cols)
    cumulative_count = F.sum("frequency").over(group_window.orderBy(value))
    meets_threshold = (
        cumulative_count * 100 >= F.sum("frequency").over(group_window) * percent
    )
    candidates = histogram.withColumn(output_col, F.when(meets_threshold, value))
    return candidates.withColumn(output_col, F.min(output_col).over(group_window))


def with_tiers(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, max_tiers: int
) -> DataFrame:
    """Assign each histogram value a 1-based `tier`, minimising the within-tier squared error.

    This is one-dimensional k-means, solved exactly by dynamic programming. Runtime is quadratic in
    the number of distinct values per group, which should be in the thousands at most.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def assign_tiers(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(value_col, ignore_index=True)
        points = pdf[value_col].to_numpy(float)
        weights = pdf["frequency"].to_numpy(float)
        centred = points - np.average(points, weights=weights)
        prefix_weights = np.concatenate([[0.0], np.cumsum(weights)])
        prefix_sums = np.concatenate([[0.0], np.cumsum(weights * centred)])
        num_values = len(pdf)
        num_tiers = min(max_tiers, len(pdf))

        # Minimising squared error is equivalent to maximising the sum of (tier sum)^2 / weight.
        best_scores = np.full((num_tiers + 1, num_values + 1), -np.inf)
        best_scores[0, 0] = 0.0
        tier_start = np.zeros((num_tiers + 1, num_values + 1), dtype=int)
        for end in range(1, num_values + 1):
            last_tier_sum = prefix_sums[end] - prefix_sums[:end]
            last_tier_weight = prefix_weights[end] - prefix_weights[:end]
            scores = best_scores[:-1, :end] + last_tier_sum**2 / last_tier_weight
            best_scores[1:, end], tier_start[1:, end] = scores.max(
                axis=1
            ), scores.argmax(axis=1)

        labels = np.empty(num_values, dtype=np.int32)
        end = num_values
        for tier in range(num_tiers, 0, -1):
            labels[tier_start[tier, end] : end] = tier
            end = tier_start[tier, end]
        return pdf.assign(tier=labels)

    schema = StructType([*histogram.schema, StructField("tier", IntegerType())])
    return histogram.groupBy(*group_cols).applyInPandas(assign_tiers, schema)
