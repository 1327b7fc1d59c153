"""Analyse order total mismatches: causes, priorities, quantiles and write-off thresholds."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.labels import first_matching_label
from acerto.functions.money import MONEY, grand_total
from acerto.operators.balances import DIFFERENT
from acerto.operators.ordered import with_row_number
from acerto.operators.reconcile import ORDER_KEY_COLUMNS
from acerto.plans.inputs import read_balances

ROUNDING_TOLERANCE = Decimal("0.05")
PERCENTS = (10, 25, 50, 75, 90, 99)
THRESHOLDS = tuple(map(Decimal, ("0.01", "0.05", "1.00", "10.00", "50.00")))

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def explain_differences(balances: DataFrame) -> DataFrame:
    """Return each mismatched order with its likely `cause` and `priority` in its marketplace."""
    erp_total = F.col("erp_total")
    feed_total = F.col("feed_total")
    difference = F.col("difference")
    cause_rules = {
        "no_sale": feed_total <= 0,
        "rounding": F.abs(difference) <= ROUNDING_TOLERANCE,
        "erp_doubled": erp_total == feed_total * 2,
        "feed_multiplied": (erp_total > 0) & (F.try_mod(feed_total, erp_total) == 0),
        "freight_missing": (F.col("freight") == 0) & (difference > 0),
        "erp_lower": difference > 0,
    }
    cause = first_matching_label(cause_rules, "feed_lower").alias("cause")
    mismatched_orders = balances.filter(F.col("status") == DIFFERENT)
    return with_row_number(
        mismatched_orders.select(
            *ORDER_KEY_COLUMNS, erp_total, feed_total, difference, cause
        ),
        order=[F.abs(difference).desc(), "order_key"],
        name="priority",
        group=["marketplace"],
    )


def compute_difference_quantiles(
    balances: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute approximate quantiles of the absolute differences, without interpolation."""
    cents = (F.abs("difference") * 100).cast("long")
    probabilities = [percent / 100 for percent in percents]
    return (
        balances.filter(F.col("status") == DIFFERENT)
        .groupBy("marketplace")
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx(cents, probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select("*", F.posexplode("quantiles").alias("place", "cents"))
        .select(
            "marketplace",
            F.get(F.lit(list(percents)), "place").alias("percent"),
            "order_count",
            (F.col("cents") * F.lit(Decimal("0.01"))).cast(MONEY).alias("amount"),
        )
    )


def evaluate_write_off_thresholds(
    balances: DataFrame, thresholds: Sequence[Decimal] = THRESHOLDS
) -> DataFrame:
    """Count the orders each threshold would close, and sum the shortfall and excess written off."""
    difference = F.col("difference")
    is_within_threshold = F.abs(difference) <= F.col("threshold")
    threshold_array = F.array(
        *[F.lit(threshold).cast(MONEY) for threshold in sorted(set(thresholds))]
    )
    return (
        balances.filter(F.col("status") == DIFFERENT)
        .withColumn("threshold", F.explode(threshold_array))
        .groupBy("marketplace", "threshold")
        .agg(
            F.count_if(is_within_threshold).alias("closed_orders"),
            F.count_if(~is_within_threshold).alias("remaining_orders"),
            grand_total(
                F.when(is_within_threshold & (difference < 0), -difference)
            ).alias("short_amount"),
            grand_total(
                F.when(is_within_threshold & (difference > 0), difference)
            ).alias("excess_amount"),
        )
    )


def mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order whose totals differ, with a likely cause, ranked by absolute difference."""
    return explain_differences(read_balances(spark, data_dir))


def approx_difference_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of order differences, for choosing a write-off threshold."""
    return compute_difference_quantiles(read_balances(spark, data_dir))


def write_off_thresholds(
    spark: SparkSession, data_dir: str, thresholds: Sequence[Decimal] = THRESHOLDS
) -> DataFrame:
    """Report how many mismatches each write-off threshold would close, and at what cost."""
    return evaluate_write_off_thresholds(read_balances(spark, data_dir), thresholds)
