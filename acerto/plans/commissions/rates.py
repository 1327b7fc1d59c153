"""Compute per-order commission rates and detect outliers."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.money import commission_rate, money_sum
from acerto.functions.order_codes import is_valid_order_key
from acerto.operators.histograms import build_histogram, with_quantile
from acerto.plans.inputs import read_entries

# An outlier's deviation from the median exceeds both this many median absolute deviations and
# this absolute threshold.
OUTLIER_SPREADS = 3
OUTLIER_DISTANCE = Decimal("0.01")

_MONTH_KEY = ("marketplace", "month_start")


def compute_commission_rates(entries: DataFrame) -> DataFrame:
    """Compute the sale, commission and exact decimal `rate` of each order with positive sales."""
    return (
        entries.filter(is_valid_order_key("feed_key"))
        .groupBy("marketplace", "feed_key")
        .agg(
            money_sum("sale").alias("sale"),
            F.abs(money_sum("commission")).alias("commission"),
            commission_rate(money_sum("commission"), money_sum("sale")).alias("rate"),
            F.min("received_date").alias("first_entry_date"),
        )
        .filter(F.col("sale") > 0)
    )


def find_outliers(order_rates: DataFrame) -> DataFrame:
    """Find orders far from their marketplace's monthly median rate, by median absolute deviation.

    Rates have four decimal places, so exact medians can be computed from a small monthly histogram.
    """
    orders = order_rates.withColumn("month_start", F.trunc("first_entry_date", "month"))
    deviation = F.abs(F.col("rate") - F.col("median_rate"))
    histogram = build_histogram(orders, _MONTH_KEY, "rate")
    histogram = with_quantile(histogram, _MONTH_KEY, F.col("rate"), 50, "median_rate")
    histogram = with_quantile(histogram, _MONTH_KEY, deviation, 50, "spread")
    # Safe to broadcast: one row per marketplace and calendar month, regardless of order count.
    monthly_stats = histogram.select(*_MONTH_KEY, "median_rate", "spread").distinct()
    return (
        orders.join(F.broadcast(monthly_stats), list(_MONTH_KEY))
        .filter(
            (deviation > F.col("spread") * OUTLIER_SPREADS)
            & (deviation > OUTLIER_DISTANCE)
        )
        .select(
            "marketplace",
            "feed_key",
            "month_start",
            *[F.col(name).cast("double") for name in ("rate", "median_rate", "spread")],
        )
    )


def order_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective commission rate that each marketplace charged on each order."""
    order_rates = compute_commission_rates(read_entries(spark, data_dir))
    return order_rates.withColumn("rate", F.col("rate").cast("double"))


def commission_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose commission rate is an outlier for their marketplace and month."""
    return find_outliers(compute_commission_rates(read_entries(spark, data_dir)))
