"""Finance reports derived from the order balances."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acerto.functions.labels import first_matching_label
from acerto.functions.money import grand_total
from acerto.operators.balances import EQUAL, is_on_both_sides, order_date
from acerto.operators.histograms import build_histogram, with_quantile
from acerto.plans.inputs import read_balances

CLOSING_DATE = date(2020, 7, 15)

_MONTH_KEY = ("marketplace", "month_start")


def build_monthly_statements(balances: DataFrame) -> DataFrame:
    """Compare invoiced and reported amounts by month, for each marketplace and an `all` rollup."""
    cumulative_window = Window.partitionBy("marketplace").orderBy("month_start")
    return (
        balances.withColumn("month_start", F.trunc(order_date(), "month"))
        .withColumn("marketplace", F.explode(F.array("marketplace", F.lit("all"))))
        .groupBy(*_MONTH_KEY)
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("status") == EQUAL).alias("equal_orders"),
            *[
                grand_total(name).alias(name)
                for name in ("erp_total", "feed_total", "difference")
            ],
        )
        .withColumn("carried_difference", F.sum("difference").over(cumulative_window))
    )


def age_open_items(balances: DataFrame, closing_date: date) -> DataFrame:
    """Bucket unsettled orders by age, summing shortfalls and excesses separately to avoid netting."""
    age_days = F.datediff(F.lit(closing_date), order_date())
    difference = F.col("difference")
    age_band = first_matching_label(
        {"0-30": age_days <= 30, "31-60": age_days <= 60, "61-90": age_days <= 90},
        "91+",
    )
    return (
        balances.filter(F.col("status") != EQUAL)
        .groupBy("marketplace", "status", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("order_count"),
            grand_total(F.when(difference < 0, -difference)).alias("short_amount"),
            grand_total(F.when(difference > 0, difference)).alias("excess_amount"),
            F.max(age_days).alias("oldest_days"),
        )
    )


def compute_lag_stats(balances: DataFrame) -> DataFrame:
    """Compute exact statistics of the days from an order's first invoice to its first ledger entry."""
    lags = balances.filter(is_on_both_sides()).select(
        "marketplace",
        F.trunc("opened_date", "month").alias("month_start"),
        F.datediff("first_entry_date", "opened_date").alias("lag"),
    )
    histogram = build_histogram(lags, _MONTH_KEY, "lag")
    histogram = with_quantile(histogram, _MONTH_KEY, F.col("lag"), 50, "median_days")
    histogram = with_quantile(histogram, _MONTH_KEY, F.col("lag"), 90, "p90_days")
    return histogram.groupBy(*_MONTH_KEY).agg(
        F.sum("frequency").alias("order_count"),
        (F.sum(F.col("lag") * F.col("frequency")) / F.sum("frequency")).alias(
            "mean_days"
        ),
        F.min("median_days").alias("median_days"),
        F.min("p90_days").alias("p90_days"),
        F.max("lag").alias("max_days"),
    )


def monthly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly statements with the difference carried forward, counting each order once."""
    return build_monthly_statements(read_balances(spark, data_dir))


def open_items_aging(
    spark: SparkSession, data_dir: str, closing_date: date = CLOSING_DATE
) -> DataFrame:
    """Report outstanding amounts by age as of the closing date."""
    return age_open_items(read_balances(spark, data_dir), closing_date)


def settlement_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise by month how many days each marketplace takes to report an invoiced order."""
    return compute_lag_stats(read_balances(spark, data_dir))
