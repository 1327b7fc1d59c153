"""Infer commission tariffs, which the ledgers do not state explicitly."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.operators.histograms import build_histogram, with_tiers
from acerto.plans.commissions.rates import compute_commission_rates
from acerto.plans.inputs import read_entries

# A rate of zero or above this limit is a ledger error, not a tariff.
MAX_TARIFF_RATE = Decimal("0.5")
MIN_ORDERS_TO_FIT = 10
TIERS = 4

_FIT_PLACES = 8


def fit_tariffs(order_rates: DataFrame) -> DataFrame:
    """Fit commission = `fixed_fee` + `base_rate` * sale for each marketplace and quarter.

    Residuals are relative to the sale, so that large orders do not dominate. That makes it an
    ordinary regression of commission / sale on 1 / sale, which Spark computes in one aggregation.
    """
    sale = F.col("sale").cast("double")
    rate = F.col("commission").cast("double") / sale
    inverse_sale = 1 / sale
    slope = F.regr_slope(rate, inverse_sale)
    order_count = F.count("*")
    residual_sum_squares = F.regr_syy(rate, inverse_sale) - slope * F.regr_sxy(
        rate, inverse_sale
    )
    fit = {
        "fixed_fee": slope,
        "base_rate": F.regr_intercept(rate, inverse_sale),
        "rmse": F.sqrt(F.greatest(residual_sum_squares, F.lit(0.0)) / order_count),
    }
    can_fit = (order_count >= MIN_ORDERS_TO_FIT) & (F.min("sale") < F.max("sale"))
    return (
        _filter_valid_rates(order_rates)
        .groupBy(
            "marketplace", F.trunc("first_entry_date", "quarter").alias("quarter_start")
        )
        .agg(
            order_count.alias("order_count"),
            *[
                F.when(can_fit, F.round(fit[name], _FIT_PLACES)).alias(name)
                for name in fit
            ],
        )
    )


def find_tiers(order_rates: DataFrame, tiers: int = TIERS) -> DataFrame:
    """Cluster each marketplace's rates into the tiers that minimize the squared error.

    There are at most 5,000 distinct tariff rates, so clustering is exact for any number of orders.
    """
    histogram = build_histogram(
        _filter_valid_rates(order_rates), ["marketplace"], "rate"
    )
    rate = F.col("rate").cast("decimal(5,4)")
    order_count = F.col("frequency")
    return (
        with_tiers(histogram, ["marketplace"], "rate", tiers)
        .groupBy("marketplace", "tier")
        .agg(
            F.min(rate).cast("double").alias("min_rate"),
            F.max(rate).cast("double").alias("max_rate"),
            (F.sum(rate * order_count).cast("double") / F.sum(order_count)).alias(
                "mean_rate"
            ),
            F.sum(order_count).alias("order_count"),
        )
    )


def commission_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each marketplace's fixed fee and rate per quarter to reveal tariff changes."""
    return fit_tariffs(compute_commission_rates(read_entries(spark, data_dir)))


def commission_tiers(
    spark: SparkSession, data_dir: str, tiers: int = TIERS
) -> DataFrame:
    """Infer the commission tiers that each marketplace applies."""
    return find_tiers(compute_commission_rates(read_entries(spark, data_dir)), tiers)


def _filter_valid_rates(order_rates: DataFrame) -> DataFrame:
    return order_rates.filter((F.col("rate") > 0) & (F.col("rate") <= MAX_TARIFF_RATE))
