"""Monetary-unit sampling: larger invoices are more likely to be selected for audit."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.money import GRAND_TOTAL
from acerto.operators.erp import INVOICE_KEY
from acerto.operators.ordered import with_running_aggregates
from acerto.plans.inputs import read_invoices

SAMPLING_INTERVAL = Decimal("10000.00")


def sample_by_monetary_unit(invoices: DataFrame, interval: Decimal) -> DataFrame:
    """Select the invoices where the running total, in date order, crosses a multiple of `interval`.

    Sampling is deterministic: the same invoices always give the same sample.
    """
    if interval <= 0:
        raise ValueError(f"the sampling interval must be positive, not {interval}")

    def count_intervals(amount: Column) -> Column:
        return F.call_function("div", amount, F.lit(interval))

    population = invoices.filter(F.col("erp_total") > 0).select(
        *INVOICE_KEY, "erp_total"
    )
    running_totals = with_running_aggregates(
        population,
        order=["opened_date", "invoice_no", "order_code"],
        sums={"running_total": "erp_total"},
    )
    total = F.col("running_total")
    hits = count_intervals(total) - count_intervals(total - F.col("erp_total"))
    sample = running_totals.withColumn("hits", hits).filter(F.col("hits") > 0)
    return sample.withColumn("running_total", total.cast(GRAND_TOTAL))


def audit_sample(
    spark: SparkSession, data_dir: str, interval: Decimal = SAMPLING_INTERVAL
) -> DataFrame:
    """Return a deterministic sample of invoices from all channels for audit spot checks."""
    return sample_by_monetary_unit(read_invoices(spark, data_dir), interval)
