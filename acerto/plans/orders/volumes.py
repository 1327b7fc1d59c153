"""Approximate distinct order counts per ledger, using mergeable monthly HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.operators.balances import key_entries_by_order
from acerto.plans.inputs import read_entries
from acerto.sinks.datasets import publish
from acerto.workspace import resolve_output_folder

# Sketches have 2 ** 15 registers, which gives a standard error of 0.6%.
_SKETCH_PRECISION = 15


def summarise_months(entries: DataFrame) -> DataFrame:
    """Count entries and build an HLL sketch of orders per marketplace and `period` (`yyyy-MM`)."""
    month = F.trunc("received_date", "month").alias("period")
    return (
        key_entries_by_order(entries)
        .groupBy("marketplace", month)
        .agg(
            F.count("*").alias("entries"),
            F.hll_sketch_agg("order_key", _SKETCH_PRECISION).alias("orders"),
        )
        .withColumn("period", F.date_format("period", "yyyy-MM"))
    )


def estimate_orders(summaries: DataFrame, *group_columns: str) -> DataFrame:
    """Merge monthly sketches to estimate orders per group; filter first to select a month range."""
    return summaries.groupBy(*group_columns).agg(
        F.sum("entries").alias("entries"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("order_estimate"),
    )


def approx_order_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly summaries and estimate each ledger's distinct orders per month and for `all`."""
    folder = resolve_output_folder(spark, output_dir, "order-summaries")
    summaries = publish(summarise_months(read_entries(spark, data_dir)), folder)
    period_summaries = summaries.withColumn(
        "period", F.explode(F.array("period", F.lit("all")))
    )
    return estimate_orders(period_summaries, "marketplace", "period")
