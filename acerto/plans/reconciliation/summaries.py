"""Reconciliation counts and totals, computed without materializing the reconciled rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.money import GRAND_TOTAL, grand_total, or_zero
from acerto.marketplaces import CARREFOUR, MARKETPLACE_NAMES, Marketplace
from acerto.operators.conversion import is_complete, parse_rows
from acerto.operators.erp import INVOICE_KEY, parse_erp_lines
from acerto.operators.frames import create_literal_df, union_by_name
from acerto.operators.ledgers import entry_figures, order_number
from acerto.operators.reconcile import (
    ORDER_KEY_COLUMNS,
    prepare_erp_side,
    is_candidate,
    aggregate_reconciliation,
)
from acerto.operators.workload import aggregate_per_order
from acerto.plans.inputs import read_invoices, read_workload
from acerto.sources.layouts import ERP_LINES
from acerto.sources.tables import read_erp, read_ledgers, read_rows

RANGE_START = date(2020, 5, 1)
RANGE_END = date(2020, 5, 15)

_ROW_COUNT_COLUMNS = (
    "equal_rows",
    "different_rows",
    "missing_in_erp",
    "missing_in_feed",
)


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reconciled rows that match, differ or are missing a side, per marketplace."""
    workload = read_workload(spark, data_dir)
    invoices_df = read_invoices(spark, data_dir, workload.tasks)
    counts_df = aggregate_reconciliation(
        invoices_df, read_ledgers(spark, data_dir), workload=workload
    )
    agg_exprs = [
        F.sum(name).alias(name)
        for name in ("row_count", *_ROW_COUNT_COLUMNS, "paired_rows")
    ]
    return (
        counts_df.groupBy("marketplace")
        .agg(*agg_exprs)
        .withColumn("match_rate", F.col("equal_rows") / F.col("row_count"))
    )


def channel_summary(
    spark: SparkSession, data_dir: str, start: date = RANGE_START, end: date = RANGE_END
) -> DataFrame:
    """Summarise amounts and verdicts per sales channel, overall and from `start` to `end`.

    Ledger orders without an invoice use their marketplace's name as the channel.
    """
    workload = read_workload(spark, data_dir)
    invoices_df = read_invoices(spark, data_dir, workload.tasks).withColumn(
        "in_range", F.col("opened_date").between(start, end)
    )
    ledgers = read_ledgers(spark, data_dir)
    periods = F.when(F.col("in_range"), F.lit(["all", "range"])).otherwise(
        F.lit(["all"])
    )
    return (
        aggregate_reconciliation(
            invoices_df, ledgers, by=["channel", "in_range"], workload=workload
        )
        .withColumn("channel", F.coalesce("channel", F.upper("marketplace")))
        .withColumn("period", F.explode(periods))
        .groupBy("marketplace", "channel", "period")
        .agg(
            grand_total("goods").alias("goods"),
            grand_total("freight").alias("freight"),
            grand_total(F.col("goods") + F.col("freight")).alias("erp_total"),
            grand_total("feed_total").alias("feed_total"),
            *[F.sum(name).alias(name) for name in _ROW_COUNT_COLUMNS],
        )
    )


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ledger's control totals from raw rows through to reconciled rows.

    The raw amount is split into dropped, duplicate and retained amounts. Reconciliation inflates
    the retained order value by `recounted_value` through join fan-out: an order with several
    invoices appears once per invoice.
    """
    ledgers = read_ledgers(spark, data_dir)
    amount_cols = (
        "raw_amount",
        "dropped_amount",
        "collapsed_amount",
        "kept_amount",
        "order_value",
    )

    def sum_by_order(df: DataFrame) -> DataFrame:
        return df.groupBy(*ORDER_KEY_COLUMNS).agg(
            F.count("invoice_no").alias("invoices"),
            *[F.sum(name).alias(name) for name in amount_cols],
        )

    workload = read_workload(spark, data_dir)
    invoices_df = prepare_erp_side(
        read_invoices(spark, data_dir, workload.tasks), ledgers
    )
    breakdown_dfs = [
        _trace_ledger_amounts(raw_df, market) for market, raw_df in ledgers.items()
    ]
    combined_df = union_by_name(
        [invoices_df.select(*ORDER_KEY_COLUMNS, "invoice_no"), *breakdown_dfs]
    )
    orders_df = aggregate_per_order(combined_df, sum_by_order, workload).withColumn(
        "reconciled_value", F.col("order_value") * F.greatest("invoices", F.lit(1))
    )
    marketplaces_df = create_literal_df(
        spark, list(zip(MARKETPLACE_NAMES)), "marketplace string"
    )
    recounted_value = F.col("reconciled_value") - F.col("order_value")
    return (
        union_by_name([orders_df, marketplaces_df])
        .groupBy("marketplace")
        .agg(
            *[
                grand_total(name).alias(name)
                for name in (*amount_cols, "reconciled_value")
            ]
        )
        .withColumn("recounted_value", recounted_value.cast(GRAND_TOTAL))
    )


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct order keys at each stage of the Carrefour reconciliation."""
    is_invoice = is_complete(ERP_LINES)
    erp_df = (
        parse_erp_lines(read_erp(spark, data_dir))
        .groupBy(*INVOICE_KEY, "channel", "erp_key")
        .count()
        .select(
            F.col("erp_key").alias("order_key"),
            F.col("count").alias("lines"),
            is_invoice.cast("int").alias("invoices"),
            (is_invoice & is_candidate(CARREFOUR)).cast("int").alias("own_invoices"),
        )
    )
    ledger_df = parse_rows(
        read_rows(spark, data_dir, CARREFOUR.layout), CARREFOUR.layout
    ).select(
        order_number(CARREFOUR).alias("order_key"),
        F.lit(1).alias("entries"),
        is_complete(CARREFOUR.layout).cast("int").alias("orders"),
    )
    count_cols = ("lines", "invoices", "own_invoices", "entries")
    key_counts_df = (
        union_by_name([erp_df, ledger_df.filter(F.col("order_key").isNotNull())])
        .groupBy("order_key")
        .agg(
            *[F.sum(name).alias(name) for name in count_cols],
            F.max("orders").alias("orders"),
        )
    )
    rows_per_key = {
        "erp_lines": F.col("lines"),
        "erp_invoices": F.col("invoices"),
        "ledger_rows": F.col("entries"),
        "ledger_orders": F.col("orders"),
        "reconciled_erp": F.col("own_invoices"),
        "reconciled_feed": F.col("orders") * F.greatest("own_invoices", F.lit(1)),
    }
    stages = F.array(
        *[_stage_counts(stage, row_count) for stage, row_count in rows_per_key.items()]
    )
    return key_counts_df.agg(stages.alias("stages")).select(F.inline("stages"))


def _stage_counts(stage: str, rows_per_key: Column) -> Column:
    return F.struct(
        F.lit(stage).alias("stage"),
        or_zero(F.sum(rows_per_key)).alias("keyed_rows"),
        F.count_if(rows_per_key > 0).alias("distinct_keys"),
    )


def _trace_ledger_amounts(raw_df: DataFrame, market: Marketplace) -> DataFrame:
    """Split each ledger row or duplicate group into dropped, duplicate and retained amounts."""
    entries_df = parse_rows(raw_df, market.layout)
    if market.repeat_key:
        entries_df = entries_df.groupBy(*market.repeat_key).agg(
            F.count("*").alias("copies")
        )
    copies = F.col("copies") if market.repeat_key else F.lit(1)
    is_valid = is_complete(market.layout)
    amounts = entry_figures(market)
    breakdown = {
        "raw_amount": amounts["amount"] * copies,
        "dropped_amount": F.when(~is_valid, amounts["amount"] * copies),
        "collapsed_amount": F.when(is_valid, amounts["amount"] * (copies - 1)),
        "kept_amount": F.when(is_valid, amounts["amount"]),
        "order_value": F.when(is_valid, amounts["order_value"]),
    }
    return entries_df.select(
        F.lit(market.name).alias("marketplace"),
        order_number(market).alias("order_key"),
        *[amount.cast(GRAND_TOTAL).alias(name) for name, amount in breakdown.items()],
    )
