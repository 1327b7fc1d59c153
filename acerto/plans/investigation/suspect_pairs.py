"""Find suspicious pairs of invoices and ledger orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.money import GRAND_TOTAL, MONEY
from acerto.marketplaces import B2W, VIAVAREJO
from acerto.operators.erp import INVOICE_KEY
from acerto.operators.frames import union_by_name
from acerto.operators.joins import salted_join
from acerto.operators.reconcile import (
    ORDER_KEY_COLUMNS,
    matches_rule,
    prepare_erp_side,
    prepare_feed_side,
    is_candidate,
)
from acerto.plans.inputs import read_invoices, read_orders
from acerto.sources.tables import read_ledgers


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs that join on order key but fail their marketplace's match rule."""
    ledgers = read_ledgers(spark, data_dir)
    invoices = prepare_erp_side(read_invoices(spark, data_dir), ledgers)
    return (
        salted_join(
            invoices.drop("channel", "goods", "freight"),
            prepare_feed_side(ledgers),
            ORDER_KEY_COLUMNS,
        )
        .filter(F.col("erp_amounts") != F.col("feed_amounts"))
        .select("marketplace", *INVOICE_KEY, "erp_key", "erp_total", "feed_total")
        .withColumn(
            "difference", (F.col("feed_total") - F.col("erp_total")).cast(MONEY)
        )
    )


def doubled_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return B2W pairs whose invoice is exactly twice the sale, indicating a duplicate export."""
    invoices = read_invoices(spark, data_dir).filter(is_candidate(B2W))
    deliveries = read_orders(spark, data_dir, B2W)
    # Include the amount in the join key so that the join produces only the doubled pairs.
    erp_side = invoices.select(
        *INVOICE_KEY,
        "erp_total",
        F.col("erp_key").alias("feed_key"),
        F.col("erp_total").cast(GRAND_TOTAL).alias("doubled"),
    )
    feed_side = deliveries.filter(F.col("sale") != 0).select(
        *B2W.grain, "sale", (F.col("sale") * 2).cast(GRAND_TOTAL).alias("doubled")
    )
    pairs = salted_join(erp_side, feed_side, ["feed_key", "doubled"])
    return pairs.select(*INVOICE_KEY, *B2W.grain, "erp_total", "sale")


def cross_channel_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Via Varejo orders paired with another channel's invoice by an order number collision.

    `own_invoices` is 0 when the order is matched only through such collisions.
    """
    invoices = (
        read_invoices(spark, data_dir)
        .filter(is_candidate(VIAVAREJO))
        .select(
            *INVOICE_KEY, "channel", F.col("erp_key").alias("feed_key"), "erp_total"
        )
    )
    is_viavarejo_channel = F.col("channel").isin(*VIAVAREJO.channels)
    feed_orders = read_orders(spark, data_dir, VIAVAREJO)
    orders = (
        union_by_name([feed_orders, invoices.filter(is_viavarejo_channel)])
        .groupBy("feed_key")
        .agg(
            F.max("txn_amount").alias("txn_amount"),
            F.count("invoice_no").alias("own_invoices"),
        )
        .filter(F.col("txn_amount").isNotNull())
    )
    return salted_join(
        invoices.filter(~is_viavarejo_channel), orders, ["feed_key"]
    ).select(
        *invoices.columns,
        "txn_amount",
        matches_rule(VIAVAREJO.match_rule).alias("is_match"),
        "own_invoices",
    )
