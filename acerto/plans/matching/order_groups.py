"""Group B2W orders that share an invoice or a purchase, since amounts can move between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.money import GRAND_TOTAL, money_sum
from acerto.functions.order_codes import is_valid_order_key
from acerto.marketplaces import B2W
from acerto.operators.components import find_connected_components
from acerto.operators.conversion import row_amount
from acerto.operators.erp import get_invoiced_lines
from acerto.operators.frames import union_by_name
from acerto.operators.joins import with_group_aggregates
from acerto.operators.ledgers import get_valid_entries, entry_figures
from acerto.operators.reconcile import is_candidate
from acerto.sources.layouts import ERP_LINES
from acerto.sources.tables import read_erp, read_rows
from acerto.workspace import checkpoint_eagerly

# Invoice and purchase numbers that unrelated orders share.
PLACEHOLDER_KEYS = ("", "0")


def group_orders(erp_lines: DataFrame, b2w_ledger: DataFrame) -> DataFrame:
    """Return each B2W order with its group and the order-level and group-level differences.

    An order is `explained` if its difference is non-zero but its group's differences net to zero.
    """
    erp_rows = (
        get_invoiced_lines(erp_lines)
        .filter(is_candidate(B2W))
        .select(
            F.col("erp_key").alias("node"),
            F.lit("invoice").alias("kind"),
            F.col("invoice_no").alias("number"),
            (-row_amount(ERP_LINES)).alias("difference"),
        )
    )
    feed_rows = get_valid_entries(b2w_ledger, B2W).select(
        F.col("feed_key").alias("node"),
        F.lit("purchase").alias("kind"),
        F.col("order_ref").alias("number"),
        entry_figures(B2W)["order_value"].alias("difference"),
    )
    documents = checkpoint_eagerly(
        union_by_name([erp_rows, feed_rows])
        .groupBy("node", "kind", "number")
        .agg(money_sum("difference").alias("difference"))
        .filter(is_valid_order_key("node"))
    )
    edges = documents.filter(~F.col("number").isin(*PLACEHOLDER_KEYS)).select(
        "node", F.concat_ws(":", "kind", "number").alias("token")
    )
    orders = checkpoint_eagerly(
        documents.groupBy("node")
        .agg(money_sum("difference").alias("difference"))
        .join(find_connected_components(edges), "node", "left")
        .withColumn("group_key", F.coalesce("root", "node"))
    )
    aggregates = {"group_size": F.count("*"), "group_difference": F.sum("difference")}
    return with_group_aggregates(orders, ["group_key"], aggregates).select(
        F.col("node").alias("order_key"),
        "group_key",
        "group_size",
        "difference",
        F.col("group_difference").cast(GRAND_TOTAL),
        ((F.col("difference") != 0) & (F.col("group_difference") == 0)).alias(
            "explained"
        ),
    )


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile B2W orders by connected component, linked through shared invoices or purchases."""
    return group_orders(
        read_erp(spark, data_dir), read_rows(spark, data_dir, B2W.layout)
    )
