"""Report refunded orders, which reconciliation does not detect.

Entry ledgers record a refund as a separate entry type and leave the original sale unchanged. A
refunded order therefore still matches its invoice, and its commission may not have been refunded.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.labels import choose, first_matching_label
from acerto.functions.money import MONEY, money_sum
from acerto.marketplaces import ENTRY_MARKETPLACES
from acerto.operators.balances import (
    EQUAL,
    key_entries_by_order,
    key_erp_by_order,
    order_status,
)
from acerto.operators.conversion import row_amount
from acerto.operators.erp import get_invoiced_lines
from acerto.operators.frames import union_by_name
from acerto.operators.ledgers import union_ledger_entries
from acerto.operators.reconcile import ORDER_KEY_COLUMNS
from acerto.sources.layouts import ERP_LINES
from acerto.sources.tables import read_erp, read_ledgers

# Lowercase entry types for sale refunds and commission refunds.
SALE_REFUND_TYPES = ("estorno de venda", "reembolso do pedido")
COMMISSION_REFUND_TYPES = ("estorno de comissão", "reembolso de comissão")


def aggregate_refunds(erp_lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each refunded order with its refund `extent` and the marketplace's `commission_kept`.

    For these figures, entry types are matched ignoring case and surrounding spaces. `status` is
    the order's balance status, and `still_matches` flags orders that still pass reconciliation.
    """
    normalised_type = F.lower(F.trim("entry_type"))
    sale_conditions = {
        market.name: normalised_type.isin(*map(str.lower, market.sale_types))
        for market in ENTRY_MARKETPLACES
    }
    commission_conditions = {
        market.name: normalised_type == market.commission_type.lower()
        for market in ENTRY_MARKETPLACES
    }
    is_commission = choose("marketplace", commission_conditions) | normalised_type.isin(
        *COMMISSION_REFUND_TYPES
    )
    is_refund = normalised_type.isin(*SALE_REFUND_TYPES)

    def sum_amount_if(condition: Column) -> Column:
        return money_sum(F.when(condition, F.col("amount")))

    lines = key_erp_by_order(get_invoiced_lines(erp_lines)).withColumn(
        "invoiced", row_amount(ERP_LINES)
    )
    difference = money_sum("order_value") - money_sum("invoiced")
    sale, refunded = F.col("sale"), F.col("refunded")
    extent_conditions = {
        "no_sale": sale <= 0,
        "partial": refunded < sale,
        "full": refunded == sale,
    }
    return (
        union_by_name(
            [
                lines.select(*ORDER_KEY_COLUMNS, "invoiced"),
                key_entries_by_order(entries),
            ]
        )
        .filter(F.col("marketplace").isin(*sale_conditions))
        .groupBy(*ORDER_KEY_COLUMNS)
        .agg(
            F.min(F.when(is_refund, F.col("received_date"))).alias("refund_date"),
            sum_amount_if(choose("marketplace", sale_conditions)).alias("sale"),
            (-sum_amount_if(is_refund)).alias("refunded"),
            (-sum_amount_if(is_commission)).cast(MONEY).alias("commission_kept"),
            money_sum("invoiced").alias("erp_total"),
            order_status(F.count("invoiced") > 0, F.lit(True), difference).alias(
                "status"
            ),
        )
        .filter(F.col("refund_date").isNotNull())
        .withColumn("extent", first_matching_label(extent_conditions, "excess"))
        .withColumn("still_matches", F.col("status") == EQUAL)
    )


def refunded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List refunded B2W, Carrefour and Colombo orders and whether each still matches its invoices."""
    entries = union_ledger_entries(read_ledgers(spark, data_dir, ENTRY_MARKETPLACES))
    return aggregate_refunds(read_erp(spark, data_dir), entries)
