"""Order-level balances, comparing each order's invoices with its ledger entries.

The two sides are unioned and aggregated rather than joined. This avoids double counting, and
partial aggregation reduces an order with millions of rows to one row per task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.functions.labels import first_matching_label
from acerto.functions.money import MONEY, money_sum
from acerto.functions.order_codes import before_first_hyphen, is_valid_order_key
from acerto.marketplaces import MARKETPLACES
from acerto.operators.frames import prevent_filter_pushdown, union_by_name
from acerto.operators.reconcile import ORDER_KEY_COLUMNS, own_marketplace
from acerto.operators.workload import Workload, aggregate_per_order

EQUAL = "equal"
DIFFERENT = "different"
ERP_ONLY = "erp_only"
FEED_ONLY = "feed_only"


def key_erp_by_order(df: DataFrame) -> DataFrame:
    """Filter parsed lines or invoices to marketplace orders; add `marketplace` and `order_key`."""
    sub_order_markets = [
        market.name for market in MARKETPLACES if market.has_sub_orders
    ]
    key = F.when(
        F.col("marketplace").isin(sub_order_markets), before_first_hyphen("erp_key")
    )
    channels = [channel for market in MARKETPLACES for channel in market.channels]
    marketplace_df = df.filter(F.col("channel").isin(channels)).withColumn(
        "marketplace", own_marketplace(*MARKETPLACES)
    )
    return (
        prevent_filter_pushdown(marketplace_df, "marketplace")
        .withColumn("order_key", key.otherwise(F.col("erp_key")))
        .filter(is_valid_order_key("order_key"))
    )


def key_entries_by_order(entries: DataFrame) -> DataFrame:
    """Keep common-schema ledger entries with a valid `feed_key` and rename it to `order_key`."""
    return entries.filter(is_valid_order_key("feed_key")).withColumnRenamed(
        "feed_key", "order_key"
    )


def order_status(
    has_invoices: Column, has_entries: Column, difference: Column
) -> Column:
    """Classify an order as `erp_only`, `feed_only`, `equal` or `different`."""
    return first_matching_label(
        {ERP_ONLY: ~has_entries, FEED_ONLY: ~has_invoices, EQUAL: difference == 0},
        DIFFERENT,
    )


def is_on_both_sides() -> Column:
    """Return whether an order balance has both invoices and ledger entries."""
    return F.col("status").isin(EQUAL, DIFFERENT)


def order_date() -> Column:
    """Return an order balance's first invoice date, falling back to its first entry date."""
    return F.coalesce("opened_date", "first_entry_date")


def compute_order_balances(
    invoices: DataFrame, entries: DataFrame, workload: Workload | None = None
) -> DataFrame:
    """Aggregate ERP invoices and common-schema ledger entries to one row per marketplace and order.

    If provided, the exports' `workload` is used to bound memory usage per task.
    """

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*ORDER_KEY_COLUMNS).agg(
            F.count("opened_date").alias("invoices"),
            F.count("order_value").alias("entries"),
            F.min("opened_date").alias("opened_date"),
            F.min("received_date").alias("first_entry_date"),
            money_sum("freight").alias("freight"),
            money_sum("erp_total").alias("erp_total"),
            money_sum("order_value").alias("feed_total"),
        )

    combined_df = union_by_name(
        [key_erp_by_order(invoices), key_entries_by_order(entries)]
    )
    totals = aggregate_per_order(combined_df, aggregate_totals, workload).withColumn(
        "difference", (F.col("feed_total") - F.col("erp_total")).cast(MONEY)
    )
    status = order_status(
        F.col("invoices") > 0, F.col("entries") > 0, F.col("difference")
    )
    return totals.withColumn("status", status)
