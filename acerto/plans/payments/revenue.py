"""Net revenue per product after commission, fees and refunds.

Marketplaces settle whole orders, so an order's net amount is allocated to its items by the largest
remainder method. Calculations use integer cents, and the shares sum exactly to the order's net.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.money import MONEY, grand_total, money_sum
from acerto.marketplaces import ENTRY_MARKETPLACES
from acerto.operators.balances import key_entries_by_order, key_erp_by_order
from acerto.operators.conversion import row_amount
from acerto.operators.erp import get_invoiced_lines
from acerto.operators.frames import union_by_name
from acerto.operators.joins import with_group_aggregates
from acerto.operators.ordered import with_row_number
from acerto.operators.reconcile import ORDER_KEY_COLUMNS
from acerto.plans.inputs import read_entries
from acerto.sources.layouts import ERP_LINES
from acerto.sources.tables import read_erp
from acerto.workspace import scratch_space


def allocate_net_revenue(erp_lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the invoiced `value` and net revenue `share` per `item_code` of each matched order.

    Shares are proportional to absolute item values, or equal if all are 0. They are truncated toward
    zero, and leftover cents go to the largest remainders, with ties broken by lowest item code.
    """
    item_code = F.coalesce("item_code", F.lit("")).alias("item_code")
    items = key_erp_by_order(get_invoiced_lines(erp_lines))
    # Entry ledgers include commission in their amounts; other ledgers use a separate column.
    includes_commission = F.col("marketplace").isin(
        [market.name for market in ENTRY_MARKETPLACES]
    )
    net_amount = F.col("amount") - F.when(includes_commission, 0).otherwise(
        F.col("commission")
    )
    source_dfs = [
        items.select(
            *ORDER_KEY_COLUMNS, item_code, row_amount(ERP_LINES).alias("value")
        ),
        key_entries_by_order(entries).select(
            *ORDER_KEY_COLUMNS, net_amount.alias("value")
        ),
    ]
    # Each order's ledger total is the single row with a null item code.
    values = (
        union_by_name(source_dfs)
        .groupBy(*ORDER_KEY_COLUMNS, "item_code")
        .agg(money_sum("value").alias("value"))
    )
    is_item = F.col("item_code").isNotNull()
    cents = _to_cents("value")
    order_aggregates = {
        "net": F.max(F.when(~is_item, cents)),
        "item_cents": F.sum(F.when(is_item, F.abs(cents))),
        "items": F.count("item_code"),
    }
    with scratch_space(erp_lines.sparkSession, "revenue") as scratch:
        orders = with_group_aggregates(
            scratch.staged(values, "values"), ORDER_KEY_COLUMNS, order_aggregates
        )
        truncated_shares = scratch.staged(
            _compute_truncated_shares(orders.filter(is_item).dropna(subset="net")),
            "cut",
        )
        truncated_shares = with_group_aggregates(
            truncated_shares, ORDER_KEY_COLUMNS, {"dealt": F.sum("cents")}
        )
        ranked = with_row_number(
            truncated_shares,
            [F.desc("cut_off"), "item_code"],
            "rank",
            ORDER_KEY_COLUMNS,
        )
    gets_extra_cent = F.col("rank") <= F.abs("net") - F.col("dealt")
    abs_share = (F.col("cents") + gets_extra_cent.cast("int")).cast(
        "decimal(19,0)"
    ) / 100
    share = F.when(F.col("net") < 0, -abs_share).otherwise(abs_share).cast(MONEY)
    return ranked.select(*ORDER_KEY_COLUMNS, "item_code", "value", share.alias("share"))


def item_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoiced amounts and revenue net of all charges by marketplace and product."""
    shares = allocate_net_revenue(
        read_erp(spark, data_dir), read_entries(spark, data_dir)
    )
    return shares.groupBy("marketplace", "item_code").agg(
        F.count("*").alias("order_count"),
        grand_total("value").alias("erp_total"),
        grand_total("share").alias("net_amount"),
    )


def _compute_truncated_shares(items: DataFrame) -> DataFrame:
    """Compute each item's share of the absolute net as whole `cents` and a remainder (`cut_off`)."""
    has_value = F.col("item_cents") > 0
    weight = (
        F.when(has_value, F.abs(_to_cents("value"))).otherwise(1).cast("decimal(18,0)")
    )
    operands = {
        "product": F.abs("net").cast("decimal(18,0)") * weight,
        "whole": F.when(has_value, F.col("item_cents")).otherwise(F.col("items")),
    }
    division_exprs = ["product DIV whole AS cents", "product % whole AS cut_off"]
    return items.withColumns(operands).selectExpr(
        *ORDER_KEY_COLUMNS, "item_code", "value", "net", *division_exprs
    )


def _to_cents(column_name: str) -> Column:
    return (F.col(column_name) * 100).cast("long")
