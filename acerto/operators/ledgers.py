"""The marketplace side of a reconciliation: ledger entries and their order-level aggregates.

`scope` lists extra grouping columns, such as a snapshot key. Each scope is aggregated and
deduplicated separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.functions.caching import built_once
from acerto.functions.money import MONEY, commission_rate, money_sum, or_zero
from acerto.functions.order_codes import before_first_hyphen
from acerto.marketplaces import Marketplace
from acerto.operators.conversion import parse_complete_rows, row_amount
from acerto.operators.frames import union_by_name
from acerto.sources.tables import Ledgers


def get_valid_entries(
    raw_df: DataFrame, market: Marketplace, scope: Sequence[str] = ()
) -> DataFrame:
    """Return parsed, complete ledger entries with the order number as `feed_key`.

    Entries are deduplicated on `market.repeat_key`, if set, keeping the earliest arrival. This
    happens before the sub-order suffix is stripped, so identical items in different sub-orders
    are all kept.
    """
    entries = parse_complete_rows(raw_df, market.layout)
    dedup_cols = [*scope, *market.repeat_key]
    if market.repeat_key and entries.isStreaming:
        entries = entries.dropDuplicates(dedup_cols)
    elif market.repeat_key:
        entries = entries.groupBy(*dedup_cols).agg(
            F.min("received_at").alias("received_at")
        )
    return entries.withColumn("feed_key", order_number(market))


@built_once
def order_number(market: Marketplace) -> Column:
    """Return the order number of a parsed ledger row, without any sub-order suffix."""
    key = F.col(market.layout.key)
    return before_first_hyphen(key) if market.has_sub_orders else key


def sum_entry_type(entry_type: str) -> Column:
    """Sum the amounts of entries whose type exactly matches `entry_type`."""
    return money_sum(F.when(F.col("entry_type") == entry_type, F.col("amount")))


def ledger_orders(
    raw_df: DataFrame,
    market: Marketplace,
    scope: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate raw ledger rows, batch or streaming, to the grain used for invoice matching.

    `also` lists additional columns: aggregates over an order's entries, or row-level expressions
    if the marketplace is reconciled row by row.
    """
    entries = get_valid_entries(raw_df, market, scope)
    if not market.grain:
        layout_cols = [
            name for name in market.layout.columns if name in entries.columns
        ]
        return entries.select(*scope, *layout_cols, *also)
    orders = entries.groupBy(*scope, *market.grain).agg(*_build_measures(market), *also)
    num_base_cols = len(orders.columns) - len(also)
    return orders.select(
        *orders.columns[:num_base_cols],
        *_build_derived_measures(market),
        *orders.columns[num_base_cols:],
    )


def union_ledger_entries(ledgers: Ledgers) -> DataFrame:
    """Union the valid entries of all ledgers under a common schema."""
    return union_by_name(
        to_common_schema(get_valid_entries(raw_df, market), market)
        for market, raw_df in ledgers.items()
    )


def to_common_schema(entries: DataFrame, market: Marketplace) -> DataFrame:
    """Project a ledger's valid entries onto the schema shared by all ledgers."""
    return entries.select(
        F.lit(market.name).alias("marketplace"),
        "feed_key",
        F.coalesce(type_text(market), F.lit("")).alias("entry_type"),
        *[measure.alias(name) for name, measure in entry_figures(market).items()],
        F.col("received_at").cast("date").alias("received_date"),
    )


def type_text(market: Marketplace) -> Column:
    """Return the ledger's entry type column, or a null string column if it has none."""
    return (
        F.col(market.type_column) if market.type_column else F.lit(None).cast("string")
    )


@built_once
def entry_figures(market: Marketplace) -> dict[str, Column]:
    """Return the `amount`, `sale`, `order_value` and `commission` of a parsed ledger row."""
    amount = row_amount(market.layout)
    if market.named_types:
        sale = F.when(F.col("entry_type").isin(*market.sale_types), amount)
        commission = F.when(F.col("entry_type") == market.commission_type, amount)
    else:
        sale, commission = amount, F.col("commission")
    order_value = sale * F.col("instalments") if market.pays_in_instalments else sale
    measures = {
        "amount": amount,
        "sale": sale,
        "order_value": order_value,
        "commission": commission,
    }
    return {name: or_zero(measure).cast(MONEY) for name, measure in measures.items()}


@built_once
def _build_measures(market: Marketplace) -> list[Column]:
    if not market.named_types:
        return [money_sum(name).alias(name) for name in market.layout.money_columns]
    # Unlike `pivot`, conditional sums need one shuffle instead of two and no distinct-value scan.
    is_other_type = ~F.col("entry_type").isin(*market.named_types.values())
    return [
        *[
            sum_entry_type(entry_type).alias(name)
            for name, entry_type in market.named_types.items()
        ],
        money_sum(F.when(is_other_type, F.col("amount"))).alias("other_amount"),
    ]


@built_once
def _build_derived_measures(market: Marketplace) -> list[Column]:
    measures = {}
    if market.pays_in_instalments:
        measures["feed_total"] = (F.col("sale") * F.col("instalments")).cast(MONEY)
    for name, base in market.rate_bases.items():
        measures[name] = commission_rate(F.col("commission"), F.expr(base)).cast(
            "double"
        )
    return [measure.alias(name) for name, measure in measures.items()]
