"""Match invoices to ledger orders by order number and check whether their amounts agree."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acerto.functions.caching import built_once
from acerto.functions.labels import choose, first_matching_label
from acerto.functions.money import MONEY, or_zero
from acerto.functions.order_codes import BLANK_KEY, before_first_hyphen, order_key_of
from acerto.marketplaces import Marketplace, MatchRule
from acerto.operators.erp import INVOICE_COLUMNS
from acerto.operators.frames import union_by_name
from acerto.operators.joins import prefilter_by_key_hash, salted_join
from acerto.operators.ledgers import get_valid_entries, ledger_orders
from acerto.operators.workload import Workload, aggregate_per_order
from acerto.sources.tables import Ledgers

ORDER_KEY_COLUMNS = ("marketplace", "order_key")


@built_once
def is_candidate(market: Marketplace) -> Column:
    """Return whether an invoice is eligible for the marketplace's reconciliation."""
    if market.pairs_any_channel:
        return F.col("erp_key") != BLANK_KEY
    return F.col("channel").isin(*market.channels)


@built_once
def own_marketplace(*markets: Marketplace) -> Column:
    """Map an invoice's sales channel to one of the given marketplaces, or null if none matches."""
    return first_matching_label(
        {market.name: F.col("channel").isin(*market.channels) for market in markets}
    )


@built_once
def erp_amounts(rule: MatchRule) -> Column:
    """Return an array of the invoice amounts that the rule compares."""
    return F.array(*[F.expr(erp_expr).cast(MONEY) for erp_expr, _ in rule])


@built_once
def feed_amounts(rule: MatchRule) -> Column:
    """Return an array of the ledger order amounts that the rule compares."""
    return F.array(*[F.expr(feed_expr).cast(MONEY) for _, feed_expr in rule])


def matches_rule(rule: MatchRule) -> Column:
    """Return whether a joined row satisfies the rule; false, not null, if an amount is missing."""
    condition = " AND ".join(
        f"({erp_expr}) = ({feed_expr})" for erp_expr, feed_expr in rule
    )
    return F.coalesce(F.expr(condition), F.lit(False))


def prefilter_erp_lines(
    raw_lines: DataFrame, raw_ledger: DataFrame, market: Marketplace
) -> DataFrame:
    """Drop, before aggregation, most raw ERP lines whose invoices `reconcile` would discard.

    A marketplace that pairs with any channel does not report unpaired invoices, so lines can be
    filtered by its order numbers. An invoice's lines share an order code, so they are kept or
    dropped together.
    """
    if not market.pairs_any_channel:
        return raw_lines
    order_numbers = get_valid_entries(raw_ledger, market).select("feed_key")
    return prefilter_by_key_hash(
        raw_lines, order_key_of(F.col("order_code")), order_numbers
    )


def reconcile(
    invoices: DataFrame,
    orders: DataFrame,
    market: Marketplace,
    strip_erp_suffix: bool = False,
) -> DataFrame:
    """Join invoices to one marketplace's orders, keeping all columns and adding `is_match`.

    A duplicate order number yields every combination of its invoices and ledger orders. ERP order
    numbers retain a sub-order suffix that is stripped from ledger orders, so such invoices stay
    unpaired unless `strip_erp_suffix` is set.
    """
    invoices = invoices.filter(is_candidate(market))
    if strip_erp_suffix:
        invoices = invoices.withColumn("erp_key", before_first_hyphen("erp_key"))
    joined = salted_join(
        invoices.withColumn("order_key", F.col("erp_key")),
        orders.withColumn("order_key", F.col("feed_key")),
        ["order_key"],
        "right" if market.pairs_any_channel else "full",
    )
    return joined.drop("order_key").withColumn(
        "is_match", matches_rule(market.match_rule)
    )


def with_presence_flags(reconciled: DataFrame) -> DataFrame:
    """Add `missing_in_erp` and `missing_in_feed`."""
    return reconciled.withColumns(
        {
            "missing_in_erp": F.col("erp_key").isNull(),
            "missing_in_feed": F.col("feed_key").isNull(),
        }
    )


def is_paired() -> Column:
    """Return whether a reconciled row has both an invoice and a ledger order."""
    return F.col("erp_key").isNotNull() & F.col("feed_key").isNotNull()


def prepare_erp_side(invoices: DataFrame, markets: Iterable[Marketplace]) -> DataFrame:
    """Return one row per invoice and candidate marketplace, with that marketplace's `erp_amounts`.

    Invoices that already have a `marketplace`, such as a snapshot's, are candidates only for it.
    """
    markets = list(markets)
    if "marketplace" in invoices.columns:
        is_eligible = choose(
            "marketplace", {market.name: is_candidate(market) for market in markets}
        )
        candidates = invoices.filter(is_eligible)
    else:
        channel_markets = [market for market in markets if not market.pairs_any_channel]
        any_channel_markets = [market for market in markets if market.pairs_any_channel]
        market_exprs = [
            F.when(is_candidate(market), market.name) for market in any_channel_markets
        ]
        if channel_markets:
            market_exprs.append(own_marketplace(*channel_markets))
        candidates = invoices.withColumn(
            "marketplace", F.explode(F.array(*market_exprs))
        )
        candidates = candidates.filter(F.col("marketplace").isNotNull())
    amounts = choose(
        "marketplace",
        {market.name: erp_amounts(market.match_rule) for market in markets},
    )
    return candidates.withColumns(
        {"order_key": F.col("erp_key"), "erp_amounts": amounts}
    )


def prepare_feed_side(ledgers: Ledgers, scope: Sequence[str] = ()) -> DataFrame:
    """Union the orders of all ledgers into a common schema with `feed_total` and `feed_amounts`."""
    return union_by_name(
        ledger_orders(raw_ledger, market, scope).select(
            *scope,
            F.lit(market.name).alias("marketplace"),
            F.col("feed_key").alias("order_key"),
            F.expr(market.feed_total).cast(MONEY).alias("feed_total"),
            feed_amounts(market.match_rule).alias("feed_amounts"),
        )
        for market, raw_ledger in ledgers.items()
    )


def reconcile_ledgers(invoices: DataFrame, ledgers: Ledgers) -> DataFrame:
    """Reconcile several marketplaces, each by its own rule, with one ERP scan and one join."""
    joined = salted_join(
        prepare_erp_side(invoices, ledgers),
        prepare_feed_side(ledgers),
        ORDER_KEY_COLUMNS,
        "full",
    )
    has_order = F.col("feed_amounts").isNotNull()
    full_join_markets = [
        market.name for market in ledgers if not market.pairs_any_channel
    ]
    reconciled = joined.filter(
        has_order | F.col("marketplace").isin(full_join_markets)
    ).select(
        "marketplace",
        *INVOICE_COLUMNS,
        F.when(has_order, F.col("order_key")).alias("feed_key"),
        "feed_total",
        F.coalesce(F.col("erp_amounts") == F.col("feed_amounts"), F.lit(False)).alias(
            "is_match"
        ),
    )
    return with_presence_flags(reconciled)


def aggregate_pairs(
    erp: DataFrame,
    feed: DataFrame,
    scope: Sequence[str] = (),
    by: Sequence[str] = (),
    workload: Workload | None = None,
) -> DataFrame:
    """Compute the per-order counts and sums that a full outer join of `erp` and `feed` would give.

    An order with m invoices and n ledger rows has m * n reconciled rows. Summaries need only their
    counts and sums, which follow from per-side totals, so this runs in linear time without a join.

    Args:
        erp: Invoices, as returned by `prepare_erp_side`.
        feed: Ledger orders, as returned by `prepare_feed_side`.
        scope: Additional key columns on both sides, which must be equal for rows to pair.
        by: Invoice columns to break each order's metrics down by, with low cardinality per order.
            They are null for ledger orders without an invoice.
        workload: Size and skew statistics for the exports, used to bound memory per task.

    Returns:
        The `row_count`, split into `equal_rows` and `different_rows` and also into `paired_rows`,
        `missing_in_erp` and `missing_in_feed`; and the sums `goods`, `freight` and `feed_total`,
        in which an amount paired twice counts twice.
    """
    key_cols = [*scope, *ORDER_KEY_COLUMNS]
    sum_cols = ("invoices", "orders", "goods", "freight", "feed_total")
    sums = [or_zero(F.sum(name)).alias(name) for name in sum_cols]

    def sum_over_order(name: str, *extra_keys: str) -> Column:
        return (
            F.sum(name).over(Window.partitionBy(*key_cols, *extra_keys))
            if by
            else F.col(name)
        )

    def compute_totals(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*key_cols, "amounts", *by)
            .agg(*sums)
            .withColumn(
                "equal_rows", F.col("invoices") * sum_over_order("orders", "amounts")
            )
            .groupBy(*key_cols, *by)
            .agg(*sums, F.sum("equal_rows").alias("equal_rows"))
            .withColumns(
                {
                    "is_invoiced": sum_over_order("invoices") > 0,
                    "orders": sum_over_order("orders"),
                    "feed_total": sum_over_order("feed_total"),
                }
            )
        )

    combined = union_by_name(
        [
            erp.withColumns({"amounts": F.col("erp_amounts"), "invoices": F.lit(1)}),
            feed.withColumns({"amounts": F.col("feed_amounts"), "orders": F.lit(1)}),
        ]
    )
    totals = aggregate_per_order(combined, compute_totals, workload)
    invoices = F.col("invoices")
    orders = F.col("orders")
    rows_per_invoice = F.greatest(orders, F.lit(1))
    rows_per_order = F.greatest(invoices, F.lit(1))
    return totals.filter((invoices > 0) | ~F.col("is_invoiced")).select(
        *key_cols,
        *by,
        (rows_per_invoice * rows_per_order).alias("row_count"),
        "equal_rows",
        (rows_per_invoice * rows_per_order - F.col("equal_rows")).alias(
            "different_rows"
        ),
        (invoices * orders).alias("paired_rows"),
        F.when(invoices == 0, orders).otherwise(0).alias("missing_in_erp"),
        F.when(orders == 0, invoices).otherwise(0).alias("missing_in_feed"),
        (F.col("goods") * rows_per_invoice).alias("goods"),
        (F.col("freight") * rows_per_invoice).alias("freight"),
        (F.col("feed_total") * rows_per_order).alias("feed_total"),
    )


def aggregate_reconciliation(
    invoices: DataFrame,
    ledgers: Ledgers,
    scope: Sequence[str] = (),
    by: Sequence[str] = (),
    workload: Workload | None = None,
) -> DataFrame:
    """Compute the per-order totals that `reconcile_ledgers` would give; see `aggregate_pairs`."""
    erp = prepare_erp_side(invoices, ledgers)
    feed = prepare_feed_side(ledgers, scope)
    totals = aggregate_pairs(erp, feed, scope, by, workload)
    full_join_markets = [
        market.name for market in ledgers if not market.pairs_any_channel
    ]
    return totals.filter(
        (F.col("missing_in_feed") == 0) | F.col("marketplace").isin(full_join_markets)
    )
