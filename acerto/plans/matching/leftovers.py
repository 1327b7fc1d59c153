"""Match ERP-only orders to ledger-only orders by amount."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acerto.operators.balances import ERP_ONLY, FEED_ONLY, order_date
from acerto.operators.joins import salted_join
from acerto.operators.ordered import with_row_number
from acerto.operators.typos import find_single_edit_pairs
from acerto.plans.inputs import read_balances
from acerto.workspace import checkpoint_eagerly

MAX_LAG_DAYS = 60

_AMOUNT_JOIN_KEYS = ("marketplace", "amount")


def find_typo_candidates(balances: DataFrame) -> DataFrame:
    """Pair ERP-only and ledger-only orders that have equal amounts and keys one edit apart."""
    unmatched_orders = checkpoint_eagerly(_get_unmatched_orders(balances))

    def select_side(status: str, key_alias: str) -> DataFrame:
        orders = unmatched_orders.filter(F.col("status") == status)
        return orders.select(*_AMOUNT_JOIN_KEYS, F.col("order_key").alias(key_alias))

    erp_orders = select_side(ERP_ONLY, "erp_key")
    feed_orders = select_side(FEED_ONLY, "feed_key")
    pairs = find_single_edit_pairs(
        erp_orders, feed_orders, "erp_key", "feed_key", _AMOUNT_JOIN_KEYS
    )
    return pairs.select("marketplace", "erp_key", "feed_key", "amount", "edit")


def pair_by_amount(balances: DataFrame, max_lag_days: int = MAX_LAG_DAYS) -> DataFrame:
    """Match ERP-only orders one-to-one to ledger-only orders of equal amount, in FIFO order.

    The ledger order must have been reported 0 to `max_lag_days` days after the invoice. With both
    sides sorted by date, each day's ERP orders match a contiguous range of ledger rows. The
    sequential step therefore iterates over days, however many orders share an amount.
    """
    ranked_orders = with_row_number(
        _get_unmatched_orders(balances),
        [*_AMOUNT_JOIN_KEYS, "status", "day", "order_key"],
        "place",
    )
    erp_orders = ranked_orders.filter(F.col("status") == ERP_ONLY).drop("status")
    feed_orders = ranked_orders.filter(F.col("status") == FEED_ONLY).select(
        F.col("place").alias("partner"),
        F.col("order_key").alias("feed_key"),
        F.col("day").alias("reported_day"),
    )
    return (
        salted_join(
            erp_orders,
            _compute_match_ranges(ranked_orders, max_lag_days),
            [*_AMOUNT_JOIN_KEYS, "day"],
        )
        .withColumn("partner", F.col("place") + F.col("shift"))
        .filter(F.col("partner") < F.col("stop"))
        .join(feed_orders, "partner")
        .select(
            "marketplace",
            F.col("order_key").alias("erp_key"),
            "feed_key",
            "amount",
            F.datediff("reported_day", "day").alias("lag_days"),
        )
    )


def mistyped_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of unmatched orders with equal amounts and a single typo in the order number."""
    return find_typo_candidates(read_balances(spark, data_dir))


def pair_leftovers_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair unmatched orders one-to-one by equal amount and a plausible reporting lag."""
    return pair_by_amount(read_balances(spark, data_dir))


def _get_unmatched_orders(balances: DataFrame) -> DataFrame:
    amount = F.when(F.col("status") == ERP_ONLY, F.col("erp_total")).otherwise(
        F.col("feed_total")
    )
    return balances.filter(
        F.col("status").isin(ERP_ONLY, FEED_ONLY) & (amount > 0)
    ).select(
        "marketplace",
        amount.alias("amount"),
        "status",
        order_date().alias("day"),
        "order_key",
    )


def _compute_match_ranges(ranked_orders: DataFrame, max_lag_days: int) -> DataFrame:
    """Compute each invoice day's ERP-to-ledger row offset (`shift`) and exclusive end (`stop`)."""
    erp_row_number = F.when(F.col("status") == ERP_ONLY, F.col("place"))
    feed_row_number = F.when(F.col("status") == FEED_ONLY, F.col("place"))
    match_window = (
        Window.partitionBy(*_AMOUNT_JOIN_KEYS)
        .orderBy(F.unix_date("day"))
        .rangeBetween(Window.currentRow, max_lag_days)
    )
    daily_stats = (
        ranked_orders.groupBy(*_AMOUNT_JOIN_KEYS, "day")
        .agg(
            F.count(erp_row_number).alias("orders"),
            F.min(erp_row_number).alias("first_order"),
            F.min(F.min(feed_row_number)).over(match_window).alias("first_in_reach"),
            F.max(F.max(feed_row_number)).over(match_window).alias("last_in_reach"),
        )
        .filter((F.col("orders") > 0) & F.col("first_in_reach").isNotNull())
    )

    def append_range(ranges: Column, stats: Column) -> Column:
        start = F.greatest(
            F.try_element_at(ranges, F.lit(-1)).stop, stats.first_in_reach
        )
        stop = F.least(start + stats.orders, stats.last_in_reach + 1)
        offset = start - stats.first_order
        match_range = F.struct(
            stats.day.alias("day"), offset.alias("shift"), stop.alias("stop")
        )
        return F.array_append(ranges, match_range)

    stats_struct = F.struct(
        "day", "orders", "first_order", "first_in_reach", "last_in_reach"
    )
    empty_ranges = F.array().cast("array<struct<day:date, shift:bigint, stop:bigint>>")
    return (
        daily_stats.groupBy(*_AMOUNT_JOIN_KEYS)
        .agg(F.sort_array(F.collect_list(stats_struct)).alias("days"))
        .select(
            *_AMOUNT_JOIN_KEYS,
            F.inline(F.aggregate("days", empty_ranges, append_range))
        )
    )
