"""Allocate Carrefour payouts to orders.

Payout rows have no order key. A payout settles the sales reported since the previous payout, net
of refunds, up to an unknown cutoff on the payout date. Each payout date therefore closes a cycle,
within which orders are paid oldest first (FIFO). Allocation restarts in every cycle, so one
underpayment does not shift the allocation of all later payouts.

Each cycle's end depends on the previous cycle's end. Only these boundaries are computed on the
driver, sequentially from daily totals; orders and payouts are sorted and joined on the cluster.
"""

from collections.abc import Iterable
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from acerto.concurrency import run_concurrently
from acerto.functions.money import MONEY, grand_total, money_sum, or_zero
from acerto.marketplaces import CARREFOUR
from acerto.operators.conversion import parse_rows
from acerto.operators.frames import create_literal_df, union_by_name
from acerto.operators.intervals import join_overlapping_intervals
from acerto.operators.ledgers import get_valid_entries
from acerto.operators.ordered import with_running_aggregates
from acerto.sources.tables import read_rows
from acerto.workspace import checkpoint_eagerly

PAYOUT_TYPE = "pagamento"

# Exports overlap, so a payout with an identical amount within this many days may be a duplicate.
REPEAT_DAYS = 7

PAID = "paid"
DEDUCTED = "deducted"
NEVER_PAID = "never_paid"
PENDING = "pending"
UNEXPLAINED = "unexplained"
SUSPECTED_REPEAT = "suspected_repeat"
NO_AMOUNT = "no_amount"

EXACT = "exact"
ASSUMED = "assumed"

_RUNNING_TOTAL_TYPE = "decimal(28,2)"


class PayoutCycle(NamedTuple):
    """A payout date, the interval of cumulative sales that it closes, and the refunds deducted.

    `takes_recurring` is true if the day's suspected duplicates were confirmed as new payouts.
    """

    payout_date: date
    opening: Decimal
    closing: Decimal
    refunds: Decimal
    takes_recurring: bool


def allocate(carrefour_ledger: DataFrame, repeat_days: int = REPEAT_DAYS) -> DataFrame:
    """Allocate payouts to orders, returning one row per allocated or unmatched amount.

    The rows for an `order_key` sum to its net amount. The rows for a payout, identified by
    `payout_date` and `payout_amount`, sum to the total of its ledger rows. `status` is one of:

    - `paid`: the portion of the order covered by the payout.
    - `deducted`: an order refund deducted from the payout.
    - `never_paid`: the order's cycle closed with insufficient funds to cover this amount.
    - `pending`: the amount is awaiting the next payout.
    - `unexplained`: the portion of the payout that matches no order.
    - `suspected_repeat`: a payout row excluded as a likely duplicate. Either the same amount
      already appears on that date, or it was paid within the last `repeat_days` and including it
      again would not settle the account exactly.
    - `no_amount`: a payout row whose amount is missing, unparseable or 0.

    `basis` is `exact` when a cycle's payouts match whole orders to the cent. Otherwise it is
    `assumed`, because the allocation relies only on FIFO ordering. It is null for rows outside
    any cycle.
    """
    spark = carrefour_ledger.sparkSession
    daily_orders, daily_payouts = run_concurrently(
        spark,
        [
            lambda: checkpoint_eagerly(_aggregate_daily_orders(carrefour_ledger)),
            lambda: checkpoint_eagerly(
                _aggregate_daily_payouts(carrefour_ledger, repeat_days)
            ),
        ],
    )
    daily_totals = _collect_daily_totals(
        daily_orders, daily_payouts.filter(F.col("payout_amount") != 0)
    )
    cycles = build_payout_cycles(daily_totals)
    confirmed_dates = [cycle.payout_date for cycle in cycles if cycle.takes_recurring]
    is_new = ~F.col("recurs") | F.col("payout_date").isin(confirmed_dates)
    is_allocatable = (or_zero("payout_amount") != 0) & is_new
    payouts = daily_payouts.filter(is_allocatable).select(
        "payout_date", "payout_amount"
    )
    sale_intervals, payout_intervals = run_concurrently(
        spark,
        [
            lambda: _compute_sale_intervals(daily_orders),
            lambda: _compute_payout_intervals(payouts, cycles),
        ],
    )
    start = F.col("start")
    stop = F.col("stop")
    closing = F.col("closing")
    paid_intervals = payout_intervals.select(
        "payout_date",
        "payout_amount",
        F.lit(PAID).alias("status"),
        start,
        F.least(stop, closing).alias("stop"),
    )
    unpaid_intervals = payout_intervals.groupBy(
        F.col("payout_date").alias("passed_over_on")
    ).agg(
        F.lit(NEVER_PAID).alias("status"),
        F.max(stop).alias("start"),
        F.max(closing).alias("stop"),
    )
    pending_interval = create_literal_df(
        spark,
        [
            (
                PENDING,
                cycles[-1].closing if cycles else 0,
                sum(day.sales for day in daily_totals),
            )
        ],
        f"status string, start {_RUNNING_TOTAL_TYPE}, stop {_RUNNING_TOTAL_TYPE}",
    )
    settlement_intervals = union_by_name(
        [paid_intervals, unpaid_intervals, pending_interval]
    )
    allocated_amount = F.greatest(F.least(stop, closing) - start, F.lit(0))
    unexplained_payouts = payout_intervals.select(
        "payout_date",
        "payout_amount",
        F.lit(UNEXPLAINED).alias("status"),
        (F.col("gross") - allocated_amount).alias("amount"),
    )
    allocations = [
        join_overlapping_intervals(
            sale_intervals, settlement_intervals
        ).withColumnRenamed("overlap", "amount"),
        _allocate_refunds(daily_orders, daily_totals, payouts),
        unexplained_payouts.filter(F.col("amount") != 0),
    ]
    return union_by_name(
        [
            _add_allocation_basis(union_by_name(allocations)),
            _get_excluded_payouts(daily_payouts, is_allocatable),
        ]
    ).select(
        "order_key",
        "reported_date",
        "payout_date",
        "payout_amount",
        "status",
        F.col("amount").cast(MONEY),
        "basis",
    )


def build_payout_cycles(daily_totals: Iterable[Row]) -> list[PayoutCycle]:
    """Build cycles from date-ordered daily totals of `sales`, `refunds`, `paid_out` and `recurring`.

    A cycle includes all remaining sales from earlier days, plus any same-day sales its payouts cover.
    Suspected duplicates (`recurring`) count only if they balance it, with or without same-day sales.
    """
    cycles: list[PayoutCycle] = []
    opening = prior_sales = refunds = Decimal(0)
    for day in daily_totals:
        refunds += day.refunds
        paid_through = opening + (day.paid_out or 0) + refunds
        cumulative_sales = prior_sales + day.sales
        include_recurring = (
            day.recurring is not None
            and paid_through + day.recurring in (prior_sales, cumulative_sales)
        )
        if day.paid_out is not None or include_recurring:
            paid_through += day.recurring if include_recurring else 0
            closing = min(max(paid_through, prior_sales), cumulative_sales)
            cycles.append(
                PayoutCycle(day.day, opening, closing, refunds, include_recurring)
            )
            opening, refunds = closing, Decimal(0)
        prior_sales = cumulative_sales
    return cycles


def allocate_payouts(
    spark: SparkSession, data_dir: str, repeat_days: int = REPEAT_DAYS
) -> DataFrame:
    """Allocate Carrefour payouts to orders and identify unpaid orders; see `allocate`."""
    return allocate(read_rows(spark, data_dir, CARREFOUR.layout), repeat_days)


def _aggregate_daily_orders(ledger: DataFrame) -> DataFrame:
    """Compute the net amount per order and day, dropping zero totals."""
    reported_date = F.col("received_at").cast("date").alias("reported_date")
    return (
        get_valid_entries(ledger, CARREFOUR)
        .groupBy(F.col("feed_key").alias("order_key"), reported_date)
        .agg(money_sum("amount").alias("amount"))
        .filter(F.col("amount") != 0)
    )


def _aggregate_daily_payouts(ledger: DataFrame, repeat_days: int) -> DataFrame:
    """Count ledger `rows` per payout date and amount, flagging suspected duplicates in `recurs`.

    An amount is flagged if it falls within `repeat_days` of its last unflagged occurrence.
    """
    is_payout = F.col("raw_key").isNull() & (
        F.lower(F.trim("entry_type")) == PAYOUT_TYPE
    )
    payout_amount = F.coalesce(-F.col("amount"), "debit", -F.col("credit")).alias(
        "payout_amount"
    )

    def append_unless_recent(acc: Column, payout_date: Column) -> Column:
        is_recent = (
            F.datediff(payout_date, F.try_element_at(acc, F.lit(-1))) <= repeat_days
        )
        return F.when(is_recent, acc).otherwise(F.array_append(acc, payout_date))

    deduplicated_dates = F.aggregate(
        "days.payout_date", F.array().cast("array<date>"), append_unless_recent
    )
    return (
        parse_rows(ledger, CARREFOUR.layout)
        .filter(is_payout)
        .groupBy(payout_amount, F.col("received_at").cast("date").alias("payout_date"))
        .agg(F.count("*").alias("rows"))
        .groupBy("payout_amount")
        .agg(
            F.sort_array(F.collect_list(F.struct("payout_date", "rows"))).alias("days")
        )
        .withColumn("new_on", deduplicated_dates)
        .select("payout_amount", "new_on", F.inline("days"))
        .withColumn("recurs", ~F.array_contains("new_on", F.col("payout_date")))
        .drop("new_on")
    )


def _get_excluded_payouts(
    daily_payouts: DataFrame, is_allocatable: Column
) -> DataFrame:
    """Return one row for each ledger payout row excluded from allocation."""
    amount = or_zero("payout_amount")
    excluded_count = F.col("rows") - is_allocatable.cast("int")
    return daily_payouts.select(
        "payout_date",
        "payout_amount",
        F.when(amount == 0, NO_AMOUNT).otherwise(SUSPECTED_REPEAT).alias("status"),
        F.explode(F.array_repeat(amount, excluded_count.cast("int"))).alias("amount"),
    )


def _add_allocation_basis(allocations: DataFrame) -> DataFrame:
    """Add `basis`, which indicates whether the row's cycle balances without splitting an order."""
    allocations = checkpoint_eagerly(
        allocations.withColumn("cycle", F.coalesce("payout_date", "passed_over_on"))
    )
    is_fully_paid = F.col("amount").eqNullSafe(F.col("earned")) & (
        F.col("status") == PAID
    )
    basis = F.when(
        F.every(is_fully_paid | (F.col("status") == DEDUCTED)), EXACT
    ).otherwise(ASSUMED)
    # Safe to broadcast: there is at most one cycle per calendar day.
    return allocations.join(
        F.broadcast(allocations.groupBy("cycle").agg(basis.alias("basis"))),
        "cycle",
        "left",
    )


def _collect_daily_totals(daily_orders: DataFrame, payouts: DataFrame) -> list[Row]:
    """Collect one row of totals for each day with activity, sorted by date."""
    amount = F.col("amount")
    totals = (
        union_by_name([daily_orders, payouts])
        .groupBy(F.coalesce("reported_date", "payout_date").alias("day"))
        .agg(
            grand_total(F.when(amount > 0, amount)).alias("sales"),
            grand_total(F.when(amount < 0, -amount)).alias("refunds"),
            F.sum(F.when(~F.col("recurs"), F.col("payout_amount"))).alias("paid_out"),
            F.sum(F.when(F.col("recurs"), F.col("payout_amount"))).alias("recurring"),
        )
    )
    return sorted(totals.collect())


def _compute_sale_intervals(daily_orders: DataFrame) -> DataFrame:
    """Map each sale to its interval of cumulative sales."""
    sales = daily_orders.filter(F.col("amount") > 0)
    return with_running_aggregates(
        sales, ["reported_date", "order_key"], sums={"sold": "amount"}
    ).select(
        "order_key",
        "reported_date",
        F.col("amount").alias("earned"),
        (F.col("sold") - F.col("amount")).cast(_RUNNING_TOTAL_TYPE).alias("start"),
        F.col("sold").cast(_RUNNING_TOTAL_TYPE).alias("stop"),
    )


def _compute_payout_intervals(
    payouts: DataFrame, cycles: list[PayoutCycle]
) -> DataFrame:
    """Map payouts to intervals of cumulative sales; each day's largest is first and absorbs refunds."""
    cycles_df = create_literal_df(
        payouts.sparkSession,
        cycles,
        f"payout_date date, opening {_RUNNING_TOTAL_TYPE}, closing {_RUNNING_TOTAL_TYPE}, refunds {_RUNNING_TOTAL_TYPE}, "
        "takes_recurring boolean",
    )
    max_payouts = payouts.groupBy("payout_date").agg(
        F.max("payout_amount").alias("largest")
    )
    deducted_refunds = F.when(
        F.col("payout_amount") == F.col("largest"), F.col("refunds")
    ).otherwise(0)
    gross_payouts = (
        payouts.join(
            F.broadcast(cycles_df.join(max_payouts, "payout_date")), "payout_date"
        )
        .withColumn(
            "gross",
            (F.col("payout_amount") + deducted_refunds).cast(_RUNNING_TOTAL_TYPE),
        )
        .withColumn("reach", F.greatest("gross", F.lit(0)))
    )
    cumulative_payouts = with_running_aggregates(
        gross_payouts,
        [F.desc("payout_amount")],
        {"reached": "reach"},
        group=["payout_date"],
    )
    stop = F.col("opening") + F.col("reached")
    return cumulative_payouts.withColumns(
        {
            "start": (stop - F.col("reach")).cast(_RUNNING_TOTAL_TYPE),
            "stop": stop.cast(_RUNNING_TOTAL_TYPE),
        }
    )


def _allocate_refunds(
    daily_orders: DataFrame, daily_totals: list[Row], payouts: DataFrame
) -> DataFrame:
    """Assign each refund to the largest payout of the first payout date on or after the refund."""
    max_payout_by_date = dict(
        payouts.groupBy("payout_date").agg(F.max("payout_amount")).collect()
    )
    lookup_rows, next_payout = [], (None, None)
    for day in reversed(daily_totals):
        if day.day in max_payout_by_date:
            next_payout = (day.day, max_payout_by_date[day.day])
        lookup_rows.append((day.day, *next_payout))
    payout_lookup = create_literal_df(
        daily_orders.sparkSession,
        lookup_rows,
        f"reported_date date, payout_date date, payout_amount {MONEY}",
    )
    status = F.when(F.col("payout_date").isNull(), PENDING).otherwise(DEDUCTED)
    refunds = daily_orders.filter(F.col("amount") < 0)
    return refunds.join(F.broadcast(payout_lookup), "reported_date").withColumn(
        "status", status
    )
