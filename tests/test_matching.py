"""Tests for amount-based order matching and payout allocation."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

from acerto.operators.frames import create_literal_df
from acerto.plans.matching.leftovers import pair_by_amount, pair_leftovers_by_amount
from acerto.plans.payments.payouts import allocate_payouts
from tests.support import (
    to_multiset,
    connect_duckdb,
    run_reference_query,
    fetch_records,
    write_tables,
)

BALANCE_SCHEMA = (
    "marketplace string, order_key string, status string, opened_date date, "
    "first_entry_date date, erp_total decimal(18,2), feed_total decimal(18,2)"
)


def match_orders_sequentially(balances):
    def get_sorted_orders(status, date_col):
        orders = [order for order in balances if order["status"] == status]
        return sorted(orders, key=lambda order: (order[date_col], order["order_key"]))

    unmatched_feed_orders = get_sorted_orders("feed_only", "first_entry_date")
    for order in get_sorted_orders("erp_only", "opened_date"):
        match_key = (order["marketplace"], order["erp_total"])
        for feed_order in unmatched_feed_orders:
            lag = (feed_order["first_entry_date"] - order["opened_date"]).days
            keys_match = (
                feed_order["marketplace"],
                feed_order["feed_total"],
            ) == match_key
            if keys_match and order["erp_total"] > 0 and 0 <= lag <= 60:
                unmatched_feed_orders.remove(feed_order)
                yield match_key[0], order["order_key"], feed_order[
                    "order_key"
                ], match_key[1], lag
                break


def test_amount_pairing_matches_sequential_reference(spark, data_dir):
    expected = match_orders_sequentially(
        fetch_records(run_reference_query(data_dir, "order_balances"))
    )
    assert to_multiset(
        pair_leftovers_by_amount(spark, data_dir).collect()
    ) == to_multiset(expected)


def test_amount_pairing_handles_skewed_amounts_and_dates(spark, many_partitions):
    rng, rows = random.Random(7), []
    for order_id in range(1500):
        amount = Decimal(rng.choice((0, 10, 10, 10, 10, 20, rng.randrange(30, 60))))
        offset = rng.choice((0, 60, 61, 200, rng.randrange(500), rng.randrange(500)))
        day = date(2020, 1, 1) + timedelta(offset)
        sides = [
            ("erp_only", day, None, amount, None),
            ("feed_only", None, day, None, amount),
        ]
        (side,) = rng.choices(sides, weights=(3, 1) if offset % 200 < 100 else (1, 3))
        rows.append((rng.choice(("b2w", "b2w", "zoom")), str(order_id), *side))
    balances = create_literal_df(spark, rows, BALANCE_SCHEMA)
    expected = match_orders_sequentially([row.asDict() for row in balances.collect()])
    assert to_multiset(pair_by_amount(balances).collect()) == to_multiset(expected)


def write_ledger_data_dir(folder, entries):
    ledger = [
        {
            "received_at": datetime(2020, 1, day),
            "raw_key": key,
            "entry_type": kind,
            "amount": text,
        }
        for day, key, kind, text in entries
    ]
    return write_tables(folder, carrefour_ledger=ledger)


def test_payout_allocation_matches_worked_example(spark, many_partitions, tmp_path):
    entries = [
        (1, "1-A", "Valor do pedido", "110"),
        (1, "1-B", "Taxas de comissão", "-10"),
        (2, "2", "Valor do pedido", "50"),
        (2, "3", "Valor do pedido", "30"),
        (2, None, "Pagamento", "-150"),
        (3, None, "Pagamento", "-150.00"),
        (3, "4", "Valor do pedido", "70"),
        (4, "1-A", "Reembolso do pedido", "-20"),
        (4, "5", "Valor do pedido", "40"),
        (5, None, "PAGAMENTO", "-60"),
        (5, None, "Pagamento", "-20"),
        (6, "6", "Valor do pedido", "25"),
        (7, None, "Pagamento", "-35"),
        (8, None, "Pagamento", "5"),
        (9, "7", "Valor do pedido", "9"),
        (9, "6", "Reembolso do pedido", "-1"),
    ]
    allocations = allocate_payouts(spark, write_ledger_data_dir(tmp_path, entries))
    assert to_multiset(
        allocations.drop("reported_date", "payout_date").collect()
    ) == to_multiset(
        [
            ("1", 150, "paid", 100, "exact"),
            ("2", 150, "paid", 50, "exact"),
            (None, 150, "suspected_repeat", 150, None),
            ("3", 60, "paid", 30, "assumed"),
            ("4", 60, "paid", 50, "assumed"),
            ("1", 60, "deducted", -20, "assumed"),
            ("4", 20, "paid", 20, "assumed"),
            ("5", None, "never_paid", 40, "assumed"),
            ("6", 35, "paid", 25, "assumed"),
            (None, 35, "unexplained", 10, "assumed"),
            (None, -5, "unexplained", -5, "assumed"),
            ("7", None, "pending", 9, None),
            ("6", None, "pending", -1, None),
        ]
    )


def test_equal_weekly_payouts_are_allocated_to_matching_orders(spark, tmp_path):
    order_days = (1, 8, 15, 22)
    entries = [(day, str(day), "Valor do pedido", "100") for day in order_days]
    entries += [(day + 1, None, "Pagamento", "-100") for day in order_days]
    rows = allocate_payouts(spark, write_ledger_data_dir(tmp_path, entries)).collect()
    actual = [
        (row.order_key, row.payout_date.day, row.status, row.basis) for row in rows
    ]
    assert to_multiset(actual) == to_multiset(
        (str(day), day + 1, "paid", "exact") for day in order_days
    )


def test_suspected_duplicate_payout_does_not_extend_detection_window(spark, tmp_path):
    entries = [(day, None, "Pagamento", "-100") for day in (2, 2, 5, 8)]
    entries += [(day, str(day), "Valor do pedido", "999") for day in (1, 4)]
    folder = write_ledger_data_dir(tmp_path, entries)
    rows = (
        allocate_payouts(spark, folder, repeat_days=3)
        .dropna(subset="payout_date")
        .collect()
    )
    assert to_multiset(
        (row.payout_date.day, row.status) for row in rows
    ) == to_multiset(
        [(2, "paid"), (2, "suspected_repeat"), (5, "suspected_repeat"), (8, "paid")]
    )


def test_allocations_sum_to_order_and_payout_totals(spark, many_partitions, data_dir):
    by_order = Counter()
    by_payout = Counter()
    ledger_totals = Counter()
    for row in allocate_payouts(spark, data_dir).collect():
        if row.order_key is not None:
            by_order[row.order_key] += row.amount
        if row.payout_date is not None:
            by_payout[row.payout_date, row.payout_amount] += row.amount
            assert row.reported_date is None or row.reported_date <= row.payout_date
    for entry in fetch_records(run_reference_query(data_dir, "carrefour_entries")):
        ledger_totals[entry["feed_key"]] += entry["amount"] or 0
    assert by_order == ledger_totals
    payouts = connect_duckdb(data_dir).sql(r"""
        CREATE MACRO money(text) AS
            TRY_CAST(regexp_extract(text, '^ *([+-]?\d{1,12}(\.\d+)?) *$', 1) AS DECIMAL(18, 2));
        SELECT received_at::DATE, coalesce(-money(amount), money(debit), -money(credit)) AS paid
        FROM carrefour_ledger WHERE raw_key IS NULL AND lower(trim(entry_type, ' ')) = 'pagamento'
    """)
    counts = Counter(payouts.fetchall())
    assert dict(by_payout) == {
        payout: (payout[1] or 0) * count for payout, count in counts.items()
    }
