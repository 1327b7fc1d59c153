"""Test summary and mismatch reports on synthetic rows against hand-calculated results."""

from datetime import date
from decimal import Decimal

from acerto.plans.commissions.rates import commission_outliers
from acerto.plans.orders.balances import order_status_history
from acerto.plans.orders.differences import mismatch_causes, write_off_thresholds
from acerto.plans.payments.revenue import item_net_revenue
from acerto.plans.reconciliation.rule_comparison import match_rule_comparison
from acerto.plans.reconciliation.summaries import control_totals
from tests.support import to_multiset, write_tables
from tests.test_findings import make_arrival_metadata, line

# Zoom order number -> (invoiced goods, invoiced freight, reported amount).
MISMATCHED_ORDERS = {
    "1": ("10", "0", "0"),
    "2": ("10", "0", "10,05"),
    "3": ("80", "0", "40"),
    "4": ("10", "0", "30"),
    "5": ("10", "0", "17"),
    "6": ("10", "1", "18"),
    "7": ("10", "0", "9,94"),
    "8": ("10", "0", "10"),
}


def cycle(key, amount, day=1, **extra_fields):
    return {
        "feed_key": key,
        "cycle_amount": amount,
        **extra_fields,
        **make_arrival_metadata(day),
    }


def write_mismatched_orders(data_dir):
    lines = [
        line(f"ZOOM-{key}", amounts[0]) | {"freight": amounts[1]}
        for key, amounts in MISMATCHED_ORDERS.items()
    ]
    ledger = [cycle(key, amounts[2]) for key, amounts in MISMATCHED_ORDERS.items()]
    return write_tables(data_dir, erp_lines=lines, zoom_ledger=ledger)


def test_mismatches_are_ranked_and_assigned_first_matching_cause(spark, tmp_path):
    rows = (
        mismatch_causes(spark, write_mismatched_orders(tmp_path))
        .sort("priority")
        .collect()
    )
    assert [(row.priority, row.order_key, row.cause) for row in rows] == [
        (1, "3", "erp_doubled"),
        (2, "4", "feed_multiplied"),
        (3, "1", "no_sale"),
        (4, "5", "freight_missing"),
        (5, "6", "erp_lower"),
        (6, "7", "feed_lower"),
        (7, "2", "rounding"),
    ]


def test_write_off_threshold_is_inclusive_and_uses_absolute_difference(spark, tmp_path):
    low, high = Decimal("0.05"), Decimal(10)
    rows = write_off_thresholds(
        spark, write_mismatched_orders(tmp_path), [high, low]
    ).collect()
    assert to_multiset(rows) == to_multiset(
        [
            ("zoom", low, 1, 6, 0, low),
            ("zoom", high, 5, 2, Decimal("10.06"), Decimal("14.05")),
        ]
    )


def test_control_totals_account_for_dropped_duplicate_and_double_counted_amounts(
    spark, tmp_path
):
    entries = [
        ("1-A", "Valor do pedido", "100"),
        ("1-A", "Valor do pedido", "100.0"),
        ("1-A", "Taxas de comissão", "-16"),
        ("2-A", "Valor do envio do pedido", "5"),
        (None, "Pagamento", "-80"),
    ]
    ledger = [
        dict(zip(("raw_key", "entry_type", "amount"), row)) | make_arrival_metadata(1)
        for row in entries
    ]
    lines = [line("CARREFOUR-1", "50") | {"invoice_no": number} for number in "12"]
    totals_df = control_totals(
        spark, write_tables(tmp_path, erp_lines=lines, carrefour_ledger=ledger)
    )
    totals = {row.marketplace: row[1:] for row in totals_df.collect()}
    assert totals.pop("carrefour") == (109, -80, 100, 89, 105, 205, 100)
    assert list(totals.values()) == [(0,) * 7] * 4


def test_rule_comparison_counts_gained_and_lost_matches(spark, tmp_path):
    sale = "Venda Marketplace"
    shipping = "Frete B2W Entrega"
    entries = [
        ("1", sale, "10"),
        ("1", shipping, "-2"),
        ("2", sale, "12"),
        ("2", shipping, "-2"),
    ]
    common_fields = {"store": "s", "order_date": "1/1/2020", **make_arrival_metadata(1)}
    b2w_ledger = [
        dict(zip(("feed_key", "entry_type", "amount"), row)) | common_fields
        for row in [*entries, ("3", "Comissão", "-1"), ("9", sale, "10")]
    ]
    via_ledger = [
        dict(zip(("feed_key", "txn_amount", "payout"), row)) | make_arrival_metadata(1)
        for row in [("4", "-10", "-9"), ("5", "11", "10")]
    ]
    goods_by_order = {
        "SUBMARINO-1": "10",
        "SHOPTIME-2": "10",
        "SHOPTIME-3": "0",
        "X-4": "10",
        "X-5": "10",
    }
    lines = [line(code, amount) for code, amount in goods_by_order.items()]
    data_dir = write_tables(
        tmp_path, erp_lines=lines, b2w_ledger=b2w_ledger, viavarejo_ledger=via_ledger
    )
    assert to_multiset(match_rule_comparison(spark, data_dir).collect()) == to_multiset(
        [
            ("b2w", "sale", 3, 2, 0, 0),
            ("b2w", "sale_plus_shipping", 3, 2, 1, 1),
            ("b2w", "positive_sale", 2, 1, 0, 1),
            ("viavarejo", "transaction", 2, 1, 0, 0),
            ("viavarejo", "goods_payout", 2, 1, 1, 1),
        ]
    )


def test_commission_outliers_are_more_than_three_mads_from_monthly_median(
    spark, tmp_path
):
    ledger = [
        cycle(rate, "100", commission=rate)
        for rate in ("3", "9", "10", "12", "16", "17")
    ]
    rows = commission_outliers(
        spark, write_tables(tmp_path, zoom_ledger=ledger)
    ).collect()
    month = date(2020, 1, 1)
    assert to_multiset(rows) == to_multiset(
        ("zoom", str(rate), month, rate / 100, 0.1, 0.02) for rate in (3, 17)
    )


def test_status_interval_closes_when_end_of_day_status_changes(spark, tmp_path):
    amounts = [(3, "4"), (4, "1"), (6, "5"), (8, "2"), (8, "-2"), (9, "1")]
    ledger = [cycle("1", amount, day) for day, amount in amounts]
    data_dir = write_tables(
        tmp_path, erp_lines=[line("ZOOM-1", "10")], zoom_ledger=ledger
    )
    rows = order_status_history(spark, data_dir).sort("valid_from").collect()
    intervals = [
        (row.valid_from.day, row.valid_to and row.valid_to.day, row.status)
        for row in rows
    ]
    assert intervals == [
        (1, 3, "erp_only"),
        (3, 6, "different"),
        (6, 9, "equal"),
        (9, None, "different"),
    ]


def test_order_net_revenue_is_allocated_across_items_without_rounding_loss(
    spark, tmp_path
):
    items = [
        "1 a 10",
        "1 b 10",
        "1 c 10",
        "2 c -1",
        "2 d 2",
        "3 a 0",
        "3 d 0",
        "4 a 99",
    ]
    lines = [
        line(f"ZOOM-{key}", goods) | {"item_code": code}
        for key, code, goods in map(str.split, items)
    ]
    ledger = [cycle("1", "30", commission="20"), cycle("2", "-1"), cycle("3", "0,03")]
    revenue_df = item_net_revenue(
        spark, write_tables(tmp_path, erp_lines=lines, zoom_ledger=ledger)
    )
    assert to_multiset(revenue_df.drop("marketplace").collect()) == to_multiset(
        [
            ("a", 2, 10, Decimal("3.34") + Decimal("0.02")),
            ("b", 1, 10, Decimal("3.33")),
            ("c", 2, 9, Decimal("3.33") - Decimal("0.33")),
            ("d", 2, 2, Decimal("0.01") - Decimal("0.67")),
        ]
    )
