"""Tests for misfiled invoices, refunds and duplicates, using synthetic rows and hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

from acerto.plans.matching.misfiled import misfiled_invoices
from acerto.plans.payments.refunds import refunded_orders
from acerto.plans.quality.repeats import resent_rows
from tests.support import to_multiset, write_tables


def make_arrival_metadata(day):
    return {"source_file": f"{day}.csv", "received_at": datetime(2020, 1, day)}


def line(order_code, goods, day=1):
    invoice = {"order_code": order_code, "invoice_no": "1", "opened_date": "1/1/2020"}
    return {**invoice, "goods": goods, **make_arrival_metadata(day)}


def test_invoices_with_misspelled_channel_are_matched_to_orders(spark, tmp_path):
    lines = [
        line("Via Varejo-1", "10"),
        line("VIAVAREJO-2", "5"),
        line("via_varejo 002", "15"),
        line("VIAVAREJO 3", "1"),
        line("B2W NEW API 4", "7"),
        *[
            line(code, "10")
            for code in ("Site-1", "Via Varejo Outlet-1", "Via Varejo-s/n", None)
        ],
    ]
    amounts = {"1": "10", "2": "20", "3": "30"}
    ledger = [
        {"feed_key": key, "txn_amount": amount, **make_arrival_metadata(2)}
        for key, amount in amounts.items()
    ]
    data_dir = write_tables(tmp_path, erp_lines=lines, viavarejo_ledger=ledger)
    misfiled_df = misfiled_invoices(spark, data_dir)
    assert to_multiset(
        misfiled_df.drop("order_code", "invoices").collect()
    ) == to_multiset(
        [
            ("viavarejo", "1", 10, "feed_only", "equal"),
            ("viavarejo", "2", 15, "different", "equal"),
            ("viavarejo", "3", 1, "feed_only", "different"),
            ("b2w", "4", 7, None, "erp_only"),
        ]
    )


def test_refunded_orders_report_retained_commission(spark, tmp_path):
    entries = [
        (1, "1-A", "Valor do pedido", "100"),
        (1, "1-A", "TAXAS DE COMISSÃO", "-16"),
        (5, "1-A", "Reembolso do pedido", "-100"),
        (6, "1-A", "Reembolso do pedido", "-100.00"),
        (6, "1-A", "REEMBOLSO DE COMISSÃO", "16"),
        (1, "2-A", "Valor do Pedido ", "50"),
        (1, "2-A", "Taxas de comissão", "-8"),
        (7, "2-B", "Reembolso do pedido ", "-20"),
        (8, "3", "Reembolso do pedido", None),
        (1, "4", "Valor do pedido", "9"),
        (9, None, "Reembolso do pedido", "-1"),
    ]
    ledger = [
        {
            "raw_key": key,
            "entry_type": entry_type,
            "amount": amount,
            **make_arrival_metadata(day),
        }
        for day, key, entry_type, amount in entries
    ]
    lines = [
        line("CARREFOUR-1-A", "100"),
        line("CARREFOUR-2", "50"),
        line("CARREFOUR-4", "9"),
    ]
    refunds_df = refunded_orders(
        spark, write_tables(tmp_path, erp_lines=lines, carrefour_ledger=ledger)
    )
    assert to_multiset(refunds_df.drop("marketplace").collect()) == to_multiset(
        [
            ("1", date(2020, 1, 5), 100, 100, 0, 100, "equal", "full", True),
            ("2", date(2020, 1, 7), 50, 20, 8, 50, "different", "partial", False),
            ("3", date(2020, 1, 8), 0, 0, 0, 0, "feed_only", "no_sale", False),
        ]
    )


def test_duplicates_are_attributed_to_resending_file(spark, tmp_path):
    lines = [line("ZOOM-1", "1,50", day) for day in (3, 1, 3, 2)]
    lines += [line("ZOOM-1", "1,5", 2), line(None, None, 4), line(None, None, 4)]
    duplicates_df = resent_rows(spark, write_tables(tmp_path, erp_lines=lines))
    assert to_multiset(duplicates_df.drop("table_name").collect()) == to_multiset(
        [("2.csv", 2, 1, Decimal("1.50")), ("3.csv", 2, 2, 3), ("4.csv", 2, 1, 0)]
    )
