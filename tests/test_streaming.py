"""Test that streams and batch merges converge regardless of ordering, batching and failures."""

import random
from contextlib import contextmanager
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from acerto import filesystem
from acerto.errors import HistoryChangedError
from acerto.marketplaces import VIAVAREJO
from acerto.plans.orders.incremental import BalanceTable, upsert_order_balances
from acerto.sinks.keyed_table import KeyedTable
from acerto.sources import csv_files, layouts
from acerto.sources.archive import ARCHIVE_TABLE, FILES_SCHEMA
from acerto.sources.tables import read_erp, read_ledgers
from acerto.streaming import reconciliation, totals
from acerto.streaming.feeds import read_landing
from acerto.streaming.intake import RawTables, start_file_intake, stream_file_intake
from acerto.streaming.overdue import start_overdue_orders
from acerto.streaming.reconciliation import start_reconciliation
from tests.messy_data import generate_messy_tables
from tests.support import (
    assert_same_rows,
    run_reference_query,
    read_all_files,
    write_table,
    write_tables,
    write_archive_dir,
)
from tests.worked_example import build_snapshot_files

ERP = layouts.ERP_LINES
VIA = layouts.VIAVAREJO_LEDGER

# SQL definition name -> (stream start function, input layouts, output table).
STREAMS = {
    "invoices_with_arrivals": (totals.start_erp_invoices, [ERP], "invoices"),
    "carrefour_orders_with_entries": (
        totals.start_carrefour_orders,
        [layouts.CARREFOUR_LEDGER],
        "orders",
    ),
    "daily_payouts": (totals.start_daily_payouts, [VIA, layouts.ZOOM_LEDGER], "days"),
    "overdue_orders": (start_overdue_orders, [ERP, VIA], "alerts"),
    "reconcile_b2w": (start_reconciliation, [ERP, layouts.B2W_LEDGER], "reconciled"),
    "reconcile_viavarejo": (
        lambda *args: start_reconciliation(*args, market=VIAVAREJO),
        [ERP, VIA],
        "reconciled",
    ),
}


@contextmanager
def stopping_at(table, after_commit, error):
    """Inject a failure just before or after a batch commit to `table` and expect `error`."""
    write_text = filesystem.write_text

    def write_or_fail(spark, path, text):
        is_commit = (
            f"/{table}/" in path and "_published" in path and "/definition/" not in path
        )
        if after_commit or not is_commit:
            write_text(spark, path, text)
        if is_commit:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        error, match="stopped by the test"
    ):
        patch.setattr(filesystem, "write_text", write_or_fail)
        yield


def ingest_batch(spark, base_dir, start_stream, rows_by_layout, empty_files=False):
    """Write each layout's rows to its landing directory and run the stream to completion."""
    streams = []
    for layout, rows in rows_by_layout.items():
        landing_dir = base_dir / "in" / layout.table
        landing_dir.mkdir(parents=True, exist_ok=True)
        if rows or empty_files:
            write_table(
                landing_dir / f"{len(read_all_files(landing_dir))}.parquet",
                layout.table,
                rows,
            )
        streams.append(read_landing(spark, str(landing_dir), layout.schema))
    start_stream(*streams, str(base_dir)).awaitTermination()


@pytest.mark.parametrize("definition", STREAMS)
def test_stream_matches_batch_result_with_out_of_order_rows_and_failures(
    spark, settings, messy_dir, tmp_path, definition
):
    settings("spark.sql.shuffle.partitions", "2")
    start_stream, input_layouts, output_table = STREAMS[definition]
    tables = generate_messy_tables(seed=1)
    for rows in tables.values():
        random.Random(2).shuffle(rows)
    empty_batch = dict.fromkeys(input_layouts, [])
    for batch_id, after_commit in enumerate((False, True)):
        with stopping_at(output_table, after_commit, StreamingQueryException):
            ingest_batch(
                spark,
                tmp_path,
                start_stream,
                {layout: tables[layout.table][batch_id::2] for layout in input_layouts},
            )
        ingest_batch(spark, tmp_path, start_stream, empty_batch)
    sink = KeyedTable(spark, f"{tmp_path}/{output_table}")
    assert sink.applied_batches() == [0, 1]
    ingest_batch(spark, tmp_path, start_stream, empty_batch, empty_files=True)
    assert_same_rows(sink.read(), run_reference_query(messy_dir, definition))


def test_overdue_alert_is_raised_once_and_updated_when_order_is_reported(
    spark, settings, tmp_path
):
    settings("spark.sql.shuffle.partitions", "2")

    def ingest_and_read_alerts(day, code=None, reported=None):
        arrival_metadata = {
            "source_file": "a.csv",
            "received_at": datetime.fromisoformat(day),
        }
        line = {
            "order_code": code,
            "invoice_no": "1",
            "opened_date": "1/1/2020",
            **arrival_metadata,
        }
        entries = [{"feed_key": reported, **arrival_metadata}] if reported else []
        rows = {ERP: [line] if code else [], VIA: entries}
        ingest_batch(spark, tmp_path, start_overdue_orders, rows, empty_files=True)
        return KeyedTable(spark, f"{tmp_path}/alerts").read(dated=True).collect()

    order = ("7", date(2020, 1, 1), date(2020, 1, 31))
    assert ingest_and_read_alerts("2020-01-01", code="VIAVAREJO-7") == []
    assert ingest_and_read_alerts("2020-01-02") == []
    assert ingest_and_read_alerts("2020-01-31", code="ZOOM-1") == []
    assert ingest_and_read_alerts("2020-02-01", code="ZOOM-2") == [(*order, None, 3, 3)]
    assert ingest_and_read_alerts("2020-02-02", code="VIAVAREJO-7") == [
        (*order, None, 3, 3)
    ]
    assert ingest_and_read_alerts("2020-03-01", reported="007") == [
        (*order, date(2020, 3, 1), 3, 5)
    ]


def test_interrupted_replay_resumes(spark, messy_dir, tmp_path):
    with stopping_at("tables", True, StreamingQueryException):
        stream_file_intake(spark, messy_dir, str(tmp_path))
    counts_df = stream_file_intake(spark, messy_dir, str(tmp_path))
    assert_same_rows(counts_df, run_reference_query(messy_dir, "intake_totals"))


def test_new_line_for_existing_order_is_joined_incrementally(
    spark, settings, tmp_path, monkeypatch
):
    settings("spark.sql.shuffle.partitions", "2")
    arrival_metadata = {"source_file": "a.csv", "received_at": datetime(2020, 1, 1)}
    line = {"order_code": "SUBMARINO-7", "opened_date": "1/1/2020", **arrival_metadata}
    entry = {
        "feed_key": "7",
        "store": "s",
        "order_date": "1/1/2020",
        "entry_type": "t",
        **arrival_metadata,
    }
    lines = [{**line, "invoice_no": str(number)} for number in range(41)]
    entries = [{**entry, "order_ref": str(number)} for number in range(5)]
    pair_changes = reconciliation.pair_changes
    row_counts = []

    def spy_pair_changes(changed_df, other_side_df, *args):
        pairs_df = pair_changes(changed_df, other_side_df, *args)
        row_counts.append((other_side_df.count(), pairs_df.count()))
        return pairs_df

    monkeypatch.setattr(reconciliation, "pair_changes", spy_pair_changes)
    for batch in ((lines[1:], entries), (lines[:1], [])):
        ingest_batch(
            spark,
            tmp_path,
            start_reconciliation,
            dict(zip((ERP, layouts.B2W_LEDGER), batch)),
        )
    assert row_counts[1:] == [(5, 5)]
    assert KeyedTable(spark, f"{tmp_path}/reconciled").read().count() == 205


def test_only_orders_from_earlier_batches_are_looked_up(
    spark, settings, tmp_path, monkeypatch
):
    settings("spark.sql.shuffle.partitions", "2")
    arrival_metadata = {"source_file": "a.csv", "received_at": datetime(2020, 1, 1)}
    line = {"invoice_no": "1", "opened_date": "1/1/2020", **arrival_metadata}
    entry = {
        "store": "s",
        "order_date": "1/1/2020",
        "order_ref": "1",
        "entry_type": "t",
        **arrival_metadata,
    }
    pair_changes = reconciliation.pair_changes
    row_counts = []

    def spy_pair_changes(changed_df, other_side_df, *args):
        row_counts.append((changed_df.count(), other_side_df.count()))
        return pair_changes(changed_df, other_side_df, *args)

    monkeypatch.setattr(reconciliation, "pair_changes", spy_pair_changes)
    for erp_keys, feed_keys in (("12", "1"), ("34", "235")):
        lines = [{**line, "order_code": f"SUBMARINO-{key}"} for key in erp_keys]
        entries = [{**entry, "feed_key": key} for key in feed_keys]
        ingest_batch(
            spark,
            tmp_path,
            start_reconciliation,
            {ERP: lines, layouts.B2W_LEDGER: entries},
        )
    assert row_counts == [(0, 0), (1, 1)]
    reconciled_df = KeyedTable(spark, f"{tmp_path}/reconciled").read().sort("erp_key")
    expected = [(None, "5"), ("1", "1"), ("2", "2"), ("3", "3"), ("4", None)]
    assert reconciled_df.select("erp_key", "feed_key").collect() == expected


def test_unmatched_invoices_are_excluded_from_join_until_order_arrives(
    spark, settings, tmp_path, monkeypatch
):
    settings("spark.sql.shuffle.partitions", "2")
    arrival_metadata = {"source_file": "a.csv", "received_at": datetime(2020, 1, 1)}
    line = {"invoice_no": "1", "opened_date": "1/1/2020", **arrival_metadata}
    lines = [{**line, "order_code": f"SITE-{number}"} for number in range(20)]
    start_stream = STREAMS["reconcile_viavarejo"][0]
    reconcile = reconciliation.reconcile
    invoice_counts = []

    def spy_reconcile(invoices_df, *args):
        invoice_counts.append(invoices_df.count())
        return reconcile(invoices_df, *args)

    monkeypatch.setattr(reconciliation, "reconcile", spy_reconcile)
    ingest_batch(
        spark,
        tmp_path,
        start_stream,
        {ERP: lines, VIA: [{"feed_key": "3", **arrival_metadata}]},
    )
    ingest_batch(
        spark,
        tmp_path,
        start_stream,
        {ERP: [], VIA: [{"feed_key": "8", **arrival_metadata}]},
    )
    assert invoice_counts == [1, 0]
    reconciled_df = (
        KeyedTable(spark, f"{tmp_path}/reconciled").read().select("erp_key", "feed_key")
    )
    assert sorted(reconciled_df.collect()) == [("3", "3"), ("8", "8")]


def test_archive_files_are_ingested_once_regardless_of_size_or_name(
    spark, settings, tmp_path
):
    output_dir = str(tmp_path / "intake")
    hidden_files = {"zoom/1/marketplace/_extra.csv": "Número do Pedido\n9".encode()}
    file_batches = [
        build_snapshot_files("zoom", "2") | {"zoom/2/fup/empty.csv": b""},
        hidden_files,
    ]
    for files in (*file_batches, build_snapshot_files("zoom", "1"), {}):
        root = write_archive_dir(tmp_path / "reports", files)
        stream_file_intake(spark, root, output_dir)
        settings(csv_files.LARGE_FILE_SETTING, "100")
    tables = RawTables(spark, output_dir)
    ledger_df = tables.rows(layouts.ZOOM_LEDGER)
    assert dict(ledger_df.groupBy("report_date").count().collect()) == {"1": 6, "2": 5}
    faulty_files_df = csv_files.faulty_files(tables.records()).select(
        "file_name", "status", "rejected"
    )
    assert faulty_files_df.collect() == [("empty.csv", "no_header", True)]


def test_empty_file_batch_stores_no_records(spark, tmp_path):
    write_table(tmp_path / "in" / "0.parquet", ARCHIVE_TABLE, [])
    files_df = read_landing(spark, str(tmp_path / "in"), FILES_SCHEMA)
    start_file_intake(files_df, str(tmp_path)).awaitTermination()
    assert RawTables(spark, str(tmp_path)).records().isEmpty()


def test_balance_upsert_merges_new_rows_and_rejects_changed_history(
    spark, messy_dir, tmp_path
):
    tables = {
        layout.table: generate_messy_tables(seed=1)[layout.table]
        for layout in layouts.LAYOUTS
    }
    cutoff = sorted(row["received_at"] for row in tables[ERP.table])[
        len(tables[ERP.table]) // 2
    ]
    initial_tables = {
        name: [row for row in rows if row["received_at"] < cutoff]
        for name, rows in tables.items()
    }
    initial_dir = write_tables(tmp_path / "earlier", **initial_tables)
    output_dir = str(tmp_path / "balances")
    upsert_order_balances(spark, initial_dir, output_dir, batch_starts=[])
    balances_df = upsert_order_balances(spark, messy_dir, output_dir, batch_starts=[])
    assert {row.last_batch for row in balances_df.collect()} == {1, 2}
    balances_df = balances_df.drop("first_batch", "last_batch")
    assert_same_rows(
        balances_df,
        run_reference_query(messy_dir, "order_balances").select(*balances_df.columns),
    )
    with pytest.raises(HistoryChangedError):
        upsert_order_balances(spark, initial_dir, output_dir, batch_starts=[])


def test_merge_resumes_after_interruption_and_is_idempotent(spark, messy_dir, tmp_path):
    output_dir = str(tmp_path)
    with stopping_at("balances", False, InterruptedError):
        upsert_order_balances(spark, messy_dir, output_dir)
    table = BalanceTable(spark, output_dir)
    assert table.applied_batches() == []
    balances_df = upsert_order_balances(spark, messy_dir, output_dir)
    assert_same_rows(
        balances_df, run_reference_query(messy_dir, "balances_with_batches")
    )
    files_before = read_all_files(output_dir)
    table.merge(2, read_erp(spark, messy_dir), read_ledgers(spark, messy_dir))
    assert table.applied_batches() == [1, 2, 3]
    assert read_all_files(output_dir) == files_before
