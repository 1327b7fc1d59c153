"""Tests for the outputs that jobs write to disk."""

import csv
from pathlib import Path

import pytest

from acerto.errors import InvalidInputError
from acerto.marketplaces import COLOMBO, MARKETPLACE_NAMES, ZOOM
from acerto.operators.wide import get_entry_type_columns
from acerto.plans.exports.monthly import (
    export_marketplaces,
    export_monthly_split,
    stored_rows,
)
from acerto.plans.exports.triage import triage_export
from acerto.plans.exports.wide_ledgers import wide_ledger_export
from acerto.plans.preparation.ledger_tables import zoom_cycles
from acerto.plans.quality.values import dropped_rows_audit, unreadable_values
from acerto.sinks.datasets import read_published
from acerto.sinks.results import ResultStore
from acerto.sources.tables import read_erp, read_ledgers
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    run_reference_query,
    read_all_files,
)


def test_monthly_export_writes_all_rows_and_replaces_previous_output(
    spark, messy_dir, empty_dir, tmp_path
):
    store = ResultStore(spark, str(tmp_path))
    export_monthly_split(spark, messy_dir, store.root)
    assert_same_rows(
        stored_rows(store, MARKETPLACE_NAMES),
        run_reference_query(messy_dir, "labelled_rows"),
    )
    export_monthly_split(spark, empty_dir, store.root)
    assert stored_rows(store, MARKETPLACE_NAMES).isEmpty()


def test_reexporting_one_marketplace_leaves_others_unchanged(
    spark, messy_dir, tmp_path
):
    store = ResultStore(spark, str(tmp_path))
    erp_df = read_erp(spark, messy_dir)
    export_marketplaces(erp_df, read_ledgers(spark, messy_dir, [COLOMBO, ZOOM]), store)
    colombo_files = read_all_files(tmp_path / "colombo")
    export_marketplaces(erp_df.limit(0), read_ledgers(spark, messy_dir, [ZOOM]), store)
    assert {row.month_name for row in stored_rows(store, ["zoom"]).collect()} == {
        "ERRO"
    }
    assert read_all_files(tmp_path / "colombo") == colombo_files


def test_wide_ledgers_have_a_column_per_entry_type(spark, data_dir, tmp_path):
    columns_df = wide_ledger_export(spark, data_dir, str(tmp_path))
    assert_same_rows(
        columns_df.drop("column_name"),
        run_reference_query(data_dir, "wide_ledger_columns"),
    )
    wide_df = read_published(spark, f"{tmp_path}/b2w")
    b2w_columns_df = columns_df.filter("marketplace = 'b2w'").select(
        "column_name", "entry_type"
    )
    assert get_entry_type_columns(wide_df) == dict(b2w_columns_df.collect())
    assert_same_rows(
        wide_df.drop(*get_entry_type_columns(wide_df)),
        run_reference_query(data_dir, "b2w_deliveries"),
    )


def test_entry_types_beyond_pivot_limit_are_preserved(spark, settings, messy_dir):
    settings("spark.sql.pivotMaxValues", "2")
    columns_df = wide_ledger_export(spark, messy_dir)
    assert_same_rows(
        columns_df.drop("column_name"),
        run_reference_query(messy_dir, "wide_ledger_columns"),
    )
    names = [(row.marketplace, row.column_name.lower()) for row in columns_df.collect()]
    assert len(set(names)) == len(names)


def test_triage_export_is_sorted_across_part_files(
    spark, many_partitions, messy_dir, tmp_path
):
    row_count = triage_export(spark, messy_dir, str(tmp_path)).count()
    paths, rows = sorted(Path(tmp_path).rglob("part-*.tsv")), []
    for path in paths:
        with path.open(newline="", encoding="utf-8") as tsv_file:
            rows += csv.DictReader(tsv_file, delimiter="\t")
    sort_keys = [
        (row["is_match"], row["missing_in_erp"], row["missing_in_feed"]) for row in rows
    ]
    assert len(paths) > 1
    assert [int(row["row_no"]) for row in rows] == list(range(1, row_count + 1))
    assert sort_keys == sorted(sort_keys)
    assert set(run_reference_query(messy_dir, "reconcile_b2w").columns) < set(rows[0])


def test_dropped_rows_are_quarantined_unchanged(spark, messy_dir, tmp_path):
    dropped_rows_audit(spark, messy_dir, str(tmp_path))
    quarantined_df = read_published(spark, str(tmp_path)).filter(
        "reason = 'invoice_no'"
    )
    expected = connect_duckdb(messy_dir).sql("FROM erp_lines WHERE invoice_no IS NULL")
    assert_same_rows(quarantined_df.select("erp_lines.*"), expected)


def test_ledger_preparation_reports_malformed_values(
    spark, messy_dir, tmp_path, caplog
):
    zoom_cycles(spark, messy_dir, str(tmp_path))
    expected = run_reference_query(messy_dir, "unreadable_values").filter(
        "table_name = 'zoom_ledger'"
    )
    assert_same_rows(read_published(spark, str(tmp_path)), expected)
    assert "values in zoom_ledger are unreadable" in caplog.text


def test_strict_mode_fails_only_on_malformed_values(spark, messy_dir, empty_dir):
    assert unreadable_values(spark, empty_dir, strict=True).isEmpty()
    with pytest.raises(InvalidInputError, match="unreadable"):
        unreadable_values(spark, messy_dir, strict=True)
