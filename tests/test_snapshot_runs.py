"""End-to-end tests of snapshot runs, from CSV files to published results."""

import itertools
from collections import defaultdict
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from acerto.catalog import jobs
from acerto.errors import (
    InvalidInputError,
    NoSnapshotError,
    NoPublishedOutputError,
    UnknownMarketplaceError,
)
from acerto.functions.labels import MONTH_NAMES
from acerto.marketplaces import MARKETPLACE_NAMES, get_marketplace
from acerto.plans.snapshots.changes import snapshot_changes
from acerto.plans.snapshots.history import reconcile_merged_archive
from acerto.plans.snapshots.jobs import (
    backfill,
    backfill_snapshots,
    output_catalog,
    reconcile_snapshot,
    run_archive,
    run_requested_snapshots,
    snapshot_job_zoom,
)
from acerto.sinks import datasets
from acerto.sinks.results import ResultStore
from acerto.sources import csv_files
from acerto.sources.archive import Snapshot, open_archive
from acerto.sources.csv_files import LARGE_FILE_SETTING
from acerto.sources.layouts import ERP_LINES
from acerto.sql_definitions import build_sql_definition
from tests.support import (
    to_multiset,
    connect_duckdb,
    read_all_files,
    corrupt_checksums,
    fetch_records,
    write_archive_dir,
)
from tests.worked_example import ERP_CSV, EXPECTED_RESULTS, build_snapshot_files

# Synthetic malformed CSV line with an extra field.
EXTRA_FIELD_LINE = b"ZOOM-9;9;9/9/2020;9,00;0,00;one field too many\n"


@cache
def expected_runs(data_dir):
    """Map each snapshot to its validation result and expected rows, using the SQL definitions.

    Snapshots that fail lenient validation have no rows.
    """
    connection = connect_duckdb(data_dir)
    connection.execute(
        f"CREATE TABLE lines AS {build_sql_definition('accepted_lines')}"
    )
    runs = {}
    for validation in fetch_records(
        connection.sql(build_sql_definition("snapshot_validation"))
    ):
        name, report_date = snapshot = Snapshot(
            validation["marketplace"], validation["report_date"]
        )
        for kind, layout in (("erp", ERP_LINES), (name, get_marketplace(name).layout)):
            columns = ", ".join(
                f"cells['{column}'] AS {column}" for column in layout.columns
            )
            connection.execute(f"""
                CREATE OR REPLACE VIEW {layout.table} AS
                SELECT {columns}, '' AS source_file, TIMESTAMP '2020-01-01' AS received_at
                FROM lines
                WHERE (marketplace, report_date, kind) = ('{name}', '{report_date}', '{kind}')
            """)
        rows = fetch_records(connection.sql(build_sql_definition(f"reconcile_{name}")))
        for row in rows:
            opened_date = row["opened_date"]
            row["report_date"] = report_date
            row["month_name"] = (
                MONTH_NAMES[opened_date.month - 1] if opened_date else "ERRO"
            )
            row["verdict"] = "IGUAL" if row["is_match"] else "DIFERENTE"
        runs[snapshot] = (validation, rows if validation["runs_lenient"] else [])
    return runs


def get_latest_date(runs, marketplace):
    return max(
        (report_date for name, report_date in runs if name == marketplace), default=None
    )


@pytest.mark.parametrize("marketplace", MARKETPLACE_NAMES)
def test_latest_snapshot_matches_sql_definition(spark, data_dir, marketplace):
    runs = expected_runs(data_dir)
    _, rows = runs.get((marketplace, get_latest_date(runs, marketplace)), (None, []))
    actual_df = jobs()[f"snapshot_job_{marketplace}"](spark, data_dir)
    assert all(sorted(row) == sorted(actual_df.columns) for row in rows)
    assert to_multiset(actual_df.collect()) == to_multiset(
        [row[name] for name in actual_df.columns] for row in rows
    )


def test_run_requests_are_processed_independently(spark, data_dir):
    runs, expected = expected_runs(data_dir), []
    for request_id, raw_name, raw_date, mode in (
        connect_duckdb(data_dir).table("run_requests").fetchall()
    ):
        name = raw_name and raw_name.strip().lower()
        report_date = (raw_date or "").strip() or get_latest_date(runs, name)
        if name == "other":
            report_date = report_date or "2020-01"
        lenient = (mode or "").strip().lower() == "ignorar"
        validation, rows = runs.get((name, report_date), (None, []))
        if name not in MARKETPLACE_NAMES:
            outcome = ("unknown_marketplace", None, None)
        elif not validation:
            outcome = ("no_snapshot", None, None)
        elif not validation["runs_lenient" if lenient else "runs_strict"]:
            outcome = ("failed", None, None)
        else:
            outcome = ("done", len(rows), sum(row["is_match"] for row in rows))
        expected.append((request_id, name, report_date, lenient, *outcome))
    assert to_multiset(
        run_requested_snapshots(spark, data_dir).collect()
    ) == to_multiset(expected)


def test_backfill_stores_and_catalogs_every_valid_snapshot(spark, data_dir, tmp_path):
    rows_by_output = defaultdict(list)
    for snapshot, (_, rows) in expected_runs(data_dir).items():
        for row in rows:
            rows_by_output[(*snapshot, row["month_name"], row["verdict"])].append(row)
    expected = [
        (
            *output_key,
            len(rows),
            sum(row["erp_key"] == row["feed_key"] for row in rows),
            sum(row["erp_total"] or 0 for row in rows),
        )
        for output_key, rows in rows_by_output.items()
    ]
    assert to_multiset(
        backfill_snapshots(spark, data_dir, str(tmp_path)).collect()
    ) == to_multiset(expected)
    catalog_df = output_catalog(spark, data_dir, str(tmp_path))
    metrics = catalog_df.drop("output_name", "location").collect()
    assert to_multiset(metrics) == to_multiset((*row[:5], row[6]) for row in expected)
    for output in catalog_df.collect():
        assert pq.read_table(tmp_path / output.location).num_rows == output.row_count


def test_merged_history_keeps_max_duplicate_count_across_snapshots(spark, data_dir):
    connection = connect_duckdb(data_dir)
    expected = []
    connection.execute(f"""
        CREATE TABLE lines AS FROM ({build_sql_definition("accepted_lines")})
        JOIN ({build_sql_definition("snapshot_validation")}) USING (marketplace, report_date)
        WHERE runs_lenient
    """)
    actual_df = reconcile_merged_archive(spark, data_dir)
    for name in MARKETPLACE_NAMES:
        for kind, layout in (("erp", ERP_LINES), (name, get_marketplace(name).layout)):
            columns = ", ".join(
                f"cells['{field.name if field.required else ''}'] AS {field.name}"
                for field in layout.fields
            )
            connection.execute(f"""
                CREATE OR REPLACE VIEW {layout.table} AS
                SELECT DISTINCT * EXCLUDE (report_date, copies), unnest(range(copies)) AS copy,
                    '' AS source_file, TIMESTAMP '2020-01-01' AS received_at
                FROM (
                    SELECT report_date, {columns}, count(*) AS copies FROM lines
                    WHERE (marketplace, kind) = ('{name}', '{kind}') GROUP BY ALL
                )
            """)
        rows = connection.sql(build_sql_definition("reconcile_all")).filter(
            f"marketplace = '{name}'"
        )
        expected += rows.select(*actual_df.columns).fetchall()
    assert to_multiset(actual_df.collect()) == to_multiset(expected)


def test_changes_between_consecutive_snapshots(spark, data_dir):
    verdicts = {}
    for snapshot, (validation, rows) in sorted(expected_runs(data_dir).items()):
        if validation["runs_lenient"]:
            order_verdicts = verdicts[snapshot] = {}
            for row in rows:
                key = row["feed_key"] if row["erp_key"] is None else row["erp_key"]
                order_verdicts[key] = min(
                    order_verdicts.get(key, "IGUAL"), row["verdict"]
                )
    expected = [
        (*current, key, previous.report_date, old.get(key), new.get(key))
        for (previous, old), (current, new) in itertools.pairwise(verdicts.items())
        if previous.marketplace == current.marketplace
        for key in old | new
        if old.get(key) != new.get(key)
    ]
    assert to_multiset(snapshot_changes(spark, data_dir).collect()) == to_multiset(
        expected
    )


@pytest.mark.parametrize("marketplace", MARKETPLACE_NAMES)
def test_worked_example(spark, tmp_path, marketplace):
    root = write_archive_dir(tmp_path, build_snapshot_files(marketplace))
    rows = reconcile_snapshot(spark, root, marketplace.upper()).collect()
    actual = [(row.erp_key, row.feed_key, row.month_name, row.verdict) for row in rows]
    assert to_multiset(actual) == to_multiset(EXPECTED_RESULTS[marketplace])
    partition_dirs = Path(root, marketplace, "2020-06-30", "resultado").glob(
        "*/month=*/verdict=*"
    )
    month_partitions = {
        "MARÇO": "03-MARCO",
        "MAIO": "05-MAIO",
        "JUNHO": "06-JUNHO",
        "ERRO": "ERRO",
    }
    assert {path.parts[-2:] for path in partition_dirs} == {
        (f"month={month_partitions[month]}", f"verdict={verdict}")
        for *_, month, verdict in actual
    }
    first_match = min(
        (row for row in rows if row.is_match), key=lambda row: row.feed_key
    ).asDict()
    expected_values = {
        "b2w": {
            "type_ajuste_prog_pontos": Decimal("-2.00"),
            "type_frete_b2w_entrega": -15,
        },
        "carrefour": {"commission_rate": 0.16, "commission_rate_with_freight": 0.1455},
        "colombo": {"commission_rate": 0.125, "type_comissao": Decimal("-12.50")},
        "viavarejo": {"channel": "SHOPTIME", "commission_original": Decimal("2.10")},
        "zoom": {"ledger_conferido": "S"},
    }
    assert expected_values[marketplace].items() <= first_match.items()


def test_rerun_overwrites_only_target_snapshot_and_only_on_success(spark, tmp_path):
    root = write_archive_dir(
        tmp_path, build_snapshot_files("b2w", "1") | build_snapshot_files("b2w", "2")
    )
    store = ResultStore(spark, root)
    latest = Snapshot("b2w", "2")
    backfill_snapshots(spark, root, root)
    older_snapshot_files = read_all_files(tmp_path / "b2w" / "1")
    files_before = read_all_files(store.folder(latest))

    updated_csv = ERP_CSV.replace(b"07/03/2020", b"07/04/2020") + EXTRA_FIELD_LINE
    write_archive_dir(
        root,
        build_snapshot_files("b2w", "2", updated_csv) | {"b2w/2/fup/empty.csv": b""},
    )
    with pytest.raises(InvalidInputError, match="faulty ERP files: 2"):
        reconcile_snapshot(spark, root, "b2w")
    assert read_all_files(store.folder(latest)) == files_before
    assert store.report("outcomes").first().reason == "faulty ERP files: 2"

    reconcile_snapshot(spark, root, "b2w", lenient=True)
    assert {row.month_name for row in store.read(latest).collect()} == {
        "ABRIL",
        "MAIO",
        "ERRO",
    }
    assert read_all_files(tmp_path / "b2w" / "1") == older_snapshot_files
    assert store.report("outcomes").select("row_count", "equal_rows").collect() == [
        (4, 1)
    ]
    assert [row.line_no for row in store.report("long_lines").collect()] == [18]
    assert store.report("faulty_files").count() == 2
    assert [row.erp_key for row in store.report("repeated_erp_keys").collect()] == [
        "502"
    ]
    goods_by_channel = dict(
        store.report("channel_totals").select("channel", "goods").collect()
    )
    assert (goods_by_channel["SUBMARINO"], goods_by_channel[""]) == (
        Decimal("1234.56"),
        7,
    )
    assert store.report("entry_types").count() == 3
    assert store.open("2-b2w-ABRIL-consolidado-DIFERENTE").first().erp_key == "103"
    assert store.open("1-b2w-MARÇO-consolidado-DIFERENTE").count() == 1
    with pytest.raises(NoPublishedOutputError):
        store.open("2-b2w-MARÇO-consolidado-DIFERENTE")


@pytest.mark.parametrize(
    ("marketplace", "kept"), [("b2w", "more_types"), ("zoom", "more_columns")]
)
def test_snapshot_succeeds_when_labels_exceed_pivot_limit(
    spark, settings, tmp_path, marketplace, kept
):
    settings("spark.sql.pivotMaxValues", "0")
    root = write_archive_dir(tmp_path, build_snapshot_files(marketplace))
    rows = reconcile_snapshot(spark, root, marketplace).collect()
    assert len(rows) == len(EXPECTED_RESULTS[marketplace])
    assert any(row[kept] for row in rows)


def test_unreadable_files_are_skipped_only_for_erp_in_lenient_mode(
    spark, settings, tmp_path
):
    settings(LARGE_FILE_SETTING, "100000")
    corrupt_files = {
        "zoom/1/fup/half way.csv": ERP_CSV + b"ZOOM-9;9;9/9/2020;9,00;0,00\n" * 20_000,
        "zoom/1/fup/small.csv": ERP_CSV,
        "zoom/1/fup/_hidden.csv": ERP_CSV,
        "zoom/2/marketplace/more.csv": b"unfinished",
    }
    root = write_archive_dir(
        tmp_path,
        build_snapshot_files("zoom", "1")
        | build_snapshot_files("zoom", "2")
        | corrupt_files,
    )
    for path, content in corrupt_files.items():
        corrupt_checksums(tmp_path / path, sound_bytes=len(content) // 2 - 512)
    store = ResultStore(spark, root)
    first, second = (
        run_archive(open_archive(spark, root), store).sort("report_date").collect()
    )
    assert (first.status, first.row_count) == ("done", len(EXPECTED_RESULTS["zoom"]))
    assert first.skipped_files == ["_hidden.csv", "half way.csv", "small.csv"]
    assert second.status == "failed" and "marketplace/more.csv" in second.reason
    assert [
        "Checksum" in row.error for row in store.report("faulty_files").collect()
    ] == [True] * 4
    files_before = read_all_files(tmp_path / "zoom")
    with pytest.raises(InvalidInputError, match="cannot open: fup/_hidden.csv"):
        reconcile_snapshot(spark, root, "zoom", "1")
    assert read_all_files(tmp_path / "zoom") == files_before


def test_small_unreadable_file_does_not_trigger_reparsing(spark, tmp_path, monkeypatch):
    root = write_archive_dir(
        tmp_path, build_snapshot_files("zoom", "1") | {"zoom/1/fup/late.csv": ERP_CSV}
    )
    # Simulate a checksum mismatch.
    corrupt_checksums(tmp_path / "zoom/1/fup/late.csv")
    read_records, calls = csv_files.read_records, []

    def spy_read_records(*args):
        calls.append(args)
        return read_records(*args)

    monkeypatch.setattr(csv_files, "read_records", spy_read_records)
    (run,) = run_archive(open_archive(spark, root), ResultStore(spark, root)).collect()
    assert (run.row_count, run.skipped_files) == (
        len(EXPECTED_RESULTS["zoom"]),
        ["late.csv"],
    )
    assert len(calls) == 1


def test_arguments_are_validated_before_any_write(spark, tmp_path):
    root = write_archive_dir(tmp_path, build_snapshot_files("zoom"))
    files_before = read_all_files(root)
    with pytest.raises(UnknownMarketplaceError):
        reconcile_snapshot(spark, root, "via varejo")
    with pytest.raises(NoSnapshotError):
        reconcile_snapshot(spark, root, "b2w")
    with pytest.raises(NoSnapshotError):
        reconcile_snapshot(spark, root, "zoom", "../zoom/2020-06-30")
    assert read_all_files(root) == files_before


def test_invalid_latest_snapshot_does_not_fall_back_to_older_snapshot(
    spark, tmp_path, caplog
):
    invalid_csv = ERP_CSV.replace(b"1.000,00", b"R$ 1000")
    files = build_snapshot_files("zoom", "1") | build_snapshot_files(
        "zoom", "2", invalid_csv
    )
    result_df = snapshot_job_zoom(
        spark, write_archive_dir(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert result_df.collect() == []
    assert "cycle_amount" in result_df.columns
    assert "unreadable values: 1" in caplog.text
    assert not (tmp_path / "out" / "zoom").exists()


def test_interrupted_backfill_reprocesses_only_unfinished_snapshot(
    spark, tmp_path, monkeypatch
):
    root = write_archive_dir(
        tmp_path / "in", build_snapshot_files("zoom") | build_snapshot_files("colombo")
    )
    output_dir = tmp_path / "out"
    write_dataset = datasets.write_dataset

    def fail_before_publishing_zoom(df, path, *options):
        write_dataset(df, path, *options)
        if "/zoom/" in path:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(datasets, "write_dataset", fail_before_publishing_zoom)
        backfill_snapshots(spark, root, str(output_dir))
    assert read_all_files(output_dir / "zoom")
    assert not ResultStore(spark, str(output_dir)).is_finished(
        Snapshot("zoom", "2020-06-30")
    )
    published_files = read_all_files(output_dir / "colombo")

    counts_df = (
        backfill_snapshots(spark, root, str(output_dir))
        .groupBy("marketplace")
        .sum("row_count")
    )
    assert dict(counts_df.collect()) == {"zoom": 5, "colombo": 2}
    assert read_all_files(output_dir / "colombo") == published_files


def test_backfill_runs_in_batches_and_cleans_up_checkpoints(spark, tmp_path):
    files = (
        {"colombo/1/fup/a.csv": ERP_CSV}
        | build_snapshot_files("zoom", "1")
        | build_snapshot_files("zoom", "2")
    )
    archive = open_archive(spark, write_archive_dir(tmp_path / "in", files))
    store = ResultStore(spark, str(tmp_path / "out"))
    counts_df = (
        backfill(archive, store, per_run=2).groupBy("report_date").sum("row_count")
    )
    assert dict(counts_df.collect()) == {"1": 5, "2": 5}
    assert len(store.runs().published()) == 2
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("acerto/run-*"))
