"""Tests for the command-line interface."""

from datetime import date
from decimal import Decimal

import pytest

from acerto.catalog import jobs, parse_options
from acerto.cli import main
from acerto.sinks.datasets import read_dataset
from acerto.sources.layouts import ZOOM_LEDGER
from acerto.streaming.intake import RawTables
from tests.support import write_archive_dir
from tests.worked_example import ERP_CSV, build_snapshot_files

pytestmark = pytest.mark.usefixtures("spark")


def test_reconcile_writes_snapshot_results_as_csv(tmp_path, capsys):
    root = write_archive_dir(
        tmp_path, build_snapshot_files("zoom") | {"zoom/2020-06-30/fup/empty.csv": b""}
    )
    assert main(["reconcile", root, "Zoom"]) == 1
    assert main(["backfill", root]) == 0
    assert (
        main(["reconcile", root, "Zoom", "--lenient", "--combined", "--format", "csv"])
        == 0
    )
    (may_csv,) = tmp_path.glob("zoom/2020-06-30/resultado/*/month=05-MAIO/*.csv")
    assert len(may_csv.read_text(encoding="utf-8").splitlines()) == 5
    assert main(["outputs", root]) == 0
    assert may_csv.parent.relative_to(root).as_posix() in capsys.readouterr().out
    assert main(["outputs", root, "2020-06-30-zoom-MAIO-consolidado"]) == 0
    assert main(["outputs", root, "2020-06-30-zoom-MAIO-consolidado-IGUAL"]) == 1
    capsys.readouterr()
    assert main(["superseded", root]) == 0
    (superseded,) = capsys.readouterr().out.splitlines()
    assert superseded.startswith(f"{root}/zoom/2020-06-30/resultado/0000000001-")


def test_rejected_run_reports_malformed_values(tmp_path, capsys):
    # The malformed amount is synthetic.
    root = write_archive_dir(
        tmp_path,
        build_snapshot_files("zoom", erp=ERP_CSV.replace(b"1.000,00", b"R$ 1000")),
    )
    assert main(["reconcile", root, "zoom", "--lenient"]) == 1
    assert main(["report", root, "unreadable_values"]) == 0
    assert "export.csv|goods|R$1000|1|" in capsys.readouterr().out.replace(" ", "")
    assert main(["report", root, "entry_types"]) == 1


def test_intake_ingests_new_files(spark, tmp_path):
    root = write_archive_dir(tmp_path / "in", build_snapshot_files("zoom"))
    raw_dir = str(tmp_path / "raw")
    assert main(["intake", root, raw_dir]) == 0
    assert RawTables(spark, raw_dir).rows(ZOOM_LEDGER).count() == 5


def test_job_runs_on_unpacked_snapshot(spark, tmp_path):
    root = write_archive_dir(tmp_path / "in", build_snapshot_files("b2w"))
    tables_dir = str(tmp_path / "tables")
    assert main(["unpack", root, "b2w", tables_dir]) == 0
    assert (
        main(["run", "amount_mismatches", tables_dir, "--save", str(tmp_path / "out")])
        == 0
    )
    assert [
        row.erp_key for row in read_dataset(spark, str(tmp_path / "out")).collect()
    ] == ["102"]


def test_jobs_are_listed_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"reconcile_all", "stream_overdue_orders", "validate_snapshots"} <= set(
        listed_jobs
    )
    assert "read_invoices" not in listed_jobs


@pytest.mark.parametrize(
    ("job", "name", "text", "value"),
    [
        ("open_items_aging", "closing_date", "2021-01-31", date(2021, 1, 31)),
        ("erp_invoices", "strict", "False", False),
        ("erp_invoices", "output_dir", "a=b", "a=b"),
        ("commission_tiers", "tiers", "3", 3),
        ("write_off_thresholds", "thresholds", "0.10,2", [Decimal("0.10"), Decimal(2)]),
    ],
)
def test_options_are_parsed_to_declared_types(job, name, text, value):
    assert parse_options(jobs()[job], {name: text}) == {name: value}


@pytest.mark.parametrize("setting", ["interval=much", "interval", "size=5"])
def test_invalid_option_is_rejected_before_job_starts(setting, caplog):
    assert main(["run", "audit_sample", "nowhere", "--set", setting]) == 1
    assert "interval" in caplog.text
