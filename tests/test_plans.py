"""Tests for the physical plan properties that jobs rely on to scale to large inputs."""

import re

import pytest

from acerto.catalog import jobs
from acerto.sources.archive import open_archive
from acerto.sources.csv_files import LARGE_FILE_SETTING, read_records
from tests.support import build_report_file_rows, write_tables, write_archive_dir
from tests.worked_example import build_snapshot_files

ROW_LEVEL_JOBS = (
    "reconcile_b2w",
    "reconcile_all",
    "order_balances",
    "order_status_history",
)
SUMMARY_JOBS = (
    "channel_summary",
    "control_totals",
    "coverage_summary",
    "match_rule_comparison",
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("job", [*ROW_LEVEL_JOBS, *SUMMARY_JOBS])
def test_jobs_avoid_python_udfs_and_prune_free_text_columns(
    spark, sample_dir, plan_of, job
):
    plan = plan_of(jobs()[job](spark, sample_dir))
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", " ".join(extract_plan_operators(plan))
    )
    assert "IsNotNull(invoice_no)" in plan
    assert "remark" not in plan
    if job in SUMMARY_JOBS:
        assert not any(
            operator.endswith("Join") for operator in extract_plan_operators(plan)
        )


def test_filtered_date_column_is_parsed_only_once(spark, sample_dir, plan_of):
    assert (
        plan_of(jobs()["channel_totals"](spark, sample_dir)).count("RLIKE(opened_date")
        == 1
    )


def test_skewed_key_detection_does_not_rescan_exports(spark, sample_dir, plan_of):
    df = jobs()["reconcile_b2w"](spark, sample_dir)
    df.collect()
    executed_plan = plan_of(df).partition("== Initial Plan ==")[0]
    assert "ReusedExchange" in executed_plan
    assert executed_plan.count("Scan parquet") <= 2


def test_unrelated_order_lines_are_filtered_before_invoice_aggregation(
    spark, sample_dir, plan_of
):
    operators = extract_plan_operators(
        plan_of(jobs()["reconcile_viavarejo"](spark, sample_dir))
    )
    assert operators.index("BroadcastHashJoin") < operators.index("HashAggregate")


def shuffled(plan):
    return " ".join(re.findall(r"\) Exchange\nInput .*", plan))


def test_small_file_contents_are_not_shuffled(spark, tmp_path, plan_of):
    archive_dir = write_archive_dir(tmp_path / "tree", build_snapshot_files("zoom"))
    table_dir = write_tables(
        tmp_path / "table",
        report_files=build_report_file_rows(build_snapshot_files("zoom")),
    )
    for root in (archive_dir, table_dir):
        plan = plan_of(read_records(open_archive(spark, root).files()))
        assert not re.search(r"\b(content|lines?|block)#", shuffled(plan))


def test_large_file_reads_respect_auto_broadcast_threshold(
    spark, settings, tmp_path, plan_of, monkeypatch
):
    settings(LARGE_FILE_SETTING, "10")
    archive = open_archive(
        spark, write_archive_dir(tmp_path, build_snapshot_files("zoom"))
    )
    for driver_method in ("inputFiles", "collect"):
        monkeypatch.setattr(type(spark.range(0)), driver_method, None)
    assert "value#" not in shuffled(plan_of(read_records(archive.files())))
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "Broadcast" not in plan_of(read_records(archive.files()))


def test_duplicate_detection_scans_once_without_shuffling_remarks(
    spark, sample_dir, plan_of
):
    plan = plan_of(jobs()["resent_rows"](spark, sample_dir))
    assert extract_plan_operators(plan).count("Scan") == 6
    assert "remark" not in shuffled(plan)
