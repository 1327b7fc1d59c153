"""Test that per-order aggregations scale task count with input size without changing results."""

import re

import pytest

from acerto.catalog import jobs
from acerto.operators.workload import ROWS_PER_TASK_SETTING
from acerto.plans.inputs import read_workload
from acerto.sources.tables import read_erp
from tests.support import assert_same_rows, run_reference_query, write_tables

SIZED_JOBS = [
    "match_rule_comparison",
    "channel_summary",
    "coverage_summary",
    "control_totals",
    "order_balances",
]


@pytest.mark.parametrize("job", SIZED_JOBS)
def test_partition_count_scales_with_row_count(
    spark, settings, sample_dir, capsys, job
):
    min_partitions = 2 * spark.sparkContext.defaultParallelism
    settings(
        ROWS_PER_TASK_SETTING,
        str(read_erp(spark, sample_dir).count() // min_partitions),
    )
    assert read_workload(spark, sample_dir).crowded
    result_df = jobs()[job](spark, sample_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    partition_counts = dict(
        re.findall(r"hashpartitioning\((\w+)#.*, (\d+)\), REPARTITION_BY_NUM", plan)
    )
    assert set(partition_counts) == {"order_code", "order_key"}
    assert min(map(int, partition_counts.values())) >= min_partitions
    assert_same_rows(result_df, run_reference_query(sample_dir, job))


def test_only_bucket_with_hot_order_key_is_flagged_as_skewed(spark, settings, tmp_path):
    settings(ROWS_PER_TASK_SETTING, "40")
    codes = [f"ZOOM-{number}" for number in range(500)] + [
        "CARREFOUR-7-A",
        "CARREFOUR-7-B",
    ] * 50
    data_dir = write_tables(
        tmp_path, erp_lines=[{"order_code": code} for code in codes]
    )
    workload = read_workload(spark, data_dir)
    assert workload.tasks == max(15, spark.sparkContext.defaultParallelism)
    assert len(workload.crowded) == 1
