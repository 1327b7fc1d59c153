"""Detect changes in order verdicts between consecutive snapshots."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.labels import verdict
from acerto.marketplaces import MARKETPLACES
from acerto.operators.erp import aggregate_invoices
from acerto.operators.frames import create_literal_df
from acerto.operators.reconcile import aggregate_reconciliation
from acerto.operators.validation import check_snapshots
from acerto.operators.workload import measure_workload
from acerto.sources.archive import (
    SNAPSHOT,
    Snapshot,
    is_in_snapshots,
    is_input_file,
    open_archive,
)
from acerto.sources.csv_files import select_accepted_rows, read_records
from acerto.sources.layouts import ERP_LINES
from acerto.workspace import scratch_space, staged

_ERP_LAYOUT = ERP_LINES.without_optional_fields()
_LEDGER_LAYOUTS = {
    market: market.layout.without_optional_fields() for market in MARKETPLACES
}


def compute_order_verdicts(records_df: DataFrame) -> DataFrame:
    """Compute each order's verdict per snapshot: equal only if all its reconciled rows match."""
    erp_lines_df = select_accepted_rows(records_df, _ERP_LAYOUT)
    ledgers = {
        market: select_accepted_rows(records_df, layout)
        for market, layout in _LEDGER_LAYOUTS.items()
    }
    workload = measure_workload(erp_lines_df, ledgers)
    invoices_df = aggregate_invoices(erp_lines_df, SNAPSHOT, tasks=workload.tasks)
    return aggregate_reconciliation(
        invoices_df, ledgers, scope=["report_date"], workload=workload
    ).select(
        *SNAPSHOT, "order_key", verdict(F.col("different_rows") == 0).alias("verdict")
    )


def compare_snapshots(records_df: DataFrame) -> DataFrame:
    """Return the orders whose verdict changed between consecutive valid snapshots."""
    valid_snapshots_df = (
        check_snapshots(records_df).filter("runs_lenient").select(*SNAPSHOT)
    )
    snapshots = sorted(Snapshot(*row) for row in valid_snapshots_df.collect())
    # A snapshot is the new side of one comparison and the old side of the next.
    snapshot_pairs_df = create_literal_df(
        records_df.sparkSession,
        [
            (*snapshot, old.report_date, new.report_date)
            for old, new in pairwise(snapshots)
            if old.marketplace == new.marketplace
            for snapshot in (old, new)
        ],
        "marketplace string, report_date string, previous_date string, later_date string",
    )
    is_old = F.col("report_date") == F.col("previous_date")
    return (
        compute_order_verdicts(records_df.filter(is_in_snapshots(snapshots)))
        .join(F.broadcast(snapshot_pairs_df), list(SNAPSHOT))
        .groupBy("marketplace", "later_date", "order_key", "previous_date")
        .agg(
            F.max(F.when(is_old, F.col("verdict"))).alias("old_verdict"),
            F.max(F.when(~is_old, F.col("verdict"))).alias("new_verdict"),
        )
        .filter(~F.col("old_verdict").eqNullSafe(F.col("new_verdict")))
        .withColumnRenamed("later_date", "report_date")
    )


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Report orders added, removed, resolved or regressed since the previous valid snapshot."""
    files_df = open_archive(spark, root).files().filter(is_input_file())
    layouts = (_ERP_LAYOUT, *_LEDGER_LAYOUTS.values())
    with scratch_space(spark, "changes") as scratch:
        records_df = scratch.staged(
            read_records(files_df, layouts), "records", ["table"]
        )
        return staged(compare_snapshots(records_df), "changes")
