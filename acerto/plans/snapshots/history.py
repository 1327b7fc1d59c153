"""Merge each marketplace's overlapping snapshots into a single history.

Rows have no primary key, and two distinct items can have identical values. The merge is therefore
a multiset union that keeps each row's maximum count in any one snapshot. Duplicates within a
snapshot are preserved, overlap between snapshots is deduplicated, and rows missing from later
snapshots are retained.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.concurrency import run_concurrently
from acerto.marketplaces import MARKETPLACES
from acerto.operators.erp import aggregate_invoices
from acerto.operators.joins import ROWS_PER_CELL
from acerto.operators.reconcile import reconcile_ledgers
from acerto.operators.validation import check_snapshots, describe_blocking_errors
from acerto.sinks.datasets import publish
from acerto.sources.archive import Snapshot, is_in_snapshots, open_archive
from acerto.sources.csv_files import select_accepted_rows, read_records
from acerto.sources.layouts import ERP_LINES, LAYOUTS, Layout
from acerto.workspace import resolve_output_folder, scratch_space

_LAYOUTS = tuple(layout.without_optional_fields() for layout in LAYOUTS)

_log = logging.getLogger(__name__)


def merge_snapshots(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Merge raw rows into a history per marketplace, keeping each row's earliest source file."""
    key_cols = ["marketplace", *layout.columns]
    copies = F.col("copies")
    arrival = F.struct("received_at", "source_file")
    chunk_size = F.least(copies - F.col("done"), F.lit(ROWS_PER_CELL))
    return (
        raw_df.groupBy(*key_cols, "report_date")
        .agg(F.count("*").alias("copies"), F.min(arrival).alias("first"))
        .groupBy(*key_cols)
        .agg(F.max(copies).alias("copies"), F.min("first").alias("first"))
        # Expand heavily duplicated rows in chunks across several tasks to avoid skew.
        .withColumn(
            "done", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(ROWS_PER_CELL)))
        )
        .repartition(*key_cols, "done")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .select(*key_cols, "first.source_file", "first.received_at")
    )


def reconcile_merged_archive(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each marketplace's full history, merged from all of its valid snapshots.

    Each history is published under its table name. Validation results for all snapshots, including
    skipped ones, are published as `snapshots`.
    """
    output_path = resolve_output_folder(spark, output_dir, "history")
    archive = open_archive(spark, root)
    with scratch_space(spark, "history") as scratch:
        records_df = read_records(archive.files(archive.known_snapshots()), _LAYOUTS)
        records_df = scratch.staged(records_df, "records", ["table"])
        valid_snapshots = []
        for check in publish(
            check_snapshots(records_df, _LAYOUTS), f"{output_path}/snapshots"
        ).collect():
            snapshot = Snapshot(check.marketplace, check.report_date)
            if check.runs_lenient:
                valid_snapshots.append(snapshot)
            else:
                _log.warning(
                    "%s is left out (%s)",
                    snapshot,
                    describe_blocking_errors(check, lenient=True),
                )

        def merge_and_publish(layout: Layout) -> tuple[str, DataFrame]:
            merged_df = merge_snapshots(
                select_accepted_rows(
                    records_df.filter(is_in_snapshots(valid_snapshots)), layout
                ),
                layout,
            )
            return layout.table, publish(
                merged_df, f"{output_path}/{layout.table}", ["marketplace"]
            )

        history_by_table = dict(
            run_concurrently(
                spark, [partial(merge_and_publish, layout) for layout in _LAYOUTS]
            )
        )
    invoices_df = aggregate_invoices(history_by_table[ERP_LINES.table], ["marketplace"])
    return reconcile_ledgers(
        invoices_df,
        {market: history_by_table[market.layout.table] for market in MARKETPLACES},
    )
