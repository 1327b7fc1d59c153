"""Reconcile a single snapshot, a queue of snapshot requests, or the whole archive."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.errors import InvalidInputError, NoSnapshotError
from acerto.functions.forms import strip_white_space
from acerto.functions.money import grand_total, or_zero
from acerto.marketplaces import (
    B2W,
    CARREFOUR,
    COLOMBO,
    MARKETPLACE_NAMES,
    VIAVAREJO,
    ZOOM,
    Marketplace,
    get_marketplace,
)
from acerto.operators.erp import aggregate_invoices
from acerto.operators.frames import create_literal_df, create_empty_df, union_by_name
from acerto.operators.ledgers import ledger_orders
from acerto.operators.reconcile import is_paired
from acerto.plans.snapshots.runner import (
    FAILED,
    Request,
    outcomes_to_dataframe,
    run_snapshots,
)
from acerto.sinks.results import ResultStore
from acerto.sources.archive import (
    ERP_FOLDER,
    SNAPSHOT,
    Archive,
    Snapshot,
    is_in_snapshots,
    get_latest_snapshots,
    open_archive,
)
from acerto.sources.layouts import ERP_LINES
from acerto.sources.tables import read_run_requests
from acerto.workspace import resolve_output_folder

# User-supplied keyword that enables lenient mode, which skips invalid ERP lines and files.
LENIENT_KEYWORD = "ignorar"

# Number of snapshots parsed per backfill batch. Limits the work lost if the job is interrupted.
SNAPSHOTS_PER_RUN = 16

_FAULT_SCHEMA = ", ".join(
    f"{name} string" for name in (*SNAPSHOT, "folder", "file_name", "error")
)

_log = logging.getLogger(__name__)


def reconcile_snapshot(
    spark: SparkSession,
    root: str,
    marketplace: str,
    report_date: str | None = None,
    lenient: bool = False,
    store: ResultStore | None = None,
) -> DataFrame:
    """Reconcile one snapshot, overwrite its results, and return them with their `report_date`.

    Args:
        spark: The Spark session.
        root: The archive root: a directory tree, or a directory with a `report_files` table.
        marketplace: The marketplace name, case-insensitive.
        report_date: The snapshot name. Defaults to the last in sort order.
        lenient: Whether to skip invalid ERP lines and files rather than fail.
        store: The result location and format. Defaults to Parquet under the archive root.

    Raises:
        UnknownMarketplaceError: If the marketplace is unknown. Raised before any file access.
        NoSnapshotError: If the snapshot is not found. Raised before any file is read.
        InvalidInputError: If validation fails. Raised before existing results are modified.
    """
    market = get_marketplace(marketplace)
    archive = open_archive(spark, root)
    snapshot = archive.choose(market, report_date)
    store = store or ResultStore(spark, root)
    (outcome,) = run_snapshots(archive, store, [Request(snapshot, lenient)]).values()
    if outcome.status == FAILED:
        raise outcome.error or InvalidInputError(
            f"{snapshot} cannot run ({outcome.reason})"
        )
    return store.read(snapshot).withColumn("report_date", F.lit(snapshot.report_date))


def snapshot_job_b2w(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the latest B2W snapshot, from CSV files to results by month and verdict."""
    return _run_latest(spark, root, B2W, output_dir)


def snapshot_job_carrefour(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the latest Carrefour snapshot, from CSV files to results by month and verdict."""
    return _run_latest(spark, root, CARREFOUR, output_dir)


def snapshot_job_colombo(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the latest Colombo snapshot, from CSV files to results by month and verdict."""
    return _run_latest(spark, root, COLOMBO, output_dir)


def snapshot_job_viavarejo(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the latest Via Varejo snapshot, from CSV files to results by month and verdict."""
    return _run_latest(spark, root, VIAVAREJO, output_dir)


def snapshot_job_zoom(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the latest Zoom snapshot, from CSV files to results by month and verdict."""
    return _run_latest(spark, root, ZOOM, output_dir)


def process_requests(
    requests_df: DataFrame, archive: Archive, store: ResultStore
) -> DataFrame:
    """Normalize and run user-submitted requests, returning each with its `status` and row counts.

    The status is `unknown_marketplace`, `no_snapshot`, `failed` or `done`. Failure reasons are
    logged and written to the run's `outcomes` report.
    """
    snapshots = archive.snapshots()
    latest_df = create_literal_df(
        archive.spark,
        list(get_latest_snapshots(snapshots).values()),
        "marketplace string, latest string",
    )
    requested_date = F.nullif(strip_white_space(F.col("report_date")), F.lit(""))
    mode = F.lower(strip_white_space(F.col("bad_lines")))
    resolved_df = (
        requests_df.withColumn(
            "marketplace", F.lower(strip_white_space(F.col("marketplace")))
        )
        .join(latest_df, "marketplace", "left")
        .select(
            "request_id",
            "marketplace",
            F.coalesce(requested_date, "latest").alias("report_date"),
            mode.eqNullSafe(LENIENT_KEYWORD).alias("lenient"),
        )
    )
    is_known_marketplace = F.col("marketplace").isin(*MARKETPLACE_NAMES)
    # Safe to collect at any queue size: deduplication leaves at most two runs per snapshot.
    distinct_requests_df = (
        resolved_df.filter(is_known_marketplace & is_in_snapshots(snapshots))
        .select(*SNAPSHOT, "lenient")
        .distinct()
    )
    run_requests = [
        Request(Snapshot(marketplace, report_date), lenient)
        for marketplace, report_date, lenient in distinct_requests_df.collect()
    ]
    outcomes_df = outcomes_to_dataframe(
        archive.spark, run_snapshots(archive, store, sorted(run_requests))
    )
    fallback_status = F.when(is_known_marketplace, "no_snapshot").otherwise(
        "unknown_marketplace"
    )
    return resolved_df.join(outcomes_df, [*SNAPSHOT, "lenient"], "left").select(
        *resolved_df.columns,
        F.coalesce("status", fallback_status).alias("status"),
        "row_count",
        "equal_rows",
    )


def run_requested_snapshots(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Run every request in the `run_requests` table and return the outcome of each."""
    store = ResultStore(spark, resolve_output_folder(spark, output_dir, "results"))
    return process_requests(
        read_run_requests(spark, root), open_archive(spark, root), store
    )


def backfill(
    archive: Archive, store: ResultStore, per_run: int = SNAPSHOTS_PER_RUN
) -> DataFrame:
    """Run every unfinished snapshot in lenient mode, then summarise all stored results.

    Each snapshot is marked finished as soon as its results are complete, so an interrupted backfill
    resumes where it left off when restarted with the same store.
    """
    snapshots = archive.known_snapshots()
    pending = [
        Request(snapshot, lenient=True)
        for snapshot in snapshots
        if not store.is_finished(snapshot)
    ]
    outcomes = {}
    for start in range(0, len(pending), per_run):
        outcomes |= run_snapshots(archive, store, pending[start : start + per_run])
    for outcome in outcomes.values():
        if outcome.error:
            raise outcome.error
    return summarise_results(store, snapshots)


def summarise_results(store: ResultStore, snapshots: Iterable[Snapshot]) -> DataFrame:
    """Return stored row counts and invoice totals per finished snapshot, month and verdict."""
    result_dfs = [
        store.read(snapshot).select(
            *[F.lit(value).alias(name) for name, value in snapshot._asdict().items()],
            "month_name",
            "verdict",
            is_paired().alias("is_paired"),
            "erp_total",
        )
        for snapshot in snapshots
        if store.is_finished(snapshot)
    ]
    empty_df = create_empty_df(
        store.spark,
        "marketplace string, report_date string, month_name string, verdict string, "
        "is_paired boolean, erp_total decimal(18,2)",
    )
    return (
        union_by_name([empty_df, *result_dfs])
        .groupBy(*SNAPSHOT, "month_name", "verdict")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_paired").alias("paired_rows"),
            grand_total("erp_total").alias("erp_total"),
        )
    )


def backfill_snapshots(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the whole archive. Pass the same `output_dir` to resume an interrupted run."""
    store = ResultStore(spark, resolve_output_folder(spark, output_dir, "results"))
    return backfill(open_archive(spark, root), store)


def output_catalog(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the whole archive and return each output's name and location.

    The `location` is relative to `output_dir`; `ResultStore.open` takes just the name.
    """
    store = ResultStore(spark, resolve_output_folder(spark, output_dir, "results"))
    backfill(open_archive(spark, root), store)
    return store.catalog().select(
        "output_name",
        *SNAPSHOT,
        "month_name",
        "verdict",
        "location",
        "row_count",
        "erp_total",
    )


def run_archive(
    archive: Archive, store: ResultStore, lenient: bool = True
) -> DataFrame:
    """Reprocess every snapshot and return its outcome and invoice total.

    `skipped_files` lists the snapshot's ERP files that could not be opened. Their errors are in the
    run's `faulty_files` report. An unopenable ERP file fails a strict run; an unopenable ledger
    file fails any run.
    """
    spark = archive.spark
    snapshots = archive.known_snapshots()
    outcomes = run_snapshots(
        archive, store, [Request(snapshot, lenient) for snapshot in snapshots]
    )
    totals_df = (
        store.catalog(snapshots)
        .groupBy(*SNAPSHOT)
        .agg(F.sum("erp_total").alias("erp_total"))
    )
    file_errors_df = (
        store.report("faulty_files")
        if outcomes
        else create_empty_df(spark, _FAULT_SCHEMA)
    )
    skipped_files_df = (
        file_errors_df.filter(
            F.col("error").isNotNull() & (F.col("folder") == ERP_FOLDER)
        )
        .groupBy(*SNAPSHOT)
        .agg(F.sort_array(F.collect_list("file_name")).alias("skipped_files"))
    )
    return (
        outcomes_to_dataframe(spark, outcomes)
        .join(totals_df, list(SNAPSHOT), "left")
        .join(skipped_files_df, list(SNAPSHOT), "left")
        .withColumn(
            "erp_total", F.when(F.col("status") != FAILED, or_zero("erp_total"))
        )
    )


def _run_latest(
    spark: SparkSession, root: str, market: Marketplace, output_dir: str | None
) -> DataFrame:
    """Reconcile the latest snapshot in lenient mode for a scheduled job.

    Missing or invalid input is logged and yields an empty DataFrame instead of raising. Only the
    columns common to all snapshots are returned, so the schema is stable.
    """
    label_schema = (
        "report_date string, month_name string, verdict string, is_match boolean"
    )
    empty_invoices_df = aggregate_invoices(create_empty_df(spark, ERP_LINES.schema))
    empty_orders_df = ledger_orders(
        create_empty_df(spark, market.layout.schema), market
    )
    store = ResultStore(spark, resolve_output_folder(spark, output_dir, "results"))
    try:
        result_df = reconcile_snapshot(
            spark, root, market.name, lenient=True, store=store
        )
    except (NoSnapshotError, InvalidInputError) as exc:
        _log.error("no results were written: %s", exc)
        result_df = union_by_name(
            [empty_invoices_df, empty_orders_df, create_empty_df(spark, label_schema)]
        )
    return result_df.select(
        "report_date",
        "month_name",
        "verdict",
        *empty_invoices_df.columns,
        *empty_orders_df.columns,
        "is_match",
    )
