"""Export reconciled rows as one output per marketplace and month, with a manifest."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.concurrency import run_concurrently
from acerto.marketplaces import MARKETPLACE_NAMES, Marketplace
from acerto.operators.erp import aggregate_invoices
from acerto.operators.frames import union_by_name
from acerto.operators.ledgers import ledger_orders
from acerto.operators.reconcile import reconcile
from acerto.plans.reconciliation.rows import reconcile_all
from acerto.sinks.results import ResultStore
from acerto.sources.archive import Snapshot
from acerto.sources.tables import Ledgers
from acerto.workspace import resolve_output_folder

REPORT_DATE = "2020-07-15"


def export_marketplaces(
    erp_lines: DataFrame,
    ledgers: Ledgers,
    store: ResultStore,
    report_date: str = REPORT_DATE,
) -> None:
    """Reconcile and store only the given ledgers, for example after the ERP export is corrected.

    All their existing outputs for the report date are overwritten; other marketplaces keep theirs.
    """

    def export(market: Marketplace) -> None:
        orders = ledger_orders(ledgers[market], market)
        reconciled = reconcile(aggregate_invoices(erp_lines), orders, market)
        store.replace(Snapshot(market.name, report_date), reconciled)

    run_concurrently(store.spark, [partial(export, market) for market in ledgers])


def stored_rows(
    store: ResultStore, marketplaces: Sequence[str], report_date: str = REPORT_DATE
) -> DataFrame:
    """Read the current results of the given marketplaces for one report date."""
    return union_by_name(
        store.read(Snapshot(name, report_date)).withColumn("marketplace", F.lit(name))
        for name in marketplaces
    )


def export_monthly_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: str = REPORT_DATE,
) -> DataFrame:
    """Write one output per marketplace, month name and verdict, and return their manifest."""
    store = ResultStore(spark, resolve_output_folder(spark, output_dir, "results"))
    metric_cols = ["row_count", "erp_total", "feed_total"]
    manifest = _export_all(store, data_dir, report_date)
    return manifest.select(
        "marketplace", "month_name", "verdict", "output_name", *metric_cols
    )


def export_monthly_combined(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: str = REPORT_DATE,
) -> DataFrame:
    """Write one output per marketplace and month name, with all verdicts; return their manifest."""
    store = ResultStore(
        spark,
        resolve_output_folder(spark, output_dir, "results"),
        split_by_verdict=False,
    )
    metric_cols = ["row_count", "equal_rows", "first_date", "last_date"]
    manifest = _export_all(store, data_dir, report_date)
    return manifest.select("marketplace", "month_name", "output_name", *metric_cols)


def _export_all(store: ResultStore, data_dir: str, report_date: str) -> DataFrame:
    """Store all marketplaces' results and return their catalog entries."""
    store.replace_together(
        MARKETPLACE_NAMES, report_date, reconcile_all(store.spark, data_dir)
    )
    return store.catalog(Snapshot(name, report_date) for name in MARKETPLACE_NAMES)
