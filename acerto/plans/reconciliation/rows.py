"""Row-level reconciliation: one row per invoice/ledger order pair and one per unmatched record."""

from pyspark.sql import DataFrame, SparkSession

from acerto.marketplaces import B2W, CARREFOUR, COLOMBO, VIAVAREJO, ZOOM, Marketplace
from acerto.operators.erp import aggregate_invoices
from acerto.operators.ledgers import ledger_orders
from acerto.operators.reconcile import prefilter_erp_lines, reconcile, reconcile_ledgers
from acerto.plans.inputs import read_invoices
from acerto.sources.tables import read_erp, read_ledgers, read_rows


def reconcile_marketplace(
    spark: SparkSession,
    data_dir: str,
    market: Marketplace,
    strip_erp_suffix: bool = False,
) -> DataFrame:
    """Reconcile one marketplace's ledger table against the ERP table."""
    erp_lines_df = read_erp(spark, data_dir)
    ledger_df = read_rows(spark, data_dir, market.layout)
    if not strip_erp_suffix:
        erp_lines_df = prefilter_erp_lines(erp_lines_df, ledger_df, market)
    return reconcile(
        aggregate_invoices(erp_lines_df),
        ledger_orders(ledger_df, market),
        market,
        strip_erp_suffix,
    )


def reconcile_b2w(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each B2W order's reported sale against the invoiced goods plus freight."""
    return reconcile_marketplace(spark, data_dir, B2W)


def reconcile_carrefour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each Carrefour order's goods and freight separately against the invoice."""
    return reconcile_marketplace(spark, data_dir, CARREFOUR)


def reconcile_carrefour_without_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Carrefour with ERP key suffixes stripped, so sub-order `202-A` joins to `202`."""
    return reconcile_marketplace(spark, data_dir, CARREFOUR, strip_erp_suffix=True)


def reconcile_colombo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sum of each Colombo delivery's instalments against the invoice total."""
    return reconcile_marketplace(spark, data_dir, COLOMBO)


def reconcile_viavarejo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each Via Varejo order's net amount against the invoice total, ignoring sign."""
    return reconcile_marketplace(spark, data_dir, VIAVAREJO)


def reconcile_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each Zoom ledger row's cycle amount against the invoice total."""
    return reconcile_marketplace(spark, data_dir, ZOOM)


def reconcile_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all five marketplaces into one table, flagging rows missing from either side."""
    return reconcile_ledgers(
        read_invoices(spark, data_dir), read_ledgers(spark, data_dir)
    )
