"""Export a sorted worklist for investigating reconciliation discrepancies."""

from pyspark.sql import DataFrame, SparkSession

from acerto.marketplaces import B2W, Marketplace
from acerto.operators.erp import INVOICE_KEY
from acerto.operators.ordered import with_row_number
from acerto.operators.reconcile import with_presence_flags
from acerto.plans.reconciliation.rows import reconcile_b2w
from acerto.sinks.datasets import publish
from acerto.workspace import resolve_output_folder

_PRIORITY_COLUMNS = ("is_match", "missing_in_erp", "missing_in_feed")


def write_worklist(
    reconciled: DataFrame, market: Marketplace, folder: str
) -> DataFrame:
    """Write reconciled rows as TSV with row numbers, and return the stored rows.

    Mismatched pairs come first, then unpaired invoices, unpaired ledger orders and matches. The
    sort order holds within each file and across files ordered by name.
    """
    sort_cols = [*_PRIORITY_COLUMNS, *INVOICE_KEY, *market.grain]
    numbered = with_row_number(with_presence_flags(reconciled), sort_cols, "row_no")
    return publish(numbered.sortWithinPartitions("row_no"), folder, file_format="tsv")


def triage_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the B2W reconciliation as a worklist with discrepancies first."""
    folder = resolve_output_folder(spark, output_dir, "worklist")
    return write_worklist(reconcile_b2w(spark, data_dir), B2W, folder).select(
        "row_no", *INVOICE_KEY, *B2W.grain, "erp_total", "sale", *_PRIORITY_COLUMNS
    )
