"""Build typed lines, invoices and control totals from the ERP export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.operators import erp
from acerto.plans.inputs import read_invoices
from acerto.plans.quality.values import report_unreadable
from acerto.sources.layouts import ERP_LINES
from acerto.sources.tables import read_erp
from acerto.workspace import resolve_output_folder


def erp_typed_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse every ERP line into typed columns, including its sales channel and order number.

    Unparseable values become null and are reported in `output_dir`; in strict mode the job fails.
    """
    return erp.parse_erp_lines(
        _read_and_validate_lines(spark, data_dir, output_dir, strict)
    ).select(
        "order_code",
        "channel",
        "erp_key",
        "invoice_no",
        "opened_date",
        "goods",
        "freight",
        "branch",
        F.col("received_at").cast("date").alias("received_date"),
    )


def erp_invoices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Aggregate ERP line items into invoices.

    Unparseable values become null and are reported in `output_dir`; in strict mode the job fails.
    """
    return erp.aggregate_invoices(
        _read_and_validate_lines(spark, data_dir, output_dir, strict)
    )


def channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ERP control totals for invoices, goods and freight by sales channel."""
    return erp.aggregate_channels(read_invoices(spark, data_dir))


def duplicate_erp_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order numbers shared by multiple invoices, which cause join fan-out in reconciliation."""
    return erp.find_duplicate_keys(read_invoices(spark, data_dir))


def _read_and_validate_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None, strict: bool
) -> DataFrame:
    raw = read_erp(spark, data_dir)
    report_unreadable(
        {ERP_LINES: raw}, resolve_output_folder(spark, output_dir, "unreadable"), strict
    )
    return raw
