"""Readers for the prepared input tables that many jobs share. They do not write any reports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from acerto.marketplaces import MARKETPLACES, Marketplace
from acerto.operators.balances import compute_order_balances
from acerto.operators.conversion import row_amount
from acerto.operators.erp import get_invoiced_lines, aggregate_invoices
from acerto.operators.ledgers import ledger_orders, union_ledger_entries
from acerto.operators.workload import Workload, measure_workload
from acerto.sources.layouts import ERP_LINES
from acerto.sources.tables import read_erp, read_ledgers, read_rows


def read_workload(
    spark: SparkSession, data_dir: str, markets: Iterable[Marketplace] = MARKETPLACES
) -> Workload:
    """Measure the combined workload of the ERP export and the given marketplaces' ledgers."""
    return measure_workload(
        read_erp(spark, data_dir), read_ledgers(spark, data_dir, markets)
    )


def read_invoices(
    spark: SparkSession, data_dir: str, tasks: int | None = None
) -> DataFrame:
    """Read the ERP lines and aggregate them into invoices, using `tasks` tasks if specified."""
    return aggregate_invoices(read_erp(spark, data_dir), tasks=tasks)


def read_orders(spark: SparkSession, data_dir: str, market: Marketplace) -> DataFrame:
    """Read one marketplace's ledger, aggregated to the grain at which invoices are compared."""
    return ledger_orders(read_rows(spark, data_dir, market.layout), market)


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid entries of all five ledgers into a common schema."""
    return union_ledger_entries(read_ledgers(spark, data_dir))


def read_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order balances directly from ERP lines; skipping invoice counts saves a shuffle."""
    lines = get_invoiced_lines(read_erp(spark, data_dir)).withColumn(
        "erp_total", row_amount(ERP_LINES)
    )
    workload = read_workload(spark, data_dir)
    return compute_order_balances(lines, read_entries(spark, data_dir), workload).drop(
        "invoices"
    )
