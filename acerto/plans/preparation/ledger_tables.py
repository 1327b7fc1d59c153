"""Build typed order and entry tables from the marketplace ledgers.

These jobs set unparseable values to null and report them in `output_dir`. In strict mode the job
fails instead.
"""

from pyspark.sql import DataFrame, SparkSession

from acerto.concurrency import run_concurrently
from acerto.marketplaces import B2W, CARREFOUR, COLOMBO, VIAVAREJO, ZOOM, Marketplace
from acerto.operators.ledgers import ledger_orders, union_ledger_entries
from acerto.plans.quality.values import report_unreadable
from acerto.sinks.datasets import publish
from acerto.sources.tables import read_ledgers, read_rows
from acerto.workspace import resolve_output_folder


def b2w_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return one row per B2W delivery, with sale, shipping and other amounts pivoted into columns."""
    return _read_and_validate_orders(spark, data_dir, B2W, output_dir, strict)


def carrefour_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Deduplicate entries and merge sub-orders into one row per Carrefour order, with commission rates."""
    return _read_and_validate_orders(spark, data_dir, CARREFOUR, output_dir, strict)


def colombo_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return one row per Colombo delivery, with its value across all instalments and commission rate."""
    return _read_and_validate_orders(spark, data_dir, COLOMBO, output_dir, strict)


def viavarejo_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return one row per Via Varejo order, netting its sales, cancellations and adjustments."""
    return _read_and_validate_orders(spark, data_dir, VIAVAREJO, output_dir, strict)


def zoom_cycles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the Zoom ledger's typed, unaggregated order rows, excluding control total rows."""
    return _read_and_validate_orders(spark, data_dir, ZOOM, output_dir, strict)


def ledger_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the entries of all five ledgers to one typed table, partitioned by marketplace."""
    ledgers = read_ledgers(spark, data_dir)
    exports = {market.layout: raw for market, raw in ledgers.items()}
    folder = resolve_output_folder(spark, output_dir, "ledger-entries")
    entries, _ = run_concurrently(
        spark,
        [
            lambda: publish(
                union_ledger_entries(ledgers), f"{folder}/entries", ["marketplace"]
            ),
            lambda: report_unreadable(exports, f"{folder}/unreadable"),
        ],
    )
    return entries


def _read_and_validate_orders(
    spark: SparkSession,
    data_dir: str,
    market: Marketplace,
    output_dir: str | None,
    strict: bool,
) -> DataFrame:
    raw = read_rows(spark, data_dir, market.layout)
    report_unreadable(
        {market.layout: raw},
        resolve_output_folder(spark, output_dir, "unreadable"),
        strict,
    )
    return ledger_orders(raw, market)
