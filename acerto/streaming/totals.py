"""Compute running totals with stateful aggregations and upsert the totals that change."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from acerto.functions.money import grand_total
from acerto.marketplaces import CARREFOUR, VIAVAREJO, ZOOM
from acerto.operators.conversion import row_amount
from acerto.operators.erp import INVOICE_KEY, aggregate_invoices
from acerto.operators.frames import union_by_name
from acerto.operators.ledgers import get_valid_entries, ledger_orders
from acerto.sinks.keyed_table import KeyedTable
from acerto.sources.layouts import ERP_LINES
from acerto.sources.tables import read_required
from acerto.streaming.feeds import replay, start_stream, upsert_batch
from acerto.workspace import resolve_output_folder, scratch_space

INVOICES_TABLE = "invoices"
ORDERS_TABLE = "orders"
DAYS_TABLE = "days"

_DAY_KEY = ("marketplace", "received_date")


def start_erp_invoices(
    erp_lines: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `<folder>/invoices`, applying late-arriving lines with no lateness limit."""
    extra_aggs = [
        F.count("*").alias("line_count"),
        F.max("received_at").cast("date").alias("last_received"),
    ]
    invoices_df = aggregate_invoices(erp_lines, also=extra_aggs)
    return _start_upsert_stream(
        INVOICES_TABLE, invoices_df, INVOICE_KEY, folder, interval
    )


def start_carrefour_orders(
    ledger: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `<folder>/orders`, deduplicating ledger entries across exports."""
    orders_df = ledger_orders(ledger, CARREFOUR, also=[F.count("*").alias("entries")])
    return _start_upsert_stream(
        ORDERS_TABLE, orders_df, CARREFOUR.grain, folder, interval
    )


def start_daily_payouts(
    viavarejo_ledger: DataFrame,
    zoom_ledger: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `<folder>/days`. A late row also updates `payout_7d` for the next six days."""
    entries_df = union_by_name(
        get_valid_entries(ledger, market).select(
            F.lit(market.name).alias("marketplace"),
            F.col("received_at").cast("date").alias("received_date"),
            row_amount(market.layout).alias("amount"),
            "commission",
            "payout",
        )
        for market, ledger in ((VIAVAREJO, viavarejo_ledger), (ZOOM, zoom_ledger))
    )
    daily_df = entries_df.groupBy(*_DAY_KEY).agg(
        F.count("*").alias("row_count"),
        *[grand_total(name).alias(name) for name in ("amount", "commission", "payout")],
    )
    schema = _with_weekly_payout(daily_df).schema
    table = KeyedTable.create(
        daily_df.sparkSession, f"{folder}/{DAYS_TABLE}", schema, _DAY_KEY
    )

    def process_batch(batch_id: int, changed_df: DataFrame) -> None:
        with scratch_space(table.spark, "payout-batch") as scratch:
            changed_df, existing_df = (
                scratch.staged(changed_df, "changed"),
                table.read(),
            )
            unchanged_df = existing_df.join(changed_df, list(_DAY_KEY), "left_anti")
            table.revise(
                batch_id,
                existing_df,
                _with_weekly_payout(union_by_name([unchanged_df, changed_df])),
            )

    return start_stream(daily_df, folder, process_batch, interval)


def stream_erp_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the ERP lines as a stream, and return the resulting invoices table."""
    folder = resolve_output_folder(spark, output_dir, "invoice-stream")
    replay(read_required(spark, data_dir, ERP_LINES), folder, start_erp_invoices)
    return KeyedTable(spark, f"{folder}/{INVOICES_TABLE}").read()


def stream_carrefour_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the Carrefour ledger as a stream, and return the resulting orders table."""
    folder = resolve_output_folder(spark, output_dir, "carrefour-stream")
    replay(
        read_required(spark, data_dir, CARREFOUR.layout), folder, start_carrefour_orders
    )
    return KeyedTable(spark, f"{folder}/{ORDERS_TABLE}").read()


def stream_daily_payouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the Via Varejo and Zoom ledgers as streams, and return their daily totals."""
    folder = resolve_output_folder(spark, output_dir, "payout-stream")
    history = read_required(spark, data_dir, VIAVAREJO.layout, ZOOM.layout)
    replay(history, folder, start_daily_payouts)
    return KeyedTable(spark, f"{folder}/{DAYS_TABLE}").read()


def _start_upsert_stream(
    table_name: str,
    totals_df: DataFrame,
    key_columns: Sequence[str],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    table = KeyedTable.create(
        totals_df.sparkSession, f"{folder}/{table_name}", totals_df.schema, key_columns
    )
    return start_stream(totals_df, folder, partial(upsert_batch, table), interval)


def _with_weekly_payout(daily_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("marketplace").orderBy(F.unix_date("received_date"))
    return daily_df.withColumn(
        "payout_7d", F.sum("payout").over(window.rangeBetween(-6, 0))
    )
