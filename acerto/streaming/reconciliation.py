"""Incrementally reconcile invoices and ledger entries that arrive on independent streams.

A stream-stream join cannot retract an unmatched row or update a joined one. The state store
therefore holds only each side's totals, and each batch joins the changed totals to their
counterparts. Most orders in a batch are new, so they need no counterpart lookup or retraction.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from acerto.marketplaces import B2W, VIAVAREJO, Marketplace
from acerto.operators.erp import INVOICE_COLUMNS, INVOICE_KEY, aggregate_invoices
from acerto.operators.frames import union_by_name
from acerto.operators.joins import prefilter_by_key_hash, salted_join
from acerto.operators.ledgers import ledger_orders
from acerto.operators.reconcile import matches_rule, is_candidate, reconcile
from acerto.sinks.keyed_table import DELETED, FIRST_CHANGE, LAST_CHANGE, KeyedTable
from acerto.sources.layouts import ERP_LINES
from acerto.sources.tables import read_required
from acerto.streaming.feeds import replay, start_stream, upsert_batch
from acerto.workspace import resolve_output_folder, scratch_space

RECONCILED_TABLE = "reconciled"

_SIDE_KEY = ["order_key", "is_invoice"]


def start_reconciliation(
    erp_lines: DataFrame,
    ledger: DataFrame,
    folder: str,
    market: Marketplace = B2W,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `<folder>/reconciled` so it equals a batch reconciliation of all rows received.

    Raises:
        ValueError: If the marketplace's ledger rows have no key to upsert on.
    """
    if not market.grain:
        raise ValueError(
            f"{market.name} ledger rows have no key, so they cannot be updated"
        )
    spark = erp_lines.sparkSession
    invoices_df = aggregate_invoices(erp_lines).filter(is_candidate(market))
    orders_df = ledger_orders(ledger, market)
    totals_df = union_by_name([invoices_df, orders_df]).withColumns(
        {
            "order_key": F.coalesce("erp_key", "feed_key"),
            "is_invoice": F.col("erp_key").isNotNull(),
        }
    )
    row_key = [*INVOICE_KEY, *market.grain]
    schema = StructType(
        [*invoices_df.schema, *orders_df.schema, StructField("is_match", BooleanType())]
    )
    sides = KeyedTable.create(
        spark,
        f"{folder}/sides",
        totals_df.schema,
        [*_SIDE_KEY, *row_key],
        found_by="order_key",
    )
    results = KeyedTable.create(spark, f"{folder}/{RECONCILED_TABLE}", schema, row_key)

    def process_batch(batch_id: int, changed: DataFrame) -> None:
        upsert_batch(sides, batch_id, changed)
        changed = sides.upserted_by(batch_id)
        with scratch_space(spark, "reconciliation-batch") as scratch:
            existing_keys_df = scratch.staged(
                sides.revisited_by(batch_id), "known-orders"
            )
            new_df = changed.join(existing_keys_df, "order_key", "left_anti")
            late_df = scratch.staged(
                changed.join(existing_keys_df, "order_key", "left_semi"), "late"
            )
            lookup_keys_df = late_df.select(
                "order_key", (~F.col("is_invoice")).alias("is_invoice")
            )
            partners_df = sides.read(having=lookup_keys_df.distinct(), dated=True)
            pairs_df = pair_changes(
                late_df, scratch.staged(partners_df, "partners"), market
            )
            inserts_df = _build_inserts(new_df, orders_df.columns, market)
            results.apply(
                batch_id,
                union_by_name([inserts_df, _build_changes(pairs_df, market, batch_id)]),
            )

    return start_stream(totals_df, folder, process_batch, interval)


def pair_changes(
    changed: DataFrame, partners: DataFrame, market: Marketplace
) -> DataFrame:
    """Reconcile each changed invoice with its orders, and each changed order with its invoices.

    Both inputs come from the `sides` table, and `partners` includes the change-tracking columns.
    In the result, `for_invoice` indicates which side's change produced the row, and `partner` holds
    the IDs of the first and last batches that changed the opposite side.
    """
    batch_ids = F.struct(FIRST_CHANGE, LAST_CHANGE)
    is_invoice = F.col("is_invoice")
    changed = changed.withColumn("for_invoice", is_invoice)
    combined_df = union_by_name(
        [changed, partners.withColumn("for_invoice", ~is_invoice)]
    )
    join_keys = ["order_key", "for_invoice"]
    invoices_df = combined_df.filter(is_invoice).select(
        *join_keys, *INVOICE_COLUMNS, batch_ids.alias("invoice")
    )
    orders_df = (
        combined_df.filter(~is_invoice)
        .withColumn("order", batch_ids)
        .drop(*INVOICE_COLUMNS)
    )
    joined_df = salted_join(
        invoices_df,
        orders_df,
        join_keys,
        "right" if market.pairs_any_channel else "full",
    )
    partner = F.when(F.col("for_invoice"), F.col("order")).otherwise(F.col("invoice"))
    return joined_df.withColumns(
        {"partner": partner, "is_match": matches_rule(market.match_rule)}
    )


def stream_reconcile_b2w(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the ERP lines and B2W ledger as streams, and return the reconciled table."""
    return _replay_reconciliation(spark, data_dir, B2W, output_dir)


def stream_reconcile_viavarejo(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the ERP lines and Via Varejo ledger as streams, and return the reconciled table."""
    return _replay_reconciliation(spark, data_dir, VIAVAREJO, output_dir)


def _replay_reconciliation(
    spark: SparkSession, data_dir: str, market: Marketplace, output_dir: str | None
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir, f"{market.name}-stream")
    history = read_required(spark, data_dir, ERP_LINES, market.layout)
    replay(history, folder, partial(start_reconciliation, market=market))
    return KeyedTable(spark, f"{folder}/{RECONCILED_TABLE}").read()


def _build_inserts(
    new_df: DataFrame, order_columns: Sequence[str], market: Marketplace
) -> DataFrame:
    """Build reconciled rows to insert for order keys first seen in this batch."""
    invoices_df = new_df.filter("is_invoice").select(*INVOICE_COLUMNS)
    orders_df = new_df.filter(~F.col("is_invoice")).select(*order_columns)
    if market.pairs_any_channel:
        # An unmatched invoice produces no output yet; it stays in `sides` for later batches.
        invoices_df = prefilter_by_key_hash(
            invoices_df, F.col("erp_key"), orders_df.select("feed_key")
        )
    return reconcile(invoices_df, orders_df, market).withColumn(DELETED, F.lit(False))


def _build_changes(rows: DataFrame, market: Marketplace, batch_id: int) -> DataFrame:
    """Build upserts for changed reconciled rows and deletes for the unmatched rows they replace.

    When both sides of a pair changed, the pair appears twice and is deduplicated. A counterpart
    from an earlier batch may have been stored as an unmatched row, so a delete is emitted for it.
    """
    for_invoice = F.col("for_invoice")
    partner = F.col("partner")
    missing_side = F.col("lacking")
    row_variants = F.array(
        F.when(for_invoice | ~partner[LAST_CHANGE].eqNullSafe(batch_id), "nothing"),
        F.when(
            partner[FIRST_CHANGE] < batch_id,
            F.when(for_invoice, "invoice").otherwise("order"),
        ),
    )
    return (
        rows.withColumn("lacking", F.explode(row_variants))
        .filter(missing_side.isNotNull())
        .withColumns(
            {
                name: F.when(missing_side != "invoice", F.col(name))
                for name in INVOICE_KEY
            }
        )
        .withColumns(
            {
                name: F.when(missing_side != "order", F.col(name))
                for name in market.grain
            }
        )
        .withColumn(DELETED, missing_side != "nothing")
    )
