"""Incrementally update order balances in batches instead of recomputing the full history."""

import json
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acerto import filesystem
from acerto.concurrency import run_concurrently
from acerto.errors import HistoryChangedError
from acerto.functions.money import MONEY, money_sum, or_zero
from acerto.marketplaces import Marketplace
from acerto.operators.balances import (
    key_entries_by_order,
    key_erp_by_order,
    order_status,
)
from acerto.operators.conversion import row_amount
from acerto.operators.erp import INVOICE_KEY, get_invoiced_lines
from acerto.operators.frames import union_by_name
from acerto.operators.ledgers import get_valid_entries, entry_figures
from acerto.operators.reconcile import ORDER_KEY_COLUMNS
from acerto.sinks.keyed_table import KeyedTable
from acerto.sinks.versions import VersionedFolder
from acerto.sources.layouts import ERP_LINES
from acerto.sources.tables import Ledgers, read_erp, read_ledgers
from acerto.workspace import resolve_output_folder, scratch_space

BATCH_STARTS = (date(2020, 6, 1), date(2020, 7, 1))

_RUN_METADATA_FILE = "run.json"

_BALANCE_SCHEMA = (
    "marketplace string, order_key string, invoices bigint, entries bigint, "
    f"erp_total {MONEY}, feed_total {MONEY}, status string, first_batch int, last_batch int"
)

# A document is an invoice, or an entry from a ledger with overlapping exports. It can arrive in
# several batches but must be counted once. The `document` column holds its deduplication key.
_DOCUMENT_SCHEMA = "marketplace string, order_key string, document array<string>"
_DOCUMENT_KEY = [*ORDER_KEY_COLUMNS, "document"]


class BalanceTable:
    """A persisted table of order balances.

    Also tracks which documents have been counted, so a batch can be merged without rereading raw
    rows from earlier batches.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        balance_schema, document_schema = map(
            StructType.fromDDL, (_BALANCE_SCHEMA, _DOCUMENT_SCHEMA)
        )
        self._spark = spark
        create_table = partial(KeyedTable.create, spark, found_by="order_key")
        self._balances = create_table(
            f"{folder}/balances", balance_schema, ORDER_KEY_COLUMNS
        )
        self._counted = create_table(
            f"{folder}/counted", document_schema, _DOCUMENT_KEY
        )

    def read(self) -> DataFrame:
        """Return the balances as of the last committed batch."""
        return self._balances.read()

    def applied_batches(self) -> list[int]:
        """Return the IDs of the committed batches."""
        return self._balances.applied_batches()

    def merge(self, batch_id: int, erp_lines: DataFrame, ledgers: Ledgers) -> None:
        """Merge a batch of new raw rows into the balances, skipping it if already applied.

        Balances are written last and all lookups are as of the previous batch, so an interrupted
        merge is safe to retry.
        """
        if batch_id in self.applied_batches():
            return
        with scratch_space(self._spark, "balance-batch") as scratch:
            batch_totals = scratch.staged(
                _aggregate_batch(erp_lines, ledgers), "arrivals"
            )
            documents = batch_totals.select(*_DOCUMENT_KEY).dropna(subset="document")
            seen_documents, existing_balances, _ = run_concurrently(
                self._spark,
                [
                    lambda: self._counted.read(before=batch_id, having=documents),
                    lambda: self._balances.read(
                        having=batch_totals.select(*ORDER_KEY_COLUMNS)
                    ),
                    lambda: self._counted.merge(batch_id, documents),
                ],
            )
            changes = _deduplicate_documents(batch_totals, seen_documents).withColumns(
                {"first_batch": F.lit(batch_id), "last_batch": F.lit(batch_id)}
            )
            self._balances.merge(
                batch_id,
                _aggregate_balances(union_by_name([existing_balances, changes])),
            )


def upsert_order_balances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_starts: Sequence[date] = BATCH_STARTS,
) -> DataFrame:
    """Upsert order balances from the raw tables, in batches split by `received_at`.

    Batch 1 covers all rows before the first date in `batch_starts`. Reuse the same `output_dir` to
    resume an interrupted run, or to merge newly received rows as an additional batch.

    Raises:
        HistoryChangedError: If rows were added to or removed from an already merged period.
    """
    folder = resolve_output_folder(spark, output_dir, "order-balances")
    table = BalanceTable(spark, folder)
    erp_lines = read_erp(spark, data_dir)
    ledgers = read_ledgers(spark, data_dir)
    received_times = union_by_name(
        raw.select("received_at") for raw in (erp_lines, *ledgers.values())
    )
    run_cutoffs = _record_run_cutoffs(received_times, folder)
    start_times = [
        min(datetime.combine(day, time.min), run_cutoffs[0]) for day in batch_starts
    ]
    for batch_id, (start, end) in enumerate(
        pairwise([datetime.min, *start_times, *run_cutoffs]), start=1
    ):
        is_in_batch = _received_before(end) & ~_received_before(start)
        new_entries = {
            market: raw.filter(is_in_batch) for market, raw in ledgers.items()
        }
        table.merge(batch_id, erp_lines.filter(is_in_batch), new_entries)
    return table.read()


def _record_run_cutoffs(received_times: DataFrame, folder: str) -> list[datetime]:
    """Return all run cutoffs, recording a new one on the first run or when there are new rows.

    Cutoffs are persisted before any merge, so a resumed batch processes the same rows.
    """
    runs = VersionedFolder(received_times.sparkSession, f"{folder}/runs")
    paths = runs.published().values()
    previous_runs = [
        json.loads(filesystem.read_text(runs.spark, f"{path}/{_RUN_METADATA_FILE}"))
        for path in paths
    ]
    cutoffs = [datetime.fromisoformat(run["end"]) for run in previous_runs]
    count_before_cutoff = F.count_if(
        _received_before(max(cutoffs, default=datetime.min))
    )
    historical_count, total_count, max_received_at = received_times.agg(
        count_before_cutoff, F.count("*"), F.max("received_at")
    ).first()
    if previous_runs and historical_count != previous_runs[-1]["rows"]:
        raise HistoryChangedError(
            f"the rows before {cutoffs[-1]} have changed; use a new folder"
        )
    if total_count > historical_count or not previous_runs:
        cutoffs.append(
            max_received_at + timedelta.resolution if max_received_at else datetime.min
        )
        with runs.publishing() as path:
            run = {"end": cutoffs[-1].isoformat(), "rows": total_count}
            filesystem.write_text(
                runs.spark, f"{path}/{_RUN_METADATA_FILE}", json.dumps(run)
            )
    return cutoffs


def _received_before(cutoff: datetime) -> Column:
    return F.col("received_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def _aggregate_batch(erp_lines: DataFrame, ledgers: Ledgers) -> DataFrame:
    """Aggregate a batch by order and document, which is null for entries with no deduplication key."""
    lines = key_erp_by_order(get_invoiced_lines(erp_lines)).select(
        *ORDER_KEY_COLUMNS,
        _build_document_id(INVOICE_KEY),
        row_amount(ERP_LINES).alias("erp_total"),
    )
    return (
        union_by_name(
            [
                lines,
                *[
                    _aggregate_ledger_entries(raw, market)
                    for market, raw in ledgers.items()
                ],
            ]
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            (F.count("erp_total") > 0).alias("is_invoice"),
            F.count("feed_total").alias("entries"),
            money_sum("erp_total").alias("erp_total"),
            money_sum("feed_total").alias("feed_total"),
        )
    )


def _aggregate_ledger_entries(raw: DataFrame, market: Marketplace) -> DataFrame:
    return key_entries_by_order(get_valid_entries(raw, market)).select(
        F.lit(market.name).alias("marketplace"),
        "order_key",
        *([_build_document_id(market.repeat_key)] if market.repeat_key else []),
        entry_figures(market)["order_value"].alias("feed_total"),
    )


def _build_document_id(key_columns: Sequence[str]) -> Column:
    return F.array(*[F.col(name).cast("string") for name in key_columns]).alias(
        "document"
    )


def _deduplicate_documents(
    batch_totals: DataFrame, seen_documents: DataFrame
) -> DataFrame:
    """Drop previously seen entries; keep late-arriving invoice lines without recounting the invoice."""
    is_new = F.col("is_counted").isNull()
    is_invoice = F.col("is_invoice")
    return (
        batch_totals.join(
            seen_documents.withColumn("is_counted", F.lit(True)), _DOCUMENT_KEY, "left"
        )
        .filter(is_new | is_invoice)
        .withColumn("invoices", (is_new & is_invoice).cast("long"))
    )


def _aggregate_balances(partial_balances: DataFrame) -> DataFrame:
    totals = partial_balances.groupBy(*ORDER_KEY_COLUMNS).agg(
        or_zero(F.sum("invoices")).alias("invoices"),
        or_zero(F.sum("entries")).alias("entries"),
        money_sum("erp_total").alias("erp_total"),
        money_sum("feed_total").alias("feed_total"),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    )
    difference = F.col("feed_total") - F.col("erp_total")
    status = order_status(F.col("invoices") > 0, F.col("entries") > 0, difference)
    return totals.withColumn("status", status)
