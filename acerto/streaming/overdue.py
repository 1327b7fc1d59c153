"""Alerts for invoiced orders that Via Varejo has not reported in time.

Deadlines use event time: the current date is the date of the latest row in either stream.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from acerto.concurrency import run_concurrently
from acerto.functions.order_codes import BLANK_KEY
from acerto.marketplaces import VIAVAREJO
from acerto.operators.conversion import is_complete
from acerto.operators.erp import parse_erp_lines
from acerto.operators.frames import union_by_name
from acerto.operators.ledgers import get_valid_entries
from acerto.sinks.keyed_table import KeyedTable
from acerto.sources.layouts import ERP_LINES
from acerto.sources.tables import read_required
from acerto.streaming.feeds import replay, start_stream
from acerto.workspace import ScratchFolder, resolve_output_folder, scratch_space

ALLOWED_DAYS = 30
ALERTS_TABLE = "alerts"
WAITING_TABLE = "waiting"

_ORDER_SCHEMA = "order_key string, known_date date, due_date date, reported_date date"


def start_overdue_orders(
    erp_lines: DataFrame,
    ledger: DataFrame,
    folder: str,
    allowed_days: int = ALLOWED_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain overdue orders in `<folder>/alerts` and pending orders in `<folder>/waiting`.

    An alert is inserted once the due date has passed, and its `reported_date` is set when the late
    entry arrives. The alert is retracted if an on-time entry is processed out of order.
    """
    spark = erp_lines.sparkSession
    schema = StructType.fromDDL(_ORDER_SCHEMA)
    alerts = KeyedTable.create(spark, f"{folder}/{ALERTS_TABLE}", schema, ["order_key"])
    waiting = KeyedTable.create(
        spark, f"{folder}/{WAITING_TABLE}", schema, ["order_key"]
    )

    def process_batch(batch_id: int, changed_df: DataFrame) -> None:
        with scratch_space(spark, "overdue-batch") as scratch:
            _update_overdue_tables(
                batch_id,
                scratch.staged(changed_df, "changed"),
                alerts,
                waiting,
                scratch,
            )

    return start_stream(
        _aggregate_order_dates(erp_lines, ledger, allowed_days),
        folder,
        process_batch,
        interval,
    )


def stream_overdue_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the ERP lines and the Via Varejo ledger as streams, and return the alerts raised."""
    folder = resolve_output_folder(spark, output_dir, "overdue-stream")
    history = read_required(spark, data_dir, ERP_LINES, VIAVAREJO.layout)
    replay(history, folder, start_overdue_orders)
    return KeyedTable(spark, f"{folder}/{ALERTS_TABLE}").read()


def _update_overdue_tables(
    batch_id: int,
    changed_df: DataFrame,
    alerts: KeyedTable,
    waiting: KeyedTable,
    scratch: ScratchFolder,
) -> None:
    """Re-evaluate changed and pending orders, and update the alerts and waiting tables."""
    as_of_date: date | None = changed_df.agg(F.max("last_day")).first()[0]
    if as_of_date is None:
        # An empty batch does not advance event time, so there is nothing to update.
        return
    updates_df = changed_df.dropna(subset=["order_key", "known_date"]).select(
        *alerts.schema.names
    )
    prev_alerts_df = alerts.read(before=batch_id, having=updates_df.select("order_key"))
    prev_waiting_df = waiting.read(before=batch_id)
    unchanged_df = prev_waiting_df.join(updates_df, "order_key", "left_anti")
    is_unreported = F.col("reported_date").isNull() | (
        F.col("reported_date") > F.col("due_date")
    )
    unreported_df = scratch.staged(
        union_by_name([updates_df, unchanged_df]).filter(is_unreported), "unreported"
    )
    is_overdue = F.col("due_date") < F.lit(as_of_date)
    run_concurrently(
        alerts.spark,
        [
            partial(
                alerts.revise,
                batch_id,
                prev_alerts_df,
                unreported_df.filter(is_overdue),
            ),
            partial(
                waiting.revise,
                batch_id,
                prev_waiting_df,
                unreported_df.filter(~is_overdue),
            ),
        ],
    )


def _aggregate_order_dates(
    erp_lines: DataFrame, ledger: DataFrame, allowed_days: int
) -> DataFrame:
    """Compute the dates on which each order was first seen in the ERP and first reported.

    Every row also contributes to an extra null-key group, whose `last_day` tracks event time.
    """
    received_date = F.col("received_at").cast("date")
    is_monitored = F.col("channel").isin(*VIAVAREJO.channels) & is_complete(ERP_LINES)
    invoiced_df = parse_erp_lines(erp_lines).select(
        F.when(is_monitored, F.col("erp_key")).alias("key"),
        received_date.alias("known_date"),
    )
    reported_df = get_valid_entries(ledger, VIAVAREJO).select(
        F.col("feed_key").alias("key"), received_date.alias("reported_date")
    )
    null_key = F.lit(None).cast("string")
    group_keys = F.when(F.col("key") != BLANK_KEY, F.array(null_key, "key")).otherwise(
        F.array(null_key)
    )
    return (
        union_by_name([invoiced_df, reported_df])
        .withColumn("order_key", F.explode(group_keys))
        .groupBy("order_key")
        .agg(
            F.min("known_date").alias("known_date"),
            F.min("reported_date").alias("reported_date"),
            F.max(F.coalesce("known_date", "reported_date")).alias("last_day"),
        )
        .withColumn("due_date", F.date_add("known_date", allowed_days))
    )
