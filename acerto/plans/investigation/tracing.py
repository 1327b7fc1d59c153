"""Trace specific orders through the ERP export and the ledgers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.labels import first_matching_label
from acerto.functions.money import money_sum
from acerto.functions.order_codes import BLANK_KEY
from acerto.marketplaces import VIAVAREJO
from acerto.operators.conversion import row_amount
from acerto.operators.erp import get_invoiced_lines, parse_erp_lines
from acerto.operators.frames import union_by_name
from acerto.operators.joins import filter_by_keys
from acerto.operators.ledgers import get_valid_entries
from acerto.plans.inputs import read_entries
from acerto.sources.layouts import ERP_LINES
from acerto.sources.tables import read_erp, read_rows, read_watch_list

# Via Varejo's transaction types for a sale and for its cancellation.
SALE = "VENDA"
CANCELLATION = "CANCELAMENTO"

DEFAULT_ROW_LIMIT = 50


def trace_orders(
    erp_lines: DataFrame, entries: DataFrame, order_keys: DataFrame
) -> DataFrame:
    """Return all ERP lines, including incomplete ones, and ledger entries for `order_keys`."""
    erp_rows = parse_erp_lines(erp_lines).select(
        F.col("erp_key").alias("order_key"),
        F.lit("erp").alias("origin"),
        F.col("invoice_no").alias("detail"),
        row_amount(ERP_LINES).alias("amount"),
        F.col("received_at").cast("date").alias("received_date"),
    )
    column_mapping = {
        "feed_key": "order_key",
        "marketplace": "origin",
        "entry_type": "detail",
    }
    feed_rows = entries.withColumnsRenamed(column_mapping).select(*erp_rows.columns)
    return filter_by_keys(
        union_by_name([erp_rows, feed_rows]), order_keys.select("order_key")
    )


def watched_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ERP and ledger rows for the order numbers on the finance team's watch list."""
    watch_list = read_watch_list(spark, data_dir)
    return trace_orders(
        read_erp(spark, data_dir), read_entries(spark, data_dir), watch_list
    )


def cancellation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancelled Via Varejo orders with their sale count, net amount and invoiced flag."""
    is_cancellation = F.col("txn_type") == CANCELLATION
    amount = F.col("txn_amount")
    outcomes = {"no_sale": F.col("sale_rows") == 0, "full": F.col("net_amount") == 0}
    cancelled_orders = (
        _read_viavarejo_transactions(spark, data_dir)
        .filter(F.col("feed_key") != BLANK_KEY)
        .groupBy("feed_key")
        .agg(
            F.count_if(is_cancellation).alias("cancellations"),
            F.count_if(F.col("txn_type") == SALE).alias("sale_rows"),
            money_sum(F.when(is_cancellation, amount)).alias("cancelled_amount"),
            money_sum(amount).alias("net_amount"),
        )
        .filter(F.col("cancellations") > 0)
        .withColumn("outcome", first_matching_label(outcomes, "remainder"))
    )
    invoiced_keys = (
        get_invoiced_lines(read_erp(spark, data_dir)).select("erp_key").distinct()
    )
    return cancelled_orders.join(
        invoiced_keys, F.col("feed_key") == F.col("erp_key"), "left"
    ).select(*cancelled_orders.columns, F.col("erp_key").isNotNull().alias("invoiced"))


def repeated_key_rows(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return up to `limit` Via Varejo transactions with duplicate order keys, in descending order."""
    transactions = _read_viavarejo_transactions(spark, data_dir).select(
        "feed_key",
        F.col("received_at").cast("date").alias("received_date"),
        "txn_type",
        "txn_amount",
    )
    # The result spans at most `limit` orders, so the keys can be limited before the join.
    duplicate_keys = (
        transactions.groupBy("feed_key")
        .agg(F.count("*").alias("key_rows"))
        .filter(F.col("key_rows") > 1)
        .orderBy(F.desc("feed_key"))
        .limit(limit)
    )
    return (
        transactions.join(F.broadcast(duplicate_keys), "feed_key")
        .orderBy(*map(F.desc_nulls_last, transactions.columns))
        .limit(limit)
    )


def _read_viavarejo_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_entries(read_rows(spark, data_dir, VIAVAREJO.layout), VIAVAREJO)
