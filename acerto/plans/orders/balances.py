"""Current order balances and order status history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acerto.functions.money import money_sum
from acerto.operators.balances import (
    compute_order_balances,
    key_entries_by_order,
    key_erp_by_order,
    order_status,
)
from acerto.operators.conversion import row_amount
from acerto.operators.erp import get_invoiced_lines
from acerto.operators.frames import union_by_name
from acerto.operators.reconcile import ORDER_KEY_COLUMNS
from acerto.plans.inputs import read_entries, read_invoices, read_workload
from acerto.sources.layouts import ERP_LINES
from acerto.sources.tables import read_erp


def order_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile invoices with ledger entries per order, so split invoices do not mismatch."""
    workload = read_workload(spark, data_dir)
    invoices = read_invoices(spark, data_dir, workload.tasks)
    return compute_order_balances(invoices, read_entries(spark, data_dir), workload)


def build_status_history(erp_lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per order and status period, by received date.

    Rows are pre-aggregated per day, so an order's window holds at most one row per day.
    """
    erp_rows = key_erp_by_order(get_invoiced_lines(erp_lines)).select(
        *ORDER_KEY_COLUMNS,
        F.col("received_at").cast("date").alias("received_date"),
        row_amount(ERP_LINES).alias("invoiced"),
    )
    daily_totals = (
        union_by_name([erp_rows, key_entries_by_order(entries)])
        .groupBy(*ORDER_KEY_COLUMNS, F.col("received_date").alias("valid_from"))
        .agg(
            F.count("invoiced").alias("lines"),
            F.count("order_value").alias("entries"),
            (money_sum("order_value") - money_sum("invoiced")).alias("change"),
        )
    )
    order_window = Window.partitionBy(*ORDER_KEY_COLUMNS).orderBy("valid_from")
    status = order_status(
        F.sum("lines").over(order_window) > 0,
        F.sum("entries").over(order_window) > 0,
        F.sum("change").over(order_window),
    )
    return (
        daily_totals.withColumn("status", status)
        .withColumn("previous_status", F.lag("status").over(order_window))
        .filter(~F.col("status").eqNullSafe(F.col("previous_status")))
        .select(
            *ORDER_KEY_COLUMNS,
            "valid_from",
            F.lead("valid_from").over(order_window).alias("valid_to"),
            "status",
        )
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods when each order was open, different or settled, for point-in-time audits."""
    return build_status_history(
        read_erp(spark, data_dir), read_entries(spark, data_dir)
    )
