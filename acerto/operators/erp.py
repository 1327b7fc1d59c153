"""The ERP side of a reconciliation: line items, invoices and control totals.

`scope` lists extra grouping columns, such as a snapshot key. Each scope is aggregated separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.functions.caching import built_once
from acerto.functions.money import MONEY, grand_total, money_sum
from acerto.functions.order_codes import channel_of, order_key_of
from acerto.operators.conversion import parse_complete_rows, parse_rows
from acerto.sources.layouts import ERP_LINES

INVOICE_KEY = ("order_code", "invoice_no", "opened_date")
INVOICE_COLUMNS = (*INVOICE_KEY, "channel", "erp_key", "goods", "freight", "erp_total")


def parse_erp_lines(raw_df: DataFrame) -> DataFrame:
    """Parse all ERP lines, adding the sales `channel` and the order number as `erp_key`."""
    return parse_rows(raw_df, ERP_LINES).withColumns(_parse_order_code())


def get_invoiced_lines(raw_df: DataFrame) -> DataFrame:
    """Return the parsed ERP lines that have both an invoice number and a date."""
    return parse_complete_rows(raw_df, ERP_LINES).withColumns(_parse_order_code())


def aggregate_invoices(
    raw_df: DataFrame,
    scope: Sequence[str] = (),
    also: Sequence[Column] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate raw lines, batch or streaming, to one row per order code, invoice number and date.

    `also` lists additional aggregate expressions over an invoice's lines. `tasks` sets the number
    of partitions for the aggregation; by default Spark decides.
    """
    lines = get_invoiced_lines(raw_df)
    if tasks:
        lines = lines.repartition(tasks, *scope, *INVOICE_KEY)
    totals = lines.groupBy(*scope, *INVOICE_KEY).agg(
        money_sum("goods").alias("goods"), money_sum("freight").alias("freight"), *also
    )
    leading_cols = [*scope, *INVOICE_COLUMNS]
    # Recompute the channel and key from the order code to avoid shuffling them.
    return (
        totals.withColumns(_parse_order_code())
        .withColumn("erp_total", (F.col("goods") + F.col("freight")).cast(MONEY))
        .select(
            *leading_cols,
            *[name for name in totals.columns if name not in leading_cols]
        )
    )


def aggregate_channels(invoices: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count invoices and sum goods and freight per sales channel."""
    return invoices.groupBy(*scope, "channel").agg(
        F.count("*").alias("invoices"),
        grand_total("goods").alias("goods"),
        grand_total("freight").alias("freight"),
    )


def find_duplicate_keys(invoices: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return order numbers shared by multiple invoices, with their channel count and total."""
    return (
        invoices.groupBy(*scope, "erp_key")
        .agg(
            F.count("*").alias("invoices"),
            F.count_distinct("channel").alias("channels"),
            grand_total("erp_total").alias("erp_total"),
        )
        .filter(F.col("invoices") > 1)
    )


@built_once
def _parse_order_code() -> dict[str, Column]:
    code = F.col("order_code")
    return {"channel": channel_of(code), "erp_key": order_key_of(code)}
