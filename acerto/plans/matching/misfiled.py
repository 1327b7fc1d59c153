"""Find invoices not assigned to their marketplace because of a non-standard order code format.

`Via Varejo-123` and `CARREFOUR 456` match no marketplace's channel, so their orders look as if
they had never been invoiced.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.labels import choose
from acerto.functions.money import money_sum, or_zero
from acerto.marketplaces import MARKETPLACES
from acerto.operators.balances import order_status
from acerto.operators.reconcile import ORDER_KEY_COLUMNS
from acerto.plans.inputs import read_balances, read_invoices

_SEPARATOR_PATTERN = "[^A-Z0-9]"
_CHANNEL_ORDER_PATTERN = rf"(?s)\A(.*?{_SEPARATOR_PATTERN})0*+([0-9]+)"


def find_misfiled(invoices: DataFrame) -> DataFrame:
    """Infer the `marketplace` and `order_key` of invoices outside the marketplaces' channels.

    The code must be a channel name (ignoring case, spaces and punctuation) followed by a number.
    """
    market_by_channel = {
        channel: market.name for market in MARKETPLACES for channel in market.channels
    }
    normalized_lookup = {
        re.sub(_SEPARATOR_PATTERN, "", channel): market_name
        for channel, market_name in market_by_channel.items()
    }
    order_code = F.upper("order_code")
    channel_name, order_number = (
        F.regexp_extract(order_code, _CHANNEL_ORDER_PATTERN, group) for group in (1, 2)
    )
    return (
        invoices.filter(~F.col("channel").isin(*market_by_channel))
        .withColumns(
            {
                "bare_name": F.regexp_replace(channel_name, _SEPARATOR_PATTERN, ""),
                "order_key": order_number,
            }
        )
        .filter(F.col("bare_name").isin(*normalized_lookup))
        .withColumn("marketplace", choose("bare_name", normalized_lookup))
        .drop("bare_name")
    )


def misfiled_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders invoiced under a misspelt channel, with their status if it were corrected.

    `status` is the current status, or null if the order has no other ERP or ledger records.
    """
    misfiled_orders = (
        find_misfiled(read_invoices(spark, data_dir))
        .groupBy(*ORDER_KEY_COLUMNS)
        .agg(
            F.min("order_code").alias("order_code"),
            F.count("*").alias("invoices"),
            money_sum("erp_total").alias("amount"),
        )
    )
    corrected_difference = or_zero("difference") - F.col("amount")
    corrected_status = order_status(
        F.lit(True), or_zero("entries") > 0, corrected_difference
    )
    return misfiled_orders.join(
        read_balances(spark, data_dir), list(ORDER_KEY_COLUMNS), "left"
    ).select(
        *misfiled_orders.columns,
        "status",
        corrected_status.alias("status_if_corrected"),
    )
