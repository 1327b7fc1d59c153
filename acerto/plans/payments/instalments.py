"""Instalment tracking for Colombo, which reports each instalment of an order as it falls due."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.labels import first_matching_label
from acerto.functions.money import MONEY, money_sum
from acerto.marketplaces import COLOMBO
from acerto.operators.ledgers import get_valid_entries
from acerto.sources.tables import read_rows


def track_instalments(colombo_ledger: DataFrame) -> DataFrame:
    """Aggregate received instalments per delivery and estimate the rest from their average amount."""
    missing_count = F.col("instalments") - F.col("received_count")
    # Cast to int to limit the product's decimal precision, so the division retains enough scale.
    remaining_count = F.greatest(missing_count, F.lit(0)).cast("int")
    outstanding_amount = (
        F.col("received_amount") * remaining_count / F.col("received_count")
    )
    status = first_matching_label(
        {"open": missing_count > 0, "complete": missing_count == 0}, "excess"
    )
    return (
        get_valid_entries(colombo_ledger, COLOMBO)
        .filter(F.col("entry_type").isin(*COLOMBO.sale_types))
        .groupBy("feed_key", "instalments")
        .agg(
            F.count("*").alias("received_count"),
            money_sum("amount").alias("received_amount"),
            F.max("received_at").cast("date").alias("last_received"),
        )
        .withColumns(
            {"status": status, "outstanding_amount": outstanding_amount.cast(MONEY)}
        )
    )


def instalment_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the instalments received and the outstanding amount for each Colombo delivery."""
    return track_instalments(read_rows(spark, data_dir, COLOMBO.layout))
