"""Internal consistency checks for each ledger: entry types, arithmetic and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.labels import first_matching_label
from acerto.functions.money import MONEY, grand_total, or_zero
from acerto.marketplaces import CARREFOUR, ENTRY_MARKETPLACES, VIAVAREJO, ZOOM
from acerto.operators.conversion import parse_complete_rows, row_amount, parse_rows
from acerto.operators.frames import create_literal_df, union_by_name
from acerto.sources.tables import Ledgers, read_ledgers, read_rows

# (stated, gross, deduction) columns per marketplace; stated should equal gross - deduction.
_ARITHMETIC_CHECK_COLUMNS = {
    CARREFOUR: ("amount", "credit", "debit"),
    VIAVAREJO: ("payout", "txn_amount", "commission"),
    ZOOM: ("payout", "cycle_amount", "commission"),
}


def profile_entry_types(ledgers: Ledgers) -> DataFrame:
    """Compute the row count, amount and first-seen date per entry type, including invalid rows."""
    entries = union_by_name(
        parse_rows(raw, market.layout).select(
            F.lit(market.name).alias("marketplace"),
            "entry_type",
            "amount",
            "received_at",
        )
        for market, raw in ledgers.items()
    )
    return (
        entries.filter(F.col("entry_type").isNotNull())
        .groupBy("marketplace", "entry_type")
        .agg(
            F.count("*").alias("row_count"),
            grand_total("amount").alias("amount"),
            F.min("received_at").cast("date").alias("first_seen"),
        )
    )


def entry_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and total amount per ledger and entry type."""
    return profile_entry_types(read_ledgers(spark, data_dir, ENTRY_MARKETPLACES)).drop(
        "first_seen"
    )


def entry_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entry types that are not mapped to an order column, and mapped types that never occur.

    `resembles` flags case or padding variants of a mapped type; these sales or fees go to `other_amount`.
    """
    observed_types = profile_entry_types(
        read_ledgers(spark, data_dir, ENTRY_MARKETPLACES)
    )
    mapped_rows = [
        (market.name, name)
        for market in ENTRY_MARKETPLACES
        for name in market.named_types.values()
    ]
    mapped_types = create_literal_df(
        spark, mapped_rows, "marketplace string, entry_type string"
    )
    all_types = observed_types.join(
        mapped_types.withColumn("named", F.lit(True)),
        ["marketplace", "entry_type"],
        "full",
    )
    problem_conditions = {
        "unmapped": F.col("named").isNull(),
        "absent": F.col("row_count").isNull(),
    }
    normalised_type = F.lower(F.trim("entry_type"))
    normalised_lookup = mapped_types.select(
        "marketplace",
        normalised_type.alias("spelling"),
        F.col("entry_type").alias("resembles"),
    )
    return (
        all_types.withColumn("problem", first_matching_label(problem_conditions))
        .filter(F.col("problem").isNotNull())
        .withColumn("spelling", F.when(F.col("problem") == "unmapped", normalised_type))
        .join(F.broadcast(normalised_lookup), ["marketplace", "spelling"], "left")
        .withColumn("row_count", or_zero("row_count"))
        .select(
            "marketplace",
            "entry_type",
            "problem",
            "row_count",
            "first_seen",
            "resembles",
        )
    )


def payout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger rows whose stated amount or payout differs from the computed net amount."""
    amounts = union_by_name(
        parse_rows(
            read_rows(spark, data_dir, market.layout).withColumn(
                "key_text", F.col(market.layout.key)
            ),
            market.layout,
        ).select(
            F.lit(market.name).alias("marketplace"),
            "key_text",
            "source_file",
            or_zero(stated).alias("stated"),
            (or_zero(gross) - or_zero(deduction)).cast(MONEY).alias("computed"),
        )
        for market, (stated, gross, deduction) in _ARITHMETIC_CHECK_COLUMNS.items()
    )
    difference = (F.col("stated") - F.col("computed")).cast(MONEY)
    return amounts.withColumn("difference", difference).filter(F.col("difference") != 0)


def zoom_file_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each Zoom file's control total with the sum of its order rows to detect missing rows."""
    raw = read_rows(spark, data_dir, ZOOM.layout).withColumn(
        "is_total", F.col("feed_key").isNull()
    )
    is_total = F.col("is_total")
    amount = row_amount(ZOOM.layout)
    total_lines = F.col("total_lines")
    status_conditions = {
        "no_total": total_lines == 0,
        "ambiguous": total_lines > 1,
        "equal": F.col("stated_amount") == F.col("listed_amount"),
    }
    return (
        parse_rows(raw, ZOOM.layout)
        .groupBy("source_file")
        .agg(
            F.count_if(is_total).alias("total_lines"),
            F.count_if(~is_total).alias("order_rows"),
            grand_total(F.when(~is_total, amount)).alias("listed_amount"),
            F.max(F.when(is_total, amount)).alias("stated_amount"),
        )
        .withColumn("stated_amount", F.when(total_lines == 1, F.col("stated_amount")))
        .withColumn("status", first_matching_label(status_conditions, "different"))
    )


def collapsed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate Carrefour entries and the amount that deduplication removes.

    Duplicates within a single file are probably distinct items with the same price.
    """
    removed_amount = or_zero("amount") * (F.col("copies") - 1)
    return (
        parse_complete_rows(
            read_rows(spark, data_dir, CARREFOUR.layout), CARREFOUR.layout
        )
        .groupBy(*CARREFOUR.repeat_key)
        .agg(
            F.count("*").alias("copies"), F.count_distinct("source_file").alias("files")
        )
        .filter(F.col("copies") > 1)
        .withColumn("removed_amount", removed_amount.cast(MONEY))
    )
