"""Export the entry ledgers as wide tables, pivoted by entry type."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.concurrency import run_concurrently
from acerto.functions.money import MONEY, grand_total
from acerto.marketplaces import ENTRY_MARKETPLACES, Marketplace
from acerto.operators.frames import union_by_name
from acerto.operators.wide import MORE_TYPES, get_entry_type_columns, build_wide_orders
from acerto.sinks.datasets import publish
from acerto.sources.tables import read_rows
from acerto.workspace import resolve_output_folder


def describe_type_columns(wide_ledger: DataFrame) -> DataFrame:
    """Return the non-null count, non-zero count and sum of each entry type column."""
    columns = get_entry_type_columns(wide_ledger)
    amounts = F.array(*columns).cast(f"array<{MONEY}>")
    pos = F.col("place")
    stats = (
        wide_ledger.select(F.posexplode(amounts).alias("place", "cell"))
        .groupBy(pos)
        .agg(
            F.get(F.lit(list(columns.values())).cast("array<string>"), pos).alias(
                "entry_type"
            ),
            F.get(F.lit(list(columns)).cast("array<string>"), pos).alias("column_name"),
            F.count("cell").alias("cells"),
            F.count_if(F.col("cell") != 0).alias("nonzero_cells"),
            grand_total("cell").alias("total"),
        )
        .drop("place")
    )
    return (
        union_by_name([stats, _describe_rare_types(wide_ledger)])
        if MORE_TYPES in wide_ledger.columns
        else stats
    )


def wide_ledger_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one wide table per entry ledger and return statistics on its stored entry type columns.

    Each of these columns records its original entry type in its metadata.
    """
    folder = resolve_output_folder(spark, output_dir, "wide-ledgers")

    def export(market: Marketplace) -> DataFrame:
        raw_ledger = read_rows(spark, data_dir, market.layout)
        published = publish(
            build_wide_orders(raw_ledger, market), f"{folder}/{market.name}"
        )
        return describe_type_columns(published).select(
            F.lit(market.name).alias("marketplace"), "*"
        )

    return union_by_name(
        run_concurrently(
            spark, [partial(export, market) for market in ENTRY_MARKETPLACES]
        )
    )


def _describe_rare_types(wide_ledger: DataFrame) -> DataFrame:
    """Return statistics for the entry types in `MORE_TYPES`; a type absent from a row is 0."""
    amounts = F.from_json(MORE_TYPES, f"map<string, {MONEY}>")
    return (
        wide_ledger.select(F.explode(amounts).alias("entry_type", "cell"))
        .groupBy("entry_type")
        .agg(
            F.format_string(f"{MORE_TYPES}[x'%s']", F.hex("entry_type")).alias(
                "column_name"
            ),
            F.lit(wide_ledger.count()).cast("long").alias("cells"),
            F.count_if(F.col("cell") != 0).alias("nonzero_cells"),
            grand_total("cell").alias("total"),
        )
    )
