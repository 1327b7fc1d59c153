"""Report duplicate rows within and across source files.

Only Carrefour rows are deduplicated. All other duplicates are counted again and cause most
double-counted amounts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acerto.functions.money import grand_total
from acerto.operators.conversion import row_amount, parse_rows
from acerto.operators.frames import union_by_name
from acerto.sources.layouts import LAYOUTS, Layout
from acerto.sources.tables import read_rows


def count_duplicates_per_file(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the count and total amount of duplicate rows for each file that has any.

    A duplicate matches an earlier row in every exported field. Rows are hashed to avoid shuffling
    free-text remarks. They are also pre-aggregated by file, so even a heavily duplicated row
    contributes only one row per file to its window partition.
    """
    digest = F.unhex(F.sha2(F.to_json(F.array(*layout.columns)), 256))
    arrival_window = Window.partitionBy("digest").orderBy("received_at", "source_file")
    duplicate_count = F.col("copies") - (F.row_number().over(arrival_window) == 1).cast(
        "int"
    )
    return (
        parse_rows(raw_df.withColumn("digest", digest), layout)
        .groupBy("digest", "source_file", row_amount(layout).alias("amount"))
        .agg(F.count("*").alias("copies"), F.min("received_at").alias("received_at"))
        .withColumn("repeats", duplicate_count)
        .groupBy(F.lit(layout.table).alias("table_name"), "source_file")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("repeats").alias("repeated_rows"),
            grand_total(F.col("amount") * F.col("repeats")).alias("repeated_amount"),
        )
        .filter(F.col("repeated_rows") > 0)
    )


def resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate row counts and amounts per file across all six exports."""
    return union_by_name(
        count_duplicates_per_file(read_rows(spark, data_dir, layout), layout)
        for layout in LAYOUTS
    )
