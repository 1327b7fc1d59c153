"""Data quality checks for unparseable values, dropped rows and skewed keys."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.errors import InvalidInputError
from acerto.functions.money import grand_total
from acerto.functions.order_codes import BLANK_KEY
from acerto.operators.conversion import (
    first_missing_column,
    find_unparseable_values,
    row_amount,
    parse_rows,
)
from acerto.operators.frames import union_by_name
from acerto.sinks.datasets import publish
from acerto.sources.layouts import LAYOUTS, Layout
from acerto.sources.tables import read_rows
from acerto.workspace import resolve_output_folder

FREQUENT_SHARE = 0.01

# Tracking this many keys bounds the sketch's count error at 0.1% of the total rows.
_MAX_TRACKED_KEYS = 4000

_log = logging.getLogger(__name__)


def report_unreadable(
    exports: Mapping[Layout, DataFrame], output_path: str, strict: bool = False
) -> DataFrame:
    """Write and return the unparseable values in the given raw exports, logging their count.

    Raises:
        InvalidInputError: If `strict` is set and any value is unparseable.
    """
    unparseable_df = publish(
        union_by_name(
            find_unparseable_values(raw_df, layout)
            for layout, raw_df in exports.items()
        ),
        output_path,
    )
    count = unparseable_df.agg(F.sum("occurrences")).first()[0]
    if count:
        tables = ", ".join(layout.table for layout in exports)
        message = f"{count} values in {tables} are unreadable; see {output_path}"
        if strict:
            raise InvalidInputError(message)
        _log.warning(message)
    return unparseable_df


def unreadable_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report every malformed amount, date and identifier with its source file.

    In strict mode the job fails if any are found.
    """
    exports = {layout: read_rows(spark, data_dir, layout) for layout in LAYOUTS}
    return report_unreadable(
        exports, resolve_output_folder(spark, output_dir, "unreadable"), strict
    )


def dropped_rows(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the raw rows missing a required field, each with its `reason` and `amount`.

    The original row is preserved in a struct named after its table.
    """
    parsed_df = parse_rows(raw_df.withColumn(layout.table, F.struct("*")), layout)
    return parsed_df.select(
        F.lit(layout.table).alias("table_name"),
        first_missing_column(layout).alias("reason"),
        row_amount(layout).alias("amount"),
        layout.table,
    ).filter(F.col("reason").isNotNull())


def dropped_rows_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows excluded from reconciliation and return their totals by table and reason."""
    dropped_df = union_by_name(
        dropped_rows(read_rows(spark, data_dir, layout), layout)
        for layout in LAYOUTS
        if layout.essential
    )
    quarantined_df = publish(
        dropped_df,
        resolve_output_folder(spark, output_dir, "dropped-rows"),
        ["table_name"],
    )
    return quarantined_df.groupBy("table_name", "reason").agg(
        F.count("*").alias("row_count"), grand_total("amount").alias("amount")
    )


def frequent_keys(
    spark: SparkSession, data_dir: str, share: float = FREQUENT_SHARE
) -> DataFrame:
    """Find hot keys that account for at least `share` of their table's rows.

    These are typically standing orders, placeholders and blanks. Counts are estimated with a
    fixed-size sketch to avoid shuffling the keys. The threshold is lowered to 75% of `share` to
    avoid false negatives.
    """
    min_share = 0.75 * share
    top_k = int(1 / min_share) + 1
    max_items_tracked = max(_MAX_TRACKED_KEYS, 30 * top_k)
    top_keys_df = union_by_name(
        read_rows(spark, data_dir, layout)
        .select(F.coalesce(layout.key, F.lit(BLANK_KEY)).alias("key_text"))
        .agg(
            F.lit(layout.table).alias("table_name"),
            F.count("*").alias("table_rows"),
            F.expr(f"approx_top_k(key_text, {top_k}, {max_items_tracked})").alias(
                "top"
            ),
        )
        for layout in LAYOUTS
    )
    return (
        top_keys_df.select("*", F.inline("top").alias("key_text", "row_estimate"))
        .filter(F.col("row_estimate") >= min_share * F.col("table_rows"))
        .select("table_name", "key_text", "table_rows", "row_estimate")
    )
