"""Read row tables: exports split into string fields, one Parquet table each in a data directory."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from acerto.marketplaces import MARKETPLACES, Marketplace
from acerto.sources.layouts import ERP_LINES, Layout

# Raw ledger rows by marketplace.
Ledgers = Mapping[Marketplace, DataFrame]

WATCH_LIST_SCHEMA = "order_key string, added_at timestamp_ntz"
RUN_REQUESTS_SCHEMA = (
    "request_id bigint, marketplace string, report_date string, bad_lines string"
)


def table_path(data_dir: str, table: str) -> str:
    """Return the table's path in the data directory."""
    return f"{data_dir}/{table}.parquet"


def read_rows(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read the raw rows of one export."""
    return spark.read.schema(layout.schema).parquet(table_path(data_dir, layout.table))


def read_required(
    spark: SparkSession, data_dir: str, *layouts: Layout
) -> dict[str, DataFrame]:
    """Read the raw rows of several exports without optional columns, keyed by table name."""
    pruned_layouts = [layout.without_optional_fields() for layout in layouts]
    return {
        layout.table: read_rows(spark, data_dir, layout) for layout in pruned_layouts
    }


def read_erp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw line items of the ERP export."""
    return read_rows(spark, data_dir, ERP_LINES)


def read_ledgers(
    spark: SparkSession,
    data_dir: str,
    marketplaces: Iterable[Marketplace] = MARKETPLACES,
) -> Ledgers:
    """Read the raw ledgers of the given marketplaces."""
    return {
        market: read_rows(spark, data_dir, market.layout) for market in marketplaces
    }


def read_watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order numbers that the finance team wants traced."""
    return spark.read.schema(WATCH_LIST_SCHEMA).parquet(
        table_path(data_dir, "watch_list")
    )


def read_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw snapshot run requests as entered by users."""
    return spark.read.schema(RUN_REQUESTS_SCHEMA).parquet(
        table_path(data_dir, "run_requests")
    )
