"""The catalog that maps the output names used by finance to their storage locations.

Each version of a snapshot's results has its own entries, at most one per month and verdict.
They are written before the version is published, so data and entries are committed atomically.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto import filesystem
from acerto.functions.money import GRAND_TOTAL, grand_total
from acerto.operators.frames import create_literal_df
from acerto.sinks.datasets import read_dataset
from acerto.sources.archive import Snapshot

_CATALOG_FILE = "_outputs.jsonl"
_CATALOG_SCHEMA = f"""
    output_name string, marketplace string, report_date string, month_name string, verdict string,
    location string, row_count bigint, equal_rows bigint, erp_total {GRAND_TOTAL},
    feed_total {GRAND_TOTAL}, first_date date, last_date date
"""


def write_catalog_entries(
    spark: SparkSession,
    root: str,
    partition_by: Sequence[str],
    snapshot: Snapshot,
    path: str,
) -> None:
    """Write catalog entries for the results stored at `path`, with locations relative to `root`."""
    results_df = read_dataset(spark, path)
    total_columns = [
        name for name in ("erp_total", "feed_total") if name in results_df.columns
    ]
    stats_df = results_df.groupBy("month_name", *partition_by).agg(
        F.count("*").alias("row_count"),
        F.count_if("is_match").alias("equal_rows"),
        *[grand_total(name).alias(name) for name in total_columns],
        F.min("opened_date").alias("first_date"),
        F.max("opened_date").alias("last_date"),
    )
    prefix = F.lit(f"{snapshot.report_date}-{snapshot.marketplace}")
    partition_dirs = [F.concat(F.lit(f"{name}="), name) for name in partition_by]
    metadata_columns = {
        "output_name": F.concat_ws(
            "-", prefix, "month_name", F.lit("consolidado"), *partition_by[1:]
        ),
        "location": F.concat_ws(
            "/", F.lit(path.removeprefix(f"{root}/")), *partition_dirs
        ),
        **{name: F.lit(value) for name, value in snapshot._asdict().items()},
    }
    entries = (
        stats_df.withColumns(metadata_columns)
        .select(F.to_json(F.struct("*")))
        .collect()
    )
    filesystem.write_text(
        spark, f"{path}/{_CATALOG_FILE}", "".join(f"{line}\n" for (line,) in entries)
    )


def read_catalog_entries(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read the catalog entries for the results at the given paths."""
    contents = [
        filesystem.read_text(spark, f"{path}/{_CATALOG_FILE}") for path in paths
    ]
    lines = [(line,) for content in contents for line in content.split("\n") if line]
    lines_df = create_literal_df(spark, lines, "line string")
    return lines_df.select(F.from_json("line", _CATALOG_SCHEMA).alias("entry")).select(
        "entry.*"
    )
