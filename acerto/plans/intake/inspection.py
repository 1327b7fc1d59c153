"""Inspect delivered files without ingesting them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.delimited import ends_inside_quotes, has_quoted_field
from acerto.marketplaces import MARKETPLACE_NAMES
from acerto.operators.joins import with_group_aggregates
from acerto.operators.validation import check_snapshots
from acerto.sinks.datasets import publish
from acerto.sources import csv_files
from acerto.sources.archive import (
    SNAPSHOT,
    is_input_file,
    get_latest_snapshots,
    open_archive,
)
from acerto.sources.headers import missing_headers, unknown_headers
from acerto.sources.lines import FILE_COLUMNS, LINE_COUNTS, LONG_LINES, OK
from acerto.workspace import checkpoint_eagerly, resolve_output_folder


def file_intake_report(spark: SparkSession, root: str) -> DataFrame:
    """Report each delivered file's read status and its counts of short and long lines."""
    return csv_files.describe_files(open_archive(spark, root).files()).select(
        "file_id", *SNAPSHOT, "folder", "status", *LINE_COUNTS
    )


def open_quote_report(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Count each readable file's lines with an unclosed quote, which suggests a multiline field.

    Each line is parsed as a separate record, so such a field gets split. The affected lines are
    published as a table of warnings.
    """
    files = open_archive(spark, root).files().filter(is_input_file())
    line = F.col("line")
    separator = F.col("separator")
    has_open_quote = F.col("line_text").isNotNull()
    # Keep each file's first line so that files without any quotes are reported too.
    lines = checkpoint_eagerly(
        csv_files.read_lines(files)
        .filter(F.col("status").isin(OK, LONG_LINES))
        .select(
            *FILE_COLUMNS,
            "line_no",
            has_quoted_field(line, separator).alias("is_quoted"),
            F.when(ends_inside_quotes(line, separator), line).alias("line_text"),
        )
        .filter("is_quoted OR line_no = 1")
    )
    publish(
        lines.filter(has_open_quote).drop("is_quoted"),
        resolve_output_folder(spark, output_dir, "open-quotes"),
    )
    return lines.groupBy("file_id", *SNAPSHOT, "folder").agg(
        F.count_if("is_quoted").alias("quoted_lines"),
        F.count_if(has_open_quote).alias("open_lines"),
        F.min(F.when(has_open_quote, F.col("line_no"))).alias("first_open_line"),
    )


def header_drift(spark: SparkSession, root: str) -> DataFrame:
    """Report schema drift in the exports: missing required headers and unknown headers."""
    files = csv_files.describe_files(
        open_archive(spark, root).files().filter(is_input_file())
    )
    problems = F.create_map(
        F.lit("missing"), missing_headers(), F.lit("unknown"), unknown_headers()
    )
    return (
        files.select("*", F.explode(problems).alias("problem", "names"))
        .withColumn("header_name", F.explode("names"))
        .groupBy(*SNAPSHOT, "folder", "header_name", "problem")
        .agg(
            F.count("*").alias("files"),
            F.min("modified_at").cast("date").alias("first_date"),
        )
    )


def validate_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Report whether each snapshot can run in strict mode and in lenient mode. Writes nothing."""
    files = (
        open_archive(spark, root)
        .files()
        .filter(F.col("marketplace").isin(*MARKETPLACE_NAMES))
    )
    checks = check_snapshots(csv_files.read_records(files))
    return checks.drop("missing_headers", "first_unopenable")


def latest_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """List the input files of each marketplace's latest snapshot."""
    archive = open_archive(spark, root)
    files = archive.files(get_latest_snapshots(archive.snapshots()).values()).filter(
        is_input_file()
    )
    return files.select("file_id", *SNAPSHOT, "folder", "file_name", "size_bytes")


def resent_files(spark: SparkSession, root: str) -> DataFrame:
    """Find exact duplicates of earlier files in the same folder, which double-count amounts."""
    files = (
        open_archive(spark, root)
        .files()
        .filter(is_input_file() & (F.col("size_bytes") > 0))
    )
    # Only digests are shuffled, and the checkpoint avoids reading the content twice.
    digests = checkpoint_eagerly(
        files.select(
            *FILE_COLUMNS, "size_bytes", F.sha2("content", 256).alias("digest")
        )
    )
    dedup_keys = [*SNAPSHOT, "folder", "size_bytes", "digest"]
    earliest_file = F.min(F.struct("modified_at", "file_id"))
    return (
        with_group_aggregates(digests, dedup_keys, {"first": earliest_file})
        .withColumn("original_id", F.col("first.file_id"))
        .filter(F.col("file_id") != F.col("original_id"))
        .select(
            "file_id", *SNAPSHOT, "folder", "file_name", "original_id", "size_bytes"
        )
    )
