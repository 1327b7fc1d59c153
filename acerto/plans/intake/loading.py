"""Load the archive's CSV files into raw tables and report rejected files and lines."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.concurrency import run_concurrently
from acerto.errors import InvalidInputError
from acerto.marketplaces import MARKETPLACES, get_marketplace
from acerto.operators.frames import union_by_name
from acerto.operators.ledgers import type_text
from acerto.sinks.datasets import publish, read_dataset, write_dataset
from acerto.sinks.versions import VersionedFolder
from acerto.sources import csv_files
from acerto.sources.archive import (
    ERP_FOLDER,
    LEDGER_FOLDER,
    SNAPSHOT,
    is_input_file,
    open_archive,
)
from acerto.sources.layouts import ERP_LINES, LAYOUTS, Layout
from acerto.sources.tables import Ledgers, table_path
from acerto.workspace import resolve_output_folder, scratch_space

_log = logging.getLogger(__name__)


def load_erp(files: DataFrame, folder: str, strict: bool = False) -> DataFrame:
    """Load the raw rows of all ERP files, with every declared column; see `store_records`."""
    erp_files = files.filter(is_input_file() & (F.col("folder") == ERP_FOLDER))
    records = store_records(
        csv_files.read_records(erp_files, (ERP_LINES,)), folder, strict
    )
    return csv_files.select_accepted_rows(records, ERP_LINES)


def load_ledgers(files: DataFrame, folder: str) -> Ledgers:
    """Load each marketplace's raw ledger rows, with all of its columns; see `store_records`.

    Any validation error rejects the entire file.
    """
    ledger_files = files.filter(is_input_file() & (F.col("folder") == LEDGER_FOLDER))
    layouts = tuple(market.layout for market in MARKETPLACES)
    records = store_records(csv_files.read_records(ledger_files, layouts), folder)
    return {
        market: csv_files.select_accepted_rows(records, market.layout)
        for market in MARKETPLACES
    }


def store_records(records: DataFrame, folder: str, strict: bool = False) -> DataFrame:
    """Publish the records to `<folder>/records`, partitioned by raw table, and read them back.

    Rejected input is reported in `<folder>/faulty_files` and `<folder>/long_lines`.

    Raises:
        InvalidInputError: In strict mode, if anything was rejected. Only the reports are published.
    """
    spark = records.sparkSession
    with VersionedFolder(spark, f"{folder}/records").publishing() as path:
        write_dataset(records, path, ["table"])
        stored_records = read_dataset(spark, path)
        invalid_file_count = _write_fault_report(stored_records, folder)
        if strict and invalid_file_count:
            raise InvalidInputError(
                f"{invalid_file_count} files are faulty; see {folder}"
            )
    return stored_records


def read_erp_files(
    spark: SparkSession, root: str, output_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Store the ERP files of every snapshot as one raw table; return its required columns.

    Invalid lines and files are skipped and reported; in strict mode the job fails on either.
    """
    folder = resolve_output_folder(spark, output_dir, "erp-intake")
    rows = load_erp(open_archive(spark, root).files(), folder, strict)
    return rows.select(
        "file_id", *SNAPSHOT, *ERP_LINES.without_optional_fields().columns
    )


def read_feed_files(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Store each marketplace's ledger files as one raw table; return keys, types and amounts."""
    folder = resolve_output_folder(spark, output_dir, "ledger-intake")
    return union_by_name(
        rows.select(
            "file_id",
            *SNAPSHOT,
            F.col(market.layout.key).alias("key_text"),
            type_text(market).alias("type_text"),
            F.col(*market.layout.amounts).alias("amount_text"),
        )
        for market, rows in load_ledgers(
            open_archive(spark, root).files(), folder
        ).items()
    )


def quarantine_long_lines(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Store every line that has more fields than its header, with its location, for repair."""
    records = csv_files.read_records(
        open_archive(spark, root).files().filter(is_input_file())
    )
    quarantined_lines = publish(
        csv_files.long_lines(records),
        resolve_output_folder(spark, output_dir, "long-lines"),
    )
    return quarantined_lines.select(
        "file_id", "line_no", "header_fields", "line_fields", "line_text"
    )


def unpack_snapshot(
    spark: SparkSession,
    root: str,
    data_dir: str,
    marketplace: str,
    report_date: str | None = None,
    lenient: bool = False,
) -> None:
    """Write one snapshot's files as raw tables in a new data folder, for downstream jobs.

    The other marketplaces' tables are empty. Unparseable values are kept for investigation.

    Raises:
        InvalidInputError: If a ledger file is invalid or, unless `lenient`, an ERP file is.
    """
    market = get_marketplace(marketplace)
    archive = open_archive(spark, root)
    files = archive.files([archive.choose(market, report_date)])
    with scratch_space(spark, "unpack") as scratch:
        records = scratch.staged(csv_files.read_records(files), "records", ["table"])
        invalid_files = csv_files.faulty_files(records)
        first_error = (
            invalid_files.filter(F.col("folder") == LEDGER_FOLDER)
            if lenient
            else invalid_files
        ).first()
        if first_error:
            raise InvalidInputError(
                f"{first_error.folder}/{first_error.file_name}: {first_error.status}"
            )
        run_concurrently(
            spark,
            [partial(_write_rows, records, layout, data_dir) for layout in LAYOUTS],
        )


def _write_rows(records: DataFrame, layout: Layout, data_dir: str) -> None:
    rows = csv_files.select_accepted_rows(records, layout).select(*layout.schema.names)
    rows.write.parquet(table_path(data_dir, layout.table))


def _write_fault_report(records: DataFrame, report_dir: str) -> int:
    """Publish the reports of invalid files and lines, and return the number of invalid files."""
    invalid_files, _ = run_concurrently(
        records.sparkSession,
        [
            partial(
                publish, csv_files.faulty_files(records), f"{report_dir}/faulty_files"
            ),
            partial(publish, csv_files.long_lines(records), f"{report_dir}/long_lines"),
        ],
    )
    invalid_file_count, rejected_file_count, long_line_count = invalid_files.agg(
        F.count("*"), F.count_if("rejected"), F.sum("long_lines")
    ).first()
    if invalid_file_count:
        _log.warning(
            "%d files rejected, %d lines too long; see %s",
            rejected_file_count,
            long_line_count or 0,
            report_dir,
        )
    return invalid_file_count
