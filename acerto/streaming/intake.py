"""Ingest CSV files exactly once as they arrive, and quarantine invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from acerto import filesystem
from acerto.operators.frames import create_empty_df
from acerto.sinks.versions import VersionedFolder
from acerto.sources import csv_files
from acerto.sources.archive import (
    ARCHIVE_TABLE,
    ERP_FOLDER,
    FILES_SCHEMA,
    SNAPSHOT,
    FolderArchive,
    is_input_file,
    open_archive,
    watch_directory_tree,
)
from acerto.sources.layouts import Layout
from acerto.streaming.feeds import replay, start_stream
from acerto.workspace import resolve_output_folder


class RawTables:
    """Append-only ingestion tables: one per export type, plus tables for rejected data.

    Each batch is appended to all tables in a single atomic write.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._batches = VersionedFolder(spark, f"{folder}/tables")

    def append(self, batch_id: int | None, files: DataFrame) -> None:
        """Parse and append a batch of input files, skipping batch IDs already committed."""
        if batch_id not in self._batches.published():
            with self._batches.publishing(batch_id) as path:
                csv_files.read_records(files).write.partitionBy("table").parquet(path)

    def records(self, *table_names: str) -> DataFrame:
        """Read records from the given tables (all by default), pruning other tables' files."""
        schema = csv_files.read_records(
            create_empty_df(self._spark, FILES_SCHEMA)
        ).schema
        batch_paths = map(
            filesystem.without_wildcards, self._batches.published().values()
        )
        records_df = self._spark.read.schema(schema).parquet(
            *batch_paths, recursiveFileLookup=True
        )
        table = F.regexp_extract("_metadata.file_path", "/table=([^/]+)/[^/]+$", 1)
        return records_df.filter(
            table.isin(*table_names or csv_files.TABLES)
        ).withColumn("table", table)

    def rows(self, layout: Layout) -> DataFrame:
        """Return the accepted rows for one export type, using the schema of its row table."""
        return csv_files.select_accepted_rows(self.records(layout.table), layout)


def start_file_intake(
    files: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of archive table rows into the `RawTables` in `folder`."""
    tables = RawTables(files.sparkSession, folder)
    return start_stream(files.filter(is_input_file()), folder, tables.append, interval)


def start_tree_intake(
    spark: SparkSession, root: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Watch a directory tree and ingest new input files into the `RawTables` in `folder`.

    Spark's file source emits no row for an empty file and would read a large file in a single task.
    It is therefore used only as a trigger, and new files are loaded with the batch reader. Files
    that Spark treats as hidden do not trigger a batch; the next batch or restart picks them up.
    """
    archive = FolderArchive(spark, root)
    tables = RawTables(spark, folder)

    def ingest_new_files(*_batch: object) -> None:
        ingested_ids_df = tables.records(csv_files.FILES_TABLE).select("file_id")
        new_files_df = archive.input_files_other_than(ingested_ids_df)
        if not new_files_df.isEmpty():
            tables.append(None, new_files_df)

    ingest_new_files()
    return start_stream(
        watch_directory_tree(spark, root), folder, ingest_new_files, interval
    )


def stream_file_intake(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the archive as a stream and return file and row counts per snapshot folder."""
    folder = resolve_output_folder(spark, output_dir, "intake-stream")
    archive = open_archive(spark, root)
    if isinstance(archive, FolderArchive):
        start_tree_intake(spark, root, folder).awaitTermination()
    else:
        files_df = archive.files().select(*FILES_SCHEMA.names)
        replay(
            {ARCHIVE_TABLE: files_df}, folder, start_file_intake, arrival="modified_at"
        )
    is_file = csv_files.is_in_table(csv_files.FILES_TABLE)
    is_long_line = csv_files.is_in_table(csv_files.LONG_LINES_TABLE)
    return (
        RawTables(spark, folder)
        .records()
        .groupBy(*SNAPSHOT, "folder")
        .agg(
            F.count_if(is_file).alias("files"),
            F.count_if(is_file & csv_files.is_rejected_file()).alias("rejected_files"),
            F.count_if(csv_files.is_accepted_line()).alias("stored_rows"),
            F.count_if(is_long_line & (F.col("folder") == ERP_FOLDER)).alias(
                "skipped_lines"
            ),
        )
    )
