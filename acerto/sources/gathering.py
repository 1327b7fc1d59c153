"""Read the small files of a folder archive once into staging tables for downstream steps.

Opening a file costs far more than parsing its few lines, and a snapshot can have tens of thousands
of files. Unreadable files are skipped, so one failure does not force all the others to be reopened.
"""

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acerto import filesystem
from acerto.concurrency import run_concurrently
from acerto.operators.frames import create_literal_df, union_by_name
from acerto.sources.archive import (
    FILES_SCHEMA,
    SNAPSHOT,
    Archive,
    FolderArchive,
    Snapshot,
    StoredFiles,
    is_in_snapshots,
    is_input_file,
)
from acerto.sources.csv_files import get_large_file_threshold
from acerto.sources.listings import load_listed_files
from acerto.sources.unopenable import find_read_errors
from acerto.workspace import ScratchFolder

# Target amount of text for each task to parse.
BYTES_PER_TASK = 16 * 1024 * 1024

# By default Parquet checks row group size only every 100+ rows, and here each row is a whole file.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


@dataclass(frozen=True)
class GatheredArchive(StoredFiles):
    """Selected snapshots of a folder archive, with their small input files staged.

    Attributes:
        spark: The session used for reading.
        held: The snapshots included in this archive.
        opened: The files that were read, with their content.
        unopened: The remaining files (empty, large, non-input or unreadable), without content.
    """

    spark: SparkSession
    held: Collection[Snapshot]
    opened: DataFrame
    unopened: DataFrame

    def snapshots(self) -> list[Snapshot]:
        return sorted(self.held)

    def files(self, snapshots: Collection[Snapshot] | None = None) -> DataFrame:
        files = union_by_name(
            [self.opened, self.unopened.withColumn("content", F.lit(b""))]
        )
        return files if snapshots is None else files.filter(is_in_snapshots(snapshots))

    def leaving_unopened(self, errors: Mapping[str, str]) -> "GatheredArchive":
        failures = create_literal_df(
            self.spark, [*errors.items()], "uri string, failure string"
        )
        has_failure = F.col("failure").isNotNull()
        flagged_files = self.unopened.join(failures, "uri", "left").withColumns(
            {
                "error": F.coalesce("failure", "error"),
                "size_bytes": F.when(has_failure, 0).otherwise(F.col("size_bytes")),
                "modified_at": F.when(~has_failure, F.col("modified_at")),
            }
        )
        return replace(self, unopened=flagged_files.drop("failure"))


def materialize_snapshots(
    archive: Archive, snapshots: Collection[Snapshot], scratch: ScratchFolder
) -> Archive:
    """Stage the snapshots' small input files, recording an `error` for each unreadable one.

    Each snapshot is listed separately, so no scan holds the full file listing. An archive that is
    already a table is returned unchanged.
    """
    if not isinstance(archive, FolderArchive) or not snapshots:
        return archive
    spark = archive.spark
    listing_dir = f"{scratch.folder}/listed-files"
    content_dir = f"{scratch.folder}/opened-files"
    is_small_input = is_input_file() & F.col("size_bytes").between(
        1, get_large_file_threshold(spark)
    )

    def stage_snapshot(index: int, snapshot: Snapshot) -> None:
        _write_staged_files(
            archive.files([snapshot]).drop("content").hint("rebalance"),
            f"{listing_dir}/{index}",
        )
        _write_staged_files(
            archive.readable_files([snapshot]).filter(is_small_input),
            f"{content_dir}/{index}",
        )

    run_concurrently(
        spark, [partial(stage_snapshot, *args) for args in enumerate(snapshots)]
    )
    unread_files = _read_staged_files(spark, listing_dir).join(
        _read_staged_files(spark, content_dir), "file_id", "left_anti"
    )
    unread_files = scratch.staged(unread_files, "unopened-files")
    retry_uris = [
        uri for (uri,) in unread_files.filter(is_small_input).select("uri").collect()
    ]
    errors = find_read_errors(spark, retry_uris)
    if recovered_uris := [uri for uri in retry_uris if uri not in errors]:
        is_recovered = F.col("uri").isin(recovered_uris)
        _write_staged_files(
            _reload_content(unread_files.filter(is_recovered)),
            f"{content_dir}/recovered",
        )
        unread_files = unread_files.filter(~is_recovered)
    loaded_files = _rebalance_files(_read_staged_files(spark, content_dir))
    return GatheredArchive(
        spark, snapshots, loaded_files, unread_files
    ).leaving_unopened(errors)


def _rebalance_files(files: DataFrame) -> DataFrame:
    """Range-partition files that a scan ordered by size, so each task covers few snapshots."""
    min_partitions = math.ceil(
        (files.agg(F.sum("size_bytes")).first()[0] or 0) / BYTES_PER_TASK
    )
    num_partitions = max(
        min_partitions, files.sparkSession.sparkContext.defaultParallelism
    )
    return files.repartitionByRange(num_partitions, *SNAPSHOT, "file_id")


def _reload_content(files: DataFrame) -> DataFrame:
    """Reload a small number of files after a transient read error."""
    scan = load_listed_files(files.sparkSession.read.format("binaryFile"), files)
    contents = scan.select(F.col("_metadata.file_path").alias("uri"), "content")
    return contents.join(F.broadcast(files.drop("content")), "uri")


def _write_staged_files(files: DataFrame, path: str) -> None:
    files.write.options(**_SMALL_ROW_GROUPS).parquet(path)


def _read_staged_files(spark: SparkSession, folder: str) -> DataFrame:
    extra_fields = StructType.fromDDL("size_bytes bigint, uri string, error string")
    reader = spark.read.schema(StructType([*FILES_SCHEMA, *extra_fields]))
    return reader.parquet(
        filesystem.without_wildcards(folder), recursiveFileLookup=True
    )
