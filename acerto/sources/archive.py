"""The archive of delivered files: `<marketplace>/<report date>/<folder>/<file name>`.

It is backed by either a directory tree or a `report_files` table with one row per file. Both expose
the same DataFrame of files, so every job works with either backend.
"""

import operator
import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from acerto import filesystem
from acerto.errors import NoSnapshotError
from acerto.marketplaces import MARKETPLACE_NAMES, Marketplace
from acerto.operators.frames import create_literal_df, union_by_name
from acerto.sources.listings import (
    list_input_files,
    load_listed_files,
    coalesce_small_files,
    decode_uri,
)
from acerto.sources.tables import table_path
from acerto.workspace import new_folder_path

ERP_FOLDER = "fup"
LEDGER_FOLDER = "marketplace"
RESULT_FOLDER = "resultado"

ARCHIVE_TABLE = "report_files"
FILES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("marketplace", StringType()),
        StructField("report_date", StringType()),
        StructField("folder", StringType()),
        StructField("file_name", StringType()),
        StructField("modified_at", TimestampNTZType()),
        StructField("content", BinaryType()),
    ]
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Glob for input files that Spark skips as hidden, and the name prefix of the links to them.
_HIDDEN_INPUTS_GLOB = f"{{{ERP_FOLDER},{LEDGER_FOLDER}}}/[_.]*csv"
_VISIBLE_PREFIX = "shown"


class Snapshot(NamedTuple):
    """One dated delivery of files. The date is only a folder name and sorts lexicographically."""

    marketplace: str
    report_date: str

    def __str__(self) -> str:
        return f"{self.marketplace}/{self.report_date}"


SNAPSHOT = Snapshot._fields


def is_input_file() -> Column:
    """Return a predicate matching a run's inputs; unrelated files and subfolders are common."""
    return (
        F.col("marketplace").isin(*MARKETPLACE_NAMES)
        & F.col("folder").isin(ERP_FOLDER, LEDGER_FOLDER)
        & F.col("file_name").endswith(".csv")
    )


def is_in_snapshots(snapshots: Collection[Snapshot]) -> Column:
    """Return a predicate matching rows in the given snapshots, suitable for predicate pushdown."""
    dates_by_marketplace: dict[str, list[str]] = {}
    for marketplace, report_date in snapshots:
        dates_by_marketplace.setdefault(marketplace, []).append(report_date)
    predicates = [
        (F.col("marketplace") == marketplace) & F.col("report_date").isin(report_dates)
        for marketplace, report_dates in dates_by_marketplace.items()
    ]
    return reduce(operator.or_, predicates, F.lit(False))


def get_latest_snapshots(snapshots: Collection[Snapshot]) -> dict[str, Snapshot]:
    """Return each marketplace's lexicographically last snapshot (`31-05-2020` > `01-07-2020`)."""
    return {snapshot.marketplace: snapshot for snapshot in sorted(snapshots)}


class Archive(ABC):
    """A store of delivered files."""

    spark: SparkSession

    @abstractmethod
    def snapshots(self) -> list[Snapshot]:
        """List all snapshots in sorted order, without reading file contents."""

    @abstractmethod
    def files(self, snapshots: Collection[Snapshot] | None = None) -> DataFrame:
        """Return files as `FILES_SCHEMA` plus `size_bytes`, optionally filtered by snapshot."""

    def known_snapshots(self) -> list[Snapshot]:
        """List the snapshots of supported marketplaces in sorted order."""
        return [
            snapshot
            for snapshot in self.snapshots()
            if snapshot.marketplace in MARKETPLACE_NAMES
        ]

    def choose(self, market: Marketplace, report_date: str | None = None) -> Snapshot:
        """Return the marketplace's snapshot for `report_date`, or its latest if the date is blank.

        Raises:
            NoSnapshotError: If no snapshot matches.
        """
        requested_date = (report_date or "").strip()
        candidates = [
            snapshot
            for snapshot in self.snapshots()
            if snapshot.marketplace == market.name
            and requested_date in ("", snapshot.report_date)
        ]
        if not candidates:
            raise NoSnapshotError(
                f"{market.name} has no snapshot {requested_date}".rstrip()
            )
        return max(candidates)


class TableArchive(Archive):
    """An archive backed by a DataFrame with the columns of `FILES_SCHEMA`."""

    def __init__(self, table: DataFrame) -> None:
        self.spark = table.sparkSession
        self._table = table

    def snapshots(self) -> list[Snapshot]:
        return sorted(
            Snapshot(*row) for row in self._table.select(*SNAPSHOT).distinct().collect()
        )

    def files(self, snapshots: Collection[Snapshot] | None = None) -> DataFrame:
        files_df = (
            self._table
            if snapshots is None
            else self._table.filter(is_in_snapshots(snapshots))
        )
        return files_df.withColumn("size_bytes", F.octet_length("content").cast("long"))


class StoredFiles(Archive):
    """A file-backed archive whose files may be unreadable. Adds `uri` and `error` columns."""

    @abstractmethod
    def leaving_unopened(self, errors: Mapping[str, str]) -> "StoredFiles":
        """Return a copy of the archive that also marks the URIs in `errors` as unreadable."""


class FolderArchive(StoredFiles):
    """An archive backed by a directory tree.

    Excludes result folders, as well as folders and non-input files whose names start with `_` or
    `.`. Spark treats such names as hidden, so hidden input files are read through links.

    Attributes:
        unopenable: Error messages, keyed by `uri`, for files that are listed but not opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        read_errors: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.unopenable = read_errors or {}
        self._links: dict[str, str] = {}

    def leaving_unopened(self, errors: Mapping[str, str]) -> "FolderArchive":
        archive = FolderArchive(self.spark, self.root, {**self.unopenable, **errors})
        archive._links = self._links
        return archive

    def snapshots(self) -> list[Snapshot]:
        return [
            Snapshot(marketplace, report_date)
            for marketplace in self._visible_folders(self.root)
            for report_date in self._visible_folders(f"{self.root}/{marketplace}")
        ]

    def files(self, snapshots: Collection[Snapshot] | None = None) -> DataFrame:
        snapshots = self.snapshots() if snapshots is None else snapshots
        visible_df = self._files_of(
            self._scan(snapshots), _relative_path(self.spark, self.root)
        )
        return union_by_name([visible_df, *self._hidden_files(snapshots)])

    def readable_files(self, snapshots: Collection[Snapshot]) -> DataFrame:
        """Like `files`, but skip empty and unreadable files."""
        options = {"ignoreCorruptFiles": True, "ignoreMissingFiles": True}
        visible_scan = (
            self._scan(snapshots, **options),
            _relative_path(self.spark, self.root),
        )
        scans = [visible_scan, *self._hidden_scans(snapshots, **options)]
        return union_by_name(
            self._opened(scan_df, rel_path) for scan_df, rel_path in scans
        )

    def input_files_other_than(self, known_df: DataFrame) -> DataFrame:
        """Return input files whose `file_id` is not in `known_df`, without opening known files."""
        snapshots = self.snapshots()
        rel_path = _relative_path(self.spark, self.root)

        def filter_new_inputs(files_df: DataFrame) -> DataFrame:
            return files_df.filter(is_input_file()).join(
                known_df, "file_id", "left_anti"
            )

        listing_df = self._unopened(list_input_files(self._scan(snapshots)), rel_path)
        new_files_df = load_listed_files(
            self.spark.read.format("binaryFile"), filter_new_inputs(listing_df)
        )
        return union_by_name(
            [
                self._files_of(new_files_df, rel_path),
                *map(filter_new_inputs, self._hidden_files(snapshots)),
            ]
        )

    def hidden_inputs(
        self, snapshots: Collection[Snapshot]
    ) -> list[filesystem.FileEntry]:
        """List input files hidden from Spark. Names starting with `_` are visible if they have `=`."""
        return [
            entry
            for folder in self._folders(snapshots)
            for entry in filesystem.glob_files(
                self.spark, f"{folder}/{_HIDDEN_INPUTS_GLOB}"
            )
            if re.search(r"/(?!_[^/]*=)[^/]*\.csv\Z", entry.path)
        ]

    def _scan(self, snapshots: Collection[Snapshot], **options: bool) -> DataFrame:
        reader = self.spark.read.format("binaryFile").options(**options)
        return reader.load(self._folders(snapshots), recursiveFileLookup=True)

    def _opened(self, scan_df: DataFrame, rel_path: Column) -> DataFrame:
        uri = F.col("_metadata.file_path")
        readable_df = (
            scan_df.filter(~uri.isin(*self.unopenable)) if self.unopenable else scan_df
        )
        return _to_archive_rows(coalesce_small_files(readable_df), rel_path)

    def _files_of(self, scan_df: DataFrame, rel_path: Column) -> DataFrame:
        readable_df = self._opened(scan_df, rel_path)
        # Spark lists empty files but returns no rows for them, and an empty export is an error.
        listing_df = self._unopened(list_input_files(scan_df), rel_path)
        return union_by_name(
            [
                readable_df,
                listing_df.join(readable_df.select("file_id"), "file_id", "left_anti"),
            ]
        )

    def _hidden_files(self, snapshots: Collection[Snapshot]) -> list[DataFrame]:
        return [
            self._files_of(scan_df, rel_path)
            for scan_df, rel_path in self._hidden_scans(snapshots)
        ]

    def _hidden_scans(
        self, snapshots: Collection[Snapshot], **options: bool
    ) -> list[tuple[DataFrame, Column]]:
        hidden_files = self.hidden_inputs(snapshots)
        if not hidden_files:
            return []
        new_links = {
            entry.uri: _to_visible_path(entry.path)
            for entry in hidden_files
            if entry.uri not in self._links
        }
        self._links.update(filesystem.mount_files(self.spark, new_links))
        links = [
            filesystem.without_wildcards(self._links[entry.uri])
            for entry in hidden_files
        ]
        scan_df = self.spark.read.load(links, "binaryFile", **options)
        rel_path = decode_uri(F.substring_index("uri", "/", -4))
        return [
            (scan_df, F.regexp_replace(rel_path, f"/{_VISIBLE_PREFIX}(?=[^/]*$)", "/"))
        ]

    def _unopened(self, listing_df: DataFrame, rel_path: Column) -> DataFrame:
        """Build a placeholder archive row per listed `uri`, with `error` set if it is unreadable."""
        errors_df = create_literal_df(
            self.spark, [*self.unopenable.items()], "uri string, error string"
        )
        # A real file can have the same name as a link, so the join key must include the URI host.
        host = F.regexp_extract("uri", r"\A[^:/]+://([^/]*)", 1).alias("host")
        errors_df = errors_df.select(
            F.xxhash64(rel_path).alias("file_id"), host, "error"
        )
        placeholders = {
            "length": F.lit(0),
            "content": F.lit(b""),
            "modificationTime": F.lit(None),
        }
        files_df = _to_archive_rows(
            listing_df.withColumns(placeholders), rel_path
        ).select("*", host)
        return files_df.join(errors_df, ["file_id", "host"], "left").drop("host")

    def _folders(self, snapshots: Collection[Snapshot]) -> list[str]:
        return [
            filesystem.without_wildcards(f"{self.root}/{snapshot}")
            for snapshot in snapshots
        ]

    def _visible_folders(self, parent: str) -> list[str]:
        names = filesystem.list_folder_names(self.spark, parent)
        return [name for name in names if not name.startswith(("_", "."))]


def open_archive(spark: SparkSession, root: str) -> Archive:
    """Open the archive at `root` from its `report_files` table, falling back to its folders."""
    path = table_path(root, ARCHIVE_TABLE)
    if filesystem.exists(spark, path):
        return TableArchive(spark.read.schema(FILES_SCHEMA).parquet(path))
    if not filesystem.exists(spark, root):
        raise NoSnapshotError(f"there is no archive at {root}")
    return FolderArchive(spark, root)


def watch_directory_tree(spark: SparkSession, root: str) -> DataFrame:
    """Stream the paths of CSV files as they arrive under `root`, without opening them."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return reader.load(root, recursiveFileLookup=True, pathGlobFilter="*.csv").select(
        "path"
    )


def _to_visible_path(path: str) -> str:
    """Return the archive-relative path, with the file name prefixed so Spark does not skip it."""
    *folders, name = path.split("/")[-4:]
    return "/".join([*folders, _VISIBLE_PREFIX + name])


def _relative_path(spark: SparkSession, root: str) -> Column:
    """Extract each file's path relative to `root` from the `uri` column."""
    pattern = (
        rf"\A[^:/]+:(?://[^/]*+)?+(?:/[^/]+){{{filesystem.depth(spark, root)}}}/(.*)"
    )
    return decode_uri(F.regexp_extract("uri", pattern, 1))


def _to_archive_rows(files_df: DataFrame, rel_path: Column) -> DataFrame:
    """Convert `binaryFile` rows with a `uri` to archive rows, parsing metadata from `rel_path`."""
    segments = F.split(rel_path, "/")
    return files_df.select(
        F.xxhash64(rel_path).alias("file_id"),
        F.get(segments, 0).alias("marketplace"),
        F.get(segments, 1).alias("report_date"),
        F.regexp_extract(rel_path, r"(?s)\A[^/]*/[^/]*/(.*)/", 1).alias("folder"),
        F.substring_index(rel_path, "/", -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
        F.col("length").cast("long").alias("size_bytes"),
        "uri",
    ).filter(F.substring_index("folder", "/", 1) != RESULT_FOLDER)
