"""Storage for reconciled rows, partitioned by snapshot, month and verdict."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.errors import NoPublishedOutputError
from acerto.filesystem import (
    as_folder_name,
    exists,
    list_folder_names,
    from_folder_name,
)
from acerto.functions.labels import month_folder, month_name, verdict
from acerto.marketplaces import MARKETPLACE_NAMES
from acerto.sinks.datasets import (
    publish,
    publish_to_folders,
    read_dataset,
    read_published,
)
from acerto.sinks.outputs import read_catalog_entries, write_catalog_entries
from acerto.sinks.versions import VersionedFolder
from acerto.sources.archive import RESULT_FOLDER, Snapshot


@dataclass(frozen=True)
class ResultStore:
    """Results stored under `<root>/<marketplace>/<report date>/resultado`.

    Attributes:
        spark: The session used for reads and writes.
        root: The root directory, which may be shared with the archive.
        file_format: `parquet`, or `csv` or `tsv` for results that open in a spreadsheet.
        split_by_verdict: Whether a month's matched and mismatched rows get separate outputs.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    split_by_verdict: bool = True

    def folder(self, snapshot: Snapshot) -> str:
        """Return the path of the snapshot's result folder."""
        return "/".join([self.root, *map(as_folder_name, snapshot), RESULT_FOLDER])

    def replace(self, snapshot: Snapshot, reconciled_df: DataFrame) -> DataFrame:
        """Write one output per month name and verdict that has rows, and return the stored rows.

        Once the write completes, it replaces all previous outputs of this snapshot, including
        those for months that no longer occur. Other snapshots are unaffected.
        """
        df = self._labelled(reconciled_df)
        write_catalog = partial(self._list_outputs, snapshot)
        return publish(
            df,
            self.folder(snapshot),
            self._partitions(),
            self.file_format,
            write_catalog,
        )

    def replace_together(
        self, marketplaces: Sequence[str], report_date: str, reconciled_df: DataFrame
    ) -> None:
        """Like `replace` for multiple snapshots of one date, routing rows by `marketplace`."""
        df = self._labelled(reconciled_df, "marketplace")
        folders = {
            name: self.folder(Snapshot(name, report_date)) for name in marketplaces
        }
        publish_to_folders(
            df,
            "marketplace",
            folders,
            self.root,
            self._partitions(),
            self.file_format,
            lambda name, path: self._list_outputs(Snapshot(name, report_date), path),
        )

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the snapshot's current results."""
        return read_published(self.spark, self.folder(snapshot))

    def catalog(self, snapshots: Iterable[Snapshot] | None = None) -> DataFrame:
        """Return each current output's name, `location` and control totals, optionally filtered."""
        snapshots = self._snapshots() if snapshots is None else snapshots
        paths = [
            self.versions(snapshot).current()
            for snapshot in snapshots
            if self.is_finished(snapshot)
        ]
        return read_catalog_entries(self.spark, paths)

    def open(self, output_name: str) -> DataFrame:
        """The rows of an output such as `2020-07-15-zoom-MAIO-consolidado-IGUAL`.

        Raises:
            NothingPublishedError: If no current output has that name.
        """
        entry = self.catalog().filter(F.col("output_name") == output_name).first()
        if entry is None:
            raise NoPublishedOutputError(
                f"{self.root} has no output named {output_name}"
            )
        df = self.read(Snapshot(entry.marketplace, entry.report_date))
        month = entry.location.rpartition("/month=")[2].partition("/")[0]
        df = df.filter(F.col("month") == month)
        return df.filter(F.col("verdict") == entry.verdict) if entry.verdict else df

    def is_finished(self, snapshot: Snapshot) -> bool:
        """Return whether the snapshot has committed results. Partial writes are ignored."""
        return bool(self.versions(snapshot).published())

    def versions(self, snapshot: Snapshot) -> VersionedFolder:
        """Return the versioned folder with the snapshot's current and superseded results."""
        return VersionedFolder(self.spark, self.folder(snapshot))

    def runs(self) -> VersionedFolder:
        """Return the versioned folder with one set of reports per run."""
        return VersionedFolder(self.spark, f"{self.root}/_runs")

    def report(self, name: str) -> DataFrame:
        """Read a report from the latest run, such as `outcomes` or `channel_totals`."""
        path = f"{self.runs().current()}/{name}"
        if not exists(self.spark, path):
            raise NoPublishedOutputError(f"the latest run has no report {name}")
        return read_dataset(self.spark, path)

    def _snapshots(self) -> list[Snapshot]:
        return [
            Snapshot(marketplace, from_folder_name(folder))
            for marketplace in MARKETPLACE_NAMES
            for folder in list_folder_names(self.spark, f"{self.root}/{marketplace}")
        ]

    def _list_outputs(self, snapshot: Snapshot, path: str) -> None:
        write_catalog_entries(self.spark, self.root, self._partitions(), snapshot, path)

    def _partitions(self) -> list[str]:
        return ["month", "verdict"] if self.split_by_verdict else ["month"]

    def _labelled(
        self, reconciled_df: DataFrame, *extra_partition_columns: str
    ) -> DataFrame:
        labels = {
            "month": month_folder("opened_date"),
            "month_name": month_name("opened_date"),
        }
        if self.split_by_verdict:
            labels["verdict"] = verdict(F.col("is_match"))
        # Rebalancing gives small outputs one file each and still splits large ones across tasks.
        return reconciled_df.withColumns(labels).hint(
            "rebalance", *extra_partition_columns, *self._partitions()
        )
