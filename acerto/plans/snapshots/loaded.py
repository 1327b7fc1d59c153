"""Steps shared by all snapshots in a run: parsing, validation and invoice aggregation."""

from collections.abc import Collection

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.concurrency import run_concurrently
from acerto.marketplaces import get_marketplace
from acerto.operators import erp
from acerto.operators.conversion import find_unparseable_values
from acerto.operators.frames import union_by_name
from acerto.operators.reconcile import reconcile
from acerto.operators.validation import check_snapshots
from acerto.operators.wide import build_wide_orders
from acerto.sources import csv_files
from acerto.sources.archive import SNAPSHOT, Archive, Snapshot, is_in_snapshots
from acerto.sources.gathering import materialize_snapshots
from acerto.sources.layouts import ERP_LINES
from acerto.sources.unopenable import exclude_unopenable_files
from acerto.workspace import ScratchFolder


class LoadedSnapshots:
    """A batch of snapshots, parsed and aggregated once into staging tables for downstream steps.

    Attributes:
        checks: The `check_snapshots` validation result for each snapshot with at least one file.
    """

    def __init__(
        self, archive: Archive, snapshots: Collection[Snapshot], scratch: ScratchFolder
    ) -> None:
        market_names = sorted({snapshot.marketplace for snapshot in snapshots})
        self._markets = [get_marketplace(name) for name in market_names]
        erp_layout = ERP_LINES.without_optional_fields()
        self._layouts = (erp_layout, *[market.layout for market in self._markets])
        partition_value = _snapshot_partition_value(*map(F.col, SNAPSHOT))

        def parse_and_stage(source: Archive, name: str) -> DataFrame:
            records_df = csv_files.read_records(source.files(snapshots), self._layouts)
            records_df = records_df.withColumn(
                "shelf", F.when(csv_files.is_accepted_line(), partition_value)
            )
            return scratch.staged(records_df, name, ["table", "shelf"])

        archive = materialize_snapshots(archive, snapshots, scratch)
        try:
            self._records = parse_and_stage(archive, "records")
        except (OSError, PySparkException, Py4JJavaError):
            # Probe large files only after a failure to avoid an extra full scan of valid files.
            size_threshold = csv_files.get_large_file_threshold(archive.spark)
            if not (
                filtered_archive := exclude_unopenable_files(
                    archive, snapshots, size_threshold
                )
            ):
                raise
            self._records = parse_and_stage(filtered_archive, "remaining-records")

        invoices_df = erp.aggregate_invoices(
            csv_files.select_accepted_rows(self._records, erp_layout), SNAPSHOT
        )
        self._invoices, checks = run_concurrently(
            archive.spark,
            [
                lambda: scratch.staged(
                    invoices_df.withColumn("shelf", partition_value),
                    "invoices",
                    ["shelf"],
                ),
                lambda: check_snapshots(self._records, self._layouts).collect(),
            ],
        )
        self.checks = {
            Snapshot(row.marketplace, row.report_date): row for row in checks
        }

    def reconciled(self, snapshot: Snapshot) -> DataFrame:
        """Reconcile a snapshot, with one column per entry type or extra ledger column."""
        market = get_marketplace(snapshot.marketplace)
        snapshot_filter = (
            F.col("shelf") == _snapshot_partition_value(*map(F.lit, snapshot))
        ) & is_in_snapshots([snapshot])
        invoices_df = self._invoices.filter(snapshot_filter).select(
            *erp.INVOICE_COLUMNS
        )
        ledger_df = csv_files.select_accepted_rows(
            self._records.filter(snapshot_filter), market.layout
        )
        return reconcile(invoices_df, build_wide_orders(ledger_df, market), market)

    def reports(self, valid_snapshots: Collection[Snapshot]) -> dict[str, DataFrame]:
        """Return reports keyed by name: errors for all snapshots, control totals for valid ones."""
        invoices_df = self._invoices.filter(is_in_snapshots(valid_snapshots))
        reports = {
            "faulty_files": csv_files.faulty_files(self._records),
            "long_lines": csv_files.long_lines(self._records),
            "channel_totals": erp.aggregate_channels(invoices_df, SNAPSHOT),
            "repeated_erp_keys": erp.find_duplicate_keys(invoices_df, SNAPSHOT),
        }
        if any(market.named_types for market in self._markets):
            reports["entry_types"] = (
                self._records.filter(
                    csv_files.is_accepted_line() & F.col("entry_type").isNotNull()
                )
                .groupBy(*SNAPSHOT, "entry_type")
                .agg(F.count("*").alias("row_count"))
            )
        if snapshots_with_parse_errors := [
            snapshot for snapshot, check in self.checks.items() if check.unreadable
        ]:
            records_df = self._records.filter(
                is_in_snapshots(snapshots_with_parse_errors)
            )
            reports["unreadable_values"] = union_by_name(
                find_unparseable_values(
                    csv_files.select_accepted_rows(records_df, layout), layout, SNAPSHOT
                )
                for layout in self._layouts
            )
        return reports


def _snapshot_partition_value(marketplace: Column, report_date: Column) -> Column:
    """Hash the snapshot key into a partition value, since snapshot names may not be path-safe."""
    return F.xxhash64(marketplace, report_date)
