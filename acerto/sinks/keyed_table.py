"""A merge-on-read Parquet table with a primary key and batched inserts, updates and deletes.

Each batch stores only its changed rows, and readers take the latest version of each key. Periodic
compaction writes the whole table instead, which bounds how much history a read has to scan.
A table with a lookup column is sorted by a hash bucket of that column, so that Parquet statistics
let a lookup skip all files and pages that cannot contain matching rows.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from acerto import filesystem
from acerto.operators.frames import union_by_name
from acerto.operators.joins import filter_by_keys
from acerto.sinks.versions import VersionedFolder

BATCHES_PER_COMPACTION = 16
FIRST_CHANGE = "first_change"
LAST_CHANGE = "last_change"
DELETED = "_deleted"

_BUCKET_COLUMN = "_slot"
_NUM_BUCKETS = 1024
_METADATA_FILE = "table.json"
_CHANGE_TRACKING_FIELDS = [
    StructField(FIRST_CHANGE, LongType()),
    StructField(LAST_CHANGE, LongType()),
    StructField(DELETED, BooleanType()),
    StructField(_BUCKET_COLUMN, LongType()),
]


class KeyedTable:
    """An existing table; see `KeyedTable.create`. Supports one writer and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        metadata_dir = VersionedFolder(spark, f"{path}/definition").current()
        metadata = json.loads(
            filesystem.read_text(spark, f"{metadata_dir}/{_METADATA_FILE}")
        )
        self.spark = spark
        self.schema = StructType.fromJson(metadata["schema"])
        self.key: list[str] = metadata["key"]
        self._full_copy_every: int = metadata["full_copy_every"]
        self._found_by: str | None = metadata.get("found_by")
        self._batches = VersionedFolder(spark, f"{path}/batches")

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key_columns: Sequence[str],
        full_copy_every: int = BATCHES_PER_COMPACTION,
        found_by: str | None = None,
    ) -> "KeyedTable":
        """Open the table at `path`, creating an empty one if it does not exist.

        Key columns are nullable. `found_by` optionally names the key column used for lookups.
        """
        metadata_versions = VersionedFolder(spark, f"{path}/definition")
        if not metadata_versions.published():
            metadata = {
                "schema": schema.jsonValue(),
                "key": list(key_columns),
                "full_copy_every": full_copy_every,
                "found_by": found_by,
            }
            with metadata_versions.publishing() as folder:
                filesystem.write_text(
                    spark, f"{folder}/{_METADATA_FILE}", json.dumps(metadata)
                )
        return cls(spark, path)

    def applied_batches(self) -> list[int]:
        """Return the IDs of the committed batches, in order."""
        return list(self._batches.published())

    def read(
        self,
        before: int | None = None,
        having: DataFrame | None = None,
        dated: bool = False,
    ) -> DataFrame:
        """Read the latest row for each key, excluding deleted keys.

        Args:
            before: Read the table as it was before this batch.
            having: Read only rows that match this DataFrame of some or all of the key columns.
            dated: Include each key's `FIRST_CHANGE` and `LAST_CHANGE` batch IDs.
        """
        paths = self._live_paths(before)
        if having is None or not paths:
            versions_df = self._states(*paths)
        else:
            versions_df = filter_by_keys(
                self._states(*paths, slots=self._slots_of(having)), having
            )
        if len(paths) > 1:
            versions_df = self._latest(versions_df)
        active_df = versions_df.filter(~F.col(DELETED)).drop(DELETED)
        return active_df if dated else active_df.drop(FIRST_CHANGE, LAST_CHANGE)

    def upserted_by(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by a committed batch."""
        versions_df = self._states(self._batches.published()[batch_id])
        is_upsert = (F.col(LAST_CHANGE) == batch_id) & ~F.col(DELETED)
        return versions_df.filter(is_upsert).select(*self.schema.names)

    def revisited_by(self, batch_id: int) -> DataFrame:
        """Return the `found_by` values in both a committed batch's upserts and earlier rows."""
        earlier_df = self._states(*self._live_paths(batch_id)).withColumn(
            "_is_earlier", F.lit(True)
        )
        return (
            union_by_name(
                [
                    earlier_df,
                    self.upserted_by(batch_id).withColumn("_is_earlier", F.lit(False)),
                ]
            )
            .groupBy(self._found_by)
            .agg((F.max("_is_earlier") != F.min("_is_earlier")).alias("_is_shared"))
            .filter("_is_shared")
            .select(self._found_by)
        )

    def merge(
        self, batch_id: int, upserts_df: DataFrame, deletes_df: DataFrame | None = None
    ) -> None:
        """Upsert the rows in `upserts_df` and delete the keys in `deletes_df`; see `apply`."""
        change_dfs = [
            upserts_df.select(*self.schema.names, F.lit(False).alias(DELETED))
        ]
        if deletes_df is not None:
            change_dfs.append(deletes_df.select(*self.key, F.lit(True).alias(DELETED)))
        self.apply(batch_id, union_by_name(change_dfs))

    def revise(
        self, batch_id: int, current_df: DataFrame, desired_df: DataFrame
    ) -> None:
        """Diff the stored rows in `current_df` against `desired_df` and apply only the changes."""
        row_struct = F.struct(*self.schema.names)
        diff_df = (
            union_by_name(
                [
                    current_df.withColumn("old", row_struct),
                    desired_df.withColumn("new", row_struct),
                ]
            )
            .groupBy(*self.key)
            .agg(F.max("old").alias("old"), F.max("new").alias("new"))
            .filter(~F.col("old").eqNullSafe(F.col("new")))
            .withColumn("row", F.coalesce("new", "old"))
        )
        self.apply(
            batch_id, diff_df.select("row.*", F.col("new").isNull().alias(DELETED))
        )

    def apply(self, batch_id: int, changes_df: DataFrame) -> None:
        """Atomically delete the keys of rows flagged `DELETED` and upsert the remaining rows.

        Each upserted key may occur only once. Batch IDs must increase. A batch that has already
        been applied is skipped, which makes replays after a failure idempotent.
        """
        applied_ids = self.applied_batches()
        if batch_id in applied_ids:
            return
        if applied_ids and batch_id < applied_ids[-1]:
            raise ValueError(
                f"batch {batch_id} cannot be merged after batch {applied_ids[-1]}"
            )
        tracking_columns = [
            F.lit(batch_id).cast("long").alias(name)
            for name in (FIRST_CHANGE, LAST_CHANGE)
        ]
        versions_df = changes_df.select(*self.schema.names, *tracking_columns, DELETED)
        if applied_ids and len(applied_ids) % self._full_copy_every == 0:
            history_df = union_by_name([self._states(*self._live_paths()), versions_df])
            versions_df = self._latest(history_df).filter(~F.col(DELETED))
        if self._found_by:
            bucketed_df = versions_df.withColumn(_BUCKET_COLUMN, self._slot()).hint(
                "rebalance", _BUCKET_COLUMN
            )
            versions_df = bucketed_df.sortWithinPartitions(_BUCKET_COLUMN)
        with self._batches.publishing(batch_id) as path:
            versions_df.write.parquet(path)

    def superseded(self) -> list[str]:
        """Return the batch folders made obsolete by a later compaction."""
        paths = list(self._batches.published().values())
        return paths[: len(paths) - len(self._live_paths())]

    def _live_paths(self, before: int | None = None) -> list[str]:
        """Return the paths of the last compacted batch and all subsequent batches."""
        published = self._batches.published()
        paths = [
            path
            for batch_id, path in published.items()
            if before is None or batch_id < before
        ]
        last_compaction = (
            max(len(paths) - 1, 0) // self._full_copy_every * self._full_copy_every
        )
        return paths[last_compaction:]

    def _slot(self) -> Column:
        return F.pmod(F.xxhash64(self._found_by), F.lit(_NUM_BUCKETS))

    def _slots_of(self, keys_df: DataFrame) -> list[int] | None:
        """Return the keys' hash buckets, or None if pruning is not possible or not worthwhile."""
        if self._found_by not in keys_df.columns:
            return None
        buckets = keys_df.agg(F.collect_set(self._slot())).first()[0]
        return buckets if len(buckets) <= _NUM_BUCKETS // 2 else None

    def _states(self, *paths: str, slots: list[int] | None = None) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self.schema, *_CHANGE_TRACKING_FIELDS])
        )
        versions_df = reader.parquet(*map(filesystem.without_wildcards, paths))
        return (
            versions_df
            if slots is None
            else versions_df.filter(F.col(_BUCKET_COLUMN).isin(slots))
        ).drop(_BUCKET_COLUMN)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        recency_window = Window.partitionBy(*self.key).orderBy(
            F.col(LAST_CHANGE).desc()
        )
        unbounded_window = recency_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            versions_df.withColumn(
                FIRST_CHANGE, F.min(FIRST_CHANGE).over(unbounded_window)
            )
            .withColumn("_age", F.row_number().over(recency_window))
            .filter(F.col("_age") == 1)
            .drop("_age")
        )
