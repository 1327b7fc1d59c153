"""Checkpoint and stage intermediate data in shared storage so it survives executor loss."""

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from acerto.errors import NoSharedFolderError
from acerto.filesystem import temporary_folder, without_wildcards

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    If none is configured, fall back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise NoSharedFolderError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="acerto-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/acerto/{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> str:
    """Return `output_dir` if provided, otherwise a unique path under the shared folder."""
    folder = output_dir or new_folder_path(spark, purpose)
    _log.info("%s: writing to %s", purpose, folder)
    return folder


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage, preserving partitioning and row order."""
    spark = df.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def staged(df: DataFrame, purpose: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Stage the DataFrame as Parquet so downstream steps can prune columns and partitions.

    The files are not cleaned up, because a DataFrame returned by a job may be evaluated later.
    """
    return _materialize_to_parquet(
        df, new_folder_path(df.sparkSession, purpose), partition_by
    )


@dataclass(frozen=True)
class ScratchFolder:
    """A folder for intermediate tables that can be deleted once an operation completes."""

    folder: str

    def staged(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write the DataFrame to this folder as Parquet and read it back."""
        return _materialize_to_parquet(df, f"{self.folder}/{name}", partition_by)


@contextmanager
def scratch_space(spark: SparkSession, purpose: str) -> Iterator[ScratchFolder]:
    """Yield a new `ScratchFolder` under the shared folder and delete it on exit."""
    with temporary_folder(
        spark, f"{get_shared_folder(spark)}/acerto", purpose
    ) as folder:
        yield ScratchFolder(folder)


def _materialize_to_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(without_wildcards(path))
