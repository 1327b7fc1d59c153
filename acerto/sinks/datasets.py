"""Self-describing datasets: rows stored with format and schema metadata.

Storing the schema lets text formats and empty datasets round-trip exactly.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from acerto import filesystem
from acerto.concurrency import run_concurrently
from acerto.functions.labels import choose
from acerto.sinks.versions import VersionedFolder

_LOSSLESS_CSV_OPTIONS = {
    "format": "csv",
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

FILE_FORMATS = {
    "parquet": {"format": "parquet"},
    "csv": {**_LOSSLESS_CSV_OPTIONS, "sep": ","},
    "tsv": {**_LOSSLESS_CSV_OPTIONS, "sep": "\t", "extension": "tsv"},
}

_METADATA_FILE = "_dataset.json"


def write_dataset(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Write the rows and their metadata to a path that does not exist yet."""
    rows.write.partitionBy(*partition_by).save(path, **FILE_FORMATS[file_format])
    _write_metadata(rows, path, file_format)


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset written by `write_dataset`."""
    metadata = json.loads(filesystem.read_text(spark, f"{path}/{_METADATA_FILE}"))
    schema = StructType.fromJson(metadata["schema"])
    # Text formats store null as an empty field and the empty string as "". Spark distinguishes
    # them only if `nullValue` is a sentinel that never occurs in the data.
    reader = spark.read.schema(schema).option("nullValue", uuid.uuid4().hex)
    df = reader.load(
        filesystem.without_wildcards(path), **FILE_FORMATS[metadata["format"]]
    )
    return df.select(*schema.names)


def publish(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    annotate: Callable[[str], None] | None = None,
) -> DataFrame:
    """Atomically replace the folder's contents with the rows and return the stored dataset.

    `annotate` is called with the dataset's path before the commit, to write any sidecar files.
    """
    with VersionedFolder(rows.sparkSession, folder).publishing() as path:
        write_dataset(rows, path, partition_by, file_format)
        if annotate:
            annotate(path)
    return read_dataset(rows.sparkSession, path)


def publish_to_folders(
    rows: DataFrame,
    by: str,
    folders: Mapping[str, str],
    root: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    annotate: Callable[[str, str], None] | None = None,
) -> None:
    """Publish to multiple folders in a single pass over the rows; see `publish`.

    Args:
        rows: The rows for all target folders.
        by: The column used to route each row to a folder.
        folders: The target folder for each value. A value with no rows gets an empty dataset.
        root: A folder on the same file system, under which the rows are staged.
        partition_by: The partition columns within each folder.
        file_format: One of `FILE_FORMATS`.
        annotate: As for `publish`, but called with the routing value and its dataset's path.
    """
    spark = rows.sparkSession
    partition_ids = {value: index for index, value in enumerate(folders)}
    with filesystem.temporary_folder(spark, root, "_incoming") as staging_dir:
        writer = rows.withColumn("part", choose(by, partition_ids)).write
        writer.partitionBy("part", *partition_by).save(
            f"{staging_dir}/rows", **FILE_FORMATS[file_format]
        )

        def publish_partition(value: str) -> None:
            partition_path = f"{staging_dir}/rows/part={partition_ids[value]}"
            with VersionedFolder(spark, folders[value]).publishing() as path:
                if filesystem.exists(spark, partition_path):
                    filesystem.move(spark, partition_path, path)
                _write_metadata(rows, path, file_format)
                if annotate:
                    annotate(value, path)

        run_concurrently(
            spark, [partial(publish_partition, value) for value in folders]
        )


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest dataset published in the folder."""
    return read_dataset(spark, VersionedFolder(spark, folder).current())


def _write_metadata(rows: DataFrame, path: str, file_format: str) -> None:
    metadata = {"format": file_format, "schema": rows.schema.jsonValue()}
    filesystem.write_text(
        rows.sparkSession, f"{path}/{_METADATA_FILE}", json.dumps(metadata)
    )
