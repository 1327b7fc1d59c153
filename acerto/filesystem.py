"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """The path and URI of a listed file."""

    path: str
    uri: str


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the depth of the path relative to its file system root."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def list_file_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of files directly in `folder`, or [] if it does not exist."""
    return sorted(
        status.getPath().getName()
        for status in _list_statuses(spark, folder)
        if status.isFile()
    )


def list_folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of directories directly in `folder`, or [] if it does not exist."""
    statuses = _list_statuses(spark, folder)
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def glob_files(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List files matching a glob pattern, including hidden files that Spark's readers skip."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [
        FileEntry(path.toString(), path.toUri().toString())
        for status in fs.globStatus(hadoop_path) or []
        if status.isFile() and (path := status.getPath())
    ]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a uniquely named directory in `parent` and delete only that directory on exit."""
    folder = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system. The target must not exist."""
    fs, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def mount_files(spark: SparkSession, places: Mapping[str, str]) -> dict[str, str]:
    """Mount each file URI at its path in `places` and return the ViewFS paths, keyed by URI.

    The links form a Hadoop mount table in the session config, so no data is read or written.
    """
    mount_table = f"acerto-{uuid.uuid4().hex}"
    for uri, mount_point in places.items():
        spark.conf.set(f"fs.viewfs.mounttable.{mount_table}.link./{mount_point}", uri)
    return {
        uri: f"viewfs://{mount_table}/{mount_point}"
        for uri, mount_point in places.items()
    }


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def as_folder_name(name: str) -> str:
    """Percent-encode a data value for use as a single path segment."""
    if not name.strip("."):
        return "%2E" * len(name) or "%"
    return re.sub(r"[%/:\\\x00-\x1f]", lambda match: f"%{ord(match[0]):02X}", name)


def from_folder_name(folder: str) -> str:
    """Decode a name encoded by `as_folder_name`."""
    return "" if folder == "%" else unquote(folder)


def without_wildcards(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def _list_statuses(spark: SparkSession, folder: str) -> list[Any]:
    fs, hadoop_path = _resolve_path(spark, folder)
    return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
