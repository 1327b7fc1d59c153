"""Find the input files that are listed but cannot be read, such as incomplete uploads."""

from collections.abc import Collection, Sequence
from functools import partial
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from acerto import filesystem
from acerto.concurrency import run_concurrently
from acerto.sources.archive import Archive, Snapshot, StoredFiles, is_input_file
from acerto.sources.large_files import find_partially_read_files


def exclude_unopenable_files(
    archive: Archive, snapshots: Collection[Snapshot], threshold_bytes: int = 0
) -> Archive | None:
    """Return an archive that skips the snapshots' unreadable files, or None if there are none.

    All input files larger than `threshold_bytes` are scanned on the cluster with errors ignored.
    Only partially read files are then retried, also on executors, to capture their errors.
    """
    if not isinstance(archive, StoredFiles):
        return None
    spark = archive.spark
    files = archive.files(snapshots)
    partially_read_files = find_partially_read_files(
        files.filter(is_input_file() & (files.size_bytes > threshold_bytes))
    )
    errors = find_read_errors(spark, [uri for (uri,) in partially_read_files.collect()])
    return archive.leaving_unopened(errors) if errors else None


def find_read_errors(spark: SparkSession, uris: Sequence[str]) -> dict[str, str]:
    """Return error messages, keyed by URI, for the files that executors cannot fully read."""
    results = run_concurrently(
        spark, [partial(_find_read_error, spark, uri) for uri in uris]
    )
    return {uri: error for uri, error in zip(uris, results) if error}


def _find_read_error(spark: SparkSession, uri: str) -> str | None:
    """Scan the whole file and return its read error, if any. Other failures are re-raised."""
    reader = spark.read.options(
        lineSep="\n", ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    try:
        reader.text(filesystem.without_wildcards(unquote(uri))).count()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return error.getMessage()
    except Py4JJavaError as error:
        java_error = error.java_exception
        while (cause := java_error.getCause()) is not None:
            if (java_error.getMessage() or "").startswith("[FAILED_READ_FILE"):
                return cause.toString()
            java_error = cause
        raise
    return None
