"""Atomic replacement of a folder's contents.

Spark's overwrite mode deletes before it writes, so a failed rerun would lose the results that
finance is working from. Instead, each write goes to a new numbered subfolder and becomes visible
only once its commit marker exists. Nothing is ever deleted; superseded subfolders can be listed for
the operator's retention policy.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from acerto import filesystem
from acerto.errors import NoPublishedOutputError

_COMMIT_MARKERS_FOLDER = "_published"


@dataclass(frozen=True)
class VersionedFolder:
    """A folder whose subfolders are successive versions of its contents."""

    spark: SparkSession
    path: str

    def published(self) -> dict[int, str]:
        """Return the paths of committed versions, keyed by version number, oldest first."""
        markers = filesystem.list_file_names(
            self.spark, f"{self.path}/{_COMMIT_MARKERS_FOLDER}"
        )
        return {int(name.partition("-")[0]): f"{self.path}/{name}" for name in markers}

    def current(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.published()
        if not versions:
            raise NoPublishedOutputError(f"nothing has been published in {self.path}")
        return versions[max(versions)]

    def superseded(self) -> list[str]:
        """Return the paths of all committed versions except the latest."""
        return list(self.published().values())[:-1]

    @contextmanager
    def publishing(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version's path and commit it if the block exits without an error."""
        if version is None:
            version = max(self.published(), default=0) + 1
        name = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{name}"
        filesystem.write_text(
            self.spark, f"{self.path}/{_COMMIT_MARKERS_FOLDER}/{name}", ""
        )
