"""Versioned output folders with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, so a job that fails midway
loses both. Instead, each write goes to its own numbered subfolder, which becomes visible to readers
only once its commit marker exists.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from ratesieve.sources import files

_COMMIT_MARKER = "_FINISHED"

# Versions use Hive-style partition names, so one scan can read partitions from several versions.
_VERSION_PREFIX = "write_id="

# Version kinds: full overwrite, append and partition overwrite.
FULL, MORE, PARTS = "full", "more", "parts"


class Version(NamedTuple):
    """Metadata for a committed write."""

    number: int
    kind: str
    path: str
    run_id: str


class VersionedFolder:
    """A single-writer folder whose readers see only committed versions.

    A restartable run passes its ``run_id`` to tag the versions that it writes.
    """

    def __init__(self, spark: SparkSession, path: str, run_id: str = ""):
        self.spark = spark
        self.path = path.rstrip("/")
        self.run_id = run_id

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._finished())

    def addition_path(self, number: int) -> str | None:
        """Return the path of the committed append with this version number, or ``None``."""
        pattern = f"{self.path}/{_VERSION_PREFIX}{number:08d}-{MORE}-*/{_COMMIT_MARKER}"
        markers = files.glob_paths(self.spark, pattern)
        return markers[0].removesuffix(f"/{_COMMIT_MARKER}") if markers else None

    def current_versions(self) -> list[Version]:
        """Return the versions that make up the current contents, oldest first."""
        versions = self._finished()
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        start = max(
            (i for i, version in enumerate(versions) if version.kind == FULL), default=0
        )
        return versions[start:]

    @contextmanager
    def new_version(self, kind: str = FULL, number: int | None = None) -> Iterator[str]:
        """Yield the path of a new version, and commit it if the block exits without an error."""
        if number is None:
            number = (
                max((version.number for version in self._finished()), default=-1) + 1
            )
        prefix = f"{_VERSION_PREFIX}{number:08d}-{kind}-{self.run_id}".rstrip("-")
        folder = files.OwnedFolder(self.spark, self.path, prefix)
        yield folder.path
        files.touch(self.spark, f"{folder.path}/{_COMMIT_MARKER}")

    def drop_run(self) -> None:
        """Delete this run's versions, committed or not, including those from before a restart."""
        files.remove_run_folders(self.spark, self.path, self.run_id)

    def _finished(self) -> list[Version]:
        versions = []
        for marker in files.glob_paths(self.spark, f"{self.path}/*/{_COMMIT_MARKER}"):
            path = marker.removesuffix(f"/{_COMMIT_MARKER}")
            name = path.rpartition("/")[2]
            if not name.startswith(_VERSION_PREFIX):
                raise ValueError(
                    f"{path} has the layout of an earlier release; store it anew"
                )
            number, kind, *run_id, _ = name.removeprefix(_VERSION_PREFIX).split("-")
            versions.append(Version(int(number), kind, path, "".join(run_id)))
        # A streaming snapshot shares the number of the last batch it includes, and sorts after it.
        return sorted(versions, key=lambda v: (v.number, v.kind == FULL, v.path))
