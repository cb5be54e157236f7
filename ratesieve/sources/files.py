"""File utilities that work on any file system supported by Spark."""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# The scheme and authority of a URI, which Spark and Hadoop format differently.
URI_ROOT = r"\A[^/]*(//[^/]*)?"

# Delimiter for paths passed to or from the JVM as a single string.
_BETWEEN = "\0\0"

# Listing batch size: the JVM holds the entries of this many folders at a time.
_FOLDERS_AT_ONCE = 128


class FileMetadata(NamedTuple):
    """A file's full path, size in bytes and modification time in milliseconds."""

    path: str
    length: int
    modified: int


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its ``URI_ROOT``, as it appears in listings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local path of a ``file:`` location, or ``None`` for other file systems."""
    qualified_path = qualify_path(spark, path)
    return (
        strip_uri_root(qualified_path) if qualified_path.startswith("file:") else None
    )


def list_files(spark: SparkSession, folder: str) -> dict[str, FileMetadata]:
    """Recursively list the files in ``folder``, including hidden ones, keyed by relative path."""
    root = strip_uri_root(qualify_path(spark, folder))
    entries = sorted(_walk(spark, [folder], deep=True))
    return {
        strip_uri_root(meta.path).removeprefix(f"{root}/"): meta for meta in entries
    }


def get_file_metadata(spark: SparkSession, paths: Iterable[str]) -> list[FileMetadata]:
    """Return sorted metadata for the files that still exist, listing each parent folder once."""
    entries = []
    for _, group in groupby(
        sorted(paths), key=lambda path: re.match(URI_ROOT, path)[0]
    ):
        parent_by_path = {
            strip_uri_root(path): f"{path.rpartition('/')[0]}/" for path in group
        }
        candidates = _walk(spark, list(set(parent_by_path.values())), deep=False)
        entries += [
            meta for meta in candidates if strip_uri_root(meta.path) in parent_by_path
        ]
    return sorted(entries)


def input_paths(rows: DataFrame) -> list[str]:
    """Return the paths of the DataFrame's input files."""
    return [
        unquote(uri)
        for uri in _java_array_to_strings(rows.sparkSession, rows._jdf.inputFiles())
    ]


def strip_uri_root(path: str) -> str:
    """Remove the ``URI_ROOT`` from a fully qualified path."""
    return re.sub(URI_ROOT, "", path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that a reader treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file unless the path exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


class OwnedFolder:
    """A uniquely named folder owned by this run. A run may only delete folders it owns."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid4().hex}"

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion on application exit. The folder must already exist."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)


def remove_run_folders(spark: SparkSession, parent: str, run_id: str) -> None:
    """Delete a run's folders in ``parent``, including those created before a restart.

    Folders are matched by the random run ID in their names, which no other writer would use.
    """
    if not re.fullmatch("[0-9a-f]{32}", run_id):
        raise ValueError(f"not the id of a run: {run_id!r}")
    for path in glob_paths(spark, f"{parent}/*-{run_id}-*"):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def _walk(
    spark: SparkSession, folders: Sequence[str], deep: bool
) -> Iterator[FileMetadata]:
    """Yield metadata for the files in ``folders``, which must be on the same file system.

    JVM calls are slow, so each attribute is fetched in bulk for a whole batch of folders.
    """
    fs, _ = _get_fs_and_path(spark, folders[0])
    apache = spark._jvm.org.apache
    splitter = spark._jvm.java.util.regex.Pattern.compile(_BETWEEN)
    to_paths = apache.hadoop.util.StringUtils.stringToPath
    commons = apache.commons.collections4
    iter_array = commons.IteratorUtils.arrayIterator
    collect = commons.CollectionUtils.collect
    getters = _status_getters(
        spark, "getPath", "isDirectory", "getLen", "getModificationTime"
    )
    while folders:
        current_level, folders = folders, []
        for batch in batched(current_level, _FOLDERS_AT_ONCE):
            statuses = fs.listStatus(to_paths(splitter.split(_BETWEEN.join(batch))))
            attributes = [
                _java_array_to_strings(
                    spark, collect(iter_array(statuses), getter).toArray()
                )
                for getter in getters
            ]
            for path, is_folder, length, modified in zip(*attributes, strict=True):
                if is_folder == "false":
                    yield FileMetadata(path, int(length), int(modified))
                elif deep:
                    folders.append(path)


def _status_getters(spark: SparkSession, *methods: str) -> list[JavaObject]:
    """Wrap Hadoop ``FileStatus`` methods as functions that the JVM can map over an array."""
    invoke = spark._jvm.java.lang.invoke
    apache = spark._jvm.org.apache
    status_class = apache.hadoop.fs.FileStatus._java_lang_class
    interface = apache.commons.collections4.Transformer._java_lang_class
    lookup = invoke.MethodHandles.publicLookup()
    proxies = invoke.MethodHandleProxies
    return [
        proxies.asInterfaceInstance(
            interface, lookup.unreflect(status_class.getMethod(name, None))
        )
        for name in methods
    ]


def _java_array_to_strings(spark: SparkSession, array: JavaObject) -> list[str]:
    """Convert a Java array to a list of strings, transferring it as one delimited string."""
    iterator = getattr(
        spark._jvm, "org.apache.commons.collections4.IteratorUtils"
    ).arrayIterator(array)
    joined = getattr(spark._jvm, "org.apache.commons.lang3.StringUtils").join(
        iterator, _BETWEEN
    )
    return joined.split(_BETWEEN) if joined else []


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    # PySpark has no file system API, so use Hadoop's through the JVM gateway.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
