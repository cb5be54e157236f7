"""Read and restore the raw CSV files saved by a scraper."""

import os
from collections.abc import Iterable, Iterator, Sequence
from fnmatch import fnmatchcase
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesieve.operators.numbering import with_group_row_number, number_table
from ratesieve.operators.skew import Lookup
from ratesieve.operators.validation import DataQualityError
from ratesieve.sources import files
from ratesieve.sources.inputs import create_small_dataframe

# Columns that identify and order input splits. Each split is read by one task.
SPLIT_ORDER = ("path", "split")

# Sort key for a folder's records: by file, then by position within the file.
RECORD_ORDER = (*SPLIT_ORDER, "place")

# Marker and sidecar files that tools write alongside data files.
METADATA_FILE_PATTERNS = ("_SUCCESS", ".*.crc", ".DS_Store")

# Maximum number of file names in an error message.
_MAX_FILES_IN_ERROR = 100

# Target number of small files per read task, and their size limit. Spark distributes larger files.
_FILES_PER_TASK = 2000
_SMALL_FILE_BYTES = 32 * 1024

_RESTORED_PER_FOLDER = 500


class FlatFiles:
    """A recursive listing of a folder, taken once so that missing files can be detected.

    A file is excluded if its relative path or any path component matches a pattern in ``ignored``.
    Files that arrive after the listing are left for the next load.
    """

    def __init__(self, spark: SparkSession, folder: str, ignored: Sequence[str] = ()):
        self.spark = spark
        self._top = f"{files.qualify_path(spark, folder)}/"
        self.listed = files.list_files(spark, folder)
        patterns = (*METADATA_FILE_PATTERNS, *ignored)
        self._ignored = {name for name in self.listed if _matches(name, patterns)}
        self.wanted = {
            name: meta
            for name, meta in self.listed.items()
            if meta.length and name not in self._ignored
        }
        excluded = self.listed.keys() - self.wanted.keys()
        self._mixed = _collect_parent_folders(
            name for name in excluded if not _matches(name, METADATA_FILE_PATTERNS)
        )

    def pass_over(self, loaded_df: DataFrame) -> None:
        """Exclude the files already recorded in ``loaded_df``, which holds :meth:`ledger` rows.

        Raises if the size or modification time of such a file has changed, unless it is ignored.
        """
        previous_meta = F.struct(
            "bytes", F.unix_millis("modified_at").alias("modified")
        ).alias("then")
        joined_df = self._listing().join(
            loaded_df.select("file", previous_meta), "file"
        )
        has_changed = ~F.col("ignored") & (
            F.struct("bytes", "modified") != F.col("then")
        )
        loaded_files = dict(
            joined_df.select("file", has_changed).collect()
        )  # Bounded by the listing.
        changed_files = sorted(name for name in loaded_files if loaded_files[name])
        _reject_files(
            changed_files,
            "changed after they were loaded; ignore them or load all files anew",
        )
        self.listed = {
            name: meta for name, meta in self.listed.items() if name not in loaded_files
        }
        self.wanted = {
            name: meta for name, meta in self.wanted.items() if name not in loaded_files
        }
        self._mixed |= _collect_parent_folders(loaded_files)

    def records(self, source_id: int = 0) -> DataFrame:
        """Read the selected files as ``line_text`` rows with the ``RECORD_ORDER`` columns.

        The source is parsed from a ``source_id=N`` folder or a ``*.source_id=N.csv`` file name, and
        defaults to ``source_id``. Large files are split across tasks and small files are coalesced.
        Raises if Spark would skip a file, such as one whose name starts with ``_`` or ``.``.
        Corrupt files fail the read regardless of session settings.
        """
        columns = (
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            parse_source_id(F.col("_metadata.file_path"), source_id),
            F.col("value").alias("line_text"),
        )
        # Spark sorts files by size, so coalescing all partitions would put the largest in one task.
        lines = self._open()
        is_small = F.col("_metadata.file_size") <= _SMALL_FILE_BYTES
        small_df, large_df = (
            lines.where(condition).select(*columns)
            for condition in (is_small, ~is_small)
        )
        num_small_files = sum(
            meta.length <= _SMALL_FILE_BYTES for meta in self.wanted.values()
        )
        num_partitions = max(
            num_small_files // _FILES_PER_TASK,
            self.spark.sparkContext.defaultParallelism,
        )
        return large_df.union(small_df.coalesce(num_partitions))

    def lines(self) -> DataFrame:
        """Return :meth:`records` in the ``extract_lines`` schema, with file IDs in path order."""
        lines = self.records()
        file_ids = number_table(lines.select("path").distinct(), ["path"], "file_id")
        joined_df = Lookup(file_ids, ["path"]).join(lines).drop("path")
        numbered_df = with_group_row_number(
            joined_df, ["file_id"], RECORD_ORDER[1:], "line_no"
        )
        return numbered_df.select("file_id", "line_no", "source_id", "line_text")

    def ledger(self, file_stats: DataFrame, source_id: int = 0) -> DataFrame:
        """Return each listed ``file`` with its ``status`` and ``file_stats``, joined by path."""
        decoded_path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
        listed_path, read_path = (
            F.regexp_replace(path, files.URI_ROOT, "")
            for path in ("full", decoded_path)
        )
        status = F.when(F.col("ignored"), "ignored").when(F.isnull("path"), "empty")
        return (
            self._listing()
            .join(file_stats, listed_path == read_path, "left")
            .select(
                "file",
                parse_source_id(F.col("full"), source_id),
                "bytes",
                F.timestamp_millis("modified").alias("modified_at"),
                status.otherwise("loaded").alias("status"),
                *file_stats.drop("path").columns,
            )
        )

    def require_unchanged(self) -> None:
        """Raise if a selected file has been modified or deleted since it was listed."""
        current_meta = set(
            files.get_file_metadata(
                self.spark, [meta.path for meta in self.wanted.values()]
            )
        )
        changed_files = [
            name for name, meta in self.wanted.items() if meta not in current_meta
        ]
        _reject_files(changed_files, "changed while they were read")

    def _open(self) -> DataFrame:
        """Read exactly the selected files as text.

        Spark runs a task for each input path, so a folder is passed instead of its files unless
        it is mixed, meaning that Spark would also find unselected files in it.
        """
        reader = self.spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        root, mixed_folders = files.strip_uri_root(self._top), set(self._mixed)
        while True:
            scan_targets = {
                next(
                    (
                        folder
                        for folder in _iter_parent_folders(name)
                        if folder not in mixed_folders
                    ),
                    name,
                )
                for name in self.wanted
            }
            paths = [
                files.escape_glob(self._top + name) for name in sorted(scan_targets)
            ]
            lines = reader.text(paths, recursiveFileLookup=True)
            # Spark lists some files whose names start with an underscore but does not read them.
            listed_files = (
                files.strip_uri_root(path).removeprefix(root)
                for path in files.input_paths(lines)
            )
            readable_files = {
                name
                for name in listed_files
                if not name.rpartition("/")[2].startswith("_")
            }
            if (
                mismatched_folders := _collect_parent_folders(
                    readable_files ^ self.wanted.keys()
                )
            ) <= mixed_folders:
                break
            mixed_folders |= mismatched_folders
        skipped_files = [name for name in self.wanted if name not in readable_files]
        _reject_files(
            skipped_files, "have names that Spark does not read; rename or ignore them"
        )
        return lines

    def _listing(self) -> DataFrame:
        rows = [
            (name, *meta[1:], name in self._ignored)
            for name, meta in self.listed.items()
        ]
        schema = "file string, bytes bigint, modified bigint, ignored boolean"
        listing_df = create_small_dataframe(self.spark, rows, schema)
        return listing_df.withColumn("full", F.concat(F.lit(self._top), "file"))


def parse_source_id(path: Column, default: int) -> Column:
    """Extract ``source_id`` from the file name or a parent folder, falling back to ``default``."""
    patterns = r"\.source_id=(-?[0-9]+)\.csv\z", r".*/source_id=(-?[0-9]+)/"
    candidates = [
        F.regexp_extract(path, pattern, 1).try_cast("bigint") for pattern in patterns
    ]
    return F.coalesce(*candidates, F.lit(default)).alias("source_id")


def restore_flat_files(lines: DataFrame, folder: str) -> None:
    """Rebuild the original flat files from archived ``extract_lines`` in a new folder.

    Output paths sort by file, source and line. A large file is written in consecutive chunks.
    """

    def to_sortable_hex(name: str) -> Column:
        return F.lpad(F.hex(F.col(name).bitwiseXOR(F.lit(-(2**63)))), 16, "0")

    line = F.coalesce("line_text", F.lit(""))
    # Readers strip a byte order mark at the start of a file, so prepend an empty line to keep it.
    text = F.when(line.startswith("\ufeff"), F.concat(F.lit("\n"), line)).otherwise(
        line
    )
    file_key = F.concat(to_sortable_hex("file_id"), to_sortable_hex("source_id")).alias(
        "file"
    )
    if local_path := files.mounted_path(lines.sparkSession, folder):
        # Same order as ``file``, but numeric keys are much cheaper to shuffle and compare.
        file_id = F.when(F.isnotnull("source_id"), F.col("file_id"))
        sorted_df = lines.orderBy(file_id, "source_id", "line_no")
        _write_to_mounted_fs(
            sorted_df.select(file_key, "source_id", text.alias("text")), local_path
        )
    else:
        sorted_df = lines.withColumn("file", file_key).orderBy(
            "file", "source_id", "line_no"
        )
        output_df = sorted_df.select("file", "source_id", text)
        output_df.write.partitionBy("file", "source_id").text(folder)


def _write_to_mounted_fs(sorted_df: DataFrame, folder: str) -> None:
    """Write each partition's ``text`` directly from its task, one file per ``file`` value.

    This bypasses Spark's writer, which on a mounted file system creates two folders and spawns
    several processes per file, after which the driver moves the files into place one by one.
    """
    os.makedirs(folder)
    staging = files.OwnedFolder(
        sorted_df.sparkSession, f"file:{os.path.dirname(folder)}", "drafts"
    )
    os.mkdir(staging_path := files.strip_uri_root(staging.path))

    def concat_lines_by_file(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
        names = pc.run_end_encode(batch["name"])
        lines = batch["line"]
        grouped = pa.ListArray.from_arrays([0, *names.run_ends.to_pylist()], lines)
        contents = pc.binary_join(grouped, pa.scalar(b"", lines.type))
        return zip(names.values.to_pylist(), contents.to_pylist())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        temp_path = f"{staging_path}/{task.taskAttemptId()}"
        rows = (row for batch in batches for row in concat_lines_by_file(batch))
        for index, (name, chunks) in enumerate(groupby(rows, itemgetter(0))):
            parent = (
                f"{folder}/{task.partitionId():07d}-{index // _RESTORED_PER_FOLDER:07d}"
            )
            if index % _RESTORED_PER_FOLDER == 0:
                os.makedirs(parent, exist_ok=True)
            with open(temp_path, "wb") as file:
                file.writelines(map(itemgetter(1), chunks))
            # The rename is atomic, so a retried task only replaces files with identical copies.
            os.replace(temp_path, f"{parent}/{name}")
        yield from ()

    # Files with a null file ID or source ID sort last.
    source = F.concat(F.lit("source_id="), "source_id")
    name = F.concat_ws(".", F.coalesce("file", F.lit("unknown")), source, F.lit("csv"))
    line = F.concat("text", F.lit("\n")).cast("binary")
    try:
        write_df = sorted_df.select(name.alias("name"), line.alias("line")).mapInArrow(
            write_partition, "n int"
        )
        write_df.write.format("noop").mode("append").save()
    finally:
        staging.remove()


def _iter_parent_folders(name: str) -> Iterator[str]:
    """Iterate over a file's ancestor folders, starting with the root (the empty string)."""
    return accumulate((f"{segment}/" for segment in name.split("/")[:-1]), initial="")


def _collect_parent_folders(names: Iterable[str]) -> set[str]:
    return {folder for name in names for folder in _iter_parent_folders(name)}


def _matches(name: str, patterns: Sequence[str]) -> bool:
    return any(
        fnmatchcase(candidate, pattern)
        for candidate in (name, *name.split("/"))
        for pattern in patterns
    )


def _reject_files(names: Sequence[str], reason: str) -> None:
    if names:
        raise DataQualityError(
            f"{len(names)} files {reason}: {', '.join(names[:_MAX_FILES_IN_ERROR])}"
        )
