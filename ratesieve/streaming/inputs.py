"""Streaming file sources, and helpers to replay stored tables through them.

Every stream limits the number of files per batch. This bounds how many duplicates of a hot key
can reach a single task, regardless of the backlog size.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from ratesieve.plans.restart import claim_output
from ratesieve.sources.inputs import SCHEMAS
from ratesieve.sources.lines import read_lines, write_lines
from ratesieve.sources.versions import VersionedFolder

REPLAY_BATCHES = 3

_MAX_FILES_PER_CORE = 4
_MAX_ROWS_PER_FILE = 250_000


def read_feed_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from the Parquet files that arrive in ``folder``."""
    reader = spark.readStream.option(
        "maxFilesPerTrigger", files_per_batch or _max_files_per_batch(spark)
    )
    return reader.schema(SCHEMAS["quote_feed"]).parquet(folder)


def read_lines_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream scraped lines from the text files that arrive in ``folder``."""
    reader = spark.readStream.option(
        "maxFilesPerTrigger", files_per_batch or _max_files_per_batch(spark)
    )
    return read_lines(reader, folder)


def replay_feed(
    feed: DataFrame, folder: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay stored messages in about ``batches`` micro-batches, or more for large inputs."""

    def write_parquet(rows: DataFrame, path: str, rows_per_file: int) -> None:
        rows.write.option("maxRecordsPerFile", rows_per_file).parquet(path)

    return read_feed_stream(
        feed.sparkSession, *_prepare_replay_files(feed, folder, batches, write_parquet)
    )


def replay_lines(
    lines: DataFrame, folder: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay stored lines in about ``batches`` micro-batches, or more for large inputs."""
    return read_lines_stream(
        lines.sparkSession, *_prepare_replay_files(lines, folder, batches, write_lines)
    )


def _prepare_replay_files(
    rows: DataFrame,
    folder: str,
    batches: int,
    write_files: Callable[[DataFrame, str, int], None],
) -> tuple[str, int]:
    """Write the replay files and return their path and the number of files per batch.

    A restart reuses the files, and raises if ``rows`` differs from the original input.
    """
    spark = rows.sparkSession
    claim_output(spark, folder, rows=rows)
    replay_folder = VersionedFolder(spark, folder)
    if not replay_folder.exists():
        with replay_folder.new_version() as path:
            write_files(
                rows, path, min(ceil(rows.count() / batches), _MAX_ROWS_PER_FILE)
            )
    path = replay_folder.current_versions()[-1].path
    file_count = len(spark.read.format("binaryFile").load(path).inputFiles())
    return path, max(1, min(round(file_count / batches), _max_files_per_batch(spark)))


def _max_files_per_batch(spark: SparkSession) -> int:
    return _MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism
