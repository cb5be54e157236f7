"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratesieve.session import is_local
from ratesieve.sources.scratch import scratch_scope
from ratesieve.sources.table import Table

# State is unbounded without a watermark, so keep it on disk rather than on the executor heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job whose main ``table``, other tables and checkpoint share one output folder.

    Restarting on the same folder resumes from the checkpoint. Spark replays the in-flight batch,
    and table writes are idempotent per batch, so no rows are lost or duplicated.
    """

    table: Table

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only the rows a batch updates."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one transformed batch to the job's tables."""

    def result(self) -> DataFrame:
        """Return the main table as of the last committed batch."""
        return self.table.read()

    def snapshot(self) -> None:
        """Compact the stored batches where that reduces the row count. The job must be stopped."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job. ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .foreachBatch(scratch_scope()(self.store))
        )
        with _use_state_store_defaults(stream.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame, snapshot: bool = False) -> DataFrame:
        """Process all available data, stop, and return the :meth:`result`.

        A ``snapshot`` is recommended after a backfill, or when many batches have accumulated.
        """
        query = self.start(stream, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if snapshot:
            self.snapshot()
        return self.result()


class SummaryJob(StreamJob):
    """A job that appends per-batch changes and merges them into one row per key on read."""

    @abstractmethod
    def summarize(self, rows: DataFrame) -> DataFrame:
        """Reduce ``rows`` to one row per key, with the schema of the main table."""

    def result(self) -> DataFrame:
        rows = self.table.read()
        return rows if len(self.table.current_versions()) == 1 else self.summarize(rows)

    def snapshot(self) -> None:
        compact_to_summary(self.table, self.summarize)


def compact_to_summary(
    table: Table, summarize: Callable[[DataFrame], DataFrame]
) -> None:
    """Replace a table's batches with their summary. Later batches are appended to the summary."""
    *earlier_versions, latest_version = table.current_versions()
    if earlier_versions:
        table.replace(summarize(table.read()), batch_id=latest_version.number)


def aggregate_by_key(
    rows: DataFrame, key: Sequence[str], **how: Callable[[str], Column]
) -> DataFrame:
    """Group by ``key`` and aggregate each column named in ``how`` with its given function."""
    return rows.groupBy(*key).agg(
        *[agg_func(name).alias(name) for name, agg_func in how.items()]
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Cache a batch within the block, to avoid recomputing it when writing to several tables."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults to unset config keys. A query keeps the config it started with."""
    defaults = dict(_ROCKSDB_STATE_CONFIG)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
