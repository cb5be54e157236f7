"""Versioned Parquet tables for job output."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratesieve.sources import files
from ratesieve.sources.versions import FULL, MORE, PARTS, VersionedFolder

PARTITION_COLUMN = "part"

PartitionIds = Collection[int] | None

# By default, a scan task reads at most this many files, and hence at most this many partitions.
_MAX_OPEN_PARTITIONS = 32


class Table(VersionedFolder):
    """A table that supports atomic overwrites, appends and partition overwrites.

    If ``partition_expr`` is given (a low-cardinality integer such as a year or a hash bucket), the
    table is written as partitioned Parquet. Reads are plain scans and do not need the expression.
    ``compression`` overrides the session's codec for partitioned writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_expr: Column | None = None,
        run_id: str = "",
        compression: str | None = None,
    ):
        super().__init__(spark, path, run_id)
        self.part = partition_expr
        self._options = {"compression": compression} if compression else {}
        self._schema: StructType | None = None

    def read(self, partitions: PartitionIds = None) -> DataFrame:
        """Read a snapshot of the table or the given ``partitions``, unaffected by later writes."""
        folders = self._current_folders()
        df = self._open(folders)
        return (
            _filter_partitions(df, partitions).drop(PARTITION_COLUMN)
            if _is_partition_dir(folders[0])
            else df
        )

    def read_with_parts(self, partitions: PartitionIds = None) -> DataFrame:
        """Like :meth:`read`, but include the partition column."""
        folders = self._current_folders()
        df = self._open(folders)
        return (
            _filter_partitions(df, partitions)
            if _is_partition_dir(folders[0])
            else self.with_parts(df)
        )

    def with_parts(self, df: DataFrame) -> DataFrame:
        """Add the partition column to ``df`` unless it is already present."""
        partition_expr = (
            F.lit(0) if self.part is None else F.coalesce(self.part, F.lit(0))
        )
        return (
            df
            if PARTITION_COLUMN in df.columns
            else df.withColumn(PARTITION_COLUMN, partition_expr)
        )

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of the rows in ``df``."""
        return [
            partition
            for (partition,) in self.with_parts(df)
            .select(PARTITION_COLUMN)
            .distinct()
            .collect()
        ]

    def replace(
        self,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        batch_id: int | None = None,
        is_grouped: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows.

        ``check`` validates the written rows before the commit; if it raises, the table is unchanged.
        Streaming jobs pass the last ``batch_id`` reflected in ``df``. Set ``is_grouped`` to skip the
        rebalance shuffle when each task already holds rows from only a few table partitions.
        """
        with self.new_version(FULL, batch_id) as path:
            written_df = self._write(df, path, is_grouped)
            if check:
                check(written_df)
        self._schema = df.schema
        return written_df

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Append ``df`` and return the written rows. Nothing is committed if ``check`` raises.

        Streaming jobs pass ``batch_id`` so that replaying a batch after a restart is idempotent.
        """
        if batch_id is None:
            if self.exists() and self._is_partitioned() == (self.part is None):
                raise ValueError(
                    f"{self.path} is partitioned otherwise than the rows to append"
                )
        elif path := self.addition_path(batch_id):
            # A stream commits its state only when the batch is consumed.
            df.write.format("noop").mode("append").save()
            return self._written(path, df.schema)
        with self.new_version(MORE, batch_id) as path:
            written_df = self._write(df, path)
            if check:
                check(written_df)
        self._schema = df.schema
        return written_df

    def replace_parts(
        self, partitions: Sequence[int], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite ``partitions`` with the result of applying ``transform`` to their rows.

        The rows passed to ``transform`` include the partition column. Other partitions keep their
        files. An unpartitioned table is rewritten in full.
        """
        if not partitions:
            return
        df = transform(self.read_with_parts(partitions))
        if not self._is_partitioned():
            self.replace(df.drop(PARTITION_COLUMN))
            return
        with self.new_version(PARTS) as path:
            self._write_parts(
                _with_concurrent_writers(df), path, if_empty=partitions[0]
            )
            written_partitions = {
                folder.rpartition("=")[2] for folder in self._part_folders(path)
            }
            # A partition that is now empty still needs a folder to supersede its previous version.
            for partition in set(map(str, partitions)) - written_partitions:
                files.touch(self.spark, f"{path}/{PARTITION_COLUMN}={partition}/_EMPTY")

    def _current_folders(self) -> list[str]:
        """Return the folders of the current versions, excluding overwritten partitions."""
        folders: dict[str, list[str]] = {}
        for version in self.current_versions():
            for path in self._part_folders(version.path) or [version.path]:
                name = path.rpartition("/")[2]
                folders[name] = (
                    [path] if version.kind == PARTS else [*folders.get(name, ()), path]
                )
        return [path for paths in folders.values() for path in paths]

    def _is_partitioned(self) -> bool:
        return bool(self._part_folders(self.current_versions()[0].path))

    def _part_folders(self, path: str) -> list[str]:
        return files.glob_paths(self.spark, f"{path}/{PARTITION_COLUMN}=*")

    def _open(self, folders: Sequence[str]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        if _is_partition_dir(folders[0]):
            return (
                reader.option("basePath", self.path).parquet(*folders).drop("write_id")
            )
        return reader.parquet(*folders)

    def _write(self, df: DataFrame, path: str, is_grouped: bool = False) -> DataFrame:
        if self.part is None:
            df.write.parquet(path)
        elif is_grouped:
            self._write_parts(
                _with_concurrent_writers(self.with_parts(df)), path, if_empty=0
            )
        else:
            self._write_parts(
                self.with_parts(df).hint("rebalance", PARTITION_COLUMN),
                path,
                if_empty=0,
            )
        return self._written(path, df.schema)

    def _write_parts(self, df: DataFrame, path: str, if_empty: int) -> None:
        df.write.options(**self._options).partitionBy(PARTITION_COLUMN).parquet(path)
        if not self._part_folders(path):
            # Spark writes no partitions for empty input, but readers need a file for the schema.
            df.drop(PARTITION_COLUMN).limit(0).write.parquet(
                f"{path}/{PARTITION_COLUMN}={if_empty}"
            )

    def _written(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def _with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Enable concurrent output writers for ``df`` to avoid sorting and spilling on write.

    Each task keeps one file open per table partition. The setting is applied to a cloned session
    because changing it in place breaks other threads' writes.
    """
    spark = df.sparkSession
    session = spark._jsparkSession.cloneSession()
    session.conf().set(
        "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_PARTITIONS)
    )
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(session, df._jdf.queryExecution().analyzed()), spark
    )


def _is_partition_dir(folder: str) -> bool:
    return folder.rpartition("/")[2].startswith(f"{PARTITION_COLUMN}=")


def _filter_partitions(df: DataFrame, partitions: PartitionIds) -> DataFrame:
    return (
        df
        if partitions is None
        else df.where(F.col(PARTITION_COLUMN).isin(list(partitions)))
    )
