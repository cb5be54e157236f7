"""Jobs that ingest scraped lines and unvalidated extracts into typed tables."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ratesieve.operators.extracts import (
    ACCEPTED,
    SKIPPED,
    get_accepted_quotes,
    check_lines,
    is_rejected,
    get_rejected_lines,
)
from ratesieve.operators.numbering import number_table
from ratesieve.operators.skew import Lookup
from ratesieve.operators.validation import (
    DataQualityError,
    refused_rows,
    get_valid_rows,
)
from ratesieve.schema import QUOTE_COLUMNS
from ratesieve.sources.flat_files import SPLIT_ORDER, FlatFiles, parse_source_id
from ratesieve.sources.inputs import working_table
from ratesieve.sources.lines import LandingFolder
from ratesieve.sources.scratch import materialize, scratch_scope
from ratesieve.sources.table import PARTITION_COLUMN, Table
from ratesieve.sources.versions import PARTS

_FILE_COUNTS = ("accepted_rows", "refused_rows", "skipped_rows")

# Range join bin size: a record is compared only with splits that overlap its block of serials.
_SERIALS_PER_BLOCK = 1024


def quarantine_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write malformed lines to ``quarantine`` and return them."""
    quarantine = Table(lines.sparkSession, f"{output}/quarantine")
    return quarantine.replace(get_rejected_lines(check_lines(lines)))


@scratch_scope()
def stage_lines(lines: DataFrame, staging: Table, output: str) -> DataFrame:
    """Quarantine rejected lines, then write the accepted ones to ``staging`` and return them."""
    checked = _materialize_checked_lines(lines)
    Table(lines.sparkSession, f"{output}/quarantine").replace(
        get_rejected_lines(checked)
    )
    return staging.replace(get_accepted_quotes(checked))


def import_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write ``lines`` as text to ``landing``, then split them into ``staging`` and ``quarantine``.

    Returns the staging table.
    """
    spark = lines.sparkSession
    landing = LandingFolder(spark, f"{output}/landing")
    landing.write(lines)
    return stage_lines(landing.read(), Table(spark, f"{output}/staging"), output)


@scratch_scope()
def load_working_table(staged: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``quotes`` table with the valid rows of ``staged``, numbered in load order.

    Invalid rows go to ``quarantine``. The new table is committed only if the two row counts add up
    to the input count. The sorted staging copy used for numbering is dropped afterwards.
    """
    spark = staged.sparkSession
    rejected = Table(spark, f"{output}/quarantine").replace(refused_rows(staged))

    def check_row_count(loaded: DataFrame) -> None:
        actual = loaded.select("row_no").union(rejected.select("row_no")).count()
        if actual != (expected := staged.count()):
            raise DataQualityError(
                f"{expected} rows were read but {actual} were stored"
            )

    numbered = number_table(get_valid_rows(staged), ["extract_id", "row_no"], "id")
    table = Table(spark, f"{output}/quotes")
    return table.replace(numbered.select("id", *staged.columns), check_row_count)


@scratch_scope()
def load_flat_files(
    spark: SparkSession,
    folder: str,
    output: str,
    source_id: int = 0,
    ignored: Sequence[str] = (),
    buckets: int = 1,
) -> DataFrame:
    """Overwrite the ``rate_quotes`` table with the valid records from a folder of CSV files.

    Ids are assigned in path and line order. See :class:`~ratesieve.sources.flat_files.FlatFiles`
    for how files and their sources are discovered. Rejected records go to ``quarantine``, and
    ``file_ledger`` records the status, row counts and id range of every file in the folder.

    The table has ``buckets`` partitions per year and is committed only if every file and record
    is accounted for. ``output`` can then serve as the data folder for other jobs.
    """
    table = working_table(spark, f"{output}/rate_quotes", buckets, run_id=uuid4().hex)
    return _load(
        FlatFiles(spark, folder, ignored),
        source_id,
        _LoadTables(table, output, load_no=1),
    )


@scratch_scope()
def load_new_files(
    spark: SparkSession,
    folder: str,
    output: str,
    source_id: int = 0,
    ignored: Sequence[str] = (),
    buckets: int = 1,
) -> DataFrame:
    """Incrementally load new files into ``rate_quotes`` and return their quotes.

    Otherwise behaves like :func:`load_flat_files`, which performs the initial load. Loaded files
    are not reread, so they can be archived, and existing quotes keep their ids and fixes. New ids
    continue after the highest id ever loaded. Raises an error listing any loaded files that have
    since changed. Retrying after an interruption still loads each file exactly once.
    """
    table = working_table(spark, f"{output}/rate_quotes", buckets)
    if not table.exists():
        return load_flat_files(spark, folder, output, source_id, ignored, buckets)
    loads = [version for version in table.current_versions() if version.kind != PARTS]
    table.run_id = loads[0].run_id
    load_tables = _LoadTables(table, output, load_no=len(loads) + 1)
    loaded_files = load_tables.loaded_files()
    flat_files = FlatFiles(spark, folder, ignored)
    flat_files.pass_over(loaded_files)
    ids = table.read().select("id").union(loaded_files.select("last_id"))
    return _load(
        flat_files,
        source_id,
        load_tables,
        first_id=(ids.agg(F.max("id")).first()[0] or 0) + 1,
    )


class _LoadTables:
    """The tables written by one load: the working table, ``quarantine`` and ``file_ledger``.

    The last two are partitioned by load number and written first. If a load fails before its
    quotes are committed, the next load reuses its number and overwrites the partial output.
    """

    def __init__(self, table: Table, output: str, load_no: int):
        self.table, self.load_no = table, load_no
        self._quarantine, self._ledger = (
            Table(table.spark, f"{output}/{name}", F.lit(load_no), table.run_id)
            for name in ("quarantine", "file_ledger")
        )

    def loaded_files(self) -> DataFrame:
        """Return the ledger rows for files committed by previous loads."""
        ledger = self._ledger
        if (
            not ledger.exists()
            or ledger.current_versions()[0].run_id != self.table.run_id
        ):
            raise DataQualityError(
                f"{ledger.path} is not that of the table; load all files anew"
            )
        return ledger.read_with_parts().where(
            f"{PARTITION_COLUMN} < {self.load_no} AND status = 'loaded'"
        )

    def record(self, rejected: DataFrame, ledger: DataFrame) -> None:
        """Write this load's rejected records and ledger rows."""
        if self.load_no == 1:
            self._quarantine.replace(rejected)
            self._ledger.replace(ledger)
        else:
            partitioned = self._quarantine.with_parts(rejected)
            self._quarantine.replace_parts([self.load_no], lambda _: partitioned)
            self._ledger.replace(
                self.loaded_files().unionByName(self._ledger.with_parts(ledger))
            )


def _load(
    flat_files: FlatFiles, source_id: int, load_tables: _LoadTables, first_id: int = 1
) -> DataFrame:
    """Load the files in a single scan and assign ids without sorting the records.

    Each file split is read in order by one task, and only accepted records get a serial number.
    Serials are therefore consecutive within a split, so only the splits need sorting.
    """
    observation = Observation()
    source_col = parse_source_id(F.col("path"), source_id)
    records = flat_files.records().select(*SPLIT_ORDER, "line_text")
    serial = F.when(F.col("outcome") == ACCEPTED, F.monotonically_increasing_id())
    checked = _materialize_checked_lines(
        records.observe(observation, F.count("*").alias("records")), serial=serial
    )
    splits = number_table(
        _count_by_split(checked), SPLIT_ORDER, "id", first_id, "accepted_rows"
    )

    def reconcile_and_record(loaded: DataFrame) -> None:
        expected = observation.get["records"]
        flat_files.require_unchanged()
        rejected = checked.where(is_rejected()).withColumnRenamed("outcome", "reason")
        actual = loaded.count() + checked.where(F.col("outcome") != ACCEPTED).count()
        if actual != expected:
            raise DataQualityError(
                f"{expected} records were read but {actual} are accounted for"
            )
        quarantine = rejected.select("path", source_col, "reason", "line_text")
        ledger = flat_files.ledger(_count_by_file(splits), source_id)
        load_tables.record(quarantine, ledger.fillna(0, _FILE_COUNTS))

    quotes = _assign_quote_ids(checked, splits.withColumn("source_id", source_col))
    if load_tables.load_no == 1:
        return load_tables.table.replace(quotes, reconcile_and_record)
    if flat_files.wanted:
        return load_tables.table.append(quotes, check=reconcile_and_record)
    reconcile_and_record(quotes)
    return load_tables.table.read().limit(0)


def _count_by_split(checked: DataFrame) -> DataFrame:
    counts = (
        F.count("serial"),
        F.count_if(is_rejected()),
        F.count_if(F.col("outcome") == SKIPPED),
    )
    split_stats = checked.groupBy(*SPLIT_ORDER).agg(
        *counts, F.min("serial"), F.max("serial")
    )
    return materialize(
        split_stats.toDF(*SPLIT_ORDER, *_FILE_COUNTS, "first_serial", "last_serial")
    )


def _assign_quote_ids(checked: DataFrame, splits: DataFrame) -> DataFrame:
    """Return accepted records with their split's source id and ids offset from its first id."""

    def get_block_index(serial_col: Column) -> Column:
        return F.call_function("div", serial_col, F.lit(_SERIALS_PER_BLOCK))

    serial = F.col("serial")
    first_serial = F.col("first_serial")
    last_serial = F.col("last_serial")
    blocks = F.explode(
        F.sequence(get_block_index(first_serial), get_block_index(last_serial))
    ).alias("block")
    ranges = Lookup(
        splits.select(blocks, first_serial, last_serial, "id", "source_id"), ["block"]
    )
    accepted = checked.where(serial.isNotNull()).withColumn(
        "block", get_block_index(serial)
    )
    joined = ranges.join(accepted, where=serial.between(first_serial, last_serial))
    return joined.select(
        (serial - first_serial + F.col("id")).alias("id"), "source_id", *QUOTE_COLUMNS
    )


def _count_by_file(splits: DataFrame) -> DataFrame:
    accepted_count = F.col("accepted_rows")
    first_id = F.when(accepted_count > 0, F.col("id"))
    aggregates = (
        *map(F.sum, _FILE_COUNTS),
        F.min(first_id),
        F.max(first_id + accepted_count - 1),
    )
    return (
        splits.groupBy("path")
        .agg(*aggregates)
        .toDF("path", *_FILE_COUNTS, "first_id", "last_id")
    )


def _materialize_checked_lines(lines: DataFrame, **added: Column) -> DataFrame:
    """Validate lines and materialize them in scratch space, keeping raw text only if rejected."""
    rejected_text = F.when(is_rejected(), F.col("line_text"))
    return materialize(
        check_lines(lines).withColumns({"line_text": rejected_text, **added})
    )
