"""Streaming ingestion of scraped files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesieve.operators.extracts import (
    ACCEPTED,
    SKIPPED,
    get_accepted_quotes,
    check_lines,
    is_rejected,
    get_rejected_lines,
)
from ratesieve.schema import DATE
from ratesieve.sources.table import Table
from ratesieve.streaming.job import SummaryJob, cached, aggregate_by_key

_FILE_STATS_AGGREGATIONS = {
    "accepted_rows": F.sum,
    "refused_rows": F.sum,
    "skipped_rows": F.sum,
    "first_date": F.min,
    "last_date": F.max,
}


class ExtractImport(SummaryJob):
    """Append accepted lines to ``staging`` and rejected lines to ``quarantine``.

    ``tally`` holds the statistics for each scraped file, whose lines may span many batches.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = Table(spark, f"{output}/tally")
        self.staging = Table(spark, f"{output}/staging")
        self.quarantine = Table(spark, f"{output}/quarantine")

    def transform(self, stream: DataFrame) -> DataFrame:
        return check_lines(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        is_accepted = F.col("outcome") == ACCEPTED
        accepted_date = F.when(is_accepted, F.col(DATE))
        line_stats = batch.select(
            "file_id",
            is_accepted.cast("int").alias("accepted_rows"),
            is_rejected().cast("int").alias("refused_rows"),
            (F.col("outcome") == SKIPPED).cast("int").alias("skipped_rows"),
            accepted_date.alias("first_date"),
            accepted_date.alias("last_date"),
        )
        with cached(batch):
            self.staging.append(get_accepted_quotes(batch), batch_id)
            self.quarantine.append(get_rejected_lines(batch), batch_id)
            self.table.append(self.summarize(line_stats), batch_id)

    def summarize(self, rows: DataFrame) -> DataFrame:
        return aggregate_by_key(rows, ["file_id"], **_FILE_STATS_AGGREGATIONS)
