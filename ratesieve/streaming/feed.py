"""Streaming jobs that clean and aggregate the quote feed.

Each job keeps its history in Spark's state store and appends only the rows that a batch changes.
Batches never read the output of earlier batches.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesieve.functions.decimals import truncated_array_mean
from ratesieve.operators.cleaning import (
    canonicalize,
    get_drop_reason,
    repair_date_parts,
    with_year_and_month,
)
from ratesieve.operators.duplicates import keep_first
from ratesieve.operators.messages import SEND_ORDER, get_valid_messages
from ratesieve.operators.validation import has_null, schema_violation
from ratesieve.policy import SUNDAY, CleaningPolicy
from ratesieve.schema import DATE, QUOTE_COLUMNS, QUOTE_KEY, RATES, SERIES, SERIES_MONTH
from ratesieve.sources.table import Table
from ratesieve.streaming.deliveries import deduplicate_messages
from ratesieve.streaming.job import StreamJob, SummaryJob, cached, aggregate_by_key


class CleanFeed(StreamJob):
    """Deduplicate and clean messages into ``clean``; rejects go to ``quarantine`` with a reason.

    A message is future-dated if its quote date is after its send date, so the default policy sets
    no as-of cutoff.
    """

    def __init__(
        self, spark: SparkSession, output: str, policy: CleaningPolicy | None = None
    ):
        super().__init__(spark, output)
        self.policy = policy or CleaningPolicy(as_of=date.max)
        self.table = Table(spark, f"{output}/clean")
        self.quarantine = Table(spark, f"{output}/quarantine")

    def transform(self, stream: DataFrame) -> DataFrame:
        messages = deduplicate_messages(stream).withColumn("label", F.col("currency"))
        reason = F.coalesce(
            schema_violation(),
            F.when(_is_future_dated(), "future_date"),
            get_drop_reason(self.policy, "label"),
        )
        return canonicalize(messages, self.policy.label_rules, "label").withColumn(
            "reason", reason
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        accepted = batch.where(F.isnull("reason")).withColumn(
            "currency", F.col("label")
        )
        cleaned = repair_date_parts(accepted).select(
            "message_id", "source_id", *QUOTE_COLUMNS
        )
        with cached(batch):
            self.table.append(cleaned, batch_id)
            self.quarantine.append(
                batch.where(F.isnotnull("reason")).drop("label"), batch_id
            )


class FirstQuotes(SummaryJob):
    """Maintain each quote's first valid message and its count of later messages in ``quotes``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = Table(spark, f"{output}/quotes")

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_messages(
            get_valid_messages(stream).select(*QUOTE_KEY, *SEND_ORDER, *RATES)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        message = F.struct(*SEND_ORDER, *RATES).alias("first")
        with_counts = batch.select(*QUOTE_KEY, message, F.lit(1).alias("messages"))
        self.table.append(self.summarize(with_counts), batch_id)

    def summarize(self, rows: DataFrame) -> DataFrame:
        return aggregate_by_key(rows, QUOTE_KEY, first=F.min, messages=F.sum)

    def result(self) -> DataFrame:
        surplus_count = (F.col("messages") - 1).alias("surplus_messages")
        return (
            super()
            .result()
            .select(*QUOTE_KEY, "first.*", surplus_count)
            .drop("sent_at")
        )


class _RunningAggregate(SummaryJob):
    """A stateful aggregation that emits a full row per updated ``key``; reads keep the latest."""

    key: tuple[str, ...]

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )

    def summarize(self, rows: DataFrame) -> DataFrame:
        return keep_first(rows, self.key, [F.desc("batch_id")])

    def result(self) -> DataFrame:
        return super().result().drop("batch_id")


class LatestRates(_RunningAggregate):
    """Maintain the latest revision of each series' most recent quote in ``board``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = Table(spark, f"{output}/board")
        self.key = SERIES

    def transform(self, stream: DataFrame) -> DataFrame:
        by_series = _filter_plausible_messages(stream).groupBy(*SERIES)
        latest_rates = by_series.agg(
            F.max(F.struct(DATE, *SEND_ORDER, *RATES)).alias("latest")
        )
        return latest_rates.select(*SERIES, "latest.*").drop("sent_at")


class MonthlyAverages(_RunningAggregate):
    """Maintain each series' monthly mean rates in ``monthly``, using each day's latest revision.

    A revision must retract the previous value from the mean, which a running sum cannot do. The
    state for a month therefore has one slot per day, holding that day's latest message.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = Table(spark, f"{output}/monthly")
        self.key = SERIES_MONTH

    def transform(self, stream: DataFrame) -> DataFrame:
        messages = with_year_and_month(_filter_plausible_messages(stream)).select(
            *SERIES_MONTH,
            F.day(DATE).alias("day"),
            F.struct(*SEND_ORDER, *RATES).alias("message"),
        )
        slots = [
            F.max(F.when(F.col("day") == day, F.col("message"))) for day in range(1, 32)
        ]
        months = messages.groupBy(*SERIES_MONTH).agg(
            F.array_compact(F.array(*slots)).alias("days")
        )
        averages = [
            truncated_array_mean(F.col("days")[r]).alias(f"avg_{r}") for r in RATES
        ]
        observations = F.size("days").cast("bigint").alias("observations")
        return months.select(*SERIES_MONTH, observations, *averages)


class FeedQuality(SummaryJob):
    """Count deliveries and distinct messages by category, per source and day, in ``quality``."""

    _KEY = ("source_id", "sent_day")
    _COUNTS = ("deliveries", "messages", "incomplete", "backdated", "future_dated")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = Table(spark, f"{output}/quality")

    def transform(self, stream: DataFrame) -> DataFrame:
        flagged = stream.select(
            "message_id",
            "source_id",
            _sent_date().alias("sent_day"),
            F.lit(True).alias("messages"),
            has_null(stream.columns).alias("incomplete"),
            (F.col(DATE) < _sent_date()).alias("backdated"),
            _is_future_dated().alias("future_dated"),
        )
        deliveries = flagged.select(*self._KEY, F.lit(True).alias("deliveries"))
        return deduplicate_messages(flagged).unionByName(
            deliveries, allowMissingColumns=True
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        counts = [
            F.when(F.col(name), 1).otherwise(0).alias(name) for name in self._COUNTS
        ]
        self.table.append(self.summarize(batch.select(*self._KEY, *counts)), batch_id)

    def summarize(self, rows: DataFrame) -> DataFrame:
        return aggregate_by_key(rows, self._KEY, **dict.fromkeys(self._COUNTS, F.sum))


def _sent_date() -> Column:
    return F.col("sent_at").cast("date")


def _is_sunday() -> Column:
    return F.dayofweek(DATE) == SUNDAY


def _is_future_dated() -> Column:
    return F.col(DATE) > _sent_date()


def _filter_plausible_messages(stream: DataFrame) -> DataFrame:
    return get_valid_messages(stream).where(~_is_sunday() & ~_is_future_dated())
