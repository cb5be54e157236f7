"""Streaming jobs that detect outliers in the feed using fences computed from historical quotes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratesieve.functions.rates import deviates_from_mean, is_outside_fences
from ratesieve.operators.cleaning import normalize_labels, with_year
from ratesieve.operators.duplicates import keep_first
from ratesieve.operators.messages import SEND_ORDER, get_valid_messages
from ratesieve.operators.outliers import compute_fences
from ratesieve.operators.repair import impute_from_neighbors
from ratesieve.operators.skew import Lookup
from ratesieve.plans.restart import claim_output
from ratesieve.schema import CENTRAL, DATE, QUOTE_KEY, RATES, SERIES, SERIES_YEAR
from ratesieve.sources.scratch import materialize, scratch_scope
from ratesieve.sources.table import Table
from ratesieve.streaming.deliveries import deduplicate_messages
from ratesieve.streaming.job import (
    StreamJob,
    SummaryJob,
    aggregate_by_key,
    compact_to_summary,
)


class _OutlierStreamJob(StreamJob):
    """A job that stores its ``fences`` on first start, so restarts use the same thresholds.

    Its tables are hash-partitioned by series into ``buckets``, and a batch reads only the buckets
    for its own series. The bucket count is fixed for the lifetime of the output folder.
    """

    def __init__(
        self, spark: SparkSession, output: str, history: DataFrame, buckets: int = 8
    ):
        super().__init__(spark, output)
        claim_output(spark, output, buckets=buckets)
        self.bucket = F.pmod(F.xxhash64(*SERIES), F.lit(buckets))
        self.fences = Table(spark, f"{output}/fences", self.bucket)
        if not self.fences.exists():
            with scratch_scope():
                quotes = with_year(normalize_labels(history))
                self.fences.replace(compute_fences(quotes, SERIES_YEAR, CENTRAL))

    def _flag(self, batch: DataFrame) -> DataFrame:
        """Add ``is_outlier`` to a materialized batch, joining fences for candidate outliers.

        Materializing detaches the batch from the stateful plan, so Spark can split a skewed series.
        """
        messages = with_year(batch)
        keys = Lookup(
            messages.where(deviates_from_mean()).select(*SERIES_YEAR).distinct(),
            SERIES_YEAR,
        )
        fences = keys.join(self.fences.read(self.fences.parts_of(keys.table)), "semi")
        with_fences = Lookup(fences, SERIES_YEAR).join(messages, "left")
        is_outlier = F.coalesce(
            is_outside_fences(CENTRAL) & deviates_from_mean(), F.lit(False)
        )
        return with_fences.withColumn("is_outlier", is_outlier)


class OutlierAlerts(_OutlierStreamJob):
    """Append one row to ``alerts`` per message outside its fences and with inconsistent rates."""

    def __init__(
        self, spark: SparkSession, output: str, history: DataFrame, buckets: int = 8
    ):
        super().__init__(spark, output, history, buckets)
        self.table = Table(spark, f"{output}/alerts")

    def transform(self, stream: DataFrame) -> DataFrame:
        messages = get_valid_messages(stream).select("message_id", *QUOTE_KEY, *RATES)
        return deduplicate_messages(messages.where(deviates_from_mean()))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        alerts = self._flag(materialize(batch, self.spark)).where("is_outlier")
        columns = ("message_id", *QUOTE_KEY, CENTRAL, "lower_fence", "upper_fence")
        self.table.append(alerts.select(*columns), batch_id)


class NeighborRepairs(_OutlierStreamJob, SummaryJob):
    """Incrementally update imputed outliers in ``repairs`` as neighbors and revisions arrive.

    Each batch appends the latest message per quote to ``days``. Each repair records the dates of
    the neighbors it used, so a batch recomputes a series only if it adds an outlier to that series
    or overlaps the date range of one of its repairs.
    """

    def __init__(
        self, spark: SparkSession, output: str, history: DataFrame, buckets: int = 8
    ):
        super().__init__(spark, output, history, buckets)
        self.days = Table(spark, f"{output}/days", self.bucket)
        self.table = Table(spark, f"{output}/repairs", self.bucket)

    def transform(self, stream: DataFrame) -> DataFrame:
        return get_valid_messages(stream).select(*QUOTE_KEY, *SEND_ORDER, *RATES)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        flagged = self._flag(materialize(batch, self.spark)).select(
            *QUOTE_KEY,
            F.struct(*SEND_ORDER, *RATES, "is_outlier").alias("latest"),
            F.col("is_outlier").alias("ever_outlier"),
        )
        updates = self.days.append(_get_latest_per_day(flagged), batch_id)
        affected_keys = updates.where("ever_outlier").select(*SERIES)
        if self.table.exists():
            affected_keys = affected_keys.union(self._series_with_repairs_near(updates))
        series = Lookup(affected_keys.distinct(), SERIES)
        history = series.join(self.days.read(self.days.parts_of(series.table)), "semi")
        repairs = _compute_repairs(_get_latest_per_day(history))
        self.table.append(
            repairs.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )

    def summarize(self, rows: DataFrame) -> DataFrame:
        return keep_first(rows, QUOTE_KEY, [F.desc("batch_id")])

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .where("is_outlier")
            .select(*QUOTE_KEY, "message_id", *RATES)
        )

    def snapshot(self) -> None:
        compact_to_summary(self.days, _get_latest_per_day)
        super().snapshot()

    def _series_with_repairs_near(self, updates: DataFrame) -> DataFrame:
        """Return the series in which ``updates`` may change a repaired quote or its neighbors."""
        ranges = updates.groupBy(*SERIES).agg(
            F.min(DATE).alias("first"), F.max(DATE).alias("last")
        )
        disjoint = (F.col("last") < F.col("previous_date")) | (
            F.col("first") > F.col("next_date")
        )
        repairs = self.summarize(self.table.read(self.table.parts_of(updates))).where(
            "is_outlier"
        )
        return (
            repairs.join(ranges, list(SERIES))
            .where(~disjoint.eqNullSafe(True))
            .select(*SERIES)
        )


def _get_latest_per_day(days: DataFrame) -> DataFrame:
    return aggregate_by_key(days, QUOTE_KEY, latest=F.max, ever_outlier=F.bool_or)


def _compute_repairs(days: DataFrame) -> DataFrame:
    """Return the latest message, imputed if needed, for each day that ever had an outlier.

    If a revision has corrected the outlier, ``is_outlier`` is false, which retracts the repair.
    """
    window = Window.partitionBy(*SERIES).orderBy(DATE)
    dates = {
        "previous_date": F.lag(DATE).over(window),
        "next_date": F.lead(DATE).over(window),
    }
    daily_quotes = days.select(*QUOTE_KEY, "latest.*", "ever_outlier").withColumns(
        dates
    )
    repaired = impute_from_neighbors(daily_quotes).where("ever_outlier")
    return repaired.select(*QUOTE_KEY, "message_id", *RATES, *dates, "is_outlier")
