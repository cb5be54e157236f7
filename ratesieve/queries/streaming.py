"""Queries that replay a stored table through a streaming job and return the job's final table."""

from pyspark.sql import DataFrame, SparkSession

from ratesieve.plans.restart import claim_output
from ratesieve.queries import sql_parts as sql
from ratesieve.queries.common import read_raw_quotes
from ratesieve.queries.ingest import CHECKED_LINES
from ratesieve.sources.inputs import read_input
from ratesieve.sources.scratch import resolve_job_folder
from ratesieve.streaming.extracts import ExtractImport
from ratesieve.streaming.feed import (
    CleanFeed,
    FeedQuality,
    FirstQuotes,
    LatestRates,
    MonthlyAverages,
)
from ratesieve.streaming.inputs import replay_feed, replay_lines
from ratesieve.streaming.job import StreamJob
from ratesieve.streaming.outliers import NeighborRepairs, OutlierAlerts

_PLAUSIBLE = f"""(
    FROM {sql.MESSAGES} WHERE dayname(rate_date) <> 'Sunday' AND rate_date <= sent_at::DATE)"""

_FLAGGED = f"""(
    SELECT *, coalesce(central_rate NOT BETWEEN lower_fence AND upper_fence AND {sql.RATES_DISAGREE},
        false) AS is_outlier
    FROM (SELECT * REPLACE ({sql.YEAR} AS rate_year) FROM {sql.MESSAGES})
    LEFT JOIN {sql.CENTRAL_FENCES} USING (source_id, currency, rate_year))"""


def _replay(job: StreamJob, data_dir: str) -> DataFrame:
    feed = read_input(job.spark, data_dir, "quote_feed")
    return job.catch_up(replay_feed(feed, f"{job.output}/arrivals"), snapshot=True)


def _history(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read the historical quotes used to compute a replay's outlier fences.

    The fences are persisted once, so the quotes must not change between runs.
    """
    quotes = read_raw_quotes(spark, data_dir)
    claim_output(spark, f"{folder}/fences", quotes=quotes)
    return quotes


def stream_import_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest scraped files as they arrive and count the accepted and rejected lines per file."""
    job = ExtractImport(spark, resolve_job_folder(spark, "stream-import", output))
    lines = read_input(spark, data_dir, "extract_lines")
    return job.catch_up(replay_lines(lines, f"{job.output}/arrivals"), snapshot=True)


STREAM_IMPORT_EXTRACTS_SQL = f"""
SELECT file_id, count(*) FILTER (outcome = 'accepted') AS accepted_rows,
    count(*) FILTER (outcome NOT IN ('accepted', 'skipped')) AS refused_rows,
    count(*) FILTER (outcome = 'skipped') AS skipped_rows,
    (min(f[1]) FILTER (outcome = 'accepted'))::DATE AS first_date,
    (max(f[1]) FILTER (outcome = 'accepted'))::DATE AS last_date
FROM {CHECKED_LINES} GROUP BY ALL
"""


def stream_clean_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean each message in the live feed and quarantine the rejected ones."""
    return _replay(
        CleanFeed(spark, resolve_job_folder(spark, "stream-clean", output)), data_dir
    )


STREAM_CLEAN_FEED_SQL = f"""
FROM (
    SELECT message_id, source_id, rate_date, {sql.CORRECT_LABEL} AS currency,
        {sql.YEAR} AS rate_year, monthname(rate_date) AS rate_month, {sql.RATE_COLUMNS}
    FROM {_PLAUSIBLE})
WHERE rate_year <> 2001 AND NOT {sql.SPARSE_CURRENCY}
"""


def stream_deduplicate_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep the first message sent per source, currency and day, regardless of arrival order."""
    return _replay(
        FirstQuotes(spark, resolve_job_folder(spark, "stream-firsts", output)), data_dir
    )


STREAM_DEDUPLICATE_FEED_SQL = f"""
SELECT {sql.KEY}, message_id, {sql.RATE_COLUMNS},
    count(*) OVER (PARTITION BY {sql.KEY}) - 1 AS surplus_messages
FROM {sql.MESSAGES}
QUALIFY row_number() OVER (PARTITION BY {sql.KEY} ORDER BY sent_at, message_id) = 1
"""


def stream_latest_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of the latest rates for each series."""
    return _replay(
        LatestRates(spark, resolve_job_folder(spark, "stream-board", output)), data_dir
    )


STREAM_LATEST_RATES_SQL = f"""
SELECT {sql.KEY}, message_id, {sql.RATE_COLUMNS} FROM {_PLAUSIBLE}
QUALIFY row_number() OVER (
    PARTITION BY source_id, currency ORDER BY rate_date DESC, {sql.LATEST_FIRST}) = 1
"""


def stream_monthly_averages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update monthly average rates as quotes and their revisions arrive."""
    return _replay(
        MonthlyAverages(spark, resolve_job_folder(spark, "stream-monthly", output)),
        data_dir,
    )


STREAM_MONTHLY_AVERAGES_SQL = (
    f"FROM {sql.aggregate_monthly(sql.first_per_key(_PLAUSIBLE, sql.LATEST_FIRST))}"
)


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor each source's daily volume, redeliveries, missing values and date anomalies."""
    return _replay(
        FeedQuality(spark, resolve_job_folder(spark, "stream-quality", output)),
        data_dir,
    )


STREAM_FEED_QUALITY_SQL = """
SELECT source_id, sent_at::DATE AS sent_day, count(*) AS deliveries,
    count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) FILTER ((rate_date || currency || rate_year || rate_month
        || buying_rate || central_rate || selling_rate) IS NULL) AS incomplete,
    count(DISTINCT message_id) FILTER (rate_date < sent_at::DATE) AS backdated,
    count(DISTINCT message_id) FILTER (rate_date > sent_at::DATE) AS future_dated
FROM quote_feed GROUP BY ALL
"""


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert for each incoming quote flagged as a likely typo against historical data."""
    folder = resolve_job_folder(spark, "stream-alerts", output)
    return _replay(
        OutlierAlerts(spark, folder, _history(spark, data_dir, folder)), data_dir
    )


STREAM_OUTLIER_ALERTS_SQL = f"""
SELECT message_id, {sql.KEY}, central_rate, lower_fence, upper_fence
FROM {_FLAGGED} WHERE is_outlier
"""


def stream_neighbor_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair outliers in the feed, recomputing when a closer neighbor or a revision arrives."""
    folder = resolve_job_folder(spark, "stream-repairs", output)
    return _replay(
        NeighborRepairs(spark, folder, _history(spark, data_dir, folder)), data_dir
    )


STREAM_NEIGHBOR_REPAIR_SQL = f"""
SELECT {sql.KEY}, message_id, {sql.map_rates(lambda rate: f"{sql.neighbor_mean(rate)} AS {rate}")}
FROM {sql.first_per_key(_FLAGGED, sql.LATEST_FIRST)} QUALIFY is_outlier
"""
