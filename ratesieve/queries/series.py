"""Queries that inspect, resample and compare the exchange rate time series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesieve.operators import correlation, reporting, series
from ratesieve.operators.cleaning import clean_currency, is_currency, normalize_labels
from ratesieve.operators.duplicates import keep_first
from ratesieve.operators.numbering import number_table
from ratesieve.operators.sampling import number_newest_first
from ratesieve.plans.cleaning import write_business_days
from ratesieve.queries import sql_parts as sql
from ratesieve.queries.common import (
    get_report_currency,
    load_cleaning_inputs,
    get_as_of_date,
    read_normalized_quotes,
    read_raw_quotes,
    read_daily_trading_quotes,
    read_trading_quotes,
)
from ratesieve.schema import CENTRAL, DATE, QUOTE_KEY, SERIES, SERIES_YEAR
from ratesieve.sources.inputs import read_input
from ratesieve.sources.scratch import resolve_job_folder

DOLLAR_VIEW = "dollar_quotes"


def recent_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each source's dollar quotes since May 2022 by recency, to inspect a quote in context."""
    dollar_df = read_normalized_quotes(spark, data_dir).where(
        is_currency(get_report_currency(spark))
    )
    return number_newest_first(
        dollar_df.select("id", *QUOTE_KEY, CENTRAL), "recency", date(2022, 5, 1)
    )


RECENT_QUOTES_SQL = f"""
SELECT id, {sql.KEY}, central_rate,
    row_number() OVER (PARTITION BY source_id ORDER BY rate_date DESC, id) AS recency
FROM {sql.QUOTES} WHERE currency = 'US DOLLAR' AND rate_date >= DATE '2022-05-01'
"""


def dollar_series_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all raw dollar quotes, numbered newest first, as the temp view ``dollar_quotes``."""
    quotes_df = normalize_labels(read_raw_quotes(spark, data_dir))
    dollar_df = quotes_df.where(is_currency(get_report_currency(spark)))
    numbered_df = number_table(dollar_df, [F.desc(DATE), "id"], "view_id")
    numbered_df.select("view_id", *dollar_df.columns).createOrReplaceTempView(
        DOLLAR_VIEW
    )
    return spark.table(DOLLAR_VIEW)


DOLLAR_SERIES_VIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY rate_date DESC, id) AS view_id, *
FROM {sql.QUOTES} WHERE currency = 'US DOLLAR'
"""


def series_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's cleaned dollar series, numbered newest first."""
    return series.with_view_id(clean_currency(*load_cleaning_inputs(spark, data_dir)))


SERIES_VIEW_SQL = f"""
SELECT * REPLACE ({sql.YEAR} AS rate_year, monthname(rate_date) AS rate_month),
    row_number() OVER (PARTITION BY source_id ORDER BY rate_date DESC) AS view_id
FROM {sql.DOLLAR_DAYS}
"""


def monthly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the daily quotes of every series to monthly means of each rate."""
    return reporting.monthly_averages(read_daily_trading_quotes(spark, data_dir))


MONTHLY_AVERAGES_SQL = f"FROM {sql.aggregate_monthly(sql.TRADING_DAYS)}"


def year_end_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rates per series for each December and for the as-of month."""
    daily_df = keep_first(read_trading_quotes(spark, data_dir), QUOTE_KEY, ["id"])
    return reporting.compute_year_end_snapshot(
        daily_df.repartition(*SERIES), get_as_of_date(spark)
    )


YEAR_END_SNAPSHOT_SQL = f"""
FROM {sql.aggregate_monthly(f"(FROM {sql.TRADING_DAYS} WHERE {sql.SNAPSHOT_MONTH})")}
"""


def yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in the year-end rate and its inverse, per series."""
    changes_df = reporting.yearly_change(
        year_end_snapshot(spark, data_dir), "avg_central_rate"
    )
    return changes_df.select(
        *SERIES_YEAR,
        "avg_central_rate",
        "previous_year",
        "change_ratio",
        "inverse_change_ratio",
    )


YEARLY_CHANGE_SQL = f"""
SELECT * EXCLUDE (previous), (avg_central_rate - previous) / nullif(previous, 0) AS change_ratio,
    nullif(previous, 0) / nullif(avg_central_rate, 0) - 1 AS inverse_change_ratio
FROM {sql.year_end_snapshots(sql.TRADING_DAYS)}
"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of five or more business days in each series."""
    return series.find_gaps(
        read_daily_trading_quotes(spark, data_dir), min_missing_days=5
    )


SERIES_GAPS_SQL = f"""
WITH steps AS (
    SELECT source_id, currency, rate_date AS last_seen,
        lead(rate_date) OVER (PARTITION BY source_id, currency ORDER BY rate_date) AS next_seen
    FROM {sql.TRADING_DAYS} WHERE isodow(rate_date) <= 5)
SELECT *, len([
    n FOR n IN range(1, next_seen - last_seen) IF isodow(last_seen + n::INTEGER) <= 5
    ])::INTEGER AS missing_days
FROM steps WHERE missing_days >= 5
"""


def stale_rate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pegged or stale runs of five or more consecutive quotes with the same central rate."""
    return series.find_stale_runs(
        read_daily_trading_quotes(spark, data_dir), min_length=5
    )


STALE_RATE_RUNS_SQL = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY source_id, currency ORDER BY rate_date)
        - row_number() OVER (PARTITION BY source_id, currency, central_rate ORDER BY rate_date)
        AS run
    FROM {sql.TRADING_DAYS})
SELECT source_id, currency, min(rate_date) AS first_date, max(rate_date) AS last_date,
    central_rate, count(*) AS observations
FROM runs GROUP BY source_id, currency, central_rate, run HAVING observations >= 5
"""


def dollar_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dollar cross rates using the same source's latest dollar quote as of each date."""
    return series.compute_cross_rates(
        read_trading_quotes(spark, data_dir), get_report_currency(spark)
    ).select(
        "id",
        *QUOTE_KEY,
        F.col("base_date").alias("dollar_date"),
        F.col("cross_rate").alias("dollars_per_unit"),
    )


DOLLAR_CROSS_RATES_SQL = f"""
WITH days AS {sql.TRADING_DAYS}
SELECT q.id, q.source_id, q.currency, q.rate_date, d.rate_date AS dollar_date,
    q.central_rate / d.central_rate AS dollars_per_unit
FROM (FROM days WHERE currency <> 'US DOLLAR') q
ASOF LEFT JOIN (FROM days WHERE currency = 'US DOLLAR' AND central_rate > 0) d
    ON q.source_id = d.source_id AND q.rate_date >= d.rate_date
"""


def currency_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between currencies' monthly averages within each source."""
    monthly_df = reporting.monthly_averages(
        read_daily_trading_quotes(spark, data_dir), [CENTRAL]
    )
    return correlation.currency_correlation(
        monthly_df, "avg_central_rate", min_months=3
    )


CURRENCY_CORRELATION_SQL = f"""
WITH months AS (
    SELECT *,
        avg_central_rate - median(avg_central_rate) OVER (PARTITION BY source_id, currency) AS x
    FROM {sql.aggregate_monthly(sql.TRADING_DAYS)})
SELECT source_id, a.currency AS currency_a, b.currency AS currency_b, count(*) AS shared_months,
    if(count(DISTINCT a.x) > 1 AND count(DISTINCT b.x) > 1, corr(a.x, b.x), NULL) AS correlation
FROM months a JOIN months b USING (source_id, rate_year, rate_month)
WHERE a.currency < b.currency GROUP BY ALL HAVING shared_months >= 3
"""


def business_day_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write forward-filled weekday rates since 2002 per official currency, for downstream joins."""
    quotes_df = read_raw_quotes(spark, data_dir)
    currency_names_df = read_input(spark, data_dir, "currency_names")
    output_dir = resolve_job_folder(spark, "business-days", output)
    return write_business_days(
        quotes_df,
        currency_names_df,
        date(2002, 1, 1),
        get_as_of_date(spark),
        output_dir,
    )


_OFFICIAL_WEEKDAYS = f"""(
    FROM (SELECT * REPLACE ({sql.CORRECT_LABEL} AS currency) FROM rate_quotes)
    WHERE isodow(rate_date) <= 5 AND rate_date BETWEEN DATE '2002-01-01' AND DATE '2022-07-15'
        AND currency IN (SELECT upper(trim(currency_name, ' ')) FROM currency_names))"""
BUSINESS_DAY_RATES_SQL = f"""
WITH kept AS (
    FROM {sql.first_per_key(_OFFICIAL_WEEKDAYS)}
    WHERE buying_rate > 0 AND central_rate BETWEEN buying_rate AND selling_rate),
days AS (
    SELECT source_id, currency,
        unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY))::DATE AS rate_date
    FROM kept GROUP BY 1, 2)
SELECT source_id, currency, days.rate_date, id AS quote_id, {sql.RATE_COLUMNS},
    (days.rate_date - kept.rate_date)::INTEGER AS age_days
FROM days ASOF JOIN kept USING ({sql.KEY}) WHERE isodow(days.rate_date) <= 5
"""
