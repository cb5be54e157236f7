"""Profiling and data quality queries that audit the quotes without modifying them."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ratesieve.functions.dates import month_name, year_of
from ratesieve.operators import duplicates, profiling, quality, sampling
from ratesieve.plans import cleaning as jobs
from ratesieve.queries import sql_parts as sql
from ratesieve.queries.common import (
    get_cleaning_policy,
    get_as_of_date,
    read_normalized_quotes,
    read_raw_quotes,
)
from ratesieve.schema import DATE, QUOTE_COLUMNS, QUOTE_KEY
from ratesieve.sources.inputs import read_input
from ratesieve.sources.scratch import resolve_job_folder


def _distribution_sql(group_exprs: str) -> str:
    return f"""
    SELECT *, observations / sum(observations) OVER () AS share,
        {sql.percent("observations", "sum(observations) OVER ()")} AS share_text
    FROM (SELECT {group_exprs}, count(*) AS observations FROM rate_quotes GROUP BY ALL)"""


def _balance_sql(group_expr: str) -> str:
    return f"""
    WITH counts AS (
        SELECT {group_expr}, count(*) AS observations, sum(count(*)) OVER () AS total,
            count(*) OVER () AS categories
        FROM rate_quotes GROUP BY 1)
    SELECT * EXCLUDE (total, categories), observations / total AS share,
        1 / categories AS mean_share, abs(share - mean_share) AS abs_deviation,
        {sql.percent("observations", "total")} AS share_text,
        {sql.percent("1", "categories")} AS mean_share_text,
        {sql.percent("abs(observations * categories - total)", "total * categories")}
            AS deviation_text
    FROM counts"""


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged quotes with nulls in required columns, along with those columns' names."""
    return profiling.find_rows_with_nulls(
        read_input(spark, data_dir, "staged_quotes"), QUOTE_COLUMNS
    )


_NULL_NAMES = ", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in QUOTE_COLUMNS)
NULL_AUDIT_SQL = f"""
SELECT *, concat_ws(',', {_NULL_NAMES}) AS null_columns FROM staged_quotes WHERE null_columns <> ''
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count, min and max of each staged quote column."""
    return profiling.column_profile(
        read_input(spark, data_dir, "staged_quotes"), QUOTE_COLUMNS
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count, min({name})::VARCHAR AS min_value,
        max({name})::VARCHAR AS max_value
    FROM staged_quotes""" for name in QUOTE_COLUMNS)


def top_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10% of the raw quotes in load order, for inspection."""
    return sampling.take_top_fraction(read_raw_quotes(spark, data_dir), Decimal("0.1"))


TOP_PERCENT_SQL = """
FROM rate_quotes QUALIFY row_number() OVER (ORDER BY id) <= (count(*) OVER () + 9) // 10
"""


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 1% sample, stratified by source and year, for manual review."""
    quotes_df = read_raw_quotes(spark, data_dir).withColumn(
        "stratum_year", year_of(DATE)
    )
    return sampling.stratified_sample(
        quotes_df, ["source_id", "stratum_year"], Decimal("0.01")
    )


def date_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range of each source."""
    return profiling.compute_date_range(read_raw_quotes(spark, data_dir), ["source_id"])


DATE_EXTENT_SQL = """
SELECT source_id, count(*) AS observations, min(rate_date) AS first_date,
    max(rate_date) AS last_date
FROM rate_quotes GROUP BY ALL
"""


def future_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes dated after the as-of date."""
    return profiling.future_rows(
        read_raw_quotes(spark, data_dir), get_as_of_date(spark)
    )


FUTURE_ROWS_SQL = """
SELECT *, (rate_date - DATE '2022-07-15')::INTEGER AS days_ahead
FROM rate_quotes WHERE days_ahead > 0
"""


def weekday_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes by day of week to detect weekend entries."""
    return profiling.compute_weekday_distribution(read_raw_quotes(spark, data_dir))


WEEKDAY_DISTRIBUTION_SQL = _distribution_sql(
    "dayofweek(rate_date)::INTEGER + 1 AS weekday_no, dayname(rate_date) AS weekday_name"
)


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes by currency to detect labels with too little data."""
    return profiling.compute_distribution(
        read_normalized_quotes(spark, data_dir), ["currency"]
    )


CATEGORY_DISTRIBUTION_SQL = _distribution_sql(f"{sql.LABEL} AS currency")


def year_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each year's share of quotes with a uniform distribution to detect sparse years."""
    return profiling.compute_share_balance(
        read_raw_quotes(spark, data_dir), [year_of(DATE).alias("rate_year")]
    )


YEAR_BALANCE_SQL = _balance_sql(f"{sql.YEAR} AS rate_year")


def month_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each calendar month's share of quotes with a uniform distribution."""
    month_col = month_name(DATE).alias("rate_month")
    return profiling.compute_share_balance(
        read_raw_quotes(spark, data_dir), [month_col]
    )


MONTH_BALANCE_SQL = _balance_sql("monthname(rate_date) AS rate_month")


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes by source and month for 2001, a year with sparse data."""
    return profiling.monthly_counts(
        read_raw_quotes(spark, data_dir), 2001, ["source_id"]
    )


MONTHLY_COUNTS_SQL = """
SELECT source_id, strftime(rate_date, '%Y-%m') AS year_month, count(*) AS observations
FROM rate_quotes WHERE year(rate_date) = 2001 GROUP BY ALL
"""


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct months and weeks with quotes, per source and year."""
    return profiling.compute_calendar_coverage(
        read_raw_quotes(spark, data_dir), ["source_id"]
    )


CALENDAR_COVERAGE_SQL = f"""
SELECT source_id, {sql.YEAR} AS rate_year, count(*) AS datapoints,
    count(DISTINCT month(rate_date)) AS observed_months,
    count(DISTINCT strftime(rate_date, '%U')) AS observed_weeks
FROM rate_quotes GROUP BY 1, 2
"""


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the total row count with the number of distinct quote keys."""
    return duplicates.duplicate_summary(
        read_normalized_quotes(spark, data_dir), QUOTE_KEY
    )


DUPLICATE_SUMMARY_SQL = f"""
SELECT 'Total' AS category, count(*) AS observations FROM rate_quotes
UNION ALL SELECT 'Distinct', count(*) FROM {sql.ALL_DAYS}
"""


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicates by source, currency and date, each with the id of the retained row."""
    keys_df = read_normalized_quotes(spark, data_dir).select("id", *QUOTE_KEY)
    return duplicates.surplus_rows(keys_df, QUOTE_KEY)


DUPLICATE_ROWS_SQL = f"""
SELECT id, {sql.KEY}, row_number() OVER copies AS row_num, first(id) OVER copies AS kept_id
FROM {sql.QUOTES} WINDOW copies AS (PARTITION BY {sql.KEY} ORDER BY id) QUALIFY row_num > 1
"""


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys with conflicting rates, where it matters which row is retained."""
    return duplicates.find_conflicting_duplicates(
        read_normalized_quotes(spark, data_dir), QUOTE_KEY
    )


CONFLICTING_DUPLICATES_SQL = f"""
SELECT {sql.KEY}, count(*) AS copies, count(DISTINCT ({sql.RATE_COLUMNS})) AS versions,
    min(id) AS kept_id, min(central_rate) AS min_central_rate, max(central_rate) AS max_central_rate
FROM {sql.QUOTES} GROUP BY ALL HAVING versions > 1
"""


def date_part_mismatches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an audit table of quotes whose year or month column does not match their date."""
    return jobs.write_date_audit(
        read_raw_quotes(spark, data_dir), resolve_job_folder(spark, "audit", output)
    )


DATE_PART_MISMATCHES_SQL = f"""
SELECT id, source_id, rate_date, currency, rate_year, {sql.YEAR} AS derived_year, rate_month,
    monthname(rate_date) AS derived_month
FROM rate_quotes WHERE NOT {sql.CONSISTENT}
"""


def consistency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes by whether their year and month columns match their date."""
    return profiling.summarize_consistency(read_raw_quotes(spark, data_dir))


CONSISTENCY_SUMMARY_SQL = f"""
SELECT if({sql.CONSISTENT}, 'Consistent', 'Inconsistent') AS category, count(*) AS observations
FROM rate_quotes GROUP BY ALL
"""


def source_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defects by type and source to show which sources need the most cleaning."""
    return quality.build_source_scorecard(
        read_raw_quotes(spark, data_dir), get_as_of_date(spark)
    )


SOURCE_QUALITY_SCORECARD_SQL = f"""
WITH tests AS (
    SELECT source_id, dayname(rate_date) = 'Sunday' AS sunday,
        rate_date > DATE '2022-07-15' AS future,
        starts_with(currency, ' ') OR ends_with(currency, ' ') AS padded,
        id > min(id) OVER (PARTITION BY source_id, {sql.LABEL}, rate_date) AS surplus,
        NOT {sql.CONSISTENT} AS inconsistent,
        buying_rate <= 0 OR central_rate NOT BETWEEN buying_rate AND selling_rate AS disordered
    FROM rate_quotes)
SELECT source_id, count(*) AS observations, count(*) FILTER (sunday) AS sunday_rows,
    count(*) FILTER (future) AS future_rows, count(*) FILTER (padded) AS padded_rows,
    count(*) FILTER (surplus) AS surplus_rows, count(*) FILTER (inconsistent) AS inconsistent_rows,
    count(*) FILTER (disordered) AS disordered_rows,
    count(*) FILTER (sunday OR future OR padded OR surplus OR inconsistent OR disordered)
        AS defective_rows,
    defective_rows / observations AS defect_share
FROM tests GROUP BY source_id
"""


def profile_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export weekday, currency, duplicate and consistency counts taken between cleaning steps."""
    output_dir = resolve_job_folder(spark, "profiles", output)
    return jobs.export_profiles(
        read_raw_quotes(spark, data_dir), get_cleaning_policy(spark), output_dir
    )


PROFILE_EXPORTS_SQL = f"""
WITH corrected AS (
    SELECT * REPLACE ({sql.CORRECT_LABEL} AS currency) FROM rate_quotes WHERE {sql.TRADING_DAY}),
kept AS (FROM corrected WHERE NOT {sql.SPARSE_CURRENCY}),
firsts AS {sql.first_per_key("kept")}
SELECT *, count(*) AS observations FROM (
    SELECT 'weekday' AS report, dayname(rate_date) AS category FROM rate_quotes
    UNION ALL SELECT 'currency', currency FROM corrected
    UNION ALL SELECT 'duplicates', 'Total' FROM kept
    UNION ALL SELECT 'duplicates', 'Distinct' FROM firsts
    UNION ALL SELECT 'consistency', if({sql.CONSISTENT}, 'Consistent', 'Inconsistent') FROM firsts)
GROUP BY ALL
"""
