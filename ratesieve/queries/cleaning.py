"""Quote cleaning queries: individual steps and the full pipeline."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesieve.operators import cleaning, quality
from ratesieve.operators.duplicates import keep_first
from ratesieve.plans import cleaning as jobs
from ratesieve.plans.staged_cleaning import run_cleaning
from ratesieve.queries import sql_parts as sql
from ratesieve.queries.common import (
    load_cleaning_inputs,
    get_cleaning_policy,
    get_as_of_date,
    read_raw_quotes,
)
from ratesieve.schema import DATE, QUOTE_KEY
from ratesieve.sources.scratch import resolve_job_folder

_MIN_SHARE = Decimal("0.01")
_DATE_PARTS = f"{sql.YEAR} AS rate_year, monthname(rate_date) AS rate_month"


def drop_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop quotes dated on a Sunday or after the as-of date."""
    return cleaning.drop_invalid_dates(
        read_raw_quotes(spark, data_dir), get_as_of_date(spark)
    )


DROP_INVALID_DATES_SQL = f"FROM rate_quotes WHERE {sql.TRADING_DAY}"


def trim_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim spaces from currency labels and convert them to uppercase."""
    return cleaning.normalize_labels(read_raw_quotes(spark, data_dir))


TRIM_LABELS_SQL = f"FROM {sql.QUOTES}"


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate quotes by source, currency and date, keeping the lowest id."""
    return keep_first(trim_labels(spark, data_dir), QUOTE_KEY, ["id"])


DEDUPLICATE_SQL = f"FROM {sql.ALL_DAYS}"


def repair_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute ``rate_year`` and ``rate_month`` from ``rate_date``."""
    return cleaning.repair_date_parts(read_raw_quotes(spark, data_dir))


REPAIR_DATE_PARTS_SQL = f"SELECT * REPLACE ({_DATE_PARTS}) FROM rate_quotes"


def drop_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop currencies that account for less than 1% of their source's quotes."""
    return cleaning.drop_rare(
        trim_labels(spark, data_dir), "currency", ["source_id"], _MIN_SHARE
    )


DROP_RARE_CATEGORIES_SQL = f"""
FROM {sql.QUOTES}
QUALIFY 100 * count(*) OVER (PARTITION BY source_id, currency)
    >= count(*) OVER (PARTITION BY source_id)
"""


def drop_sparse_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop years that account for less than 1% of their source's quotes."""
    quotes = read_raw_quotes(spark, data_dir).withColumn("true_year", F.year(DATE))
    return cleaning.drop_rare(quotes, "true_year", ["source_id"], _MIN_SHARE).drop(
        "true_year"
    )


DROP_SPARSE_YEARS_SQL = """
FROM rate_quotes
QUALIFY 100 * count(*) OVER (PARTITION BY source_id, year(rate_date))
    >= count(*) OVER (PARTITION BY source_id)
"""


def clean_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fix labels and date parts, drop invalid dates, sparse data and duplicates, and save."""
    folder = resolve_job_folder(spark, "clean", output)
    return jobs.write_clean_table(
        read_raw_quotes(spark, data_dir), get_cleaning_policy(spark), folder
    )


CLEAN_QUOTES_SQL = f"""
WITH corrected AS (
    SELECT * REPLACE ({sql.CORRECT_LABEL} AS currency, {_DATE_PARTS})
    FROM rate_quotes WHERE {sql.TRADING_DAY} AND year(rate_date) <> 2001)
FROM {sql.first_per_key("corrected")} WHERE NOT {sql.SPARSE_CURRENCY}
"""


def dropped_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each quote dropped during cleaning, with the rule that dropped it."""
    return quality.dropped_quotes(
        read_raw_quotes(spark, data_dir), get_cleaning_policy(spark)
    )


DROPPED_QUOTES_SQL = f"""
SELECT raw.id, {sql.KEY}, CASE
    WHEN rate_date > DATE '2022-07-15' THEN 'future_date'
    WHEN dayname(rate_date) = 'Sunday' THEN 'closed_weekday'
    WHEN year(rate_date) = 2001 THEN 'thin_year'
    WHEN {sql.SPARSE_CURRENCY} THEN 'thin_currency'
    ELSE 'duplicate' END AS reason, kept.id AS kept_id
FROM (SELECT * REPLACE ({sql.CORRECT_LABEL} AS currency) FROM rate_quotes) raw
LEFT JOIN ({CLEAN_QUOTES_SQL}) kept USING ({sql.KEY})
WHERE raw.id IS DISTINCT FROM kept.id
"""


def clean_and_repair_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean all quotes, repair report currency outliers and write the final working table."""
    folder = resolve_job_folder(spark, "repair", output)
    return jobs.write_repaired_table(*load_cleaning_inputs(spark, data_dir), folder)


CLEAN_AND_REPAIR_QUOTES_SQL = f"""
WITH cleaned AS ({CLEAN_QUOTES_SQL}), dollar AS (FROM cleaned WHERE currency = 'US DOLLAR')
FROM cleaned WHERE currency <> 'US DOLLAR'
UNION ALL SELECT * EXCLUDE (is_outlier) FROM {sql.repaired("dollar")}
"""


def resumable_cleaning_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run three of the six cleaning stages, resume the rest and return per-stage row counts."""
    folder = resolve_job_folder(spark, "staged-cleaning", output)
    run_cleaning(
        read_raw_quotes(spark, data_dir),
        get_cleaning_policy(spark),
        folder,
        stop_after=3,
    )
    return run_cleaning(
        read_raw_quotes(spark, data_dir), get_cleaning_policy(spark), folder
    )


RESUMABLE_CLEANING_RUN_SQL = f"""
WITH dated AS (
    SELECT * REPLACE ({sql.CORRECT_LABEL} AS currency), rate_quotes.currency AS written
    FROM rate_quotes WHERE {sql.TRADING_DAY}),
kept AS (FROM dated WHERE NOT {sql.SPARSE_CURRENCY}),
firsts AS {sql.first_per_key("kept")},
stages(stage_no, rows_out, rows_changed) AS (
    SELECT 0, count(*), 0 FROM rate_quotes
    UNION ALL SELECT 1, count(*), 0 FROM dated
    UNION ALL SELECT 2, count(*), count(*) FILTER (currency <> written) FROM dated
    UNION ALL SELECT 3, count(*), 0 FROM kept
    UNION ALL SELECT 4, count(*), 0 FROM firsts
    UNION ALL SELECT 5, count(*),
        count(*) FILTER (rate_year <> year(rate_date) OR rate_month <> monthname(rate_date))
        FROM firsts
    UNION ALL SELECT 6, count(*), 0 FROM firsts WHERE year(rate_date) <> 2001)
SELECT stage_no, lag(rows_out) OVER (ORDER BY stage_no) AS rows_in, rows_out, rows_changed
FROM stages QUALIFY rows_in IS NOT NULL
"""
