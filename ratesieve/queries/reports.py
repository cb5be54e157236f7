"""Single-currency reports, each of which cleans and repairs the raw quotes first."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesieve.functions.decimals import reciprocal
from ratesieve.plans import reports
from ratesieve.plans.stored_reports import repair_and_report
from ratesieve.queries import sql_parts as sql
from ratesieve.queries.common import (
    get_report_currency,
    get_as_of_date,
    read_raw_quotes,
)
from ratesieve.schema import SERIES_YEAR
from ratesieve.sources.scratch import resolve_job_folder

_SNAPSHOTS = sql.year_end_snapshots(sql.REPAIRED_DOLLAR_DAYS)
_INVERSE_CHANGE_RATE = sql.percent(
    "nullif(previous, 0) - avg_central_rate", "avg_central_rate"
)


def _load_report_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, str, date]:
    return (
        read_raw_quotes(spark, data_dir),
        get_report_currency(spark),
        get_as_of_date(spark),
    )


def dollar_monthly_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and export each source's monthly average dollar rates. This is the main report."""
    output_dir = resolve_job_folder(spark, "monthly-report", output)
    return reports.monthly_report(*_load_report_inputs(spark, data_dir), output_dir)


DOLLAR_MONTHLY_REPORT_SQL = f"""
SELECT * EXCLUDE (observations) FROM {sql.aggregate_monthly(sql.REPAIRED_DOLLAR_DAYS)}
"""


def dollar_yearly_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each source's year-end dollar rate."""
    return reports.build_change_report(*_load_report_inputs(spark, data_dir))


DOLLAR_YEARLY_CHANGE_REPORT_SQL = f"""
SELECT source_id, currency, rate_year, avg_central_rate,
    (avg_central_rate - previous) / nullif(previous, 0) AS change_ratio,
    {sql.percent("avg_central_rate - previous", "previous")} AS change_rate
FROM {_SNAPSHOTS}
"""


def dollar_inverse_change_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and export each source's yearly change in the dollar value of the home currency."""
    output_dir = resolve_job_folder(spark, "inverse-report", output)
    return reports.inverse_change_report(
        *_load_report_inputs(spark, data_dir), output_dir
    )


DOLLAR_INVERSE_CHANGE_REPORT_SQL = f"""
SELECT source_id, currency, rate_year, 1 / nullif(avg_central_rate, 0) AS inverse_rate,
    inverse_rate * nullif(previous, 0) - 1 AS change_ratio, {_INVERSE_CHANGE_RATE} AS change_rate
FROM {_SNAPSHOTS}
"""


def inverse_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inverse year-end dollar rate, exact to 31 decimals, and its yearly change."""
    return reports.compute_year_end_changes(
        *_load_report_inputs(spark, data_dir)
    ).select(
        *SERIES_YEAR,
        reciprocal(F.col("avg_central_rate")).alias("inverse_rate"),
        F.col("inverse_change_rate").alias("change_rate"),
    )


INVERSE_YEARLY_CHANGE_SQL = f"""
SELECT source_id, currency, rate_year,
    (({10**37} // nullif({sql.to_millionths("avg_central_rate")}, 0))::DECIMAL(38,0)
        * 0.{"1".zfill(31)})::DECIMAL(38,31) AS inverse_rate,
    {_INVERSE_CHANGE_RATE} AS change_rate
FROM {_SNAPSHOTS}
"""


def dollar_yearly_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly median and dispersion of each source's cleaned, repaired dollar rate."""
    return reports.build_median_report(*_load_report_inputs(spark, data_dir))


DOLLAR_YEARLY_MEDIANS_SQL = f"""
SELECT source_id, {sql.YEAR} AS rate_year, count(*) AS datapoints,
    {sql.median("central_rate")} AS median_rate, {sql.mean("central_rate")} AS avg_rate,
    min(central_rate) AS min_rate, max(central_rate) AS max_rate,
    stddev_samp(central_rate) AS standard_deviation
FROM {sql.REPAIRED_DOLLAR_DAYS} GROUP BY 1, 2
"""


def stored_table_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize repaired pound quotes as of September 2021 and export all reports from them."""
    currency = get_report_currency(spark, "POUND STERLING")
    as_of = get_as_of_date(spark, date(2021, 9, 15))
    output_dir = resolve_job_folder(spark, "reports", output)
    return repair_and_report(
        read_raw_quotes(spark, data_dir), currency, as_of, output_dir
    )


_POUND_DAYS = sql.first_per_key("""(
    SELECT * REPLACE ('POUND STERLING' AS currency) FROM rate_quotes
    WHERE contains(upper(rate_quotes.currency), 'POUND') AND dayname(rate_date) <> 'Sunday'
        AND year(rate_date) <> 2001 AND rate_date <= DATE '2021-09-15')""")
STORED_TABLE_REPORTS_SQL = f"""
WITH days AS (
    SELECT *,
        if(month(rate_date) = if(year(rate_date) = 2021, 9, 12), central_rate, NULL) AS closing
    FROM {sql.repaired(_POUND_DAYS)}),
years AS (
    SELECT source_id, currency, {sql.YEAR} AS rate_year, count(*) AS datapoints,
        {sql.median("central_rate")} AS median_rate, {sql.mean("closing")} AS snapshot_rate
    FROM days GROUP BY 1, 2, 3),
compared AS (
    SELECT *, nullif({sql.wide("lag(snapshot_rate IGNORE NULLS) OVER in_order")}, 0) AS previous
    FROM years WINDOW in_order AS (PARTITION BY source_id ORDER BY rate_year))
SELECT * EXCLUDE (previous), (snapshot_rate - previous) / previous AS change_ratio,
    (previous - snapshot_rate) / nullif(snapshot_rate, 0) AS inverse_change_ratio
FROM compared
"""
