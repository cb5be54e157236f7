"""Queries that compute yearly statistics per series over all rows, including duplicates."""

from pyspark.sql import DataFrame, SparkSession

from ratesieve.operators import reporting, statistics, trimming
from ratesieve.queries import sql_parts as sql
from ratesieve.queries.common import read_normalized_quotes, read_quotes_with_year
from ratesieve.schema import CENTRAL, RATES, SERIES_YEAR


def descriptive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly count, range, mean, quartiles and standard deviation of each rate."""
    return statistics.describe(
        read_quotes_with_year(spark, data_dir), SERIES_YEAR, RATES
    )


DESCRIPTIVE_STATS_SQL = f"""
SELECT source_id, currency, rate_year, measure, count(*) AS observations, min(rate) AS min_rate,
    max(rate) AS max_rate, {sql.mean("rate")} AS avg_rate,
    {sql.quantile("rate", 0.25)}::DOUBLE AS q1, {sql.median("rate")}::DOUBLE AS median_rate,
    {sql.quantile("rate", 0.75)}::DOUBLE AS q3, stddev_samp(rate) AS standard_deviation
FROM {sql.YEARLY_VALUES} GROUP BY ALL
"""


def median_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the yearly medians of the three rates agree, as the outlier rule assumes."""
    median_columns = dict(zip(("mid_buy", "mid_central", "mid_sell"), RATES))
    return statistics.median_agreement(
        read_quotes_with_year(spark, data_dir), SERIES_YEAR, median_columns
    )


MEDIAN_AGREEMENT_SQL = f"""
WITH medians AS (
    SELECT source_id, currency, rate_year, count(*) AS observations,
        {sql.median("buying_rate")} AS mid_buy, {sql.median("central_rate")} AS mid_central,
        {sql.median("selling_rate")} AS mid_sell
    FROM {sql.YEARLY_QUOTES} GROUP BY ALL)
SELECT * EXCLUDE (mids),
    list_sum([abs(3 * mid - list_sum(mids)) // 3000000 FOR mid IN mids])::BIGINT AS minimum_distance
FROM (
    SELECT *, [{sql.to_millionths("mid")} FOR mid IN [mid_buy, mid_central, mid_sell]] AS mids
    FROM medians)
"""


def median_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth of each yearly median since 2014, and whether it increased every year."""
    return reporting.median_growth(
        read_normalized_quotes(spark, data_dir), base_year=2014
    )


MEDIAN_GROWTH_SQL = f"""
WITH medians AS (
    SELECT source_id, currency, rate_year, {sql.median("central_rate")} AS median_rate
    FROM {sql.YEARLY_QUOTES} WHERE rate_year >= 2014 GROUP BY ALL),
bases AS (SELECT source_id, currency, median_rate AS base FROM medians WHERE rate_year = 2014),
paths AS (
    SELECT *, list(median_rate) OVER (PARTITION BY source_id, currency ORDER BY rate_year) AS path
    FROM medians JOIN bases USING (source_id, currency))
SELECT * EXCLUDE (base, path), (median_rate - base) / nullif(base, 0) AS growth,
    path = list_sort(list_distinct(path)) AS always_rising
FROM paths
"""


def mean_absolute_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly mean and median absolute deviations, which are less sensitive to outliers."""
    return statistics.compute_absolute_deviations(
        read_quotes_with_year(spark, data_dir), SERIES_YEAR, CENTRAL
    )


MEAN_ABSOLUTE_DEVIATION_SQL = f"""
WITH centers AS (
    SELECT source_id, currency, rate_year, count(*) AS n, sum(central_rate) AS total,
        {sql.median("central_rate")} AS middle
    FROM {sql.YEARLY_QUOTES} GROUP BY ALL)
SELECT source_id, currency, rate_year, count(*) AS observations,
    avg(abs(n * {sql.wide("central_rate")} - total) / n) AS mean_abs_deviation,
    {sql.median("abs(central_rate - middle)")} AS median_abs_deviation
FROM {sql.YEARLY_QUOTES} JOIN centers USING (source_id, currency, rate_year) GROUP BY ALL
"""


def trim_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's typical range by iteratively trimming IQR outliers, in up to ten passes."""
    quotes_df = read_quotes_with_year(spark, data_dir)
    return trimming.trim_until_stable(quotes_df, SERIES_YEAR, CENTRAL, max_passes=10)


_TRIMMING_PASSES = "".join(f""",
    after_{iteration} AS MATERIALIZED (
        SELECT * EXCLUDE (lower_fence, upper_fence) REPLACE (
            if(gone = 0 AND rate NOT BETWEEN lower_fence AND upper_fence, {iteration}, gone) AS gone)
        FROM after_{iteration - 1} JOIN (
            SELECT source_id, currency, rate_year, {sql.fences("rate")}
            FROM after_{iteration - 1} WHERE gone = 0 GROUP BY ALL
        ) USING (source_id, currency, rate_year))""" for iteration in range(1, 11))
TRIM_UNTIL_STABLE_SQL = f"""
WITH after_0 AS (
    SELECT source_id, currency, rate_year, central_rate AS rate, 0 AS gone FROM {sql.YEARLY_QUOTES})
{_TRIMMING_PASSES}
SELECT source_id, currency, rate_year, count(*) AS observations, count(left_over) AS kept,
    max(gone) AS rounds, min(left_over) AS min_rate, max(left_over) AS max_rate,
    {sql.mean("left_over")} AS avg_rate
FROM (SELECT *, if(gone = 0, rate, NULL) AS left_over FROM after_10) GROUP BY ALL
"""
