"""Queries that aggregate quotes across all sources."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ratesieve.operators import estimates, market
from ratesieve.queries import sql_parts as sql
from ratesieve.queries.common import (
    read_normalized_quotes,
    read_quotes_with_year,
    read_daily_trading_quotes,
    read_trading_quotes,
)
from ratesieve.schema import CENTRAL, QUOTE_KEY, RATES, SERIES

_CURRENCY_YEAR = ("currency", "rate_year")


def rank_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median per currency and year, plus an off-by-one variant to compare."""
    return market.rank_medians(
        read_quotes_with_year(spark, data_dir), _CURRENCY_YEAR, CENTRAL
    )


RANK_MEDIAN_SQL = f"""
SELECT currency, rate_year, count(*) AS datapoints, {sql.median("central_rate")} AS median_rate,
    list_sort(list(central_rate))[(count(*) - 1) // 2] AS median_as_written,
    min(central_rate) AS min_rate, max(central_rate) AS max_rate
FROM {sql.YEARLY_QUOTES} GROUP BY ALL
"""


def percentile_cont_vs_disc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the currency's continuous (interpolated) and discrete medians to each quote."""
    quotes = read_normalized_quotes(spark, data_dir).select("id", "currency", CENTRAL)
    return market.with_both_medians(quotes, ["currency"], CENTRAL)


PERCENTILE_CONT_VS_DISC_SQL = f"""
SELECT id, currency, central_rate, continuous_median, discrete_median
FROM {sql.QUOTES} JOIN (
    SELECT currency, {sql.median("central_rate")} AS continuous_median,
        quantile_disc(central_rate, 0.5) AS discrete_median
    FROM {sql.QUOTES} GROUP BY ALL) USING (currency)
"""


def box_plot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics per currency and year."""
    return market.compute_box_plot_stats(
        read_quotes_with_year(spark, data_dir), _CURRENCY_YEAR, CENTRAL
    )


BOX_PLOT_SUMMARY_SQL = f"""
WITH boxes AS (
    SELECT currency, rate_year, count(*) AS observations,
        {sql.quantile("central_rate", 0.25)}::DECIMAL(20,6) AS q1,
        {sql.median("central_rate")} AS median_rate,
        {sql.quantile("central_rate", 0.75)}::DECIMAL(20,6) AS q3, {sql.fences("central_rate")}
    FROM {sql.YEARLY_QUOTES} GROUP BY ALL)
SELECT boxes.* EXCLUDE (lower_fence, upper_fence),
    min(central_rate) FILTER (central_rate >= lower_fence) AS low_whisker,
    max(central_rate) FILTER (central_rate <= upper_fence) AS high_whisker,
    count(*) FILTER (central_rate NOT BETWEEN lower_fence AND upper_fence) AS rows_outside
FROM boxes JOIN {sql.YEARLY_QUOTES} USING (currency, rate_year) GROUP BY ALL
"""


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each currency's statistics by month, by year and overall for drill-down."""
    return market.period_rollup(read_daily_trading_quotes(spark, data_dir))


PERIOD_ROLLUP_SQL = f"""
SELECT currency, period_label, count(*) AS observations, count(DISTINCT source_id) AS sources,
    min(central_rate) AS min_rate, max(central_rate) AS max_rate,
    {sql.mean("central_rate")} AS avg_rate
FROM (
    SELECT *, unnest([strftime(rate_date, '%Y-%m'), strftime(rate_date, '%Y'), 'all'])
        AS period_label
    FROM {sql.TRADING_DAYS})
GROUP BY ALL
"""


def consensus_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List quotes that deviate by more than 10% from the daily median across sources."""
    quotes = read_trading_quotes(spark, data_dir)
    return market.consensus_deviations(
        quotes, min_sources=3, max_deviation=Decimal("0.1")
    )


CONSENSUS_DEVIATIONS_SQL = f"""
WITH days AS {sql.TRADING_DAYS},
consensus AS (
    SELECT currency, rate_date, {sql.median("central_rate")} AS consensus_rate, count(*) AS sources
    FROM days GROUP BY ALL HAVING sources >= 3 AND consensus_rate > 0)
SELECT id, {sql.KEY}, central_rate, consensus_rate, sources,
    (central_rate - consensus_rate) / consensus_rate AS deviation
FROM days JOIN consensus USING (currency, rate_date)
WHERE 10 * abs(central_rate - consensus_rate) > consensus_rate
"""


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rate column's quartiles per currency over all dates in a single scan."""
    return estimates.approx_quartiles(
        read_normalized_quotes(spark, data_dir), ["currency"], RATES
    )


def approx_outlier_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for currencies and years with many outliers using approximate IQR fences."""
    return estimates.approx_outlier_screen(
        read_quotes_with_year(spark, data_dir), _CURRENCY_YEAR, CENTRAL
    )


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct labels, series and daily quotes per year."""
    key_cols_by_metric = {
        "distinct_labels": ["currency"],
        "distinct_series": SERIES,
        "distinct_quotes": QUOTE_KEY,
    }
    return estimates.approx_distinct_counts(
        read_quotes_with_year(spark, data_dir), ["rate_year"], key_cols_by_metric
    )
