"""Queries that fit a model to the quotes."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ratesieve.models import regimes
from ratesieve.models.backtest import build_repair_trials, score_repairs
from ratesieve.models.comovement import find_comovement_groups
from ratesieve.models.error_scores import get_latest_verdicts, score_quotes
from ratesieve.models.forecast import write_forecasts
from ratesieve.models.levels import compute_monthly_levels
from ratesieve.models.rule_tuning import tune_outlier_rule
from ratesieve.models.trend import fit_trends
from ratesieve.operators.duplicates import deduplicate_daily
from ratesieve.queries import sql_parts as sql
from ratesieve.queries.common import (
    read_normalized_quotes,
    read_raw_quotes,
    read_daily_trading_quotes,
)
from ratesieve.sources.inputs import read_input
from ratesieve.sources.scratch import resolve_job_folder


def learned_error_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each quote's typo likelihood with a model trained on reviews before October 2022."""
    quotes = read_raw_quotes(spark, data_dir)
    reviews = read_input(spark, data_dir, "quote_reviews")
    return score_quotes(
        quotes, reviews, date(2022, 10, 1), resolve_job_folder(spark, "scores", output)
    )


def outlier_rule_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search 20 outlier rule settings against reviews and flag the best F1 per currency."""
    verdicts = get_latest_verdicts(
        read_input(spark, data_dir, "quote_reviews"), date.max
    )
    fence_factors = [Decimal(factor) for factor in ("0.5", "1", "1.5", "3")]
    min_distances = [Decimal(distance) for distance in ("0", "0.01", "0.1", "1", "2")]
    return tune_outlier_rule(
        read_raw_quotes(spark, data_dir), verdicts, fence_factors, min_distances
    )


def _quartiles_sql(rate: str) -> str:
    q1, q3 = (sql.wide(sql.quantile(rate, fraction)) for fraction in (0.25, 0.75))
    return f"{q1} AS {rate}_q1, {q3} AS {rate}_q3"


def _outside_sql(rate: str) -> str:
    q1, q3 = f"{rate}_q1", f"{rate}_q3"
    return f"greatest({q1} - {rate}, {rate} - {q3}) > fence_factor * ({q3} - {q1})"


OUTLIER_RULE_TUNING_SQL = f"""
WITH quartiles AS (
    SELECT source_id, currency, rate_year, {sql.map_rates(_quartiles_sql)}
    FROM {sql.YEARLY_QUOTES} GROUP BY ALL),
verdicts AS (
    SELECT quote_id AS id, last(is_error ORDER BY reviewed_at, review_id) AS is_error
    FROM quote_reviews WHERE is_error IS NOT NULL GROUP BY 1),
trials AS (
    SELECT *, ({sql.map_rates(_outside_sql, " OR ")})
        AND {sql.RATES_DISAGREE.replace(">= 3", ">= 3 * min_distance")} AS flagged
    FROM {sql.YEARLY_QUOTES} JOIN verdicts USING (id)
    JOIN quartiles USING (source_id, currency, rate_year),
        unnest([0.5, 1, 1.5, 3]::DECIMAL(4,2)[]) AS factors(fence_factor),
        unnest([0, 0.01, 0.1, 1, 2]::DECIMAL(18,4)[]) AS distances(min_distance)),
scores AS (
    SELECT currency, fence_factor, min_distance, count(*) FILTER (flagged AND is_error) AS caught,
        count(*) FILTER (flagged) - caught AS false_alarms,
        count(*) FILTER (is_error) - caught AS missed,
        2 * caught / greatest(2 * caught + false_alarms + missed, 1) AS f1
    FROM trials GROUP BY 1, 2, 3)
SELECT *, row_number() OVER (
    PARTITION BY currency ORDER BY f1 DESC, fence_factor DESC, min_distance DESC) = 1 AS is_best
FROM scores
"""


def repair_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three repair methods with a leave-one-out backtest on trusted quotes."""
    return score_repairs(
        build_repair_trials(read_daily_trading_quotes(spark, data_dir))
    )


REPAIR_BACKTEST_SQL = f"""
WITH days AS (
    SELECT *, {sql.to_millionths("central_rate")} // 100 AS actual,
        {sql.to_millionths(sql.neighbor_mean("central_rate"))} // 100 AS neighbor_mean
    FROM {sql.with_outlier_flags(sql.TRADING_DAYS)}),
trusted AS (
    SELECT *, lag(actual) OVER w AS carry_forward, lead(actual) OVER w AS later,
        rate_date - lag(rate_date) OVER w AS a, lead(rate_date) OVER w - rate_date AS b
    FROM days WHERE NOT is_outlier AND actual > 0
    WINDOW w AS (PARTITION BY source_id, currency ORDER BY rate_date)),
trials AS (
    SELECT *, (2 * (carry_forward * b + later * a) + a + b) // (2 * (a + b)) AS interpolation
    FROM trusted WHERE a + b IS NOT NULL),
errors AS (
    SELECT currency, method, abs(estimate - actual) / actual AS miss
    FROM (UNPIVOT trials ON neighbor_mean, carry_forward, interpolation
        INTO NAME method VALUE estimate))
SELECT currency, method, count(*) AS trials, avg(miss) AS mean_error,
    quantile_cont(miss, 0.5) AS median_error, quantile_cont(miss, 0.95) AS p95_error
FROM errors GROUP BY ALL
"""


def rate_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-linear trend to each series' full history to estimate annual appreciation."""
    return fit_trends(read_daily_trading_quotes(spark, data_dir))


RATE_TREND_FIT_SQL = f"""
WITH points AS (
    SELECT source_id, currency, ln(central_rate) AS y,
        (rate_date - min(rate_date) OVER (PARTITION BY source_id, currency)) / 365.25 AS x
    FROM {sql.TRADING_DAYS} WHERE central_rate > 0)
SELECT source_id, currency, count(*) AS observations,
    if(min(y) < max(y), regr_slope(y, x), 0) AS slope, regr_intercept(y, x) AS intercept,
    if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM points GROUP BY ALL HAVING observations >= 3
"""


def monthly_rate_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each series' monthly rate level for January to June 2022 from prior years."""
    monthly_levels = compute_monthly_levels(
        deduplicate_daily(read_normalized_quotes(spark, data_dir))
    )
    return write_forecasts(
        monthly_levels,
        2022,
        months=6,
        output=resolve_job_folder(spark, "forecast", output),
    )


def rate_regime_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series into regimes at persistent level shifts, such as devaluations."""
    return regimes.summarize_regimes(
        regimes.with_regimes(read_daily_trading_quotes(spark, data_dir))
    )


def regime_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers within each regime so that devaluations are not flagged."""
    quotes_with_regimes = regimes.with_regimes(
        read_daily_trading_quotes(spark, data_dir)
    )
    return regimes.find_regime_outliers(quotes_with_regimes.drop("shift_ratio"))


def currency_comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster series by monthly rate changes to reveal currency blocs and mislabeled series."""
    return find_comovement_groups(
        compute_monthly_levels(read_daily_trading_quotes(spark, data_dir))
    )
