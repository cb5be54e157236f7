"""Queries that detect outlier quotes and repair them by imputing from neighboring rows."""

from pyspark.sql import DataFrame, SparkSession

from ratesieve.functions.rates import deviates_from_mean
from ratesieve.operators import outliers, repair, typos
from ratesieve.operators.cleaning import clean_currency
from ratesieve.operators.duplicates import deduplicate_daily
from ratesieve.operators.repeated_repair import repair_iteratively
from ratesieve.plans.cleaning import collect_outliers
from ratesieve.policy import CENTRAL_RATE_ONLY
from ratesieve.queries import sql_parts as sql
from ratesieve.queries.common import (
    load_cleaning_inputs,
    read_normalized_quotes,
    read_quotes_with_year,
    read_daily_trading_quotes,
)
from ratesieve.schema import CENTRAL, DATE, QUOTE_KEY, RATES, SERIES_YEAR
from ratesieve.sources.scratch import resolve_job_folder


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences per series, year and rate, and count the quotes outside them."""
    return outliers.fence_summary(
        read_quotes_with_year(spark, data_dir), SERIES_YEAR, RATES
    )


IQR_FENCES_SQL = f"""
WITH yearly AS (
    SELECT source_id, currency, rate_year, measure, {sql.fences("rate")}
    FROM {sql.YEARLY_VALUES} GROUP BY ALL)
SELECT yearly.*, count(*) FILTER (rate < lower_fence) AS rows_below,
    count(*) FILTER (rate > upper_fence) AS rows_above
FROM yearly JOIN {sql.YEARLY_VALUES} USING (source_id, currency, rate_year, measure) GROUP BY ALL
"""


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find central rates outside their yearly IQR fences, distinguishing typos from real moves."""
    outliers_df = outliers.find_iqr_outliers(
        read_quotes_with_year(spark, data_dir), SERIES_YEAR, CENTRAL
    )
    return outliers_df.drop("rate_year").withColumn("is_outlier", deviates_from_mean())


IQR_OUTLIERS_SQL = f"""
SELECT id, {sql.KEY}, {sql.RATE_COLUMNS}, if(central_rate < lower_fence, 'low', 'high') AS side,
    {sql.RATES_DISAGREE} AS is_outlier
FROM {sql.YEARLY_QUOTES} JOIN {sql.CENTRAL_FENCES} USING (source_id, currency, rate_year)
WHERE central_rate NOT BETWEEN lower_fence AND upper_fence
"""


def outliers_all_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per outlier across all series, flagging the rates outside their IQR fences."""
    flagged_df = outliers.flag_outliers(
        deduplicate_daily(read_normalized_quotes(spark, data_dir))
    )
    return flagged_df.where("is_outlier").drop("is_outlier")


OUTLIERS_ALL_MEASURES_SQL = f"""
SELECT id, {sql.KEY}, {sql.RATE_COLUMNS}, {sql.map_rates(lambda rate: f"{rate}_outside")}
FROM {sql.with_outlier_flags(sql.ALL_DAYS)} WHERE is_outlier
"""


def collect_dollar_outliers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the outlier dollar quotes to a table, in one pass per rate column."""
    rate_columns = ["central_rate", "buying_rate", "selling_rate"]
    output_dir = resolve_job_folder(spark, "outliers", output)
    return collect_outliers(
        *load_cleaning_inputs(spark, data_dir), rate_columns, output_dir
    )


COLLECT_DOLLAR_OUTLIERS_SQL = f"""
SELECT source_id, row_number() OVER (PARTITION BY source_id ORDER BY rate_date DESC) AS view_id,
    rate_date, {sql.RATE_COLUMNS}, CASE
        WHEN central_rate_outside THEN 'central_rate'
        WHEN buying_rate_outside THEN 'buying_rate'
        ELSE 'selling_rate' END AS found_by
FROM {sql.with_outlier_flags(sql.DOLLAR_DAYS)} QUALIFY is_outlier
"""


def rolling_fence_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers by the IQR fences of the prior 20 quotes, which a devaluation cannot widen."""
    outliers_df = outliers.rolling_outliers(
        read_daily_trading_quotes(spark, data_dir), history=20
    )
    return outliers_df.select("id", *QUOTE_KEY, CENTRAL, "lower_fence", "upper_fence")


ROLLING_FENCE_OUTLIERS_SQL = f"""
SELECT id, {sql.KEY}, central_rate, {sql.fences("central_rate", over="OVER history")}
FROM {sql.TRADING_DAYS}
WINDOW history AS (
    PARTITION BY source_id, currency ORDER BY rate_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER history = 20 AND central_rate NOT BETWEEN lower_fence AND upper_fence
    AND {sql.RATES_DISAGREE}
"""


def neighbor_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the outliers in every series with the mean of the previous and next quotes."""
    return repair.repair_outliers(
        deduplicate_daily(read_normalized_quotes(spark, data_dir))
    )


NEIGHBOR_REPAIR_SQL = f"""
SELECT id, {sql.KEY}, {sql.RATE_COLUMNS}, is_outlier FROM {sql.repaired(sql.ALL_DAYS)}
"""


def repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlier with its proposed replacement rates, for approval."""
    return repair.propose_repairs(
        deduplicate_daily(read_normalized_quotes(spark, data_dir))
    )


REPAIR_CANDIDATES_SQL = f"""
SELECT id, {sql.KEY}, {sql.RATE_COLUMNS},
    {sql.map_rates(lambda rate: f"{sql.neighbor_mean(rate)} AS new_{rate}")}
FROM {sql.with_outlier_flags(sql.ALL_DAYS)} QUALIFY is_outlier
"""


def typo_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct quotes with a wrong sign, a misplaced decimal point or swapped rates."""
    return typos.correct_typos(
        deduplicate_daily(read_normalized_quotes(spark, data_dir))
    )


TYPO_CORRECTIONS_SQL = f"""
WITH levels AS (
    SELECT *, [abs(rate) FOR rate IN [{sql.RATE_COLUMNS}]] AS unsigned,
        {sql.wide("quantile_disc(abs(central_rate), 0.5) OVER around")} AS typical
    FROM {sql.ALL_DAYS} WINDOW around AS (
        PARTITION BY source_id, currency ORDER BY rate_date
        ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)),
ticks AS (
    SELECT *, [({sql.wide("rate")} * 10000)::HUGEINT FOR rate IN unsigned] AS ticks,
        [('1' || repeat('0', places))::HUGEINT FOR places IN range(1, 19)] AS powers
    FROM levels WHERE typical > 0),
options AS (
    SELECT *, [
        option::DECIMAL(28,0) * 0.0001 FOR option IN flatten([
            [own] || [own * p FOR p IN powers] || [(own + p // 2) // p FOR p IN powers]
            FOR own IN ticks])
        IF 5 * option >= (typical * 40000)::HUGEINT AND 4 * option <= (typical * 50000)::HUGEINT
    ] AS moved FROM ticks),
corrected AS (SELECT *, try_cast(list_sort(moved) AS DECIMAL(18,4)[]) AS rates FROM options)
SELECT id, {sql.KEY}, {sql.RATE_COLUMNS}, rates[1] AS new_buying_rate, rates[2] AS new_central_rate,
    rates[3] AS new_selling_rate, concat_ws(',', if(least({sql.RATE_COLUMNS}) < 0, 'sign', NULL),
        if(moved <> unsigned, 'point', NULL), if(moved <> rates, 'order', NULL)) AS slips
FROM corrected WHERE slips <> '' AND {sql.wide("rates[3]")} <= {sql.wide("rates[1]")} * 1.05
"""


def neighbor_repair_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dollar quotes using the legacy rule, to reconcile figures published under it.

    Only the central rate is tested, and at either end of a series the central rate is the fallback
    for the selling rate's missing neighbor. Returns only the repaired quotes.
    """
    daily_df = clean_currency(*load_cleaning_inputs(spark, data_dir))
    flagged_df = outliers.flag_outliers(
        daily_df.select("id", *QUOTE_KEY, *RATES), CENTRAL_RATE_ONLY
    )
    repaired_df = repair.impute_from_neighbors(
        flagged_df, stand_ins={"selling_rate": CENTRAL}
    )
    return repaired_df.where("is_outlier").select(
        "id", "source_id", DATE, *RATES, "at_edge"
    )


NEIGHBOR_REPAIR_AS_WRITTEN_SQL = f"""
SELECT id, source_id, rate_date, {sql.neighbor_mean("buying_rate")} AS buying_rate,
    {sql.neighbor_mean("central_rate")} AS central_rate,
    {sql.neighbor_mean("selling_rate", stand_in="central_rate")} AS selling_rate,
    rate_date IN (min(rate_date) OVER history, max(rate_date) OVER history) AS at_edge
FROM (SELECT *, {sql.RATES_DISAGREE} AS disagrees FROM {sql.with_outlier_flags(sql.DOLLAR_DAYS)})
WINDOW history AS (PARTITION BY source_id) QUALIFY central_rate_outside AND disagrees
"""


def repeated_neighbor_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair every series in up to five passes, as one pass only partly fixes adjacent outliers."""
    return repair_iteratively(
        deduplicate_daily(read_normalized_quotes(spark, data_dir)), passes=5
    )


_REPAIR_PASSES = "".join(f""",
    after_{iteration} AS MATERIALIZED (
        SELECT id, {sql.KEY}, {sql.RATE_COLUMNS},
            times_changed + (earlier <> [{sql.RATE_COLUMNS}])::INTEGER AS times_changed
        FROM {sql.repaired(f"(SELECT *, [{sql.RATE_COLUMNS}] AS earlier FROM after_{iteration - 1})")})
    """ for iteration in range(1, 6))
REPEATED_NEIGHBOR_REPAIR_SQL = f"""
WITH after_0 AS (SELECT *, 0 AS times_changed FROM {sql.ALL_DAYS}) {_REPAIR_PASSES} FROM after_5
"""


def repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly averages before and after repair, to review the impact before applying it."""
    return repair.repair_impact(
        deduplicate_daily(read_normalized_quotes(spark, data_dir)).drop("id")
    )


REPAIR_IMPACT_SQL = f"""
SELECT source_id, currency, {sql.YEAR} AS rate_year, {sql.MONTH} AS rate_month,
    count(*) AS observations, count(*) FILTER (is_outlier) AS outliers,
    {sql.mean("unrepaired")} AS avg_before, {sql.mean("central_rate")} AS avg_after
FROM {sql.repaired(f"(SELECT *, central_rate AS unrepaired FROM {sql.ALL_DAYS})")}
GROUP BY 1, 2, 3, 4 HAVING outliers > 0
"""
