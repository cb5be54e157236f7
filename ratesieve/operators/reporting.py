"""Aggregation of daily quotes into monthly averages and year-over-year changes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratesieve.functions.decimals import format_percent, ratio, truncated_mean
from ratesieve.operators.cleaning import with_year, with_year_and_month
from ratesieve.operators.groups import SmallGroupAggregator
from ratesieve.operators.statistics import build_summary_statistics, compute_medians
from ratesieve.schema import AVERAGE_TYPE, CENTRAL, DATE, RATES, SERIES


def monthly_averages(
    df: DataFrame,
    measures: Sequence[str] = RATES,
    series: Sequence[str] = SERIES,
    day: str = DATE,
) -> DataFrame:
    """Compute ``observations`` and ``avg_MEASURE`` (truncated to 6 places) per series and month."""
    grouped = with_year_and_month(df, day).groupBy(*series, "rate_year", "rate_month")
    return grouped.agg(
        F.count("*").alias("observations"),
        *[truncated_mean(measure).alias(f"avg_{measure}") for measure in measures],
    )


def in_snapshot_month(as_of: date, day: str = DATE) -> Column:
    """Check whether a date is in the month of ``as_of`` or in December of an earlier year."""
    year, month = F.year(day), F.month(day)
    return ((year < as_of.year) & (month == 12)) | (
        (year == as_of.year) & (month == as_of.month)
    )


def compute_year_end_snapshot(
    df: DataFrame,
    as_of: date,
    measures: Sequence[str] = RATES,
    series: Sequence[str] = SERIES,
    day: str = DATE,
) -> DataFrame:
    """Apply :func:`monthly_averages` to each year's snapshot month."""
    return monthly_averages(
        df.where(in_snapshot_month(as_of, day)), measures, series, day
    )


def yearly_change(
    snapshots_df: DataFrame, measure: str, series: Sequence[str] = SERIES
) -> DataFrame:
    """Add the relative change in a measure and its reciprocal since the previous snapshot.

    The previous snapshot (``previous_year``) may be several years earlier. Each change is returned
    as a numeric ``..._ratio`` and a ``..._rate`` percent string, and is null where undefined.
    """
    window = Window.partitionBy(*series).orderBy("rate_year")
    current = F.col(measure)
    previous = F.col("_previous")
    change = (current - previous, previous)
    # (1/current - 1/previous) / (1/previous), without rounding either reciprocal.
    inverse_change = (F.when(previous != 0, previous - current), current)
    lag_columns = {
        "previous_year": F.lag("rate_year").over(window),
        "_previous": F.lag(measure).over(window),
    }
    change_columns = {
        "change_ratio": ratio(*change),
        "change_rate": format_percent(*change),
        "inverse_change_ratio": ratio(*inverse_change),
        "inverse_change_rate": format_percent(*inverse_change),
    }
    return (
        snapshots_df.withColumns(lag_columns)
        .withColumns(change_columns)
        .drop("_previous")
    )


def compute_yearly_medians(
    daily_df: DataFrame,
    measure: str = CENTRAL,
    series: Sequence[str] = SERIES,
    day: str = DATE,
) -> DataFrame:
    """Compute the yearly median, mean, min, max and stddev from one row per series and day."""
    yearly_aggregator = SmallGroupAggregator([*series, "rate_year"])
    return yearly_aggregator.summarize(
        with_year(daily_df, day), build_summary_statistics(measure)
    ).select(
        *yearly_aggregator.by,
        F.col("observations").alias("datapoints"),
        F.col("median_rate").cast(AVERAGE_TYPE),
        "avg_rate",
        "min_rate",
        "max_rate",
        "standard_deviation",
    )


def median_growth(
    df: DataFrame,
    base_year: int,
    measure: str = CENTRAL,
    series: Sequence[str] = SERIES,
    day: str = DATE,
) -> DataFrame:
    """Compute each yearly median's ``growth`` since ``base_year``, with an ``always_rising`` flag.

    Series with no rows in the base year are excluded.
    """
    recent_df = with_year(df.where(F.col(day) >= date(base_year, 1, 1)), day)
    yearly_df = compute_medians(
        recent_df, [*series, "rate_year"], {"median_rate": measure}
    )

    cumulative_window = Window.partitionBy(*series).orderBy("rate_year")
    current = F.col("median_rate")
    base = F.col("_base")
    comparison_df = yearly_df.withColumns(
        {
            "_base": F.first(F.when(F.col("rate_year") == base_year, current)).over(
                cumulative_window
            ),
            "_rose": F.coalesce(
                current > F.lag(current).over(cumulative_window), F.lit(True)
            ),
        }
    )
    return comparison_df.where(base.isNotNull()).select(
        *series,
        "rate_year",
        current,
        ratio(current - base, base).alias("growth"),
        F.bool_and("_rose").over(cumulative_window).alias("always_rising"),
    )
