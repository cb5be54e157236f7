"""Outlier detection using per-group interquartile range (IQR) fences."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratesieve.functions.logic import any_of, evaluate_once
from ratesieve.functions.ranks import Quantile, quartiles
from ratesieve.functions.rates import deviates_from_mean, fences, is_outside_fences
from ratesieve.operators.groups import (
    GroupAggregator,
    SmallGroupAggregator,
    compute_per_group,
    summarize,
)
from ratesieve.operators.statistics import unpivot_statistics
from ratesieve.policy import ANY_RATE, IQR_MULTIPLE, OutlierRule
from ratesieve.schema import CENTRAL, DATE, SERIES


def compute_fences(
    df: DataFrame, by: Sequence[str], measure: str, iqr_multiple: Decimal = IQR_MULTIPLE
) -> DataFrame:
    """Compute the ``lower_fence`` and ``upper_fence`` of a measure for each group."""
    q1, q3 = quartiles(measure)
    lower, upper = fences(F.col("q1"), F.col("q3"), iqr_multiple)
    summary_df = summarize(df, by, {"q1": q1, "q3": q3})
    return summary_df.select(
        *by, lower.alias("lower_fence"), upper.alias("upper_fence")
    )


def fence_summary(
    df: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
    iqr_multiple: Decimal = IQR_MULTIPLE,
) -> DataFrame:
    """Compute both fences per group and measure, and count the values strictly beyond each."""
    aggregates = []
    for measure in measures:
        lower, upper = _get_fence_column_names(measure)
        aggregates += [
            F.first(lower).alias(f"{measure}_lower_fence"),
            F.first(upper).alias(f"{measure}_upper_fence"),
            F.count_if(F.col(measure) < F.col(lower)).alias(f"{measure}_rows_below"),
            F.count_if(F.col(measure) > F.col(upper)).alias(f"{measure}_rows_above"),
        ]

    def summarize_fences(
        subset_df: DataFrame, aggregator: GroupAggregator
    ) -> DataFrame:
        return (
            _with_fences(subset_df, aggregator, measures, iqr_multiple)
            .groupBy(*by)
            .agg(*aggregates)
        )

    wide_df = compute_per_group(df.select(*by, *measures), by, summarize_fences)
    statistic_names = ("lower_fence", "upper_fence", "rows_below", "rows_above")
    return unpivot_statistics(wide_df, by, measures, statistic_names)


def find_iqr_outliers(
    df: DataFrame, by: Sequence[str], measure: str, iqr_multiple: Decimal = IQR_MULTIPLE
) -> DataFrame:
    """Return rows outside their group's fences, with ``side`` set to ``low`` or ``high``."""
    lower, upper = _get_fence_column_names(measure)
    with_fences_df = compute_per_group(
        df,
        by,
        lambda subset_df, aggregator: _with_fences(
            subset_df, aggregator, [measure], iqr_multiple
        ),
    )
    side = F.when(F.col(measure) < F.col(lower), "low").otherwise("high")
    return with_fences_df.where(is_outside_fences(measure, lower, upper)).select(
        *df.columns, side.alias("side")
    )


def flag_outliers(
    daily_df: DataFrame,
    rule: OutlierRule = ANY_RATE,
    series: Sequence[str] = SERIES,
    day: str = DATE,
) -> DataFrame:
    """Add ``is_outlier``, and ``MEASURE_outside`` flags for tested measures beyond yearly fences.

    ``daily_df`` must have one row per series and day, so that a year has at most 366 rows.
    """
    yearly_aggregator = SmallGroupAggregator([*series, "_year"])
    with_fences_df = _with_fences(
        daily_df.withColumn("_year", F.year(day)),
        yearly_aggregator,
        rule.tested,
        rule.iqr_multiple,
    )
    flags = {
        f"{m}_outside": is_outside_fences(m, *_get_fence_column_names(m))
        for m in rule.tested
    }
    flagged_df = with_fences_df.select(
        *daily_df.columns, *[flag.alias(name) for name, flag in flags.items()]
    )
    is_outlier = any_of(map(F.col, flags)) & deviates_from_mean(
        rule.measures, rule.tolerance
    )
    return flagged_df.withColumn("is_outlier", F.coalesce(is_outlier, F.lit(False)))


def rolling_outliers(
    daily_df: DataFrame,
    history: int,
    measure: str = CENTRAL,
    rule: OutlierRule = ANY_RATE,
    series: Sequence[str] = SERIES,
    day: str = DATE,
) -> DataFrame:
    """Return rows outside their rolling fences whose measures also deviate from the row mean.

    Fences are computed over the preceding ``history`` rows; rows with less history are skipped.
    ``daily_df`` must have one row per series and day.
    """
    trailing_window = Window.partitionBy(*series).orderBy(day).rowsBetween(-history, -1)
    q1, q3 = (quartile.of_sorted("_history") for quartile in quartiles(measure))
    lower, upper = fences(
        F.col("_quartiles")[0], F.col("_quartiles")[1], rule.iqr_multiple
    )
    return (
        daily_df.withColumn("_history", F.collect_list(measure).over(trailing_window))
        .where(
            (F.size("_history") == history)
            & deviates_from_mean(rule.measures, rule.tolerance)
        )
        .withColumn("_history", F.sort_array("_history"))
        .withColumn("_quartiles", evaluate_once(F.array(q1, q3)))
        .select(
            *daily_df.columns, lower.alias("lower_fence"), upper.alias("upper_fence")
        )
        .where(is_outside_fences(measure))
    )


def _get_fence_column_names(measure: str) -> tuple[str, str]:
    return f"_lower_{measure}", f"_upper_{measure}"


def _with_fences(
    df: DataFrame,
    aggregator: GroupAggregator,
    measures: Sequence[str],
    iqr_multiple: Decimal,
) -> DataFrame:
    statistics: dict[str, Quantile] = {}
    fence_columns: dict[str, Column] = {}
    for measure in measures:
        q1, q3 = f"_q1_{measure}", f"_q3_{measure}"
        statistics[q1], statistics[q3] = quartiles(measure)
        fence_columns.update(
            zip(
                _get_fence_column_names(measure),
                fences(F.col(q1), F.col(q3), iqr_multiple),
            )
        )
    return aggregator.attach(df, statistics, fence_columns).drop(*statistics)
