"""Exact cross-source statistics, where every group is expected to be very large."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesieve.functions.decimals import truncated_mean_from_total, ratio
from ratesieve.functions.ranks import Quantile, discrete_quantile, median, quartiles
from ratesieve.functions.rates import fences, is_outside_fences
from ratesieve.operators.duplicates import keep_first
from ratesieve.operators.groups import LargeGroupAggregator, SmallGroupAggregator
from ratesieve.operators.selection import select_quantiles
from ratesieve.operators.skew import dispatch_by_group_size
from ratesieve.schema import AVERAGE_TYPE, CENTRAL, DATE, QUOTE_KEY, RATE_TYPE, SERIES
from ratesieve.sources.scratch import materialize


def rank_medians(df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Compute each group's median, min and max, plus the result of a common off-by-one formula.

    ``median_as_written`` is the value at 1-based position ``(n - 1) // 2``, or null for fewer
    than three values. Use it to reconcile medians that were computed with that formula.
    """
    quantiles = {
        "median_rate": median(measure),
        "median_as_written": Quantile(measure, "({n} - 1) div 2"),
        "min_rate": discrete_quantile(measure, "0"),
        "max_rate": discrete_quantile(measure, "1"),
    }
    types = {**dict.fromkeys(quantiles, RATE_TYPE), "median_rate": AVERAGE_TYPE}
    summary_df = select_quantiles(df, by, quantiles, count_as="datapoints")
    return summary_df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in types.items()}
    )


def with_both_medians(df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Add the group's continuous (interpolated) and discrete medians to every row."""
    return LargeGroupAggregator(by).attach(
        df,
        {
            "continuous_median": median(measure),
            "discrete_median": discrete_quantile(measure, "0.5"),
        },
        {
            "continuous_median": F.col("continuous_median").cast(AVERAGE_TYPE),
            "discrete_median": F.col("discrete_median").cast(RATE_TYPE),
        },
    )


def compute_box_plot_stats(df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Compute each group's quartiles, whiskers and count of values outside the IQR fences."""
    q1, q3 = quartiles(measure)
    quantiles = {"q1": q1, "median_rate": median(measure), "q3": q3}
    lower, upper = fences(F.col("q1"), F.col("q3"))
    with_fences_df = LargeGroupAggregator(by).attach(
        df, quantiles, {"lower_fence": lower, "upper_fence": upper}
    )
    inlier_value = F.when(~F.col("_outside"), F.col(measure))
    grouped = with_fences_df.withColumn("_outside", is_outside_fences(measure)).groupBy(
        *by
    )
    return grouped.agg(
        F.count(measure).alias("observations"),
        *[F.first(name).cast(AVERAGE_TYPE).alias(name) for name in quantiles],
        F.min(inlier_value).alias("low_whisker"),
        F.max(inlier_value).alias("high_whisker"),
        F.count_if("_outside").alias("rows_outside"),
    )


def consensus_deviations(
    quotes: DataFrame, min_sources: int, max_deviation: Decimal
) -> DataFrame:
    """Return quotes whose relative deviation from the daily median exceeds ``max_deviation``.

    The median is taken across sources, deduplicated to the lowest id per source, currency and day.
    Days with fewer than ``min_sources`` sources or a non-positive median are skipped.
    """
    group_keys = ["currency", DATE]
    statistics = {"consensus_rate": median(CENTRAL), "sources": F.count("*")}
    casts = {"consensus_rate": F.col("consensus_rate").cast(AVERAGE_TYPE)}

    def process_small_groups(small_df: DataFrame) -> DataFrame:
        deduped_df = keep_first(
            small_df.repartition(*group_keys), [*group_keys, "source_id"], ["id"]
        )
        return SmallGroupAggregator(group_keys).attach(deduped_df, statistics, casts)

    def process_large_groups(large_df: DataFrame) -> DataFrame:
        deduped_df = materialize(keep_first(large_df, QUOTE_KEY, ["id"]))
        return LargeGroupAggregator(group_keys).attach(deduped_df, statistics, casts)

    columns = ["id", *QUOTE_KEY, CENTRAL]
    consensus_df = dispatch_by_group_size(
        quotes.select(*columns), group_keys, process_small_groups, process_large_groups
    )
    consensus = F.col("consensus_rate")
    difference = F.col(CENTRAL) - consensus
    return consensus_df.where(
        (F.col("sources") >= min_sources)
        & (consensus > 0)
        & (F.abs(difference) > consensus * F.lit(max_deviation))
    ).select(*columns, *statistics, ratio(difference, consensus).alias("deviation"))


def period_rollup(daily_df: DataFrame, measure: str = CENTRAL) -> DataFrame:
    """Roll up each currency's quote and source counts, range and mean by month, year and ``all``.

    ``daily_df`` must have one row per series and day. Each series is first aggregated within its
    partition, so counting series afterwards gives the distinct source count.
    """
    monthly_df = daily_df.groupBy(*SERIES, F.trunc(DATE, "month").alias("month")).agg(
        F.count(measure).alias("observations"),
        F.min(measure).alias("min_rate"),
        F.max(measure).alias("max_rate"),
        F.sum(measure).alias("total"),
    )
    rollup_aggregates = (
        F.sum("observations").alias("observations"),
        F.min("min_rate").alias("min_rate"),
        F.max("max_rate").alias("max_rate"),
        F.sum("total").alias("total"),
    )
    labels = [
        F.date_format("month", "yyyy-MM"),
        F.date_format("month", "yyyy"),
        F.lit("all"),
    ]
    periods_df = (
        monthly_df.withColumn("period_label", F.explode(F.array(*labels)))
        .groupBy(*SERIES, "period_label")
        .agg(*rollup_aggregates)
        .groupBy("currency", "period_label")
        .agg(F.count("*").alias("sources"), *rollup_aggregates)
    )
    mean = truncated_mean_from_total(F.col("total"), F.col("observations")).alias(
        "avg_rate"
    )
    return periods_df.select(
        "currency",
        "period_label",
        "observations",
        "sources",
        "min_rate",
        "max_rate",
        mean,
    )
