"""Exact descriptive statistics for groups of any size. Nulls are ignored."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesieve.functions.decimals import truncated_mean
from ratesieve.functions.ranks import Quantile, median, quartiles
from ratesieve.functions.rates import total_integer_deviation
from ratesieve.operators.groups import GroupAggregator, compute_per_group, summarize
from ratesieve.schema import AVERAGE_TYPE


def build_summary_statistics(measure: str) -> dict[str, Quantile | Column]:
    """Build the summary statistics for one measure, keyed by output column name."""
    q1, q3 = quartiles(measure)
    # Rounding errors in merging partial aggregates can give constant values a nonzero deviation.
    is_constant = (F.count(measure) > 1) & (F.min(measure) == F.max(measure))
    return {
        "observations": F.count(measure),
        "min_rate": F.min(measure),
        "max_rate": F.max(measure),
        "avg_rate": truncated_mean(measure),
        "q1": q1,
        "median_rate": median(measure),
        "q3": q3,
        "standard_deviation": F.when(is_constant, 0.0).otherwise(
            F.stddev_samp(measure)
        ),
    }


def describe(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Compute count, range, mean, quartiles and sample standard deviation per group and measure."""
    stats_by_measure = {
        measure: build_summary_statistics(measure) for measure in measures
    }
    statistics = {
        f"{measure}_{name}": statistic
        for measure, measure_stats in stats_by_measure.items()
        for name, statistic in measure_stats.items()
    }
    wide_df = summarize(df, by, statistics)
    long_df = unpivot_statistics(
        wide_df, by, measures, list(stats_by_measure[measures[0]])
    )
    return long_df.withColumns(
        {q: F.col(q).cast("double") for q in ("q1", "median_rate", "q3")}
    )


def unpivot_statistics(
    wide_df: DataFrame, by: Sequence[str], measures: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Unpivot ``MEASURE_NAME`` columns into one row per measure with a column per name."""
    structs = [
        F.struct(
            F.lit(m).alias("measure"),
            *[F.col(f"{m}_{name}").alias(name) for name in names],
        )
        for m in measures
    ]
    return wide_df.select(*by, F.inline(F.array(*structs)))


def compute_medians(
    df: DataFrame, by: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Compute each group's size and medians. ``measures`` maps output names to input columns."""
    statistics = {name: median(measure) for name, measure in measures.items()}
    summary = summarize(df, by, {"observations": F.count("*"), **statistics})
    return summary.withColumns(
        {name: F.col(name).cast(AVERAGE_TYPE) for name in measures}
    )


def median_agreement(
    df: DataFrame, by: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Run :func:`compute_medians` and add ``minimum_distance``, which is 0 if the medians agree."""
    distance = total_integer_deviation(list(measures))
    return compute_medians(df, by, measures).withColumn("minimum_distance", distance)


def compute_absolute_deviations(
    df: DataFrame, by: Sequence[str], measure: str
) -> DataFrame:
    """Compute the mean absolute deviation and the median absolute deviation of each group."""

    def compute_deviations(subset: DataFrame, aggregator: GroupAggregator) -> DataFrame:
        center = F.col("_median").cast(AVERAGE_TYPE)
        # Only offsets from the exact median are cast to double, so the magnitude of the values
        # does not affect precision.
        mean_offset = (F.col("_total") - center * F.col("_count")).cast(
            "double"
        ) / F.col("_count")
        centered = aggregator.attach(
            subset,
            {
                "_median": median(measure),
                "_total": F.sum(measure),
                "_count": F.count(measure),
            },
            {"_center": center, "_mean_offset": mean_offset},
        )
        offset = F.col(measure) - F.col("_center")
        distances = centered.select(
            *by,
            F.abs(offset).alias("from_median"),
            F.abs(offset.cast("double") - F.col("_mean_offset")).alias("from_mean"),
        )
        return aggregator.summarize(
            distances,
            {
                "observations": F.count("from_median"),
                "mean_abs_deviation": F.avg("from_mean"),
                "median_abs_deviation": median("from_median"),
            },
        )

    deviations = compute_per_group(df.select(*by, measure), by, compute_deviations)
    return deviations.withColumn(
        "median_abs_deviation", F.col("median_abs_deviation").cast(AVERAGE_TYPE)
    )
