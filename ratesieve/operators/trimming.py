"""Iterative outlier trimming with IQR fences, so that large errors cannot mask small ones."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesieve.functions.decimals import truncated_mean_from_total, truncated_array_mean
from ratesieve.functions.ranks import quartiles
from ratesieve.functions.rates import fences, is_outside_fences
from ratesieve.operators.selection import select_quantiles
from ratesieve.operators.skew import Lookup, dispatch_by_group_size
from ratesieve.sources.scratch import iterate, materialize


def trim_until_stable(
    rows: DataFrame, by: Sequence[str], measure: str, max_passes: int
) -> DataFrame:
    """Trim each group until nothing is outside its recomputed fences, at most ``max_passes`` times.

    Returns, per group, the number of ``observations``, the number of values ``kept``, the number
    of passes that removed a value (``rounds``), and the min, max and mean of the remaining values.
    """
    return dispatch_by_group_size(
        rows.select(*by, measure).where(F.col(measure).isNotNull()),
        by,
        small=partial(_trim_arrays, by=by, measure=measure, max_passes=max_passes),
        large=partial(
            _trim_value_counts, by=by, measure=measure, max_passes=max_passes
        ),
    )


def _trim_arrays(
    rows: DataFrame, by: Sequence[str], measure: str, max_passes: int
) -> DataFrame:
    """Collect each group into a sorted array once, and run all passes on that array."""
    values = F.col("values")
    lower = F.col("lower_fence")
    upper = F.col("upper_fence")
    q1, q3 = (quartile.of_sorted("values") for quartile in quartiles(measure))
    fence_columns = dict(zip(("lower_fence", "upper_fence"), fences(q1, q3)))
    min_value = F.element_at(values, 1)
    max_value = F.element_at(values, -1)
    has_outliers = (min_value < lower) | (max_value > upper)
    inliers = F.filter(values, lambda value: value.between(lower, upper))
    trimmed_columns = {
        "values": F.when(has_outliers, inliers).otherwise(values),
        "rounds": F.col("rounds") + has_outliers.cast("int"),
    }

    groups = rows.repartition(*by).groupBy(*by)
    arrays = groups.agg(
        F.count("*").alias("observations"),
        F.sort_array(F.collect_list(measure)).alias("values"),
        F.lit(0).alias("rounds"),
    )
    for _ in range(max_passes):
        arrays = arrays.withColumns(fence_columns).withColumns(trimmed_columns)

    return arrays.select(
        *by,
        "observations",
        F.size(values).cast("bigint").alias("kept"),
        "rounds",
        min_value.alias("min_rate"),
        max_value.alias("max_rate"),
        truncated_array_mean(values).alias("avg_rate"),
    )


def _trim_value_counts(
    rows: DataFrame, by: Sequence[str], measure: str, max_passes: int
) -> DataFrame:
    """Compute each group's value counts once, and tag each value with the pass that removes it."""
    is_kept = F.col("removed_in") == 0
    value_counts = materialize(
        rows.groupBy(*by, measure).count().withColumn("removed_in", F.lit(0))
    )
    quantiles = dict(zip(("q1", "q3"), quartiles(measure)))
    fence_columns = dict(
        zip(("lower_fence", "upper_fence"), fences(F.col("q1"), F.col("q3")))
    )
    passes = iter(range(1, max_passes + 1))

    def trim_once(counts: DataFrame) -> DataFrame | None:
        if not (pass_no := next(passes, None)):
            return None
        group_quartiles = select_quantiles(
            counts.where(is_kept), by, quantiles, weight="count"
        )
        with_fences = Lookup(group_quartiles.withColumns(fence_columns), by).join(
            counts
        )
        is_new_outlier = is_kept & is_outside_fences(measure)
        if with_fences.where(is_new_outlier).isEmpty():
            return None
        removed_in = F.when(is_new_outlier, pass_no).otherwise(F.col("removed_in"))
        return with_fences.withColumn("removed_in", removed_in).select(*counts.columns)

    value_counts = iterate(value_counts, trim_once)
    value = F.when(is_kept, F.col(measure))
    kept_count = F.sum(F.when(is_kept, F.col("count")))
    return value_counts.groupBy(*by).agg(
        F.sum("count").alias("observations"),
        kept_count.alias("kept"),
        F.max("removed_in").alias("rounds"),
        F.min(value).alias("min_rate"),
        F.max(value).alias("max_rate"),
        truncated_mean_from_total(F.sum(value * F.col("count")), kept_count).alias(
            "avg_rate"
        ),
    )
