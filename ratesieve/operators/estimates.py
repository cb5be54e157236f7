"""Fast approximate statistics using sketches whose size is independent of group size."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesieve.functions.rates import fences
from ratesieve.operators.skew import Lookup
from ratesieve.operators.statistics import unpivot_statistics
from ratesieve.schema import RATE_TYPE

# At this size, 99% of estimated quantiles have a rank error below 0.07% of the group's rows.
_KLL_SIZE = 4096

# Number of ticks (the smallest rate increment) per unit.
_DECIMAL_SCALE_FACTOR = 10_000

# Distinct counts are exact up to 2**14, and have a standard error of 0.8% above that.
_SKETCH_BITS = 14


def approx_quartiles(
    rows: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute exact count and range and approximate quartiles per group and measure in one scan."""
    probabilities = {"q1": 0.25, "median_rate": 0.5, "q3": 0.75}
    aggregates = []
    for measure in measures:
        statistics = {
            "observations": F.count(measure),
            "min_rate": F.min(measure),
            "max_rate": F.max(measure),
            **_estimate_quantiles(measure, probabilities),
        }
        aggregates += [
            stat.alias(f"{measure}_{name}") for name, stat in statistics.items()
        ]
    stat_names = ["observations", "min_rate", "max_rate", *probabilities]
    return unpivot_statistics(
        rows.groupBy(*by).agg(*aggregates), by, measures, stat_names
    )


def approx_outlier_screen(
    rows: DataFrame, by: Sequence[str], measure: str
) -> DataFrame:
    """Return approximate quartiles per group and exact counts of values outside their fences."""
    estimates = _estimate_quantiles(measure, {"q1": 0.25, "q3": 0.75})
    lower, upper = fences(F.col("q1"), F.col("q3"))
    summary = rows.groupBy(*by).agg(*[q.alias(name) for name, q in estimates.items()])
    lookup = Lookup(
        summary.withColumns({"lower_fence": lower, "upper_fence": upper}), by
    )
    groups = lookup.join(rows).groupBy(*by)
    return groups.agg(
        F.count(measure).alias("observations"),
        *[F.first(name).alias(name) for name in estimates],
        F.count_if(F.col(measure) < F.col("lower_fence")).alias("rows_below"),
        F.count_if(F.col(measure) > F.col("upper_fence")).alias("rows_above"),
    )


def approx_distinct_counts(
    rows: DataFrame, by: Sequence[str], keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each group's exact row count and an approximate distinct count per named key.

    A theta sketch keeps the smallest hashes, so an estimate depends only on which values occur,
    not on their order or frequency.
    """
    estimates = [
        F.theta_sketch_estimate(
            F.theta_sketch_agg(F.xxhash64(*key), _SKETCH_BITS)
        ).alias(name)
        for name, key in keys.items()
    ]
    return rows.groupBy(*by).agg(F.count("*").alias("observations"), *estimates)


def _estimate_quantiles(
    measure: str, probabilities: Mapping[str, float]
) -> dict[str, Column]:
    """Estimate quantiles as observed values, using integer ticks because doubles lose precision."""
    sketch = F.kll_sketch_agg_bigint(
        (F.col(measure) * _DECIMAL_SCALE_FACTOR).cast("bigint"), _KLL_SIZE
    )
    ticks = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(probabilities.values()))
    )
    ticks = F.when(F.count(measure) > 0, ticks)
    tick_size = F.lit(1 / Decimal(_DECIMAL_SCALE_FACTOR))
    return {
        name: (ticks[i] * tick_size).cast(RATE_TYPE)
        for i, name in enumerate(probabilities)
    }
