"""Exact quantiles of groups that are too large to sort in one task.

The values are never sorted. The first scan builds a histogram to find the few ranges that contain
the target ranks. Each further scan splits only those ranges, until every range is a single value.
All counts are pre-aggregated before the shuffle. Two scans are usually enough, and each extra one
narrows an oversized range by a factor of about 1,000.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from ratesieve.functions.logic import any_of
from ratesieve.functions.ranks import Quantile
from ratesieve.operators.skew import Lookup
from ratesieve.session import max_group_rows

# The number of buckets that a range is split into. In the first scan, where the min and max are
# still unknown, it is the number of logarithmic buckets per factor of e.
_RESOLUTION = 1024


def select_quantiles(
    df: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, Quantile],
    weight: str | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Return one row per group with the named quantiles of its decimal or integer measures.

    ``df`` is scanned several times. ``weight`` names an optional column of frequency weights.
    ``count_as`` names an output column for the number of values, which needs no extra scan.
    Groups with only null values are omitted.
    """
    measures = sorted({quantile.measure for quantile in quantiles.values()})
    values = _unpivot_measures(df, by, measures, weight)
    rank_conditions = {
        name: _build_rank_conditions(quantile, measures)
        for name, quantile in quantiles.items()
    }
    has_target_rank = any_of(
        condition for pair in rank_conditions.values() for condition in pair
    )
    rank_values = _narrow_to_single_values(values, [*by, "_measure"], has_target_rank)

    # Convert to decimal, because the difference of two integers could overflow.
    value = F.col("_low") * F.lit(Decimal(1))
    bound_aggs = [
        F.struct(
            F.max(F.when(has_lower_rank, F.col("_all"))).alias("n"),
            F.max(F.when(has_lower_rank, value)).alias("lower"),
            F.max(F.when(has_upper_rank, value)).alias("upper"),
        ).alias(name)
        for name, (has_lower_rank, has_upper_rank) in rank_conditions.items()
    ]
    count_aggs = [F.max("_all").alias(count_as)] if count_as else []
    quantile_columns = {
        name: quantile.between(f"`{name}`.n", f"`{name}`.lower", f"`{name}`.upper")
        for name, quantile in quantiles.items()
    }
    return (
        rank_values.groupBy(*by)
        .agg(*count_aggs, *bound_aggs)
        .withColumns(quantile_columns)
    )


def _unpivot_measures(
    df: DataFrame, by: Sequence[str], measures: Sequence[str], weight: str | None
) -> DataFrame:
    """Unpivot to one row per non-null ``_value``, with group, ``_weight`` and ``_measure`` index."""
    for field in df.select(*measures).schema:
        if not isinstance(field.dataType, DecimalType | IntegralType):
            raise TypeError(
                f"exact quantiles need a decimal or integer column, not {field}"
            )
    return df.select(
        *by,
        (F.col(weight) if weight else F.lit(1)).alias("_weight"),
        F.posexplode(F.array(*measures)).alias("_measure", "_value"),
    ).where(F.col("_value").isNotNull())


def _build_rank_conditions(quantile: Quantile, measures: Sequence[str]) -> list[Column]:
    """Build one condition per quantile rank (lower, upper) that tests if a range contains it."""
    first_rank = F.col("_before") + 1
    last_rank = F.col("_before") + F.col("_count")
    same_measure = F.col("_measure") == measures.index(quantile.measure)
    return [
        same_measure & rank.between(first_rank, last_rank)
        for rank in quantile.ranks("_all")
    ]


def _narrow_to_single_values(
    values: DataFrame, keys: Sequence[str], has_target_rank: Column
) -> DataFrame:
    """Split the ranges that contain a target rank until each is a single value.

    A range spans ``_low`` to ``_high`` and contains ``_count`` values. ``_all`` is the total number
    of values in its group, and ``_before`` is the number below the range.
    """
    step = Decimal(1).scaleb(-getattr(values.schema["_value"].dataType, "scale", 0))
    limit = max_group_rows(values.sparkSession)
    # A range is oversized if it may contain more distinct values than one task should sort.
    is_oversized = (F.col("_count") > limit) & (
        F.col("_high") - F.col("_low") > F.lit(step * limit)
    )

    ranges = _build_initial_ranges(values, keys, step).where(has_target_rank)
    while True:
        lookup = Lookup(ranges.withColumn("_crowded", is_oversized), keys)
        ranges = _split_ranges(lookup.join(values), keys).where(has_target_rank)
        if lookup.table.where("_crowded").isEmpty():
            return ranges


def _build_initial_ranges(
    values: DataFrame, keys: Sequence[str], step: Decimal
) -> DataFrame:
    """Build a logarithmic histogram per group. The value type bounds the number of buckets."""
    scaled = F.col("_value").cast("double") / float(step)
    bucket = F.floor(F.signum(scaled) * F.log1p(F.abs(scaled)) * _RESOLUTION)
    group_window = Window.partitionBy(*keys)
    return _count_by_range(values, keys, bucket).withColumns(
        {"_all": F.sum("_count").over(group_window), "_before": _count_before(keys)}
    )


def _split_ranges(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split oversized ranges into equal-width buckets, and all others into distinct values."""
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    bucket = F.floor(
        (value - low).cast("double") / (high - low).cast("double") * _RESOLUTION
    )
    parent_keys = [*keys, "_all", "_before"]
    subranges = _count_by_range(
        candidates.where(value.between(low, high)),
        parent_keys,
        F.when(F.col("_crowded"), bucket.cast("smallint")).otherwise(value),
    )
    return subranges.withColumn(
        "_before", F.col("_before") + _count_before(parent_keys)
    )


def _count_by_range(
    values: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    histogram = values.groupBy(*keys, bucket.alias("_part")).agg(
        F.sum("_weight").alias("_count"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    return histogram.drop("_part")


def _count_before(keys: Sequence[str]) -> Column:
    return F.sum("_count").over(Window.partitionBy(*keys).orderBy("_low")) - F.col(
        "_count"
    )
