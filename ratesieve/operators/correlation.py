"""Compute pairwise correlations between the currencies of each source."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratesieve.operators.skew import Lookup
from ratesieve.schema import SERIES
from ratesieve.sources.scratch import materialize


def pearson(x: str, y: str) -> Column:
    """Aggregate two double columns to their Pearson correlation, or null if either is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    # Floating-point error can push a perfect correlation slightly past 1.
    clamped = F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(
        coefficient
    )
    return F.when(both_vary, clamped)


def currency_correlation(
    monthly: DataFrame, measure: str, min_months: int, tile_size: int = 128
) -> DataFrame:
    """Correlate each pair of a source's currencies over their shared months.

    ``monthly`` must have one row per series, ``rate_year`` and ``rate_month``. Pairs that share
    fewer than ``min_months`` are omitted.

    The result is one matrix per source, and the cost scales with its size because two series are
    joined only on shared months. A source's currencies are hashed into blocks of about
    ``tile_size``. Each block pair has its own join key, spreading a large matrix over many tasks.
    """
    series_window = Window.partitionBy(*SERIES)
    # Centre on the median in exact decimal arithmetic, so that a series with large values and low
    # variance keeps its precision when cast to double.
    median = F.percentile(measure, 0.5).over(series_window).cast("decimal(21,6)")
    offset = (F.col(measure) - median).cast("double")
    points = materialize(
        monthly.withColumns(
            {"value": offset, "months": F.count("*").over(series_window)}
        )
        .where(F.col("months") >= min_months)
        .select(*SERIES, "rate_year", "rate_month", "value")
    )
    block_counts = points.groupBy("source_id").agg(
        F.ceil(F.count_distinct("currency") / tile_size).alias("blocks")
    )
    points = Lookup(block_counts, ["source_id"]).join(points)

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return points.select(
            "source_id",
            "rate_year",
            "rate_month",
            F.col("currency").alias(f"currency_{suffix}"),
            F.col("value").alias(f"value_{suffix}"),
            F.pmod(F.xxhash64("currency"), F.col("blocks")).alias(f"block_{suffix}"),
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(
                f"block_{other_suffix}"
            ),
        )

    join_keys = ["source_id", "block_a", "block_b", "rate_year", "rate_month"]
    # Spark cannot estimate the size of the exploded sides, so it must not broadcast either one.
    pairs = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), join_keys
    )
    return (
        pairs.where(F.col("currency_a") < F.col("currency_b"))
        .groupBy("source_id", "currency_a", "currency_b")
        .agg(
            F.count("*").alias("shared_months"),
            pearson("value_a", "value_b").alias("correlation"),
        )
        .where(F.col("shared_months") >= min_months)
    )
