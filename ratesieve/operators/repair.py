"""Outlier repair that imputes mistyped quotes with the mean of the adjacent rows.

All functions expect one row per series and day, as returned by
:func:`~.duplicates.deduplicate_daily`, and need no additional shuffle on its output.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratesieve.functions.decimals import truncated_mean
from ratesieve.functions.rates import midpoint
from ratesieve.operators.cleaning import with_year_and_month
from ratesieve.operators.outliers import flag_outliers
from ratesieve.policy import ANY_RATE, OutlierRule
from ratesieve.schema import CENTRAL, DATE, RATES, SERIES, SERIES_MONTH


def impute_from_neighbors(
    flagged_df: DataFrame,
    measures: Sequence[str] = RATES,
    series: Sequence[str] = SERIES,
    day: str = DATE,
    stand_ins: Mapping[str, str] | None = None,
) -> DataFrame:
    """Set every measure of each ``is_outlier`` row to the mean of the previous and next rows.

    Uses the neighbours' original values, even if they are outliers or across a date gap, and
    rounds half away from zero. At a series boundary, flagged by ``at_edge``, the missing neighbour
    falls back to the row's own value, or to the column that ``stand_ins`` maps the measure to.
    A value is left unchanged if a neighbouring value is null.
    """
    stand_ins = stand_ins or {}
    window = Window.partitionBy(*series).orderBy(day)
    values = F.struct(*measures)
    fallback = F.struct(*[F.col(stand_ins.get(m, m)).alias(m) for m in measures])
    prev_values = F.coalesce("_before", fallback)
    next_values = F.coalesce("_after", fallback)

    updates = {"at_edge": F.isnull("_before") | F.isnull("_after")}
    for measure in measures:
        mean = midpoint(
            prev_values[measure],
            next_values[measure],
            flagged_df.schema[measure].dataType,
        )
        updates[measure] = F.coalesce(F.when(F.col("is_outlier"), mean), measure)

    neighbors = {
        "_before": F.lag(values).over(window),
        "_after": F.lead(values).over(window),
    }
    return flagged_df.withColumns(neighbors).withColumns(updates).drop(*neighbors)


def repair_outliers(
    daily_df: DataFrame,
    rule: OutlierRule = ANY_RATE,
    series: Sequence[str] = SERIES,
    day: str = DATE,
) -> DataFrame:
    """Flag outliers across all tested measures as ``is_outlier``, then repair them in one pass."""
    flagged_df = flag_outliers(daily_df, rule, series, day).select(
        *daily_df.columns, "is_outlier"
    )
    return impute_from_neighbors(flagged_df, rule.measures, series, day).drop("at_edge")


def propose_repairs(daily_df: DataFrame, rule: OutlierRule = ANY_RATE) -> DataFrame:
    """Return the original outlier rows with their proposed values in ``new_MEASURE`` columns."""
    repaired_df = repair_outliers(
        daily_df.withColumn("_stored", F.struct(*rule.measures)), rule
    )
    original_columns = [
        F.col("_stored")[c].alias(c) if c in rule.measures else c
        for c in daily_df.columns
    ]
    proposed_columns = [
        F.col(measure).alias(f"new_{measure}") for measure in rule.measures
    ]
    return repaired_df.where("is_outlier").select(*original_columns, *proposed_columns)


def repair_impact(daily_df: DataFrame, rule: OutlierRule = ANY_RATE) -> DataFrame:
    """Compute the mean central rate before and after repair per series and month with outliers."""
    repaired_df = repair_outliers(
        daily_df.withColumn("_unrepaired", F.col(CENTRAL)), rule
    )
    grouped = with_year_and_month(repaired_df).groupBy(*SERIES_MONTH)
    return grouped.agg(
        F.count("*").alias("observations"),
        F.count_if("is_outlier").alias("outliers"),
        truncated_mean("_unrepaired").alias("avg_before"),
        truncated_mean(CENTRAL).alias("avg_after"),
    ).where(F.col("outliers") > 0)
