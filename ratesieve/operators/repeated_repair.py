"""Iterative outlier repair in a single stage, with no shuffle or materialization between passes.

Each year of a series is packed into one row with an array of daily records. A year without
outliers has converged: its rates, and therefore its fences, cannot change, so later passes skip it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratesieve.functions.logic import any_of
from ratesieve.functions.ranks import quartiles
from ratesieve.functions.rates import deviates_from_mean, fences, midpoint
from ratesieve.policy import ANY_RATE, OutlierRule
from ratesieve.schema import DATE, SERIES

# Columns to add in one projection; each step depends on columns from earlier steps.
_Step = dict[str, Column]


def repair_iteratively(
    daily_df: DataFrame,
    passes: int,
    rule: OutlierRule = ANY_RATE,
    series: Sequence[str] = SERIES,
    day: str = DATE,
) -> DataFrame:
    """Run the :func:`~.repair.repair_outliers` logic ``passes`` times and add ``times_changed``.

    ``daily_df`` must have one row per series and day.
    """
    value_columns = [name for name in daily_df.columns if name not in (*series, day)]
    record = F.struct(day, *value_columns, F.lit(0).alias("times_changed"))
    yearly_df = daily_df.groupBy(*series, F.year(day).alias("_year")).agg(
        F.sort_array(F.collect_list(record)).alias("_days"),
        F.lit(True).alias("_is_open"),
    )
    steps = [
        *_build_flag_steps(rule),
        *_build_repair_steps(rule, series, daily_df.schema),
    ]
    state_columns = yearly_df.columns
    for _ in range(passes):
        for step in steps:
            yearly_df = yearly_df.withColumns(step)
        yearly_df = yearly_df.select(state_columns)
    return yearly_df.select(*series, F.inline("_days")).select(
        *daily_df.columns, "times_changed"
    )


def _build_flag_steps(rule: OutlierRule) -> list[_Step]:
    """Build steps that set daily ``_flags`` on active years and deactivate outlier-free years."""
    days = F.col("_days")
    is_active = F.col("_is_open")
    sort_step, quartile_step, fence_step = {}, {}, {}
    for measure in rule.tested:
        # Reuse one temporary column for the sorted values, then the quartiles, then the fences.
        name = f"_{measure}"
        sort_step[name] = F.when(
            is_active, F.sort_array(F.array_compact(days[measure]))
        )
        quartile_step[name] = F.array(
            *[quartile.of_sorted(name) for quartile in quartiles(measure)]
        )
        fence_step[name] = F.array(
            *fences(F.col(name)[0], F.col(name)[1], rule.iqr_multiple)
        )

    def is_outlier(record: Column) -> Column:
        outside_fences = any_of(
            ~record[measure].between(F.col(name)[0], F.col(name)[1])
            for measure, name in zip(rule.tested, fence_step)
        )
        return outside_fences & deviates_from_mean(
            [record[m] for m in rule.measures], rule.tolerance
        )

    return [
        sort_step,
        quartile_step,
        fence_step,
        {"_flags": F.when(is_active, F.transform(days, is_outlier))},
        {"_is_open": F.array_contains("_flags", True)},
    ]


def _build_repair_steps(
    rule: OutlierRule, series: Sequence[str], schema: StructType
) -> list[_Step]:
    """Build steps that impute flagged days with their neighbours' mean, across year boundaries."""
    days = F.col("_days")
    window = Window.partitionBy(*series).orderBy("_year")

    def repair_record(record: Column, index: Column) -> Column:
        prev_record = F.coalesce(F.get(days, index - 1), "_before", record)
        next_record = F.coalesce(F.get(days, index + 1), "_after", record)
        result, change_flags = record, []
        for measure in rule.measures:
            mean = midpoint(
                prev_record[measure], next_record[measure], schema[measure].dataType
            )
            value = F.coalesce(mean, record[measure])
            result = result.withField(measure, value)
            change_flags.append(~value.eqNullSafe(record[measure]))
        times_changed = record["times_changed"] + any_of(change_flags).cast("int")
        result = result.withField("times_changed", times_changed)
        return F.when(F.col("_flags")[index], result).otherwise(record)

    return [
        {
            "_before": F.lag(F.element_at(days, -1)).over(window),
            "_after": F.lead(F.element_at(days, 1)).over(window),
        },
        {
            "_days": F.when(
                F.col("_is_open"), F.transform(days, repair_record)
            ).otherwise(days)
        },
    ]
