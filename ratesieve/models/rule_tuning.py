"""Evaluate outlier rule parameters against the verdicts on reviewed quotes."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratesieve.functions.logic import any_of
from ratesieve.functions.ranks import quartiles
from ratesieve.functions.rates import deviates_from_mean, fences
from ratesieve.operators.cleaning import normalize_labels, with_year
from ratesieve.operators.groups import summarize
from ratesieve.operators.skew import Lookup
from ratesieve.schema import RATE_TYPE, RATES, SERIES_YEAR
from ratesieve.sources.scratch import materialize


def tune_outlier_rule(
    quotes: DataFrame,
    verdicts: DataFrame,
    fence_factors: Sequence[Decimal],
    min_distances: Sequence[Decimal],
) -> DataFrame:
    """Grid search fence factors and minimum distances on each currency's reviewed quotes.

    ``verdicts`` has one ``is_error`` per quote ``id``. Fences use all quotes of a series and year.
    ``is_best`` marks each currency's highest ``f1``; ties go to the most lenient parameters.
    """
    rows = with_year(normalize_labels(quotes)).select("id", *SERIES_YEAR, *RATES)
    reviewed = materialize(Lookup(verdicts.select("id", "is_error"), ["id"]).join(rows))
    reviewed_years = Lookup(
        reviewed.select(*SERIES_YEAR).distinct(), SERIES_YEAR, is_stored=True
    )
    statistics = {
        f"{q}_{r}": stat for r in RATES for q, stat in zip(("q1", "q3"), quartiles(r))
    }
    summary = summarize(
        reviewed_years.join(rows.drop("id"), "semi"), SERIES_YEAR, statistics
    )

    trials = (
        Lookup(summary, SERIES_YEAR)
        .join(reviewed)
        .withColumn("fence_factor", _explode_literals(fence_factors, "decimal(4,2)"))
        .withColumn("min_distance", _explode_literals(min_distances, RATE_TYPE))
    )
    is_flagged = any_of(map(_is_rate_outside_fences, RATES)) & deviates_from_mean(
        RATES, F.col("min_distance")
    )
    is_error = F.col("is_error")
    scores = trials.groupBy("currency", "fence_factor", "min_distance").agg(
        F.count_if(is_flagged & is_error).alias("caught"),
        F.count_if(is_flagged & ~is_error).alias("false_alarms"),
        F.count_if(~is_flagged & is_error).alias("missed"),
    )
    numerator = 2 * F.col("caught")
    f1 = F.coalesce(
        F.try_divide(numerator, numerator + F.col("false_alarms") + F.col("missed")),
        F.lit(0.0),
    )
    rank_window = Window.partitionBy("currency").orderBy(
        *map(F.desc, ("f1", "fence_factor", "min_distance"))
    )
    return scores.withColumn("f1", f1).withColumn(
        "is_best", F.row_number().over(rank_window) == 1
    )


def _explode_literals(values: Sequence[Decimal], data_type: str) -> Column:
    return F.explode(F.array(*[F.lit(value).cast(data_type) for value in values]))


def _is_rate_outside_fences(rate: str) -> Column:
    lower, upper = fences(
        F.col(f"q1_{rate}"), F.col(f"q3_{rate}"), F.col("fence_factor")
    )
    return ~F.col(rate).between(lower, upper)
