"""Infer the currency of quotes with unknown labels from their rates."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratesieve.functions.labels import normalize_label
from ratesieve.operators.duplicates import deduplicate_daily
from ratesieve.operators.skew import Lookup
from ratesieve.schema import CENTRAL, DATE, QUOTE_KEY, SERIES
from ratesieve.sources.scratch import materialize

_SOURCE_DAY = ("source_id", DATE)


def match_unknown_labels(
    quotes: DataFrame,
    names: DataFrame,
    max_days: int = 14,
    max_distance: Decimal = Decimal("0.02"),
) -> DataFrame:
    """Match each quote whose ``label`` is not in the official ``names`` to a gap in a series.

    The labels of ``quotes`` must already be corrected. Only positive central rates are considered.
    Each official series of the same source with no quote on that day contributes one candidate: its
    nearest quote within ``max_days``, the earlier on a tie. The match is the candidate whose rate
    has the smallest relative ``distance``, up to ``max_distance``, with ties going to the lowest
    id. The match is null if no candidate qualifies.
    """
    official_names = names.select(
        normalize_label("currency_name").alias("currency")
    ).distinct()
    name_lookup = Lookup(official_names, ["currency"])
    valid_quotes = quotes.where(F.col(CENTRAL) > 0).select("id", *QUOTE_KEY, CENTRAL)
    unknown_quotes = materialize(name_lookup.join(valid_quotes, "anti"))
    day_lookup = Lookup(unknown_quotes.select(*_SOURCE_DAY).distinct(), _SOURCE_DAY)

    candidates = day_lookup.join(
        _build_gap_candidates(
            deduplicate_daily(name_lookup.join(valid_quotes, "semi")), max_days
        ),
        "semi",
    )
    # A day has at most one candidate per official name, however many unknown quotes it has.
    by_id = F.sort_array(F.collect_list(F.struct("id", "currency", CENTRAL)))
    candidate_lookup = Lookup(
        candidates.groupBy(*_SOURCE_DAY).agg(by_id.alias("offers")), _SOURCE_DAY
    )

    def abs_diff(candidate: Column) -> Column:
        return F.abs(F.col(CENTRAL) - candidate[CENTRAL])

    def select_closer(best: Column, candidate: Column) -> Column:
        keep_best = (
            abs_diff(best) * candidate[CENTRAL] <= abs_diff(candidate) * best[CENTRAL]
        )
        return F.when(keep_best, best).otherwise(candidate)

    eligible = F.filter(
        "offers", lambda x: abs_diff(x) <= x[CENTRAL] * F.lit(max_distance)
    )
    best_candidate = F.aggregate(eligible, F.get(eligible, 0), select_closer)
    match = F.col("match")
    return (
        candidate_lookup.join(unknown_quotes, "left")
        .withColumn("match", best_candidate)
        .select(
            "id",
            *_SOURCE_DAY,
            F.col("currency").alias("label"),
            match.currency.alias("matched_currency"),
            match.id.alias("matched_id"),
            (abs_diff(match).cast("double") / match[CENTRAL].cast("double")).alias(
                "distance"
            ),
        )
    )


def _build_gap_candidates(daily: DataFrame, max_days: int) -> DataFrame:
    """Return a row per missing day in a series, copied from the nearest quote within ``max_days``."""
    window = Window.partitionBy(*SERIES).orderBy(DATE)
    since_prev = F.datediff(DATE, F.lag(DATE).over(window))
    until_next = F.datediff(F.lead(DATE).over(window), DATE)
    lookback, lookahead = (
        F.least(F.shiftright(days, 1), F.lit(max_days))
        for days in (since_prev - 1, until_next)
    )
    with_shifts = daily.withColumn(
        "shifts", F.array_remove(F.sequence(-lookback, lookahead), 0)
    )
    exploded = with_shifts.withColumn("shift", F.explode("shifts"))
    return exploded.withColumn(DATE, F.date_add(DATE, "shift")).select(*daily.columns)
