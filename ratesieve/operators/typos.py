"""Correct data entry errors, recovering the original quote instead of imputing it."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratesieve.functions.logic import any_of, evaluate_once
from ratesieve.functions.rates import rates_in_order
from ratesieve.functions.rolling import lower_median
from ratesieve.schema import CENTRAL, DATE, RATE_TYPE, RATES, SERIES

# A rate is plausible if it is within this factor of the rolling median.
_PLAUSIBLE_FACTOR = Decimal("1.25")


def correct_typos(
    daily: DataFrame, max_spread: Decimal = Decimal("0.05"), neighbors: int = 10
) -> DataFrame:
    """Return quotes with a wrong sign, misplaced decimal point or swapped rates, with corrections.

    The decimal point is shifted by any number of places to bring a rate near the median central
    rate of the quote and its ``neighbors`` on either side, so a longer-lasting change of scale is
    not treated as a typo. A correction is accepted only if all three rates then lie within
    ``max_spread`` of the lowest. The ``new_RATE`` columns hold the corrected rates, and ``slips``
    lists the error types fixed: ``sign``, ``point`` or ``order``. ``daily`` must have one row per
    series and day.
    """
    window = (
        Window.partitionBy(*SERIES).orderBy(DATE).rowsBetween(-neighbors, neighbors)
    )
    df = daily.withColumn("_nearby", F.collect_list(F.abs(CENTRAL)).over(window))
    df = df.withColumn("_typical", evaluate_once(lower_median(F.col("_nearby"))))
    has_scale_error = any_of(~_is_plausible(F.abs(rate)) for rate in RATES)
    candidates = df.where(
        (F.col("_typical") > 0) & (has_scale_error | ~rates_in_order())
    )

    rescaled = F.col("_rescaled")
    corrected = F.sort_array(rescaled)
    error_types = F.concat_ws(
        ",",
        F.when(F.least(*RATES) < 0, "sign"),
        F.when(has_scale_error, "point"),
        F.when(rescaled != corrected, "order"),
    )
    return (
        candidates.withColumn(
            "_rescaled", evaluate_once(F.array(*map(_rescale_rate, RATES)))
        )
        .where(corrected[2] <= corrected[0] * F.lit(1 + max_spread))
        .select(
            *daily.columns,
            *[corrected[i].alias(f"new_{rate}") for i, rate in enumerate(RATES)],
            error_types.alias("slips"),
        )
    )


def _is_plausible(value: Column) -> Column:
    rolling_median = F.col("_typical")
    factor = F.lit(_PLAUSIBLE_FACTOR)
    return (value * factor >= rolling_median) & (value <= rolling_median * factor)


def _rescale_rate(rate: str) -> Column:
    """Scale the absolute rate by a power of ten to a plausible value, or null if none exists."""
    exponent = F.round(F.log10("_typical") - F.log10(F.abs(rate))).cast("int")
    # Parsing scientific notation shifts the decimal point exactly, unlike multiplying by a float.
    rescaled = F.concat(F.abs(rate), F.lit("E"), exponent).try_cast(RATE_TYPE)
    return F.when(_is_plausible(rescaled), rescaled)
