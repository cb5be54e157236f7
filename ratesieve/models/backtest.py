"""Backtest quote repair methods by measuring how accurately they reconstruct valid quotes."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratesieve.functions.decimals import truncated_quotient
from ratesieve.functions.ranks import continuous_quantile, median
from ratesieve.functions.rates import midpoint
from ratesieve.operators.groups import summarize
from ratesieve.operators.outliers import flag_outliers
from ratesieve.policy import ANY_RATE, OutlierRule
from ratesieve.schema import CENTRAL, DATE, QUOTE_KEY, RATE_TYPE, SERIES
from ratesieve.sources.scratch import materialize

METHODS = ("neighbor_mean", "carry_forward", "interpolation")

# Exact quantiles require decimals. This type is wide enough for the ratio of any two rates.
_ERROR_TYPE = "decimal(35,16)"


def build_repair_trials(daily: DataFrame, rule: OutlierRule = ANY_RATE) -> DataFrame:
    """Estimate the central rate with each method for every valid quote between two others.

    ``daily`` has one row per series and day. A quote is valid if it is positive and not an outlier.
    ``neighbor_mean`` averages the previous and next rows, valid or not, as the actual repair does.
    ``carry_forward`` uses the previous valid rate, and ``interpolation`` interpolates linearly from
    that to the next by calendar day. Estimates are rounded half away from zero.
    """
    window = Window.partitionBy(*SERIES).orderBy(DATE)
    rate = F.col(CENTRAL)
    prev_rate, next_rate = (shift(CENTRAL).over(window) for shift in (F.lag, F.lead))
    flagged = flag_outliers(daily, rule).select(*QUOTE_KEY, CENTRAL, "is_outlier")
    repaired = flagged.withColumn(
        "neighbor_mean", midpoint(prev_rate, next_rate, RATE_TYPE)
    )
    valid_quotes = repaired.where(~F.col("is_outlier") & (rate > 0)).drop("is_outlier")

    prev_gap = F.datediff(DATE, F.lag(DATE).over(window))
    next_gap = F.datediff(F.lead(DATE).over(window), DATE)
    rounding_offset = (prev_gap + next_gap) * F.lit(Decimal("0.00005"))
    interpolated = truncated_quotient(
        prev_rate * next_gap + next_rate * prev_gap + rounding_offset,
        prev_gap + next_gap,
        4,
    )
    estimates = {
        "carry_forward": prev_rate,
        "interpolation": interpolated.cast(RATE_TYPE),
    }
    return valid_quotes.withColumns(estimates).where(F.col("interpolation").isNotNull())


def score_repairs(trials: DataFrame) -> DataFrame:
    """Compute the trial count and relative error statistics per currency and method.

    Sources are pooled, and the median and the 95th percentile are exact for groups of any size.
    """
    actual = F.col(CENTRAL)
    errors = [
        (F.abs(F.col(name) - actual).cast("double") / actual).alias(name)
        for name in METHODS
    ]
    trial_errors = materialize(trials.select("currency", *errors))
    unpivoted = trial_errors.unpivot("currency", list(METHODS), "method", "error")
    quantiles = {
        "median_error": median("exact"),
        "p95_error": continuous_quantile("exact", "0.95"),
    }
    scores = summarize(
        unpivoted.withColumn("exact", F.col("error").cast(_ERROR_TYPE)),
        ["currency", "method"],
        {"trials": F.count("*"), "mean_error": F.avg("error"), **quantiles},
    )
    return scores.withColumns({name: F.col(name).cast("double") for name in quantiles})
