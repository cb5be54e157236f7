"""Forecast each series' monthly level as a baseline for new quotes.

The model is a random walk with drift on the log level. A series' drift is the mean of its
winsorized monthly changes, shrunk toward its currency's drift across all sources. Short histories
therefore rely mostly on this prior, and long ones on their own data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratesieve.models.levels import with_log_changes, with_winsorized_changes
from ratesieve.operators.skew import Lookup
from ratesieve.schema import SERIES
from ratesieve.sources.scratch import materialize, scratch_scope
from ratesieve.sources.table import Table

# Weight of the prior drift, as an equivalent number of monthly observations.
_PRIOR_MONTHS = 36

# A last level this many times above or below the previous two is treated as a decimal point error.
_IMPLAUSIBLE_FACTOR = 5


def forecast_levels(levels: DataFrame, year: int, months: int) -> DataFrame:
    """Forecast the first ``months`` of ``year`` for each series with a level in the previous year.

    Only levels before ``year`` are used. ``last_level`` is the latest of these for each series.
    """
    if not 1 <= months <= 12:
        raise ValueError(f"months must lie between 1 and 12, not {months}")
    histories = materialize(
        _summarize_histories(levels.where(F.col("month") < year * 12))
    )
    priors = histories.groupBy("currency").agg(
        _drift(F.sum("total_change"), F.sum("changes"), prior=F.lit(0.0)).alias("prior")
    )
    active_series = histories.where(F.col("last_month") >= (year - 1) * 12)
    targets = (
        Lookup(priors, ["currency"])
        .join(active_series)
        .withColumn("rate_month", F.explode(F.sequence(F.lit(1), F.lit(months))))
    )
    months_ahead = year * 12 + F.col("rate_month") - 1 - F.col("last_month")
    drift = _drift(F.col("total_change"), F.col("changes"), F.col("prior"))
    return targets.select(
        *SERIES,
        F.lit(year).cast("smallint").alias("rate_year"),
        "rate_month",
        "last_level",
        (F.col("start") * F.exp(drift * months_ahead)).alias("forecast_rate"),
    )


def compute_forecast_errors(forecasts: DataFrame, levels: DataFrame) -> DataFrame:
    """Return one row with the median relative errors of the forecasts and a last-level baseline."""
    month = F.col("rate_year") * 12 + F.col("rate_month") - 1
    with_actuals = forecasts.withColumn("month", month).join(levels, [*SERIES, "month"])

    def median_error(prediction_col: str) -> Column:
        return F.percentile_approx(
            F.abs(F.col(prediction_col).cast("double") / F.col("level") - 1), 0.5
        )

    return with_actuals.agg(
        F.count("*").alias("checked_months"),
        median_error("forecast_rate").alias("forecast_error"),
        median_error("last_level").alias("last_level_error"),
    )


@scratch_scope()
def write_forecasts(
    levels: DataFrame, year: int, months: int, output: str
) -> DataFrame:
    """Write and return ``forecasts``, and write their ``forecast_errors`` on the held-out year."""
    spark = levels.sparkSession
    levels = materialize(levels)
    forecasts = Table(spark, f"{output}/forecasts").replace(
        forecast_levels(levels, year, months)
    )
    Table(spark, f"{output}/forecast_errors").replace(
        compute_forecast_errors(forecasts, levels)
    )
    return forecasts


def _summarize_histories(levels: DataFrame) -> DataFrame:
    """Summarize each series' winsorized changes, last level and forecast starting level."""
    level = F.col("level")
    window = Window.partitionBy(*SERIES).orderBy("month")
    lag_1, lag_2 = (F.lag(level, offset).over(window) for offset in (1, 2))
    is_decimal_error = _is_implausible_ratio(level, lag_1) & ~_is_implausible_ratio(
        lag_1, lag_2
    )
    changes = with_winsorized_changes(with_log_changes(levels))
    corrected = changes.withColumn(
        "trusted", F.when(is_decimal_error, lag_1).otherwise(level)
    )
    # Decimal sums are independent of row order, which keeps forecasts deterministic.
    winsorized = F.col("tamed").cast("decimal(12,9)")
    return corrected.groupBy(*SERIES).agg(
        F.count(winsorized).alias("changes"),
        F.coalesce(F.sum(winsorized), F.lit(0)).alias("total_change"),
        F.max("month").alias("last_month"),
        F.max_by(level, "month").alias("last_level"),
        F.max_by("trusted", "month").alias("start"),
    )


def _is_implausible_ratio(left: Column, right: Column) -> Column:
    return (left > right * _IMPLAUSIBLE_FACTOR) | (right > left * _IMPLAUSIBLE_FACTOR)


def _drift(total_change: Column, num_changes: Column, prior: Column) -> Column:
    return (total_change + prior * _PRIOR_MONTHS) / (num_changes + _PRIOR_MONTHS)
