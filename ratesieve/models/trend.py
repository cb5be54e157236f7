"""Estimate the long-run annual appreciation rate of each series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesieve.operators.correlation import pearson
from ratesieve.schema import CENTRAL, DATE, SERIES

_DAYS_PER_YEAR = 365.25
_MIN_QUOTES = 3


def fit_trends(
    daily: DataFrame,
    measure: str = CENTRAL,
    series: Sequence[str] = SERIES,
    day: str = DATE,
) -> DataFrame:
    """Fit a least-squares line to the log of a positive measure over years since the series began.

    ``daily`` must have one row per series and day. A constant series has slope 0 and a null
    ``r_squared``. One aggregation is enough, since shifting the time origin afterwards changes
    only the intercept.
    """
    points = daily.where(F.col(measure) > 0).withColumns(
        {"x": F.unix_date(day) / _DAYS_PER_YEAR, "y": F.log(measure)}
    )
    ols_slope = F.try_divide(F.covar_pop("x", "y"), F.var_pop("x"))
    slope = F.when(F.min("y") < F.max("y"), ols_slope).otherwise(0.0)
    trends = points.groupBy(*series).agg(
        F.count("*").alias("observations"),
        slope.alias("slope"),
        (F.avg("y") - slope * (F.avg("x") - F.min("x"))).alias("intercept"),
        F.pow(pearson("x", "y"), 2).alias("r_squared"),
    )
    return trends.where(F.col("observations") >= _MIN_QUOTES)
