"""Compute each series' monthly levels and changes, the inputs to the monthly models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratesieve.functions.dates import month_number
from ratesieve.functions.ranks import median
from ratesieve.operators.groups import SmallGroupAggregator
from ratesieve.schema import AVERAGE_TYPE, CENTRAL, DATE, SERIES

# For normal data, this many median absolute deviations (MADs) are about three standard deviations.
_WINSORIZE_MAD_FACTOR = 4.5


def compute_monthly_levels(daily: DataFrame) -> DataFrame:
    """Compute ``level``, the median positive central rate, per series and ``month`` number.

    ``daily`` has one row per series and day.
    """
    positive = daily.where(F.col(CENTRAL) > 0).withColumn("month", month_number(DATE))
    levels = SmallGroupAggregator([*SERIES, "month"]).summarize(
        positive, {"level": median(CENTRAL)}
    )
    return levels.withColumn("level", F.col("level").cast(AVERAGE_TYPE))


def with_log_changes(levels: DataFrame) -> DataFrame:
    """Add the month-over-month log ``change``, null if the previous month has no level."""
    window = Window.partitionBy(*SERIES).orderBy("month")
    log_level = F.log("level")
    is_consecutive = F.lag("month").over(window) == F.col("month") - 1
    return levels.withColumn(
        "change", F.when(is_consecutive, log_level - F.lag(log_level).over(window))
    )


def with_winsorized_changes(changes: DataFrame) -> DataFrame:
    """Add ``tamed``: each ``change`` clipped to within a few MADs of its series' median.

    Every month is retained, but a devaluation or decimal point error no longer outweighs years of
    normal changes. A consistently volatile or trending series keeps its changes.
    """
    window = Window.partitionBy(*SERIES)
    change = F.col("change")
    centre = F.col("_centre")
    # Exclude ties with the median (e.g. a rate unchanged for months), which could make the MAD zero.
    deviation = F.nullif(F.abs(change - centre), F.lit(0.0))
    limit = _WINSORIZE_MAD_FACTOR * F.median(deviation).over(window)
    winsorized = F.when(
        change.isNotNull(), F.greatest(centre - limit, F.least(centre + limit, change))
    )
    with_median = changes.withColumn("_centre", F.median(change).over(window))
    return with_median.withColumn("tamed", winsorized).drop("_centre")
