"""Running totals within groups of any size."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratesieve.operators.skew import Lookup


def with_preceding_weight(
    df: DataFrame, by: str, tiebreakers: list[str], n_rows: int
) -> DataFrame:
    """Add ``before``, the exclusive cumulative sum of ``weight`` per group, ordered by ``draw``.

    ``draw`` is a reproducible random number with density at most one, and ``tiebreakers`` order
    equal values. Rows are range-bucketed by ``draw``, with about ``sqrt(n_rows)`` rows per bucket.
    Each bucket is summed separately and offset by the total of the preceding buckets, so no task
    processes a whole group.
    """
    bucketed = df.withColumn("range", F.floor(F.col("draw") * (math.isqrt(n_rows) + 1)))
    bucket_totals = bucketed.groupBy(by, "range").agg(F.sum("weight").alias("weight"))
    offset = F.sum("weight").over(Window.partitionBy(by).orderBy("range")) - F.col(
        "weight"
    )
    offsets = Lookup(
        bucket_totals.select(by, "range", offset.alias("shift")), [by, "range"]
    )
    bucket_window = Window.partitionBy(by, "range").orderBy("draw", *tiebreakers)
    preceding_weight = F.sum("weight").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_sums = offsets.join(
        bucketed.withColumn("before", F.coalesce(preceding_weight, F.lit(0)))
    )
    return partial_sums.withColumn("before", F.col("before") + F.col("shift")).drop(
        "range", "shift"
    )
