"""Find and remove rows with duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratesieve.operators.numbering import Order, with_group_row_number
from ratesieve.operators.skew import dispatch_by_group_size, estimate_num_tasks
from ratesieve.schema import CENTRAL, DATE, RATES, SERIES

_SORT_ROWS_PER_TASK = 2_000_000


def keep_first(rows: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Keep the first row per key by ``order``, which must tie only between identical rows.

    Spark keeps one row per key and input partition before the shuffle, so hot keys are harmless.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_copy", row_number).where(F.col("_copy") == 1).drop("_copy")


def keep_first_sorted(rows: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Apply :func:`keep_first` and sort globally by ``key`` in the same shuffle.

    Hot keys are deduplicated beforehand.
    """
    bounded = dispatch_by_group_size(
        rows, key, small=lambda df: df, large=lambda df: keep_first(df, key, order)
    )
    partitioned = bounded.repartitionByRange(
        estimate_num_tasks(rows, _SORT_ROWS_PER_TASK), *key
    )
    return keep_first(partitioned, key, order)


def deduplicate_daily(
    rows: DataFrame,
    order: Order = ("id",),
    series: Sequence[str] = SERIES,
    day: str = DATE,
) -> DataFrame:
    """Keep the first row per series and day, and partition the result by series.

    Series size is then bounded by the number of days, and later windows and aggregations over a
    series or its years and months need no further shuffle. Oversized series are deduplicated
    before repartitioning; all other rows are shuffled once.
    """
    key = [*series, day]
    bounded = dispatch_by_group_size(
        rows, series, small=lambda df: df, large=lambda df: keep_first(df, key, order)
    )
    return keep_first(bounded.repartition(*series), key, order)


def duplicate_summary(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return two rows: the ``Total`` row count and the ``Distinct`` key count."""
    counts = rows.groupBy(*key).count()
    totals = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("Total"),
        F.count("*").alias("Distinct"),
    )
    return totals.unpivot([], ["Total", "Distinct"], "category", "observations")


def surplus_rows(rows: DataFrame, key: Sequence[str], id_col: str = "id") -> DataFrame:
    """Return all but the lowest-id row per key, with the per-key ``row_num`` and ``kept_id``."""
    numbered = with_group_row_number(
        rows, key, [id_col], "row_num", {"kept_id": F.min(id_col)}
    )
    return numbered.where(F.col("row_num") > 1)


def find_conflicting_duplicates(
    rows: DataFrame,
    key: Sequence[str],
    measures: Sequence[str] = RATES,
    range_col: str = CENTRAL,
) -> DataFrame:
    """Return keys whose rows differ in ``measures``, with the min and max of ``range_col``."""

    def drop_unique_keys(df: DataFrame) -> DataFrame:
        counted = df.withColumn("_copies", F.count("*").over(Window.partitionBy(*key)))
        return counted.where(F.col("_copies") > 1).drop("_copies")

    duplicates = dispatch_by_group_size(
        rows, key, small=drop_unique_keys, large=lambda df: df
    )
    versions = duplicates.groupBy(*key, *measures).agg(
        F.count("*").alias("copies"), F.min("id").alias("kept_id")
    )
    key_summary = versions.groupBy(*key).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("kept_id").alias("kept_id"),
        F.min(range_col).alias(f"min_{range_col}"),
        F.max(range_col).alias(f"max_{range_col}"),
    )
    return key_summary.where(F.col("versions") > 1)
