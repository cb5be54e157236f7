"""Consecutive row numbers over a whole table, or within groups of any size."""

import json
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratesieve.operators.skew import Lookup, dispatch_by_group_size
from ratesieve.sources.scratch import materialize

Order = Sequence[Column | str]


def number_table(
    rows: DataFrame, order: Order, name: str, start: int = 1, weight: str | None = None
) -> DataFrame:
    """Add a consecutive global row number column. ``order`` must have no ties.

    An unpartitioned window would run in a single task. Instead, each partition of a distributed
    sort numbers its own rows, offset by the total size of the preceding partitions. If a
    ``weight`` column is given, each row reserves that many numbers and is assigned the first.
    """
    sorted_df, partition_stats_df = _sort_into_partitions(rows, (), order)
    if weight:
        cumulative_weight = F.sum(weight).over(
            Window.partitionBy("_slice").orderBy("_place")
        )
        partition_stats_df = sorted_df.groupBy("_slice").agg(F.lit(0), F.sum(weight))
        sorted_df = sorted_df.withColumn("_place", cumulative_weight - F.col(weight))
    partition_stats = sorted(
        partition_stats_df.collect()
    )  # One row per sort partition.
    offsets = [0] * (partition_stats[-1]["_slice"] + 1 if partition_stats else 0)
    for partition_id, first_position, size in partition_stats:
        offsets[partition_id] = start - first_position
        start += size
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_slice")]
    return sorted_df.withColumn(name, F.col("_place") + offset).drop("_slice", "_place")


def with_group_row_number(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    name: str,
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order`` must have no ties.

    Group-level ``aggregates``, such as the row count, are also added to every row.
    """
    kwargs = {"by": by, "order": order, "name": name, "aggregates": aggregates}
    return dispatch_by_group_size(
        rows,
        by,
        partial(number_small_groups, **kwargs),
        partial(number_large_groups, **kwargs),
    )


def number_small_groups(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    name: str,
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Implement :func:`with_group_row_number` with a window. Each group must fit in one task."""
    window = Window.partitionBy(*by).orderBy(*order)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_columns = {
        alias: aggregate.over(full_window)
        for alias, aggregate in (aggregates or {}).items()
    }
    return rows.withColumns(
        {name: F.row_number().over(window).cast("bigint"), **agg_columns}
    )


def number_large_groups(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    name: str,
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Implement :func:`with_group_row_number` with a global sort. Groups may span partitions."""
    sorted_df, partition_stats_df = _sort_into_partitions(rows, by, order)
    rows_before = F.sum("_size").over(
        Window.partitionBy(*by).orderBy("_slice")
    ) - F.col("_size")
    offsets_df = partition_stats_df.select(
        *by, "_slice", (rows_before + 1 - F.col("_first")).alias("_shift")
    )
    numbered_df = Lookup(offsets_df, [*by, "_slice"]).join(sorted_df)
    numbered_df = numbered_df.withColumn(name, F.col("_place") + F.col("_shift"))
    if aggregates:
        agg_columns = [
            aggregate.alias(alias) for alias, aggregate in aggregates.items()
        ]
        numbered_df = Lookup(sorted_df.groupBy(*by).agg(*agg_columns), by).join(
            numbered_df
        )
    return numbered_df.drop("_slice", "_place", "_shift")


def _sort_into_partitions(
    rows: DataFrame, by: Sequence[str], order: Order
) -> tuple[DataFrame, DataFrame]:
    """Return sorted rows with partition id and position, and group starts and sizes per partition.

    Spark's range partition boundaries can vary between runs, so the sort is materialized first.
    """
    position_columns = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(rows.orderBy(*by, *order).withColumns(position_columns))
    partition_stats_df = sorted_df.groupBy(*by, "_slice").agg(
        F.min("_place").alias("_first"), F.count("*").alias("_size")
    )
    return sorted_df, partition_stats_df
