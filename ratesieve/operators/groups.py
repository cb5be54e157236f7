"""Compute per-group statistics, including exact quantiles, with one API for any group size.

Operators request statistics through a :class:`GroupAggregator`. :class:`SmallGroupAggregator` sorts
each group within a task, :class:`LargeGroupAggregator` counts across tasks, and
:func:`compute_per_group` dispatches each group to the appropriate implementation.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesieve.functions.logic import evaluate_once
from ratesieve.functions.ranks import Quantile
from ratesieve.operators.selection import select_quantiles
from ratesieve.operators.skew import Lookup, dispatch_by_group_size

Statistics = Mapping[str, Quantile | Column]


class GroupAggregator(ABC):
    """Strategy for computing quantiles and Spark aggregates, grouped by the ``by`` columns."""

    def __init__(self, by: Sequence[str]):
        self.by = list(by)

    @abstractmethod
    def summarize(self, rows: DataFrame, statistics: Statistics) -> DataFrame:
        """Return one row per group, with its key and the named statistics."""

    @abstractmethod
    def attach(
        self,
        rows: DataFrame,
        statistics: Statistics,
        derived: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add group statistics to every row, plus ``derived`` columns computed once per group."""


class SmallGroupAggregator(GroupAggregator):
    """Aggregator for groups that fit in one task. Needs no shuffle if partitioned by group."""

    def summarize(self, rows: DataFrame, statistics: Statistics) -> DataFrame:
        return self._summarize(rows, statistics, F.collect_list)

    def attach(
        self,
        rows: DataFrame,
        statistics: Statistics,
        derived: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        group_rows = F.collect_list(
            F.struct(*[c for c in rows.columns if c not in self.by])
        )
        summary = self._summarize(
            rows,
            {**statistics, "_members": group_rows},
            lambda m: F.array_compact(group_rows[m]),
        )
        summary = summary.withColumns(dict(derived or {}))
        group_stats = F.struct(
            *[c for c in summary.columns if c not in (*self.by, "_members")]
        )
        groups = summary.withColumn("_shared", evaluate_once(group_stats))
        return groups.select(*self.by, F.inline("_members"), "_shared.*")

    def _summarize(
        self,
        rows: DataFrame,
        statistics: Statistics,
        collect_values: Callable[[str], Column],
    ) -> DataFrame:
        quantiles, aggregates = _split_statistics(statistics)
        measures = sorted({quantile.measure for quantile in quantiles.values()})
        sorted_arrays = [
            F.sort_array(collect_values(m)).alias(f"_sorted_{m}") for m in measures
        ]
        quantile_cols = {
            name: q.of_sorted(f"_sorted_{q.measure}") for name, q in quantiles.items()
        }
        summary = (
            rows.groupBy(*self.by)
            .agg(*sorted_arrays, *aggregates)
            .withColumns(quantile_cols)
        )
        return summary.select(*self.by, *statistics)


class LargeGroupAggregator(GroupAggregator):
    """Aggregator for groups of any size. Makes multiple passes; no task holds a whole group."""

    def summarize(self, rows: DataFrame, statistics: Statistics) -> DataFrame:
        quantiles, aggregates = _split_statistics(statistics)
        if not quantiles:
            return rows.groupBy(*self.by).agg(*aggregates)
        quantile_summary = select_quantiles(rows, self.by, quantiles)
        if not aggregates:
            return quantile_summary
        combined = quantile_summary.unionByName(
            rows.groupBy(*self.by).agg(*aggregates), allowMissingColumns=True
        )
        return combined.groupBy(*self.by).agg(
            *[F.max(name).alias(name) for name in statistics]
        )

    def attach(
        self,
        rows: DataFrame,
        statistics: Statistics,
        derived: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        summary = self.summarize(rows, statistics).withColumns(dict(derived or {}))
        return Lookup(summary, self.by).join(rows, "left")


def compute_per_group(
    rows: DataFrame,
    by: Sequence[str],
    compute: Callable[[DataFrame, GroupAggregator], DataFrame],
) -> DataFrame:
    """Run ``compute`` separately on regular and oversized groups, and union the results."""
    return dispatch_by_group_size(
        rows,
        by,
        small=lambda df: compute(df.repartition(*by), SmallGroupAggregator(by)),
        large=lambda df: compute(df, LargeGroupAggregator(by)),
    )


def summarize(rows: DataFrame, by: Sequence[str], statistics: Statistics) -> DataFrame:
    """Return one row of statistics per group, for groups of any size."""
    return compute_per_group(
        rows, by, lambda df, aggregator: aggregator.summarize(df, statistics)
    )


def _split_statistics(
    statistics: Statistics,
) -> tuple[dict[str, Quantile], list[Column]]:
    quantiles = {
        name: stat for name, stat in statistics.items() if isinstance(stat, Quantile)
    }
    aggregates = [
        stat.alias(name) for name, stat in statistics.items() if name not in quantiles
    ]
    return quantiles, aggregates
