"""Data skew utilities that keep a hot key from being processed in a single task.

:func:`dispatch_by_group_size` routes normal-sized groups to a single-shuffle plan and oversized
groups to a plan that distributes them across tasks. :class:`Lookup` joins per-group results back
to the rows. Both only choose between plans that return the same rows.
"""

import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from ratesieve.functions.logic import all_of, any_of
from ratesieve.session import max_broadcast_bytes, max_group_rows
from ratesieve.sources.scratch import materialize

Plan = Callable[[DataFrame], DataFrame]

# Group sizes are estimated from a sample that draws about this many rows from a group at the limit.
# A group of twice the limit is then missed with a probability below 1e-25.
_PROBE_ROWS = 200

# Up to this many oversized groups are selected with a filter; beyond that, a join is used.
_MAX_LISTED_GROUPS = 32

# Conservative size estimates for a row of a broadcast hash table, excluding text.
_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 16

# Bloom filter sizing: 64-bit words per row, and bits per key if the broadcast limit allows.
_FILTER_WORDS = 16
_FILTER_BITS_PER_KEY = 16


class Lookup:
    """A lookup table that is materialized and sized once, for joining to large DataFrames.

    If it fits the broadcast limit it is broadcast, so the other side is not shuffled. Otherwise
    both sides are shuffled, and adaptive query execution splits the skewed partitions. Set
    ``is_stored`` to skip materializing a table that is already stored.
    """

    def __init__(self, table: DataFrame, on: Sequence[str], is_stored: bool = False):
        self.on = list(on)
        self.table = table if is_stored else materialize(table)
        self.is_broadcast = _measure_bytes(self.table) <= max_broadcast_bytes(
            table.sparkSession
        )

    def join(
        self, df: DataFrame, how: str = "inner", where: Column | None = None
    ) -> DataFrame:
        """Join ``df`` to the table on the join keys and the optional condition ``where``.

        The join is null-safe: null keys match each other, as they do in grouping.
        """
        aliases = {key: f"_lookup_{key}" for key in self.on}
        table = self.table.withColumnsRenamed(aliases)
        keys_match = all_of(
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
        )
        condition = keys_match if where is None else keys_match & where
        joined = df.join(
            F.broadcast(table) if self.is_broadcast else table, condition, how
        )
        return joined.drop(*aliases.values())

    def join_sparse(self, df: DataFrame, how: str) -> DataFrame:
        """Run a ``semi``, ``anti`` or ``left`` :meth:`join` on a stored ``df`` with few matches.

        If the table exceeds the broadcast limit, a Bloom filter of its keys is broadcast instead.
        Only the rows that pass it are shuffled and joined; the others are known to have no match.
        """
        key_types_match = (
            df.select(*self.on).dtypes == self.table.select(*self.on).dtypes
        )
        if self.is_broadcast or not key_types_match or not self._filter_rows:
            return self.join(df, how)
        row_index, word_index, mask = self._filter_place()
        probed = df.join(
            F.broadcast(self._filter), row_index == F.col("_filter_row"), "left"
        )
        may_match = F.col("_filter_words")[word_index].bitwiseAND(mask).eqNullSafe(mask)
        candidates, unmatched = (
            probed.where(cond).drop(*self._filter.columns)
            for cond in (may_match, ~may_match)
        )
        joined = self.join(candidates, how)
        return (
            joined
            if how == "semi"
            else joined.unionByName(unmatched, allowMissingColumns=True)
        )

    @cached_property
    def _filter_rows(self) -> int:
        """The Bloom filter's row count, or 0 if one bit per key exceeds the broadcast limit."""
        num_keys = self.table.count()
        row_bits = 64 * _FILTER_WORDS
        row_bytes = _BYTES_PER_ROW + 2 * _BYTES_PER_FIELD + row_bits // 8
        max_rows = max_broadcast_bytes(self.table.sparkSession) // row_bytes
        target_rows = math.ceil(num_keys * _FILTER_BITS_PER_KEY / row_bits)
        return min(target_rows, max_rows) if max_rows * row_bits >= num_keys else 0

    @cached_property
    def _filter(self) -> DataFrame:
        positions = self.table.select(*self._filter_place()).toDF(
            "_filter_row", "word", "bits"
        )
        words = [
            F.bit_or(F.when(F.col("word") == i, F.col("bits")).otherwise(0))
            for i in range(_FILTER_WORDS)
        ]
        # Repartition first, or every task would shuffle a nearly empty copy of the whole filter.
        by_row = positions.repartition("_filter_row").groupBy("_filter_row")
        return materialize(by_row.agg(F.array(*words).alias("_filter_words")))

    def _filter_place(self) -> tuple[Column, Column, Column]:
        """Return a key's Bloom filter position: row index, word index and three-bit mask."""
        key_hash = F.xxhash64(*self.on)

        def hash_index(shift: int, size: int) -> Column:
            return (F.shiftrightunsigned(key_hash, shift) % size).cast("int")

        one = F.lit(1).cast("bigint")
        a, b, c = (
            F.call_function("shiftleft", one, hash_index(shift, 64))
            for shift in (0, 6, 12)
        )
        return (
            hash_index(24, self._filter_rows),
            hash_index(18, _FILTER_WORDS),
            a.bitwiseOR(b).bitwiseOR(c),
        )


def estimate_num_tasks(df: DataFrame, rows_per_task: int) -> int:
    """Return a task count that uses all cores, with at most about ``rows_per_task`` rows each."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(df.count() / rows_per_task))


def dispatch_by_group_size(
    df: DataFrame, by: Sequence[str], small: Plan, large: Plan
) -> DataFrame:
    """Apply ``small`` to groups that fit in a task and ``large`` to the rest; union the results.

    All rows of a group go to exactly one of the two plans. ``large`` is not called if there are no
    oversized groups.
    """
    limit = max_group_rows(df.sparkSession)
    fraction = min(1.0, _PROBE_ROWS / limit)
    sample_counts = (
        df.select(*by).sample(fraction=fraction, seed=0).groupBy(*by).count()
    )
    oversized = sample_counts.where(F.col("count") > limit * fraction).drop("count")

    hot_keys = oversized.take(_MAX_LISTED_GROUPS + 1)
    if not hot_keys:
        return small(df)
    if len(hot_keys) <= _MAX_LISTED_GROUPS:
        is_large = any_of(
            all_of(F.col(c).eqNullSafe(key[c]) for c in by) for key in hot_keys
        )
        small_df = df.where(~is_large)
        large_df = df.where(is_large)
    else:
        lookup = Lookup(oversized, by)
        small_df = lookup.join(df, "anti")
        large_df = lookup.join(df, "semi")
    return small(small_df).unionByName(large(large_df))


def _measure_bytes(table: DataFrame) -> int:
    row_bytes = _BYTES_PER_ROW + sum(
        _estimate_value_bytes(F.col(f.name), f.dataType) for f in table.schema
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType() | BinaryType():
            content_bytes = F.octet_length(value)
        case StructType():
            content_bytes = sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case ArrayType():
            content_bytes = F.aggregate(
                value,
                F.lit(0).cast("bigint"),
                lambda acc, element: acc
                + _estimate_value_bytes(element, data_type.elementType),
            )
        case _:
            content_bytes = F.lit(0)
    return _BYTES_PER_FIELD + F.coalesce(content_bytes, F.lit(0)).cast("bigint")
