"""Arrow UDF helpers that process whole texts in chunks of a few megabytes to bound memory use."""

import pickle
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20

# A ``bytes.translate`` table that lowercases ASCII letters and replaces non-alphanumeric ASCII with
# spaces. This leaves space-separated normalized words at their original byte offsets.
WORD_NORMALIZATION_TABLE = bytes(
    c if c > 0x7F or chr(c).isalnum() else 0x20 for c in range(256)
).lower()


def as_bytes(text: Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_chunk_slices(
    texts: pa.Array | list[bytes], size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices that split ``texts`` into chunks of at most ``size`` bytes plus one text."""
    lengths = (
        list(map(len, texts)) if isinstance(texts, list) else pc.binary_length(texts)
    )
    lengths = np.asarray(lengths, np.int64)
    starts = find_run_starts((np.cumsum(lengths) - lengths) // size).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_texts(
    func: Callable[..., Sequence | pa.Array],
    schema: str,
    text: Column,
    *extra_cols: Column,
) -> Column:
    """Apply ``func`` to one chunk of rows at a time and return a column of type ``schema``.

    ``func`` receives a list of texts as bytes plus one list per column in ``extra_cols``. It must
    return one value per text, using tuples for structs.
    """
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for chunk in iter_chunk_slices(arrays[0]):
            values = func(*(array[chunk].to_pylist() for array in arrays))
            results.append(pa.array(values, arrow_type))
        return pa.concat_arrays(results)

    # The UDF is deterministic; the flag only stops Spark from re-evaluating it for a filter.
    udf = F.arrow_udf(process_batch, spark_type).asNondeterministic()
    return udf(as_bytes(text), *extra_cols)


def map_slices(
    func: Callable[[pa.Array], Sequence | pa.Array], schema: str, column: Column
) -> Column:
    """Apply ``func`` to one Arrow slice at a time and return a column of type ``schema``.

    Results are streamed back per slice, which suits outputs much larger than their input.
    """
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            rows_per_slice = len(array) * CHUNK_BYTES // (array.nbytes + 1) + 1
            for start in range(0, len(array), rows_per_slice):
                yield pa.array(func(array[start : start + rows_per_slice]), arrow_type)

    return F.arrow_udf(process_batches, spark_type).asNondeterministic()(column)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object along with its code, since this package is not installed on executors."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    """Serialize a broadcast value with cloudpickle, as tasks do. Unpickles to the wrapped value."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        buffers = []
        pickled = cloudpickle.dumps(self._value, 5, buffers.append)
        return partial(pickle.loads, buffers=buffers), (pickled,)


class BoundedCache(dict):
    """Memoize ``compute`` for keys no longer than ``max_length``, clearing the cache when full."""

    def __init__(
        self, compute: Callable, max_entries: int = 690_000, max_length: int = 48
    ):
        self._compute = compute
        self._max_entries = max_entries
        self._max_length = max_length

    def __missing__(self, key: Sequence) -> object:
        result = self._compute(key)
        if len(key) <= self._max_length:
            if len(self) >= self._max_entries:
                self.clear()
            self[key] = result
        return result


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal ``keys``."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def merge_intervals(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent intervals. Ends are exclusive."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = starts[1:] > max_ends[:-1]
    return list(
        zip(starts[np.r_[True, gaps]].tolist(), max_ends[np.r_[gaps, True]].tolist())
    )


def find_match_spans(pattern: re.Pattern, text: str) -> np.ndarray:
    """Return an array with one ``(start, end)`` row per match of ``pattern``."""
    bounds = chain.from_iterable(map(re.Match.span, pattern.finditer(text)))
    return np.fromiter(bounds, np.int64).reshape(-1, 2)
