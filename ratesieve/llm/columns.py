"""Text column expressions and helpers for adding columns to documents with any schema."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesieve.operators.skew import Lookup


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_hash() -> Column:
    """Return a 64-bit hash of ``text`` to distinguish different texts that share an id."""
    return F.xxhash64("text")


def words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s+"), "")


def uniform(seed: int, *columns: Column | str) -> Column:
    """A number strictly between 0 and 1 that only ``seed`` and ``columns`` decide."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / 2.0**52


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def unique_column_name(docs: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``."""
    max_underscores = max(len(name) - len(name.lstrip("_")) for name in docs.columns)
    return "_" * (max_underscores + 1) + base_name


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``docs`` as a top-level column."""
    temp_col = unique_column_name(docs, "record")
    df = docs.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_lookup_table(
    docs: DataFrame, lookup_df: DataFrame, keys: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Join ``docs`` to a materialized lookup table with at most one row per key.

    ``keys`` maps each key column of ``lookup_df`` to an expression over ``docs``. The join is
    null-safe. The table's size is checked, and a small table is broadcast to avoid shuffling texts.
    """
    aliases = {name: unique_column_name(docs, name) for name in lookup_df.columns}
    join_keys = {aliases[name]: expr for name, expr in keys.items()}
    joined = Lookup(lookup_df.toDF(*aliases.values()), join_keys, is_stored=True).join(
        docs.withColumns(join_keys), how
    )
    value_cols = [
        name for name in aliases if name not in keys and aliases[name] in joined.columns
    ]
    return joined.withColumns({name: F.col(aliases[name]) for name in value_cols}).drop(
        *aliases.values()
    )
