"""Find the small set of rows to append or upsert into a much larger table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesieve.functions.logic import first_matching_condition
from ratesieve.operators.skew import Lookup


def find_missing_rows(
    target: DataFrame, candidates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``candidates`` (one per non-null key) missing from the much larger ``target``."""
    lookup = Lookup(candidates, key)
    existing_keys = lookup.join(target.select(*key), "semi").distinct()
    return lookup.table.join(existing_keys, list(key), "anti")


def detect_changes(
    target: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return ``incoming`` rows that are new to the much larger ``target`` or change ``value_cols``.

    Both inputs must have one row per key. ``change_kind`` is ``inserted`` or ``updated``.
    """
    lookup = Lookup(incoming.select(*key, *value_cols), key)
    old, new = F.col("_old"), F.struct(*value_cols)
    existing = lookup.join_sparse(target.select(*key, new.alias("_old")), "semi")
    change_kind = first_matching_condition(
        {"inserted": old.isNull(), "updated": old != new}
    )
    joined = lookup.table.join(existing, list(key), "left")
    return joined.where(change_kind.isNotNull()).select(
        *key, *value_cols, change_kind.alias("change_kind")
    )
