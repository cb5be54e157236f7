"""Key-based table updates that rewrite only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesieve.operators.skew import Lookup
from ratesieve.sources.table import PARTITION_COLUMN, Table


def read_partitions_for_ids(table: Table, ids: Lookup) -> DataFrame:
    """Read the partitions containing any of ``ids``, including the ``part`` column.

    Works with any partitioning. Partitions are located by scanning only the id column, skipping
    files outside the id range.
    """
    (id_column,) = ids.on
    min_id, max_id = ids.table.agg(F.min(id_column), F.max(id_column)).first()
    candidates = table.read_with_parts().where(F.col(id_column).between(min_id, max_id))
    return table.read_with_parts(table.parts_of(ids.join(candidates, "semi")))


def replace_rows(table: Table, delete_keys: Lookup, new_rows: DataFrame) -> None:
    """Atomically delete the rows matching ``delete_keys`` and insert ``new_rows``.

    ``delete_keys`` must include the keys of ``new_rows``. Both need either the table's ``part``
    column or the columns it is derived from. Key matching is null-safe. Retained rows are copied
    without a shuffle: all of them if the key set is small, and nearly all otherwise.
    """
    partitioned = table.with_parts(new_rows).hint("rebalance", PARTITION_COLUMN)
    partitions = table.parts_of(delete_keys.table)
    table.replace_parts(
        partitions,
        lambda df: delete_keys.join_sparse(df, "anti").unionByName(partitioned),
    )


def upsert_rows(table: Table, key: Sequence[str], updates: DataFrame) -> None:
    """Upsert ``updates``, replacing all existing rows with a matching key.

    ``updates`` must be materialized, and ``key`` must determine the partition.
    """
    replace_rows(table, Lookup(updates.select(*key), key, is_stored=True), updates)
