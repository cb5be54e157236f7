"""Distribute a per-key result across duplicate rows by giving each copy its own index."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratesieve.llm.columns import unique_column_name
from ratesieve.operators.numbering import number_large_groups
from ratesieve.session import max_group_rows
from ratesieve.sources.scratch import materialize


def assign_results_to_copies(
    docs: DataFrame,
    lookup_df: DataFrame,
    keys: Mapping[str, Column],
    max_copies: int,
    build_columns: Callable[[Column, Column], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns that ``build_columns`` derives from each row's lookup entry and copy index.

    ``keys`` maps each key column of ``lookup_df`` to an expression over ``docs``. An entry's
    ``rows`` field is its number of matching rows, at most ``max_copies``. Those rows are indexed
    from 0 in arbitrary order.
    """
    key_col, entry_col, row_num_col = (
        unique_column_name(docs, name) for name in ("key", "entry", "turn")
    )
    value_cols = [name for name in lookup_df.columns if name not in keys]
    entries = lookup_df.select(
        F.struct(*keys).alias(key_col), F.struct(*value_cols).alias(entry_col)
    )
    # Cast first: a cast in the join condition would hide the output's partitioning from Spark.
    keyed = docs.withColumn(
        key_col, F.struct(*keys.values()).cast(entries.schema[key_col].dataType)
    )
    joined = keyed.join(entries, key_col, "left")

    skew_threshold = max_group_rows(docs.sparkSession)
    if max_copies <= 1:
        numbered = joined.withColumn(row_num_col, F.lit(1))
    elif max_copies <= skew_threshold:
        numbered = joined.withColumn(row_num_col, _row_number_within(F.col(key_col)))
    else:
        is_skewed = F.col(entry_col).rows > skew_threshold
        # Forcing a separate shuffle for the window lets Spark split the join's hot keys.
        small_groups = joined.where(~is_skewed).withColumn(
            row_num_col, _row_number_within(F.struct(key_col))
        )
        numbered = small_groups.union(
            _number_skewed_rows(joined.where(is_skewed), key_col)
        )
    return numbered.withColumns(
        build_columns(F.col(entry_col), F.col(row_num_col) - 1)
    ).drop(key_col, entry_col, row_num_col)


def _row_number_within(key: Column) -> Column:
    return F.row_number().over(Window.partitionBy(key).orderBy(key))


def _number_skewed_rows(df: DataFrame, key: str) -> DataFrame:
    """Number each key's rows across tasks, materializing the order so it is stable on retries."""
    row_id = F.monotonically_increasing_id()
    materialized = materialize(
        df.select(key, row_id, F.struct("*")).toDF("key", "arrival", "row")
    )
    return number_large_groups(materialized, ["key"], ["arrival"], "turn").select(
        "row.*", "turn"
    )
