"""Data quality checks for constraints that Parquet and Spark's readers do not enforce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesieve.functions.logic import any_of, first_matching_condition
from ratesieve.schema import MAX_TEXT_LENGTH, QUOTE_COLUMNS, TEXT_COLUMNS


class DataQualityError(ValueError):
    """Raised when data violates a constraint that a job relies on."""


def has_null(columns: Sequence[str] = QUOTE_COLUMNS) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return any_of(F.isnull(name) for name in columns)


def schema_violation() -> Column:
    """Return the reason a typed quote is rejected from working tables, or null if it is valid."""
    too_long = any_of(F.length(name) > MAX_TEXT_LENGTH for name in TEXT_COLUMNS)
    return first_matching_condition({"missing_value": has_null(), "too_long": too_long})


def get_valid_rows(quotes: DataFrame) -> DataFrame:
    """Return the quotes with no null values and no text over the length limit."""
    return quotes.where(schema_violation().isNull())


def refused_rows(quotes: DataFrame) -> DataFrame:
    """Return the quotes that :func:`get_valid_rows` excludes, each with its ``reason``."""
    return quotes.withColumn("reason", schema_violation()).where(
        F.col("reason").isNotNull()
    )


def require_no_nulls(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise if any of the columns contains a null. Parquet statistics usually avoid a full scan."""
    null_row = df.select(*columns).where(has_null(columns)).first()
    if null_row is not None:
        raise DataQualityError(f"a required value is null in {null_row}")


def require_unique(df: DataFrame, key: Sequence[str]) -> None:
    """Raise if there are duplicate keys."""
    duplicates = df.groupBy(*key).count().where(F.col("count") > 1)
    top_duplicate = duplicates.orderBy(F.desc("count")).first()
    if top_duplicate is not None:
        raise DataQualityError(f"a key is repeated: {top_duplicate}")
