"""Data profiling to identify quality issues in a table before cleaning."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesieve.functions.dates import (
    date_parts_match,
    month_name,
    week_number,
    weekday_name,
    year_of,
)
from ratesieve.functions.decimals import format_percent, ratio
from ratesieve.operators.validation import has_null
from ratesieve.schema import DATE


def find_rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of ``columns``, listing those columns in ``null_columns``."""
    null_columns = F.concat_ws(",", *[F.when(F.isnull(name), name) for name in columns])
    return df.where(has_null(columns)).withColumn("null_columns", null_columns)


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count, exact distinct count, min and max."""
    value_counts_df = df.groupingSets([[name] for name in columns], *columns).agg(
        F.count("*").alias("_rows"),
        *[(F.grouping(name) == 0).alias(f"_of_{name}") for name in columns],
    )
    profiles = []
    for name in columns:
        null_count = F.sum(
            F.when(F.col(f"_of_{name}") & F.isnull(name), F.col("_rows"))
        )
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.coalesce(null_count, F.lit(0)).alias("null_count"),
                F.count(name).alias("distinct_count"),
                F.min(name).cast("string").alias("min_value"),
                F.max(name).cast("string").alias("max_value"),
            )
        )
    return value_counts_df.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def compute_date_range(
    df: DataFrame, by: Sequence[str] = (), day: str = DATE
) -> DataFrame:
    """Compute the row count and the first and last date per group, or for the whole table."""
    return df.groupBy(*by).agg(
        F.count("*").alias("observations"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )


def future_rows(df: DataFrame, as_of: date, day: str = DATE) -> DataFrame:
    """Return rows dated after ``as_of``, with a ``days_ahead`` column."""
    future_df = df.where(F.col(day) > F.lit(as_of))
    return future_df.withColumn("days_ahead", F.datediff(day, F.lit(as_of)))


def profile_labels(df: DataFrame, column: str) -> DataFrame:
    """Return length, row count and variant count per label, ignoring case and trailing spaces."""
    variants_df = df.groupBy(column).count()
    labels_df = variants_df.groupBy(F.upper(F.rtrim(column)).alias("label")).agg(
        F.sum("count").alias("observations"), F.count("*").alias("spellings")
    )
    return labels_df.select(
        "label", F.length("label").alias("char_length"), "observations", "spellings"
    )


def compute_distribution(df: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Compute each category's row count and share of the total, as a ratio and a percent string."""
    observations = F.col("observations")
    total = F.col("_total")
    shares = {
        "share": ratio(observations, total),
        "share_text": format_percent(observations, total),
    }
    return _counts_with_totals(df, by).withColumns(shares).drop("_total", "_categories")


def compute_weekday_distribution(df: DataFrame, day: str = DATE) -> DataFrame:
    """Apply :func:`compute_distribution` to weekdays, numbered from 1 for Sunday."""
    by = [F.dayofweek(day).alias("weekday_no"), weekday_name(day).alias("weekday_name")]
    return compute_distribution(df, by)


def compute_share_balance(df: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Compute each category's share of rows, the mean share and the absolute deviation from it."""
    observations = F.col("observations")
    total = F.col("_total")
    num_categories = F.col("_categories")
    deviation = (F.abs(observations * num_categories - total), total * num_categories)
    shares = {
        "share": ratio(observations, total),
        "mean_share": ratio(F.lit(1), num_categories),
        "abs_deviation": ratio(*deviation),
        "share_text": format_percent(observations, total),
        "mean_share_text": format_percent(F.lit(1), num_categories),
        "deviation_text": format_percent(*deviation),
    }
    return _counts_with_totals(df, by).withColumns(shares).drop("_total", "_categories")


def monthly_counts(
    df: DataFrame, year: int, by: Sequence[str] = (), day: str = DATE
) -> DataFrame:
    """Count the rows in each month of ``year``, with months formatted as ``yyyy-MM``."""
    year_df = df.where(F.col(day).between(date(year, 1, 1), date(year, 12, 31)))
    grouped = year_df.groupBy(*by, F.date_format(day, "yyyy-MM").alias("year_month"))
    return grouped.agg(F.count("*").alias("observations"))


def compute_calendar_coverage(
    df: DataFrame, by: Sequence[str] = (), day: str = DATE
) -> DataFrame:
    """Count the rows, distinct months and distinct Sunday-based weeks in each year."""
    return df.groupBy(*by, year_of(day).alias("rate_year")).agg(
        F.count("*").alias("datapoints"),
        _count_distinct_below_64(F.month(day)).alias("observed_months"),
        _count_distinct_below_64(week_number(day)).alias("observed_weeks"),
    )


def find_date_part_mismatches(df: DataFrame) -> DataFrame:
    """Return rows whose stored year or month does not match the date, adding the derived values."""
    derived_columns = {"derived_year": year_of(DATE), "derived_month": month_name(DATE)}
    return df.where(~date_parts_match()).withColumns(derived_columns)


def consistency_category(is_consistent: Column) -> Column:
    """Map a date part consistency flag to its report category."""
    return F.when(is_consistent, "Consistent").otherwise("Inconsistent")


def summarize_consistency(df: DataFrame) -> DataFrame:
    """Count rows by whether their stored year and month match their date."""
    grouped = df.groupBy(consistency_category(date_parts_match()).alias("category"))
    return grouped.agg(F.count("*").alias("observations"))


def _counts_with_totals(df: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Count rows per category, with totals from a scalar subquery that reuses the same shuffle."""
    counts_df = df.groupBy(*by).agg(F.count("*").alias("observations"))
    totals_df = counts_df.agg(
        F.struct(
            F.sum("observations").alias("_total"), F.count("*").alias("_categories")
        )
    )
    return counts_df.withColumn("_totals", totals_df.scalar()).select(
        *counts_df.columns, "_totals.*"
    )


def _count_distinct_below_64(value: Column) -> Column:
    """Count distinct integers in [0, 64) with a bitset to avoid the ``count_distinct`` shuffle."""
    bitmask = F.call_function("shiftleft", F.lit(1).cast("bigint"), value)
    return F.bit_count(F.bit_or(bitmask)).cast("bigint")
