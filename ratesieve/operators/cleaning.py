"""Cleaning steps that turn raw quotes into one valid row per source, currency and day."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesieve.functions.dates import month_name, year_of
from ratesieve.functions.labels import apply_rules, normalize_label
from ratesieve.functions.logic import evaluate_once, first_matching_condition
from ratesieve.operators.duplicates import keep_first
from ratesieve.operators.numbering import Order
from ratesieve.operators.skew import Lookup
from ratesieve.policy import SUNDAY, CleaningPolicy, LabelRule
from ratesieve.schema import DATE, QUOTE_KEY, SERIES


def is_valid_date(
    as_of: date, closed_weekdays: Sequence[int] = (SUNDAY,), day: str = DATE
) -> Column:
    """Check that a date is neither after ``as_of`` nor on a weekday when the market is closed."""
    return (F.col(day) <= F.lit(as_of)) & ~F.dayofweek(day).isin(*closed_weekdays)


def drop_invalid_dates(
    rows: DataFrame,
    as_of: date,
    closed_weekdays: Sequence[int] = (SUNDAY,),
    day: str = DATE,
) -> DataFrame:
    """Drop rows dated in the future or on a closed weekday."""
    return rows.where(is_valid_date(as_of, closed_weekdays, day))


def normalize_labels(rows: DataFrame, column: str = "currency") -> DataFrame:
    """Trim and upper-case a label, so that later steps can compare it with plain equality."""
    return rows.withColumn(column, normalize_label(column))


def canonicalize(
    rows: DataFrame, rules: Sequence[LabelRule], column: str = "currency"
) -> DataFrame:
    """Normalise a label and apply ``rules`` in order, each to the result of the previous rule."""
    canonical_label = evaluate_once(apply_rules(F.col(column), rules)["label"])
    return normalize_labels(rows, column).withColumn(column, canonical_label)


def drop_listed(
    rows: DataFrame, category: Column, values: Sequence[object]
) -> DataFrame:
    """Drop rows whose category is in ``values``. Rows with a null category are kept."""
    return rows.where(category.isNull() | ~category.isin(*values))


def drop_rare(
    rows: DataFrame, category: str, group_cols: Sequence[str], min_share: Decimal
) -> DataFrame:
    """Drop categories that account for strictly less than ``min_share`` of their group's rows."""
    key = [*group_cols, category]
    counts = rows.groupBy(*key).agg(F.count("*").alias("_rows"))
    totals = counts.groupBy(*group_cols).agg(F.sum("_rows").alias("_all"))
    rare = counts.join(totals, list(group_cols)).where(
        F.col("_rows") < F.col("_all") * min_share
    )
    return Lookup(rare.select(*key), key).join(rows, "anti")


def repair_date_parts(
    rows: DataFrame, day: str = DATE, year: str = "rate_year", month: str = "rate_month"
) -> DataFrame:
    """Overwrite the year and month name with values derived from the date."""
    return rows.withColumns({year: year_of(day), month: month_name(day)})


def with_year(rows: DataFrame, day: str = DATE) -> DataFrame:
    """Derive ``rate_year`` from the date for grouping, since the raw year is unreliable."""
    return rows.withColumn("rate_year", year_of(day))


def with_year_and_month(rows: DataFrame, day: str = DATE) -> DataFrame:
    """Derive ``rate_year`` and a numeric ``rate_month`` (as used in all reports) from the date."""
    return rows.withColumns({"rate_year": year_of(day), "rate_month": F.month(day)})


def clean(
    quotes: DataFrame, policy: CleaningPolicy, order: Order = ("id",)
) -> DataFrame:
    """Apply the full cleaning policy and keep the first row per source, currency and day."""
    return repair_date_parts(
        keep_first(_apply_row_rules(quotes, policy), QUOTE_KEY, order)
    )


def clean_currency(
    quotes: DataFrame, policy: CleaningPolicy, currency: str, order: Order = ("id",)
) -> DataFrame:
    """Return the output of :func:`clean` for one currency, partitioned by series."""
    currency_quotes = _apply_row_rules(quotes, policy).where(is_currency(currency))
    # One currency is such a small fraction of the table that shuffling it twice is cheaper than
    # the extra scan ``deduplicate_daily`` needs to avoid a shuffle.
    return repair_date_parts(
        keep_first(currency_quotes, QUOTE_KEY, order).repartition(*SERIES)
    )


def is_currency(currency: str) -> Column:
    """Check whether the normalised ``currency`` column matches the given value, ignoring case."""
    return F.col("currency") == normalize_label(F.lit(currency))


def get_drop_reason(policy: CleaningPolicy, label_col: str = "currency") -> Column:
    """Return the first cleaning rule that drops a row, given its canonical label, or null."""
    return first_matching_condition(
        {
            "future_date": F.col(DATE) > F.lit(policy.as_of),
            "closed_weekday": F.dayofweek(DATE).isin(*policy.closed_weekdays),
            "thin_year": F.year(DATE).isin(*policy.dropped_years),
            "thin_currency": F.col(label_col).isin(*policy.dropped_currencies),
        }
    )


def _apply_row_rules(quotes: DataFrame, policy: CleaningPolicy) -> DataFrame:
    """Apply all row-level cleaning rules.

    These run before deduplication, so that different spellings of a label count as duplicates
    and dropped rows are never shuffled.
    """
    return (
        drop_invalid_dates(quotes, policy.as_of, policy.closed_weekdays)
        .transform(drop_listed, F.year(DATE), policy.dropped_years)
        .transform(canonicalize, policy.label_rules)
        .transform(drop_listed, F.col("currency"), policy.dropped_currencies)
    )
