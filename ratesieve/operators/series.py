"""Operators for daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratesieve.functions.dates import business_day_number
from ratesieve.functions.decimals import ratio
from ratesieve.operators.cleaning import is_currency
from ratesieve.operators.duplicates import keep_first
from ratesieve.operators.skew import Lookup, dispatch_by_group_size
from ratesieve.policy import SATURDAY, SUNDAY
from ratesieve.policy import WEEKEND
from ratesieve.schema import CENTRAL, DATE, QUOTE_KEY, SERIES


def with_view_id(
    daily: DataFrame, series_key: Sequence[str] = SERIES, date_col: str = DATE
) -> DataFrame:
    """Number each series' rows from 1, newest first. Expects one row per series and day."""
    window = Window.partitionBy(*series_key).orderBy(F.desc(date_col))
    return daily.withColumn("view_id", F.row_number().over(window).cast("bigint"))


def find_gaps(
    daily: DataFrame,
    min_missing_days: int,
    series_key: Sequence[str] = SERIES,
    date_col: str = DATE,
) -> DataFrame:
    """Find gaps of at least ``min_missing_days`` weekdays (Monday to Friday) in each series.

    ``daily`` must have one row per series and day. Weekend rows do not interrupt a gap.
    """
    window = Window.partitionBy(*series_key).orderBy(date_col)
    intervals = daily.where(~F.dayofweek(date_col).isin(SATURDAY, SUNDAY)).select(
        *series_key,
        F.col(date_col).alias("last_seen"),
        F.lead(date_col).over(window).alias("next_seen")
    )
    gap_days = business_day_number("next_seen") - business_day_number("last_seen") - 1
    return intervals.withColumn("missing_days", gap_days).where(
        gap_days >= min_missing_days
    )


def find_stale_runs(
    daily: DataFrame,
    min_length: int,
    measure: str = CENTRAL,
    series_key: Sequence[str] = SERIES,
    date_col: str = DATE,
) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive rows with the same value in each series.

    ``daily`` must have one row per series and day.
    """
    window = Window.partitionBy(*series_key).orderBy(date_col)
    is_repeat = F.col(measure).eqNullSafe(F.lag(measure).over(window))
    run_start = F.max(F.when(~F.col("_repeats"), F.col(date_col))).over(window)
    # Most runs have length one, so aggregate only the rows that repeat the previous value.
    runs = (
        daily.withColumn("_repeats", is_repeat)
        .withColumn("first_date", run_start)
        .where(F.col("_repeats") | F.lit(min_length <= 1))
        .groupBy(*series_key, "first_date")
        .agg(
            F.max(date_col).alias("last_date"),
            F.max(measure).alias(measure),
            (F.count_if("_repeats") + 1).alias("observations"),
        )
    )
    return runs.where(
        (F.col("observations") >= min_length) & F.col(measure).isNotNull()
    )


def compute_cross_rates(quotes: DataFrame, base_currency: str) -> DataFrame:
    """Price all other currencies in ``base_currency``, using the same source's latest base rate.

    Quotes are deduplicated by source, currency and day, keeping the lowest id. ``base_date`` is the
    latest date with a positive base rate on or before the quote date, and ``cross_rate`` is the
    ratio of the two central rates; both are null if there is no such date.

    For a normal-sized source, the base rate is forward-filled over its rows in date order. For an
    oversized source, it is forward-filled over a calendar with one row per day, regardless of the
    number of currencies, and then joined back by day.
    """
    is_base = is_currency(base_currency)
    source_day = ["source_id", DATE]

    def fill_with_window(small_df: DataFrame) -> DataFrame:
        deduped = keep_first(
            small_df.repartition("source_id"), [*source_day, "currency"], ["id"]
        )
        with_base_rate = deduped.withColumn(
            "base_rate", F.when(is_base, F.col(CENTRAL))
        )
        return _forward_fill_base_rate(with_base_rate).where(~is_base)

    def fill_with_calendar_join(large_df: DataFrame) -> DataFrame:
        calendar = large_df.groupBy(*source_day).agg(
            F.min_by(CENTRAL, F.when(is_base, F.col("id"))).alias("base_rate")
        )
        non_base_quotes = keep_first(large_df.where(~is_base), QUOTE_KEY, ["id"])
        return Lookup(_forward_fill_base_rate(calendar), source_day).join(
            non_base_quotes, "left"
        )

    filled = dispatch_by_group_size(
        quotes, ["source_id"], fill_with_window, fill_with_calendar_join
    )
    cross_rate = ratio(F.col(CENTRAL), F.col("base_rate"))
    return filled.withColumn("cross_rate", cross_rate).drop("base_rate")


def _forward_fill_base_rate(df: DataFrame) -> DataFrame:
    """Forward-fill each source's latest positive ``base_rate`` on or before the row's date."""
    window = Window.partitionBy("source_id").orderBy(DATE)
    is_valid = F.col("base_rate") > 0
    return df.withColumns(
        {
            "base_date": F.last(F.when(is_valid, F.col(DATE)), ignorenulls=True).over(
                window
            ),
            "base_rate": F.last(
                F.when(is_valid, F.col("base_rate")), ignorenulls=True
            ).over(window),
        }
    )


def fill_business_days(daily: DataFrame) -> DataFrame:
    """Forward-fill each series over all weekdays from its first quote to its last.

    Holidays are included. A day without a quote gets the latest earlier one, which is ``age_days``
    old. ``daily`` must have one row per series and day.
    """
    next_date = F.lead(DATE).over(Window.partitionBy(*SERIES).orderBy(DATE))
    spans = daily.withColumn("_days", F.coalesce(F.datediff(next_date, DATE), F.lit(1)))
    exploded = spans.withColumn(
        "age_days", F.explode(F.sequence(F.lit(0), F.col("_days") - 1))
    )
    filled = exploded.withColumn(DATE, F.date_add(DATE, "age_days")).drop("_days")
    return filled.where(~F.dayofweek(DATE).isin(*WEEKEND))
