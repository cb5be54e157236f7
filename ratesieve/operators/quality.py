"""Data quality reports that count several defect types in a single pass over the quotes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesieve.functions.dates import date_parts_match, weekday_name
from ratesieve.functions.decimals import ratio
from ratesieve.functions.logic import any_of
from ratesieve.functions.rates import rates_in_order
from ratesieve.operators.cleaning import (
    canonicalize,
    get_drop_reason,
    is_valid_date,
    normalize_labels,
)
from ratesieve.operators.duplicates import surplus_rows
from ratesieve.operators.profiling import consistency_category
from ratesieve.operators.skew import dispatch_by_group_size, estimate_num_tasks
from ratesieve.policy import SUNDAY, CleaningPolicy
from ratesieve.schema import DATE, QUOTE_KEY

PROFILE_REPORTS = ("weekday", "currency", "duplicates", "consistency")

_KEYS_PER_TASK = 500_000


def build_source_scorecard(quotes: DataFrame, as_of: date) -> DataFrame:
    """Count each source's rows by defect type, plus the number and share with any defect."""
    defect_checks = {
        "sunday_rows": F.dayofweek(DATE) == SUNDAY,
        "future_rows": F.col(DATE) > F.lit(as_of),
        "padded_rows": F.col("currency") != F.trim("currency"),
        "inconsistent_rows": ~date_parts_match(),
        "disordered_rows": ~rates_in_order(),
    }

    def count_defects_by_key(df: DataFrame) -> DataFrame:
        # Every row after a key's first is a duplicate, so only the first can be valid.
        return df.groupBy(*QUOTE_KEY).agg(
            F.count("*").alias("observations"),
            (F.count("*") - 1).alias("surplus_rows"),
            *[F.count_if(name).alias(name) for name in defect_checks],
            F.min_by(~any_of(map(F.col, defect_checks)), "id").alias("first_is_sound"),
        )

    # Most keys have one row, so map-side partial aggregation would only waste task memory.
    num_tasks = estimate_num_tasks(quotes, _KEYS_PER_TASK)
    key_counts_df = dispatch_by_group_size(
        normalize_labels(quotes.withColumns(defect_checks)),
        QUOTE_KEY,
        small=lambda small_df: count_defects_by_key(
            small_df.repartition(num_tasks, *QUOTE_KEY)
        ),
        large=count_defects_by_key,
    )
    count_columns = (
        "observations",
        "sunday_rows",
        "future_rows",
        "padded_rows",
        "surplus_rows",
        "inconsistent_rows",
        "disordered_rows",
    )
    scorecard_df = key_counts_df.groupBy("source_id").agg(
        *[F.sum(name).alias(name) for name in count_columns],
        (F.sum("observations") - F.count_if("first_is_sound")).alias("defective_rows"),
    )
    return scorecard_df.withColumn(
        "defect_share", ratio(F.col("defective_rows"), F.col("observations"))
    )


def dropped_quotes(quotes: DataFrame, policy: CleaningPolicy) -> DataFrame:
    """Return the id, canonical key and first matching ``reason`` of each row that cleaning drops.

    A ``duplicate`` also has the id of the retained row in ``kept_id``.
    """
    canonical_df = canonicalize(quotes, policy.label_rules)
    reasons_df = canonical_df.select(
        "id", *QUOTE_KEY, get_drop_reason(policy).alias("reason")
    )
    duplicates_df = surplus_rows(reasons_df.where(F.isnull("reason")), QUOTE_KEY).drop(
        "row_num"
    )
    return duplicates_df.fillna({"reason": "duplicate"}).unionByName(
        reasons_df.where(F.isnotnull("reason")), allowMissingColumns=True
    )


def build_cleaning_profile(quotes: DataFrame, policy: CleaningPolicy) -> DataFrame:
    """Compute the counts for :data:`PROFILE_REPORTS`, each at its own cleaning stage.

    Weekdays are counted on the raw rows, currencies after date filtering and label correction,
    duplicates after currency filtering, and consistency after deduplication.
    """
    key_counts_df = (
        canonicalize(quotes, policy.label_rules)
        .groupBy(*QUOTE_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.min_by(date_parts_match(), "id").alias("agrees"),
        )
    )
    category_counts_df = key_counts_df.groupBy(
        "currency",
        "agrees",
        weekday_name(DATE).alias("weekday"),
        is_valid_date(policy.as_of, policy.closed_weekdays).alias("dated"),
    ).agg(F.sum("copies").alias("total"), F.count("*").alias("distinct"))

    total = F.col("total")
    distinct = F.col("distinct")
    has_valid_date = F.col("dated")
    is_retained = has_valid_date & ~F.col("currency").isin(*policy.dropped_currencies)
    entries = F.array(
        _build_profile_entry("weekday", F.col("weekday"), total),
        _build_profile_entry(
            "currency", F.col("currency"), F.when(has_valid_date, total)
        ),
        _build_profile_entry("duplicates", F.lit("Total"), F.when(is_retained, total)),
        _build_profile_entry(
            "duplicates", F.lit("Distinct"), F.when(is_retained, distinct)
        ),
        _build_profile_entry(
            "consistency",
            consistency_category(F.col("agrees")),
            F.when(is_retained, distinct),
        ),
    )
    entries_df = category_counts_df.select(F.inline(entries)).where(
        F.col("observations").isNotNull()
    )
    return entries_df.groupBy("report", "category").agg(
        F.sum("observations").alias("observations")
    )


def _build_profile_entry(report: str, category: Column, observations: Column) -> Column:
    return F.struct(
        F.lit(report).alias("report"),
        category.alias("category"),
        observations.alias("observations"),
    )
