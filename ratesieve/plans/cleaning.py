"""Jobs that write cleaned quotes and the related audit tables."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesieve.functions.labels import normalize_label
from ratesieve.functions.rates import rates_in_order
from ratesieve.operators.cleaning import (
    canonicalize,
    clean,
    clean_currency,
    drop_invalid_dates,
    is_currency,
)
from ratesieve.operators.duplicates import deduplicate_daily
from ratesieve.operators.numbering import Order
from ratesieve.operators.outliers import flag_outliers
from ratesieve.operators.profiling import find_date_part_mismatches
from ratesieve.operators.quality import PROFILE_REPORTS, build_cleaning_profile
from ratesieve.operators.repair import repair_outliers
from ratesieve.operators.series import fill_business_days, with_view_id
from ratesieve.operators.skew import Lookup
from ratesieve.operators.validation import require_no_nulls, require_unique
from ratesieve.policy import SPELLING_RULES, WEEKEND, CleaningPolicy, OutlierRule
from ratesieve.schema import DATE, QUOTE_COLUMNS, QUOTE_KEY, RATES
from ratesieve.sources.scratch import materialize, scratch_scope
from ratesieve.sources.table import Table
from ratesieve.sources.tsv import TsvExport


def repaired_currency(
    quotes: DataFrame, policy: CleaningPolicy, currency: str, order: Order = ("id",)
) -> DataFrame:
    """Return the cleaned quotes of one currency, with outliers imputed from their neighbors."""
    return repair_outliers(clean_currency(quotes, policy, currency, order)).select(
        *quotes.columns
    )


def write_clean_table(
    quotes: DataFrame, policy: CleaningPolicy, output: str
) -> DataFrame:
    """Overwrite and return the ``cleaned`` table, after validating that quote keys are unique."""
    table = Table(quotes.sparkSession, f"{output}/cleaned")
    return table.replace(
        clean(quotes, policy), lambda df: require_unique(df, QUOTE_KEY)
    )


def write_repaired_table(
    quotes: DataFrame,
    policy: CleaningPolicy,
    currency: str,
    output: str,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Overwrite the ``repaired`` table with all cleaned quotes, repairing those of one currency.

    The outliers of all three rates are detected and repaired in the same stage, so there is no
    scratch table to drop. Raises, and keeps the existing table, if a required value is null or if
    ``check`` raises on the written rows.
    """
    require_no_nulls(quotes, ["id", "source_id", *QUOTE_COLUMNS])
    others = clean(quotes, policy).where(~is_currency(currency))
    table = Table(quotes.sparkSession, f"{output}/repaired")
    return table.replace(
        others.unionByName(repaired_currency(quotes, policy, currency)), check
    )


@scratch_scope()
def write_business_days(
    quotes: DataFrame, names: DataFrame, since: date, as_of: date, output: str
) -> DataFrame:
    """Overwrite the ``business_days`` table with gap-free daily rates for each official currency.

    ``names`` lists those currencies. Each day's quote with the lowest id is used if its rates are
    in order, and is forward-filled over the following weekdays until the next such quote.
    """
    official_names = names.select(
        normalize_label("currency_name").alias("currency")
    ).distinct()
    weekday_quotes = drop_invalid_dates(
        quotes.where(F.col(DATE) >= since), as_of, WEEKEND
    )
    canonical = canonicalize(
        weekday_quotes.select("id", *QUOTE_KEY, *RATES), SPELLING_RULES
    )
    daily = deduplicate_daily(
        Lookup(official_names, ["currency"]).join(canonical, "semi")
    )
    filled = fill_business_days(daily.where(rates_in_order())).withColumnRenamed(
        "id", "quote_id"
    )
    table = Table(quotes.sparkSession, f"{output}/business_days")
    return table.replace(filled.select(*QUOTE_KEY, "quote_id", *RATES, "age_days"))


def write_date_audit(quotes: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``date_audit`` table with quotes whose year or month contradicts their date."""
    audit = find_date_part_mismatches(quotes).select(
        "id",
        "source_id",
        DATE,
        "currency",
        "rate_year",
        "derived_year",
        "rate_month",
        "derived_month",
    )
    return Table(quotes.sparkSession, f"{output}/date_audit").replace(audit)


@scratch_scope()
def collect_outliers(
    quotes: DataFrame,
    policy: CleaningPolicy,
    currency: str,
    passes: Sequence[str],
    output: str,
) -> DataFrame:
    """Truncate the ``outliers`` table, then run one pass per rate that appends only new outliers.

    ``found_by`` names the rate of the pass that added a quote. The fences of all rates are computed
    in one scan, and the passes read only the small set of materialized outliers.
    """
    rule = OutlierRule(tested=tuple(dict.fromkeys(passes)))
    daily = clean_currency(quotes, policy, currency).select(*QUOTE_KEY, *RATES)
    outliers = materialize(flag_outliers(with_view_id(daily), rule).where("is_outlier"))

    def select_outliers(rate: str) -> DataFrame:
        flagged = outliers.where(f"{rate}_outside")
        return flagged.select(
            "source_id", "view_id", DATE, *RATES, F.lit(rate).alias("found_by")
        )

    table = Table(quotes.sparkSession, f"{output}/outliers")
    table.replace(select_outliers(passes[0]).limit(0))
    for rate in passes:
        table.append(
            select_outliers(rate).join(table.read(), ["source_id", "view_id"], "anti")
        )
    return table.read()


def export_profiles(
    quotes: DataFrame, policy: CleaningPolicy, output: str
) -> DataFrame:
    """Write the cleaning profile to the ``profile`` table, and export each report as TSV."""
    spark = quotes.sparkSession
    profile = Table(spark, f"{output}/profile").replace(
        build_cleaning_profile(quotes, policy)
    )
    for report in PROFILE_REPORTS:
        counts = profile.where(F.col("report") == report).drop("report")
        TsvExport(spark, f"{output}/{report}").write(
            counts, [F.desc("observations"), "category"]
        )
    return profile
