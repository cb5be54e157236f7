"""Single-currency reports, built by cleaning and repairing raw quotes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesieve.functions.decimals import ratio
from ratesieve.operators.cleaning import clean_currency
from ratesieve.operators.repair import repair_outliers
from ratesieve.operators.reporting import (
    monthly_averages,
    compute_year_end_snapshot,
    yearly_change,
    compute_yearly_medians,
)
from ratesieve.policy import CleaningPolicy
from ratesieve.schema import CENTRAL, QUOTE_KEY, RATES, SERIES_YEAR
from ratesieve.sources.table import Table
from ratesieve.sources.tsv import TsvExport

MONTHLY_REPORT = "monthly_report"
INVERSE_CHANGE_REPORT = "inverse_change_report"


def monthly_report(
    quotes: DataFrame, currency: str, as_of: date, output: str
) -> DataFrame:
    """Store, export and return a currency's monthly average rates per source."""
    return publish_monthly_report(_get_repaired_rates(quotes, currency, as_of), output)


def publish_monthly_report(repaired: DataFrame, output: str) -> DataFrame:
    """Store and export the monthly averages of already repaired quotes."""
    report = monthly_averages(repaired).drop("observations")
    return publish(
        report, f"{output}/{MONTHLY_REPORT}", ["source_id", "rate_year", "rate_month"]
    )


def compute_year_end_changes(
    quotes: DataFrame, currency: str, as_of: date
) -> DataFrame:
    """Return a currency's year-end central rate per source, with all year-over-year metrics."""
    return compute_snapshot_changes(_get_repaired_rates(quotes, currency, as_of), as_of)


def compute_snapshot_changes(repaired: DataFrame, as_of: date) -> DataFrame:
    """Compute the same metrics as :func:`compute_year_end_changes` from already repaired quotes."""
    return yearly_change(
        compute_year_end_snapshot(repaired, as_of, [CENTRAL]), "avg_central_rate"
    )


def build_change_report(quotes: DataFrame, currency: str, as_of: date) -> DataFrame:
    """Return the year-over-year change in a currency's year-end price, per source."""
    return select_price_changes(compute_year_end_changes(quotes, currency, as_of))


def select_price_changes(changes: DataFrame) -> DataFrame:
    """Select the foreign currency price columns from :func:`compute_year_end_changes` output."""
    return changes.select(
        *SERIES_YEAR, "avg_central_rate", "change_ratio", "change_rate"
    )


def inverse_change_report(
    quotes: DataFrame, currency: str, as_of: date, output: str
) -> DataFrame:
    """Store and export the year-over-year change in the home currency's value in ``currency``."""
    return publish_inverse_changes(
        compute_year_end_changes(quotes, currency, as_of), output
    )


def publish_inverse_changes(changes: DataFrame, output: str) -> DataFrame:
    """Store and export the inverse (home currency) metrics of :func:`compute_year_end_changes`."""
    report = changes.select(
        *SERIES_YEAR,
        ratio(F.lit(1), F.col("avg_central_rate")).alias("inverse_rate"),
        F.col("inverse_change_ratio").alias("change_ratio"),
        F.col("inverse_change_rate").alias("change_rate"),
    )
    return publish(
        report, f"{output}/{INVERSE_CHANGE_REPORT}", ["source_id", "rate_year"]
    )


def build_median_report(quotes: DataFrame, currency: str, as_of: date) -> DataFrame:
    """Return the yearly median and spread of a currency's central rate, per source."""
    return compute_yearly_medians(_get_repaired_rates(quotes, currency, as_of)).drop(
        "currency"
    )


def publish(report: DataFrame, path: str, order_by: Sequence[str]) -> DataFrame:
    """Store a report as a table at ``path`` and export it as TSV to ``{path}_tsv``."""
    stored = Table(report.sparkSession, path).replace(report)
    TsvExport(report.sparkSession, f"{path}_tsv").write(stored, order_by)
    return stored


def _get_repaired_rates(quotes: DataFrame, currency: str, as_of: date) -> DataFrame:
    daily = clean_currency(quotes, CleaningPolicy(as_of), currency)
    return repair_outliers(daily.select(*QUOTE_KEY, *RATES))
