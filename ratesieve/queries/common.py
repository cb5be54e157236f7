"""Session configuration helpers and quote readers shared across queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratesieve.operators.cleaning import drop_invalid_dates, normalize_labels, with_year
from ratesieve.operators.duplicates import deduplicate_daily
from ratesieve.policy import CleaningPolicy
from ratesieve.schema import QUOTE_KEY, RATES
from ratesieve.sources.inputs import read_input

AS_OF_CONF_KEY = "spark.ratesieve.asOf"
CURRENCY = "spark.ratesieve.currency"


def get_as_of_date(spark: SparkSession, default: date = date(2022, 7, 15)) -> date:
    """Return the session's as-of date for validating quotes, or ``default`` if unset."""
    return date.fromisoformat(spark.conf.get(AS_OF_CONF_KEY, default.isoformat()))


def get_report_currency(spark: SparkSession, default: str = "US DOLLAR") -> str:
    """Return the session's currency for repairs and reports, or ``default`` if unset."""
    return spark.conf.get(CURRENCY, default).strip(" ").upper()


def get_cleaning_policy(spark: SparkSession) -> CleaningPolicy:
    """Return the default cleaning policy for the date from :func:`get_as_of_date`."""
    return CleaningPolicy(get_as_of_date(spark))


def read_raw_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``rate_quotes`` working table as stored."""
    return read_input(spark, data_dir, "rate_quotes")


def load_cleaning_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, CleaningPolicy, str]:
    """Return the raw quotes, policy and report currency in the order cleaning jobs expect."""
    return (
        read_raw_quotes(spark, data_dir),
        get_cleaning_policy(spark),
        get_report_currency(spark),
    )


def read_normalized_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the id, key and rate columns, with currency labels trimmed and uppercased."""
    return normalize_labels(read_raw_quotes(spark, data_dir)).select(
        "id", *QUOTE_KEY, *RATES
    )


def read_quotes_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read normalized quotes and derive ``rate_year`` from ``rate_date``."""
    return with_year(read_normalized_quotes(spark, data_dir))


def read_trading_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read normalized quotes, excluding those dated on a Sunday or after the as-of date."""
    return drop_invalid_dates(
        read_normalized_quotes(spark, data_dir), get_as_of_date(spark)
    )


def read_daily_trading_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trading quotes and deduplicate by series and date, keeping the lowest id."""
    return deduplicate_daily(read_trading_quotes(spark, data_dir))
