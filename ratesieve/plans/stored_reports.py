"""Clean and repair a working table once, then build all reports from the stored result."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesieve.operators.cleaning import is_currency
from ratesieve.operators.reporting import compute_yearly_medians
from ratesieve.plans import reports
from ratesieve.plans.cleaning import write_repaired_table
from ratesieve.plans.restart import claim_output
from ratesieve.policy import CleaningPolicy
from ratesieve.schema import SERIES_YEAR
from ratesieve.sources.scratch import materialize, scratch_scope
from ratesieve.sources.table import Table


def repair_and_report(
    quotes: DataFrame, currency: str, as_of: date, output: str
) -> DataFrame:
    """Write the ``repaired`` table if it does not exist, then build all reports from it.

    Stores and exports monthly averages, yearly and inverse changes, and yearly medians, and returns
    the yearly metrics joined as ``yearly_summary``. The output folder is bound to the fingerprint
    of ``quotes``, the currency and the date; a call with different values raises. If the quotes
    change during the read, the call raises without writing a table.
    """
    spark = quotes.sparkSession
    normalized_currency = currency.strip(" ").upper()
    claim = partial(
        claim_output,
        spark,
        output,
        quotes=quotes,
        currency=normalized_currency,
        as_of=as_of,
    )
    claim()
    if not Table(spark, f"{output}/repaired").exists():
        write_repaired_table(
            quotes, CleaningPolicy(as_of), currency, output, lambda _: claim()
        )
    return _report_from_stored(spark, currency, as_of, output)


@scratch_scope()
def _report_from_stored(
    spark: SparkSession, currency: str, as_of: date, output: str
) -> DataFrame:
    repaired = Table(spark, f"{output}/repaired").read().where(is_currency(currency))
    changes = materialize(reports.compute_snapshot_changes(repaired, as_of))
    order_by = ["source_id", "rate_year"]

    reports.publish_monthly_report(repaired, output)
    reports.publish(
        reports.select_price_changes(changes),
        f"{output}/yearly_change_report",
        order_by,
    )
    reports.publish_inverse_changes(changes, output)
    medians = reports.publish(
        compute_yearly_medians(repaired), f"{output}/yearly_median_report", order_by
    )
    summary = medians.join(changes, list(SERIES_YEAR), "left").select(
        *SERIES_YEAR,
        "datapoints",
        "median_rate",
        F.col("avg_central_rate").alias("snapshot_rate"),
        "change_ratio",
        "inverse_change_ratio",
    )
    return Table(spark, f"{output}/yearly_summary").replace(summary)
