"""Quote version history with validity intervals (SCD Type 2), built from quote updates."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratesieve.operators.numbering import number_large_groups
from ratesieve.operators.skew import dispatch_by_group_size
from ratesieve.schema import QUOTE_KEY, RATES

# Numbers each quote's rows chronologically as ``version_no``, and adds the value at the given row
# offset as ``_other`` (lead if positive, lag if negative).
_Aligner = Callable[[DataFrame, Column, int], DataFrame]


def build_quote_versions(
    updates_df: DataFrame, one_per_quote: bool = False
) -> DataFrame:
    """Return each quote's initial version and later rate changes, with validity intervals.

    ``updates_df`` must have the quote key, the rates, a ``message_id`` and a ``sent_at`` that is
    unique within the quote. Null timestamps sort first. Set ``one_per_quote`` to skip the shuffle
    when each quote is known to have only one row.
    """
    if one_per_quote:
        return _build_versions(updates_df, _align_single_row)
    return dispatch_by_group_size(
        updates_df,
        QUOTE_KEY,
        small=lambda small_df: _build_versions(small_df, _align_in_window),
        large=lambda large_df: _build_versions(large_df, _align_by_join),
    )


def _build_versions(updates_df: DataFrame, align: _Aligner) -> DataFrame:
    rates = F.struct(*RATES)
    changes_df = align(updates_df, rates, -1).where(~rates.eqNullSafe(F.col("_other")))
    return align(changes_df.select(*updates_df.columns), F.col("sent_at"), 1).select(
        *QUOTE_KEY,
        F.col("version_no").cast("int"),
        "message_id",
        F.col("sent_at").alias("valid_from"),
        F.col("_other").alias("valid_to"),
        *RATES,
    )


def _align_single_row(rows: DataFrame, value: Column, _places: int) -> DataFrame:
    return rows.withColumns(
        {"version_no": F.lit(1), "_other": F.when(F.lit(False), value)}
    )


def _align_in_window(rows: DataFrame, value: Column, places: int) -> DataFrame:
    window = Window.partitionBy(*QUOTE_KEY).orderBy("sent_at")
    return rows.withColumns(
        {
            "version_no": F.row_number().over(window),
            "_other": F.lead(value, places).over(window),
        }
    )


def _align_by_join(rows: DataFrame, value: Column, places: int) -> DataFrame:
    numbered_df = number_large_groups(rows, QUOTE_KEY, ["sent_at"], "version_no")
    shifted_df = numbered_df.select(
        *QUOTE_KEY,
        (F.col("version_no") - places).alias("version_no"),
        value.alias("_other"),
    )
    return numbered_df.join(shifted_df, [*QUOTE_KEY, "version_no"], "left")
