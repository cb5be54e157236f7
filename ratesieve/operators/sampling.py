"""Row sampling for manual review."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesieve.functions.ranks import Quantile, discrete_quantile
from ratesieve.operators.groups import LargeGroupAggregator
from ratesieve.operators.numbering import (
    with_group_row_number,
    number_large_groups,
    number_small_groups,
)
from ratesieve.operators.selection import select_quantiles
from ratesieve.operators.skew import dispatch_by_group_size
from ratesieve.schema import DATE, SERIES
from ratesieve.sources.scratch import materialize


def take_top_fraction(
    df: DataFrame, fraction: Decimal, row_id: str = "id"
) -> DataFrame:
    """Return the lowest ``fraction`` of rows, rounded up, by the unique numeric ``row_id``.

    Only that column is scanned to find the cutoff; the rows are neither sorted nor shuffled.
    """
    cutoff = select_quantiles(
        df, (), {"last": _cutoff_quantile(row_id, fraction)}
    ).first()["last"]
    return df.where(F.col(row_id) <= F.lit(cutoff).cast(df.schema[row_id].dataType))


def number_newest_first(
    df: DataFrame, name: str, since: date | None = None, series: Sequence[str] = SERIES
) -> DataFrame:
    """Number each series' rows by descending date, excluding dates before ``since`` if given."""
    recent_df = df.where(F.col(DATE) >= since) if since else df
    return with_group_row_number(recent_df, series, [F.desc(DATE), "id"], name)


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    fraction: Decimal,
    seed: int = 0,
    row_id: str = "id",
) -> DataFrame:
    """Uniformly sample exactly ``fraction`` of each stratum's rows, rounded up.

    Selects the rows with the lowest hashes of their unique integer id, so the sample is independent
    of the table's physical layout. The hash is a bijection on 64-bit values, so there are no ties.
    Adds ``pick_no``, a row number ordered by id, and ``stratum_rows``, the stratum size.
    """
    size_agg = {"stratum_rows": F.count("*")}

    def sample_by_rank(small_df: DataFrame) -> DataFrame:
        ranked_df = number_small_groups(small_df, strata, ["_lot"], "_draw", size_agg)
        selected_df = ranked_df.where(
            F.col("_draw") <= F.ceil(F.col("stratum_rows") * F.lit(fraction))
        )
        return number_small_groups(
            selected_df.drop("_draw"), strata, [row_id], "pick_no"
        )

    def sample_by_cutoff(large_df: DataFrame) -> DataFrame:
        with_cutoff_df = LargeGroupAggregator(strata).attach(
            large_df, {"_last": _cutoff_quantile("_lot", fraction), **size_agg}
        )
        selected_df = materialize(
            with_cutoff_df.where(F.col("_lot") <= F.col("_last")).drop("_last")
        )
        return number_large_groups(selected_df, strata, [row_id], "pick_no")

    hashed_df = df.withColumn(
        "_lot", F.xxhash64(F.lit(seed), F.col(row_id).cast("bigint"))
    )
    sample_df = dispatch_by_group_size(
        hashed_df, strata, sample_by_rank, sample_by_cutoff
    )
    return sample_df.select(*df.columns, "pick_no", "stratum_rows")


def _cutoff_quantile(measure: str, fraction: Decimal) -> Quantile:
    if fraction <= 0:
        raise ValueError(f"the share of rows to pick must be positive, not {fraction}")
    return discrete_quantile(measure, fraction)
