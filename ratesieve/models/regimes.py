"""Split a series into regimes at persistent level shifts, such as devaluations.

A rolling median removes spikes lasting up to half its window size, but preserves a step change on
the exact day it occurs. A shift, abrupt or gradual, appears as a gap between the median before a
day and the median from that day onward. The change point is the largest step of the rolling median.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratesieve.functions.logic import evaluate_once
from ratesieve.functions.ranks import median
from ratesieve.functions.rates import deviates_from_mean, rates_in_order
from ratesieve.functions.rolling import centred_median
from ratesieve.operators.groups import SmallGroupAggregator
from ratesieve.operators.outliers import flag_outliers
from ratesieve.schema import AVERAGE_TYPE, CENTRAL, DATE, RATES, SERIES

# Minimum gap, as a multiple of the series' typical step. Steps scale with the square root of the
# days between two quotes, so an outage is not mistaken for a shift.
_TYPICAL_STEPS = 6


def with_regimes(
    daily: DataFrame, min_shift: float = 0.05, half_window: int = 5
) -> DataFrame:
    """Add a 1-based ``regime_no`` to each row, and ``shift_ratio`` to a regime's first row.

    A regime starts where the log level deviates from the series' drift by at least ``min_shift``
    and by far more than its typical step. Nearby steps in the same direction count as one shift,
    and every shift has more than ``half_window`` quotes on each side. Quotes whose rates are out
    of order do not affect the level. ``daily`` must have one row per series and day.
    """
    series_window = Window.partitionBy(*SERIES)
    by_date = series_window.orderBy(DATE)
    full_window = by_date.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_size = 2 * half_window + 1
    window_rates, level, step, gap = map(F.col, ("_nearby", "_level", "_step", "_gap"))

    def get_lead_and_lag(
        value: Column | str, lag: int, lead: int
    ) -> tuple[Column, Column]:
        return F.lead(value, lead).over(by_date), F.lag(value, lag).over(by_date)

    def get_max_increase(value: Column) -> Column:
        max_after = F.max(value).over(by_date.rowsBetween(0, window_size))
        return max_after - F.min(value).over(by_date.rowsBetween(-window_size, -1))

    valid_log_rate = F.last(
        F.when(rates_in_order(), F.log(CENTRAL)), ignorenulls=True
    ).over(by_date)
    rolling_median = F.when(
        F.size(window_rates) == window_size, F.sort_array(window_rates)[half_window]
    )
    filled_level = F.coalesce(
        F.last(level, True).over(by_date), F.first(level, True).over(full_window)
    )
    after, before = get_lead_and_lag(level, half_window + 1, half_window)
    day_spans = {
        "_step_days": F.datediff(*get_lead_and_lag(DATE, 1, 0)),
        "_gap_days": F.datediff(*get_lead_and_lag(DATE, half_window + 1, half_window)),
    }
    drift = F.median(step / F.col("_step_days")).over(series_window) * F.col(
        "_gap_days"
    )

    small_step = F.when(F.abs(step) < min_shift, F.abs(step) / F.sqrt("_step_days"))
    typical_gap = F.avg(small_step).over(series_window) * F.sqrt("_gap_days")
    min_gap = F.greatest(F.lit(min_shift), typical_gap * _TYPICAL_STEPS)
    shift = F.when(
        (gap >= min_gap) & _is_peak(step, by_date, window_size), get_max_increase(level)
    ).when(
        (-gap >= min_gap) & _is_peak(-step, by_date, window_size),
        -get_max_increase(-level),
    )
    return (
        daily.withColumns({"_rate": valid_log_rate, **day_spans})
        .withColumn(
            "_nearby",
            F.collect_list("_rate").over(
                by_date.rowsBetween(-half_window, half_window)
            ),
        )
        .withColumn("_level", rolling_median)
        .withColumns(
            {"_step": level - F.lag(level).over(by_date), "_level": filled_level}
        )
        .withColumn("_gap", after - before - drift)
        .withColumn(
            "shift_ratio",
            F.when(_is_peak(F.abs(step), by_date, half_window), F.expm1(shift)),
        )
        .withColumn("regime_no", (F.count("shift_ratio").over(by_date) + 1).cast("int"))
        .select(*daily.columns, "regime_no", "shift_ratio")
    )


def summarize_regimes(regime_rows: DataFrame) -> DataFrame:
    """Return the date range, median rate and initial shift per regime of :func:`with_regimes`."""
    regimes = SmallGroupAggregator([*SERIES, "regime_no"]).summarize(
        regime_rows,
        {
            "first_date": F.min(DATE),
            "last_date": F.max(DATE),
            "observations": F.count("*"),
            "median_rate": median(CENTRAL),
            "shift_ratio": F.max("shift_ratio"),
        },
    )
    return regimes.withColumn("median_rate", F.col("median_rate").cast(AVERAGE_TYPE))


def find_regime_outliers(
    regime_rows: DataFrame, min_shift: float = 0.05, half_window: int = 5
) -> DataFrame:
    """Return the rows from :func:`with_regimes` that are outliers within their regime and year.

    Fences computed over a whole year either span a devaluation and mask errors, or flag everything
    after it; per-regime fences avoid both problems. A quote is not flagged if all its rates track
    the rolling median together, since it is then either in transition between regimes or in a
    regime too recent to detect.
    """
    by_date = Window.partitionBy(*SERIES).orderBy(DATE)
    valid_rates = F.collect_list(F.when(rates_in_order(), F.struct(*RATES)))
    windows = {
        "_before": by_date.rowsBetween(-half_window, -1),
        "_after": by_date.rowsBetween(1, half_window),
    }
    flagged = flag_outliers(regime_rows, series=[*SERIES, "regime_no"])
    flagged = flagged.withColumns(
        {name: valid_rates.over(window) for name, window in windows.items()}
    )

    levels = [
        centred_median(F.col("_before")[r], F.col(r), F.col("_after")[r]) for r in RATES
    ]
    offsets = F.struct(
        *[(F.col(rate) - level).alias(rate) for rate, level in zip(RATES, levels)]
    )
    candidates = flagged.where("is_outlier").withColumn(
        "_offsets", evaluate_once(offsets)
    )
    exceeds_min_shift = F.abs(F.col("_offsets")[CENTRAL]) > min_shift * F.col(CENTRAL)
    offsets_diverge = deviates_from_mean([F.col("_offsets")[rate] for rate in RATES])
    return candidates.where(
        ~rates_in_order() | exceeds_min_shift | offsets_diverge
    ).select(*regime_rows.columns)


def _is_peak(value: Column, window: WindowSpec, radius: int) -> Column:
    """Check whether a value is positive and is the first maximum within ``radius`` rows."""
    max_before = F.max(value).over(window.rowsBetween(-radius, -1))
    max_after = F.max(value).over(window.rowsBetween(0, radius))
    return (value > F.greatest(max_before, F.lit(0))) & (value == max_after)
