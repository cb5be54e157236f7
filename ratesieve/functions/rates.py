"""Expressions for validating a quote's rates and detecting outliers."""

import operator
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ratesieve.functions.decimals import truncated_quotient
from ratesieve.policy import IQR_MULTIPLE
from ratesieve.schema import FENCE_TYPE, RATES


def fences(
    q1: Column, q3: Column, iqr_multiple: Decimal | Column = IQR_MULTIPLE
) -> tuple[Column, Column]:
    """Return the exact Tukey fences, ``iqr_multiple`` IQRs below ``q1`` and above ``q3``."""
    margin = (q3 - q1) * F.lit(iqr_multiple)
    return (q1 - margin).cast(FENCE_TYPE), (q3 + margin).cast(FENCE_TYPE)


def is_outside_fences(
    measure: str, lower: str = "lower_fence", upper: str = "upper_fence"
) -> Column:
    """Check whether a measure is outside the two fence columns. A value on a fence is inside."""
    return (F.col(measure) < F.col(lower)) | (F.col(measure) > F.col(upper))


def deviates_from_mean(
    measures: Sequence[Column | str] = RATES, tolerance: Decimal | Column = Decimal(1)
) -> Column:
    """Check whether any measure is at least ``tolerance`` from the row mean, without rounding."""
    max_deviation = F.array_max(F.array(*_scaled_deviations(measures)))
    return max_deviation >= F.lit(tolerance * len(measures))


def total_integer_deviation(measures: Sequence[str]) -> Column:
    """Sum the measures' absolute deviations from the row mean, truncating each to an integer."""
    count = F.lit(len(measures))
    deviations = [
        truncated_quotient(scaled, count, 0) for scaled in _scaled_deviations(measures)
    ]
    return reduce(operator.add, deviations).cast("bigint")


def rates_in_order() -> Column:
    """Check whether ``0 < buying <= central <= selling``, which holds for every valid quote."""
    buying, central, selling = map(F.col, RATES)
    return (buying > 0) & (buying <= central) & (central <= selling)


def midpoint(left: Column, right: Column, data_type: DataType) -> Column:
    """Return the mean of two decimals as ``data_type``, rounded half away from zero."""
    return ((left + right) * F.lit(Decimal("0.5"))).cast(data_type)


def _scaled_deviations(measures: Sequence[Column | str]) -> list[Column]:
    """Return absolute deviations from the mean, scaled by the measure count to avoid division."""
    values = [
        F.col(measure) if isinstance(measure, str) else measure for measure in measures
    ]
    total = reduce(operator.add, values)
    return [F.abs(value * len(values) - total) for value in values]
