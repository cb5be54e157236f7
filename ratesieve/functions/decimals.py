"""Exact decimal arithmetic.

Spark rounds the result of decimal division, but reports need truncated means and percentages must
avoid double rounding. These functions subtract the remainder first so that the division is exact.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratesieve.schema import AVERAGE_TYPE


def truncated_quotient(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide and truncate toward zero to ``scale`` decimal places; null for a zero divisor."""
    remainder = F.try_mod(dividend, divisor * F.lit(Decimal(1).scaleb(-scale)))
    return F.try_divide(dividend - remainder, divisor)


def truncated_mean_from_total(total: Column, count: Column) -> Column:
    """Return ``total / count``, truncated toward zero to six decimal places."""
    return truncated_quotient(total, count, 6).cast(AVERAGE_TYPE)


def truncated_mean(measure: Column | str) -> Column:
    """Aggregate to a mean truncated to six decimal places, e.g. 1.666666 for 1, 2 and 2."""
    return truncated_mean_from_total(F.sum(measure), F.count(measure))


def truncated_array_mean(values: Column) -> Column:
    """Return the mean of a decimal array, truncated toward zero to six decimal places."""
    return F.aggregate(
        values,
        F.lit(0).cast("decimal(38,6)"),
        lambda total, value: total + value,
        lambda total: truncated_mean_from_total(total, F.size(values)),
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double; null for a zero denominator, and never negative zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) + 0.0


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio like ``-1,234.50%``, rounding half away from zero and avoiding ``-0.00%``."""
    percent = F.round(
        truncated_quotient(numerator * F.lit(Decimal(100)), denominator, 3), 2
    )
    return F.concat(F.format_number(percent, 2), F.lit("%"))


def reciprocal(average: Column) -> Column:
    """Return the reciprocal of a scale-6 average, truncated to 31 decimal places; null for zero."""
    scaled_one = F.lit(Decimal(10**37))
    scaled_average = (average * 1_000_000).cast("decimal(20,0)")
    scaled_dividend = scaled_one - F.try_mod(scaled_one, scaled_average)
    # Shift the decimal point via a string cast, since multiplying a 38-digit decimal would round.
    dividend = F.concat(scaled_dividend.cast("string"), F.lit("E-37")).cast(
        "decimal(38,37)"
    )
    return F.try_divide(dividend, average.cast(AVERAGE_TYPE))
