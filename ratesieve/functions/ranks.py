"""Order statistics, defined by their position in a group's sorted values."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Quantile:
    """The value of ``measure`` at ``position`` in a group's non-null values, sorted ascending.

    The position is a SQL expression with ``{n}`` as a placeholder for the value count. It is
    1-based, and 0 yields null. Fractional positions are interpolated in decimal arithmetic because
    Spark's ``percentile`` uses doubles, which cannot distinguish a rate on an outlier fence from
    one just beyond it.
    """

    measure: str
    position: str

    def ranks(self, count_col: str) -> tuple[Column, Column]:
        """Return the floor and ceiling of the position, given the column that holds ``n``."""
        position = F.expr(self.position.format(n=count_col))
        return F.floor(position), F.ceil(position)

    def between(self, count_sql: str, lower_sql: str, upper_sql: str) -> Column:
        """Interpolate the quantile, given SQL for ``n`` and the values at the two :meth:`ranks`."""
        fraction_sql = f"({self.position.format(n=count_sql)}) % 1BD"
        return F.expr(f"{lower_sql} + ({upper_sql} - {lower_sql}) * ({fraction_sql})")

    def of_sorted(self, array_col: str) -> Column:
        """Compute the quantile from an array column with all values in ascending order."""
        count_sql = f"size(`{array_col}`)"
        position = self.position.format(n=count_sql)
        lower, upper = (
            f"get(`{array_col}`, int({fn}({position})) - 1)" for fn in ("floor", "ceil")
        )
        return self.between(count_sql, lower, upper)


def continuous_quantile(measure: str, fraction: Decimal | str) -> Quantile:
    """Return a linearly interpolated quantile, like SQL's ``percentile_cont``."""
    return Quantile(measure, f"1 + {_fraction_literal(fraction)} * ({{n}} - 1)")


def discrete_quantile(measure: str, fraction: Decimal | str) -> Quantile:
    """Return a nearest-rank quantile, like SQL's ``percentile_disc``."""
    return Quantile(
        measure, f"greatest(1, ceil({_fraction_literal(fraction)} * {{n}}))"
    )


def median(measure: str) -> Quantile:
    """Return the median, averaging the two middle values when the count is even."""
    return continuous_quantile(measure, "0.5")


def quartiles(measure: str) -> tuple[Quantile, Quantile]:
    """Return the interpolated first and third quartiles."""
    return continuous_quantile(measure, "0.25"), continuous_quantile(measure, "0.75")


def _fraction_literal(fraction: Decimal | str) -> str:
    value = Decimal(str(fraction))
    if not 0 <= value <= 1:
        raise ValueError(
            f"a quantile's fraction must lie between 0 and 1, not {fraction}"
        )
    return f"{value:f}BD"
