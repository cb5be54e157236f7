"""Rolling medians, which preserve level shifts and filter out short spikes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_median(values: Column) -> Column:
    """Return an array's median, using the lower middle value for even sizes; null if empty."""
    return F.get(F.sort_array(values), F.shiftright(F.size(values) - 1, 1))


def centred_median(before: Column, current: Column, after: Column) -> Column:
    """Return the median of ``current`` and equal numbers of values ``before`` and ``after`` it.

    The result equals the current value wherever the series is monotonic, even near a boundary. At
    the first and last row, the window would contain only the current value, so its single neighbor
    is used instead.
    """
    radius = F.least(F.size(before), F.size(after))
    window = F.concat(
        F.slice(F.reverse(before), 1, radius),
        F.array(current),
        F.slice(after, 1, radius),
    )
    neighbor = F.coalesce(F.try_element_at(before, F.lit(-1)), F.get(after, 0), current)
    return F.when(radius > 0, lower_median(window)).otherwise(neighbor)
