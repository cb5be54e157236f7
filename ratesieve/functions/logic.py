"""Combinators for conditions and expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null. Evaluation short-circuits."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )


def evaluate_once(expression: Column) -> Column:
    """Wrap ``expression`` so that downstream operators reuse its value instead of recomputing it.

    Spark inlines a projected expression into each downstream filter that references it, and
    re-evaluates it for every row produced by a later ``explode``. It does neither with a
    generator's output, and exploding a single-element array adds no rows.
    """
    return F.explode(F.array(expression))
