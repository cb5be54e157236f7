"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

A query binds operators or a job to the input tables and the settings of the current extract.
Queries that write tables also accept an ``output`` folder, which defaults to a new one under the
shared folder. Where a result can be expressed in SQL, a ``NAME_SQL`` constant next to the query
holds the DuckDB equivalent, and the tests verify the query against it.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ratesieve.queries import (
    cleaning,
    ingest,
    labels,
    maintenance,
    market,
    models,
    outliers,
    profiling,
    reports,
    series,
    statistics,
    streaming,
)

Query = Callable[..., DataFrame]

_MODULES = (
    ingest,
    profiling,
    labels,
    cleaning,
    statistics,
    outliers,
    series,
    market,
    reports,
    maintenance,
    streaming,
    models,
)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of ``query``, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
