"""Helpers for comparing Spark results with expected rows from DuckDB or plain Python."""

import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ratesieve.sources.inputs import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the plan is a single file scan with no join, union or shuffle."""
    return re.findall("FileScan|Join|Union|Exchange", get_physical_plan(df)) == [
        "FileScan"
    ]


def get_files_by_partition(df: DataFrame) -> dict[int, set[str]]:
    """Return a stored table's file paths, grouped by partition."""
    partitions = {}
    for path in df.inputFiles():
        partitions.setdefault(
            int(Path(path).parent.name.removeprefix("part=")), set()
        ).add(path)
    return partitions


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, selecting only ``columns`` if given."""
    arrow_table = _as_arrow(table.select(list(columns)) if columns else table)
    arrow_table = arrow_table.sort_by(
        [(name, "ascending") for name in arrow_table.column_names]
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, with a rounding tolerance for doubles."""
    left, right = _as_arrow(actual), _as_arrow(expected)
    assert _get_column_types(left) == _get_column_types(
        right
    ), f"{_get_column_types(left)} is not {_get_column_types(right)}"
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows, not {right.num_rows}"
    sort_keys = [
        (name, "ascending")
        for name, dtype in _get_column_types(left)
        if dtype != "double"
    ]
    left, right = left.sort_by(sort_keys), right.sort_by(sort_keys)
    for name in left.column_names:
        for i in np.flatnonzero(~_null_safe_equal(left[name], right[name]))[:1]:
            actual_row, expected_row = (
                table.slice(i, 1).to_pylist() for table in (left, right)
            )
            raise AssertionError(f"{name} differs: {actual_row} is not {expected_row}")


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _null_safe_equal(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return both_null | np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9
        )
    return both_null | pc.equal(actual, expected).fill_null(False).to_numpy()
