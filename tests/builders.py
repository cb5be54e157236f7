"""Helpers for building test rows and tables."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ratesieve.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(20,6)": pa.decimal128(20, 6),
    "double": pa.float64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or the name of an input table."""
    fields = [
        declaration.split() for declaration in SCHEMAS.get(schema, schema).split(", ")
    ]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def make_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "rate_quotes"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_inputs(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def rate(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.0001"))


def make_rates(value: object) -> tuple:
    """Build three rates from a tuple, or from a central rate with the others 0.5 to either side."""
    if isinstance(value, tuple):
        return tuple(map(rate, value))
    return rate(value) - Decimal("0.5"), rate(value), rate(value) + Decimal("0.5")


def make_quote(
    row_id: int, day: date | str, value: object, currency="US DOLLAR", source=1
) -> tuple:
    """Build a ``rate_quotes`` row whose year and month columns match its date."""
    day = date.fromisoformat(day) if isinstance(day, str) else day
    return row_id, source, day, currency, day.year, f"{day:%B}", *make_rates(value)


def series(
    values: Sequence[object], start: str = "2020-03-02", first_id=1, **kwargs
) -> list[tuple]:
    """Build one quote per value, on consecutive days."""
    first = date.fromisoformat(start)
    return [
        make_quote(first_id + n, first + timedelta(n), v, **kwargs)
        for n, v in enumerate(values)
    ]


def make_message(
    message_id: int, sent_at: str, day: str, value: object, **kwargs
) -> tuple:
    """Build a ``quote_feed`` row."""
    return (
        message_id,
        datetime.fromisoformat(sent_at),
        *make_quote(0, day, value, **kwargs)[1:],
    )
