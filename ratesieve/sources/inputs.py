"""Schemas and readers for the input tables in a data folder, which may be another job's output."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratesieve.schema import DATE, QUOTE_TYPES, RATE_TYPE, RATES
from ratesieve.sources.table import Table

_QUOTE_DDL = ", ".join(f"{name} {dtype}" for name, dtype in QUOTE_TYPES.items())
_RATES_DDL = ", ".join(f"{name} {RATE_TYPE}" for name in RATES)

SCHEMAS = {
    "rate_quotes": f"id bigint, source_id bigint, {_QUOTE_DDL}",
    "staged_quotes": f"extract_id bigint, row_no bigint, source_id bigint, {_QUOTE_DDL}",
    "quote_feed": f"message_id bigint, sent_at timestamp_ntz, source_id bigint, {_QUOTE_DDL}",
    "extract_lines": "file_id bigint, line_no bigint, source_id bigint, line_text string",
    "extract_files": "file_id bigint, source_id bigint, file_name string, "
    "fetched_at timestamp_ntz, declared_rows bigint",
    "quote_fixes": "fix_id bigint, quote_id bigint, requested_at timestamp_ntz, fix_kind string, "
    f"{_RATES_DDL}, fix_note string",
    "quote_reviews": "review_id bigint, quote_id bigint, reviewed_at timestamp_ntz, "
    "is_error boolean",
    "label_rules": "rule_no bigint, match_kind string, match_text string, new_label string",
    "currency_names": "currency_name string, currency_code string",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir}/{name}.parquet"


def yearly_partition_key(year: Column, buckets: int = 1) -> Column:
    """Build a partition key from the year, optionally hash-bucketed by source."""
    return year.cast("bigint") * buckets + F.pmod(
        F.xxhash64("source_id"), F.lit(buckets)
    )


def working_table(
    spark: SparkSession, path: str, buckets: int = 1, run_id: str = ""
) -> Table:
    """Return a quote table partitioned by :func:`yearly_partition_key`.

    Partitioning limits how much data a fix has to rewrite.
    """
    return Table(spark, path, yearly_partition_key(F.year(DATE), buckets), run_id)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table a job stored as ``NAME``, falling back to ``NAME.parquet``."""
    table = Table(spark, f"{data_dir}/{name}")
    if table.exists():
        return table.read().to(StructType.fromDDL(SCHEMAS[name]))
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def describe_columns(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> DataFrame:
    """Return one row of metadata per column in the given tables' Parquet schemas."""
    columns = [
        (
            name,
            field.name,
            position,
            field.dataType.simpleString(),
            getattr(field.dataType, "precision", None),
            getattr(field.dataType, "scale", None),
            field.nullable,
        )
        for name in table_names
        for position, field in enumerate(
            spark.read.parquet(input_path(data_dir, name)).schema, 1
        )
    ]
    return create_small_dataframe(
        spark,
        columns,
        "table_name string, column_name string, ordinal_position int, data_type string, "
        "numeric_precision int, numeric_scale int, is_nullable boolean",
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type).coalesce(1)
