"""Validate scraped lines, reconcile them with declared row counts, and diff successive extracts.

Spark's CSV reader is too permissive here: it accepts stray quotes, padded numbers and other date
formats, and rounds excess decimal places. Each line is instead validated against the exact layout.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratesieve.functions.logic import (
    all_of,
    any_of,
    evaluate_once,
    first_matching_condition,
)
from ratesieve.operators.cleaning import normalize_labels
from ratesieve.operators.skew import Lookup
from ratesieve.schema import (
    CENTRAL,
    DATE,
    MAX_TEXT_LENGTH,
    QUOTE_COLUMNS,
    QUOTE_KEY,
    QUOTE_TYPES,
    RATES,
    TEXT_COLUMNS,
)

ACCEPTED = "accepted"
SKIPPED = "skipped"

# The record layout. Possessive quantifiers keep matching linear on lines of any length.
_HEADER_PREFIX = "Rate_Date"
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(QUOTE_COLUMNS) - 1}}}\z"
)
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_YEAR_PATTERN = r"\A[0-9]{1,4}\z"
_RATE_PATTERN = r"\A-?[0-9]{1,14}(?:\.[0-9]{1,4})?\z"


def check_lines(lines: DataFrame) -> DataFrame:
    """Add a validation ``outcome`` and typed quote columns to a batch or streaming DataFrame.

    The outcome is ``accepted``, ``skipped`` for a header, empty or null line, or the first
    rejection reason: ``field_count``, ``missing_value``, ``bad_date``, ``bad_year``,
    ``too_long`` or ``bad_rate``. The quote columns are only valid for accepted lines.
    """
    line = F.col("line_text")
    fields = F.col("_fields")
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    split_fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )
    raw_cols = {
        name: _unquote(F.get(fields, i)) for i, name in enumerate(QUOTE_COLUMNS)
    }
    typed_cols = {
        name: F.col(name).try_cast(data_type) for name, data_type in QUOTE_TYPES.items()
    }
    outcome = first_matching_condition(
        {
            SKIPPED: ~_is_data_line(),
            "field_count": fields.isNull() | (F.size(fields) != len(QUOTE_COLUMNS)),
            "missing_value": any_of(F.col(name) == "" for name in QUOTE_COLUMNS),
            "bad_date": ~F.col(DATE).rlike(_DATE_PATTERN) | typed_cols[DATE].isNull(),
            "bad_year": ~F.col("rate_year").rlike(_YEAR_PATTERN),
            "too_long": any_of(
                F.length(name) > MAX_TEXT_LENGTH for name in TEXT_COLUMNS
            ),
            "bad_rate": ~all_of(F.col(name).rlike(_RATE_PATTERN) for name in RATES),
            ACCEPTED: F.lit(True),
        }
    )
    return (
        lines.withColumn("_fields", split_fields)
        .withColumns(raw_cols)
        .withColumn("outcome", evaluate_once(outcome))
        .withColumns(typed_cols)
        .drop("_fields")
    )


def is_rejected() -> Column:
    """Check whether a data line failed layout validation."""
    return ~F.col("outcome").isin(ACCEPTED, SKIPPED)


def get_accepted_quotes(checked_lines: DataFrame) -> DataFrame:
    """Return the typed quotes from the lines that passed validation."""
    accepted = checked_lines.where(F.col("outcome") == ACCEPTED)
    return accepted.select("file_id", "line_no", "source_id", *QUOTE_COLUMNS)


def get_rejected_lines(checked_lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their ``reason`` and original text."""
    reason = F.col("outcome").alias("reason")
    return checked_lines.where(is_rejected()).select(
        "file_id", "line_no", reason, "line_text"
    )


def reconcile_line_counts(listed_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each file's data line count with the count declared by its source."""
    actual_counts = lines.groupBy("file_id").agg(
        F.count_if(_is_data_line()).alias("found_rows")
    )
    declared_counts = listed_files.select(
        "file_id", "declared_rows", F.lit(True).alias("is_listed")
    )
    declared_rows = F.col("declared_rows")
    found_rows = F.col("found_rows")
    status = first_matching_condition(
        {
            "unlisted": F.isnull("is_listed"),
            "missing": found_rows.isNull(),
            "undeclared": declared_rows.isNull(),
            "short": found_rows < declared_rows,
            "surplus": found_rows > declared_rows,
            "complete": F.lit(True),
        }
    )
    return declared_counts.join(actual_counts, "file_id", "full").select(
        "file_id",
        declared_rows,
        F.coalesce(found_rows, F.lit(0)).alias("found_rows"),
        status.alias("file_status"),
    )


def diff_latest_extracts(staged: DataFrame) -> DataFrame:
    """Return the quotes ``added``, ``removed`` or ``changed`` in each source's latest extract.

    If a quote is duplicated within an extract, its first row is used. Sources with a single extract
    and rows without a date or currency are excluded.
    """
    source_window = Window.partitionBy("source_id")
    latest_extracts = (
        staged.select("source_id", "extract_id")
        .distinct()
        .withColumn(
            "age", F.row_number().over(source_window.orderBy(F.desc("extract_id")))
        )
        .where(F.col("age") <= 2)
        .withColumn("extracts", F.count("*").over(source_window))
        .where(F.col("extracts") == 2)
    )
    normalized = normalize_labels(staged.dropna(subset=[DATE, "currency"]))
    rows = Lookup(latest_extracts, ["source_id", "extract_id"]).join(normalized)

    def get_first_rates(extract_rank: int) -> Column:
        return F.min_by(
            F.struct(*RATES), F.when(F.col("age") == extract_rank, F.col("row_no"))
        )

    versions = rows.groupBy(*QUOTE_KEY).agg(
        get_first_rates(2).alias("old"), get_first_rates(1).alias("new")
    )
    old, new = F.col("old"), F.col("new")
    change_kind = first_matching_condition(
        {"added": old.isNull(), "removed": new.isNull(), "changed": old != new}
    )
    return versions.where(change_kind.isNotNull()).select(
        *QUOTE_KEY,
        change_kind.alias("change_kind"),
        old[CENTRAL].alias("old_central_rate"),
        new[CENTRAL].alias("new_central_rate"),
    )


def _is_data_line() -> Column:
    line = F.col("line_text")
    return line.isNotNull() & (line != "") & ~line.startswith(_HEADER_PREFIX)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
