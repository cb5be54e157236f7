"""Queries that ingest, validate and export incoming data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesieve.operators import extracts, validation
from ratesieve.operators.skew import Lookup
from ratesieve.plans import ingest
from ratesieve.plans.extract_run import ExtractRun
from ratesieve.queries import sql_parts as sql
from ratesieve.queries.common import get_report_currency, get_as_of_date
from ratesieve.sources.flat_files import restore_flat_files
from ratesieve.sources.inputs import SCHEMAS, describe_columns, read_input
from ratesieve.sources.scratch import resolve_job_folder
from ratesieve.sources.tsv import TsvExport
from ratesieve.sources.versions import VersionedFolder

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
CHECKED_LINES = f"""(
    WITH split AS (
        SELECT *, [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)] AS f
        FROM extract_lines)
    SELECT *, CASE
        WHEN coalesce(line_text, '') = '' OR starts_with(line_text, 'Rate_Date') THEN 'skipped'
        WHEN NOT regexp_full_match(line_text || ',', '({_FIELD},){{7}}') THEN 'field_count'
        WHEN list_contains(f, '') THEN 'missing_value'
        WHEN try_cast(f[1] AS DATE)::VARCHAR IS DISTINCT FROM f[1] OR length(f[1]) <> 10
            THEN 'bad_date'
        WHEN NOT regexp_full_match(f[3], '[0-9]{{1,4}}') THEN 'bad_year'
        WHEN greatest(length(f[2]), length(f[4])) > 50 THEN 'too_long'
        WHEN NOT list_bool_and([
            regexp_full_match(rate, '-?[0-9]{{1,14}}([.][0-9]{{1,4}})?') FOR rate IN f[5:7]])
            THEN 'bad_rate'
        ELSE 'accepted' END AS outcome
    FROM split)"""


def import_extract_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import scraped lines into a typed staging table and quarantine malformed lines."""
    lines = read_input(spark, data_dir, "extract_lines")
    return ingest.import_lines(lines, resolve_job_folder(spark, "import", output))


IMPORT_EXTRACT_FILES_SQL = f"""
SELECT file_id, line_no, source_id, try_cast(f[1] AS DATE) AS rate_date, f[2] AS currency,
    try_cast(f[3] AS SMALLINT) AS rate_year, f[4] AS rate_month,
    try_cast(f[5] AS DECIMAL(18,4)) AS buying_rate, try_cast(f[6] AS DECIMAL(18,4)) AS central_rate,
    try_cast(f[7] AS DECIMAL(18,4)) AS selling_rate
FROM {CHECKED_LINES} WHERE outcome = 'accepted'
"""


def extract_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine each malformed scraped line with its first validation error."""
    lines = read_input(spark, data_dir, "extract_lines")
    return ingest.quarantine_lines(lines, resolve_job_folder(spark, "rejects", output))


EXTRACT_REJECTS_SQL = f"""
SELECT file_id, line_no, outcome AS reason, line_text
FROM {CHECKED_LINES} WHERE outcome NOT IN ('accepted', 'skipped')
"""


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each scraped file's row count against the count declared by its source."""
    return extracts.reconcile_line_counts(
        read_input(spark, data_dir, "extract_files"),
        read_input(spark, data_dir, "extract_lines"),
    )


EXTRACT_RECONCILIATION_SQL = """
WITH found AS (
    SELECT file_id,
        count(*) FILTER (line_text <> '' AND NOT starts_with(line_text, 'Rate_Date')) AS lines
    FROM extract_lines GROUP BY ALL)
SELECT file_id, declared_rows, coalesce(lines, 0) AS found_rows, CASE
    WHEN file_name IS NULL THEN 'unlisted'
    WHEN lines IS NULL THEN 'missing'
    WHEN declared_rows IS NULL THEN 'undeclared'
    WHEN lines < declared_rows THEN 'short'
    WHEN lines > declared_rows THEN 'surplus'
    ELSE 'complete' END AS file_status
FROM extract_files FULL JOIN found USING (file_id)
"""


def extract_to_report_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the restartable pipeline from scraped lines to the report currency's monthly export."""
    folder = resolve_job_folder(spark, "extract-run", output)
    return ExtractRun(
        spark, data_dir, folder, get_as_of_date(spark), get_report_currency(spark)
    ).run()


_IMPORTED_DOLLAR_DAYS = sql.clean_dollar_quotes(
    f"({IMPORT_EXTRACT_FILES_SQL})", "file_id, line_no"
)
EXTRACT_TO_REPORT_RUN_SQL = f"""
SELECT * EXCLUDE (observations) FROM {sql.aggregate_monthly(sql.repaired(_IMPORTED_DOLLAR_DAYS))}
"""


def flat_files_to_working_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore scraped lines to flat files and load a working table with sequential ids."""
    folder = resolve_job_folder(spark, "flat-files", output)
    with VersionedFolder(spark, f"{folder}/files").new_version() as landing_dir:
        restore_flat_files(read_input(spark, data_dir, "extract_lines"), landing_dir)
    return ingest.load_flat_files(spark, landing_dir, folder)


_RESTORED_LINES = """
pieces AS (SELECT *, regexp_split_to_array(line_text, '[\\r\\n]') AS texts FROM extract_lines),
extract_lines AS (
    SELECT file_id, [line_no, generate_subscripts(texts, 1)] AS line_no, source_id,
        unnest(texts) AS line_text
    FROM pieces)"""
FLAT_FILES_TO_WORKING_TABLE_SQL = f"""
WITH {_RESTORED_LINES}
SELECT row_number() OVER (ORDER BY file_id, source_id, line_no) AS id, * EXCLUDE (file_id, line_no)
FROM ({IMPORT_EXTRACT_FILES_SQL})
"""


def incremental_file_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the files fetched by the scrape's midpoint, then incrementally load the rest.

    Files missing from the scraper's manifest are loaded in the second batch.
    """
    folder = resolve_job_folder(spark, "files", output)
    lines = read_input(spark, data_dir, "extract_lines")
    manifest = read_input(spark, data_dir, "extract_files")
    start, end = manifest.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    midpoint = F.lit(start and str(start + (end - start) // 2)).cast("timestamp_ntz")
    early_files = Lookup(
        manifest.where(F.col("fetched_at") <= midpoint).select("file_id"), ["file_id"]
    )
    with VersionedFolder(spark, f"{folder}/files").new_version() as landing_dir:
        restore_flat_files(early_files.join(lines, "semi"), f"{landing_dir}/early")
        ingest.load_flat_files(spark, landing_dir, folder)
        restore_flat_files(early_files.join(lines, "anti"), f"{landing_dir}/late")
        ingest.load_new_files(spark, landing_dir, folder)
    return read_input(spark, folder, "rate_quotes")


INCREMENTAL_FILE_LOAD_SQL = f"""
WITH {_RESTORED_LINES},
early AS (
    SELECT file_id, true AS is_early FROM (SELECT *, epoch_us(fetched_at) AS t FROM extract_files)
    QUALIFY t - min(t) OVER () <= max(t) OVER () - t)
SELECT row_number() OVER (ORDER BY is_early NULLS LAST, file_id, source_id, line_no) AS id,
    * EXCLUDE (file_id, line_no, is_early)
FROM ({IMPORT_EXTRACT_FILES_SQL}) LEFT JOIN early USING (file_id)
"""


def load_working_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid staged quotes into a working table, assigning consecutive ids in load order."""
    staged_quotes = read_input(spark, data_dir, "staged_quotes")
    return ingest.load_working_table(
        staged_quotes, resolve_job_folder(spark, "load", output)
    )


LOAD_WORKING_TABLE_SQL = f"""
SELECT row_number() OVER (ORDER BY extract_id, row_no) AS id, * FROM staged_quotes WHERE {sql.VALID}
"""


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged quotes that fail schema validation, with their rejection reasons."""
    return validation.refused_rows(read_input(spark, data_dir, "staged_quotes"))


SCHEMA_VIOLATIONS_SQL = f"""
SELECT *, if(
    (rate_date || currency || rate_year || rate_month || buying_rate || central_rate
        || selling_rate) IS NULL, 'missing_value', 'too_long') AS reason
FROM staged_quotes WHERE NOT {sql.VALID}
"""


def extract_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quotes that each source added, removed or changed in its latest extract."""
    return extracts.diff_latest_extracts(read_input(spark, data_dir, "staged_quotes"))


EXTRACT_VERSION_DIFF_SQL = f"""
WITH aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY source_id ORDER BY extract_id DESC) AS age
    FROM {sql.with_normalized_labels("staged_quotes")}
    QUALIFY count(DISTINCT extract_id) OVER (PARTITION BY source_id) > 1
        AND rate_date IS NOT NULL AND currency IS NOT NULL)
SELECT {sql.KEY},
    CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    o.central_rate AS old_central_rate, n.central_rate AS new_central_rate
FROM {sql.first_per_key("(FROM aged WHERE age = 2)", "row_no")} o
FULL JOIN {sql.first_per_key("(FROM aged WHERE age = 1)", "row_no")} n USING ({sql.KEY})
WHERE o.age IS NULL OR n.age IS NULL
    OR {sql.map_rates(lambda rate: f"o.{rate} IS DISTINCT FROM n.{rate}", " OR ")}
"""


def column_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the stored schemas of the staging and working tables."""
    return describe_columns(spark, data_dir, ["staged_quotes", "rate_quotes"])


COLUMN_METADATA_SQL = """
SELECT table_name, column_name, ordinal_position,
    replace(lower(data_type), 'varchar', 'string') AS data_type,
    if(starts_with(c.data_type, 'DECIMAL'), numeric_precision, NULL) AS numeric_precision,
    if(starts_with(c.data_type, 'DECIMAL'), numeric_scale, NULL) AS numeric_scale,
    is_nullable = 'YES' AS is_nullable
FROM information_schema.columns c WHERE table_name IN ('staged_quotes', 'rate_quotes')
"""


def export_staged_tsv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export staged quotes as TSV and read the export back."""
    export = TsvExport(
        spark, f"{resolve_job_folder(spark, 'export', output)}/staged_quotes_tsv"
    )
    export.write(read_input(spark, data_dir, "staged_quotes"))
    return export.read(SCHEMAS["staged_quotes"])


EXPORT_STAGED_TSV_SQL = """
SELECT * REPLACE (nullif(currency, 'NULL') AS currency, nullif(rate_month, 'NULL') AS rate_month)
FROM staged_quotes
"""
