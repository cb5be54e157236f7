"""Table maintenance queries. Each initializes its own table from the quotes, then modifies it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesieve.plans import maintenance
from ratesieve.plans.history import RevisionHistory
from ratesieve.queries import sql_parts as sql
from ratesieve.queries.common import read_normalized_quotes, read_raw_quotes
from ratesieve.schema import QUOTE_KEY, RATES
from ratesieve.sources.inputs import read_input, working_table
from ratesieve.sources.scratch import resolve_job_folder
from ratesieve.sources.table import Table

_DELIVERIES = 3

_MERGED = f"""(
    SELECT {sql.KEY}, {sql.map_rates(lambda rate: f"coalesce(m.{rate}, q.{rate}) AS {rate}")},
        q.id IS NULL AS is_new, m.message_id IS NOT NULL AS is_fed,
        {sql.map_rates(lambda rate: f"m.{rate} <> q.{rate}", " OR ")} AS differs
    FROM {sql.ALL_DAYS} q
    FULL JOIN {sql.first_per_key(sql.MESSAGES, sql.LATEST_FIRST)} m USING ({sql.KEY}))"""


def delete_by_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply analysts' delete requests to a copy of the working table."""
    table = working_table(
        spark, f"{resolve_job_folder(spark, 'delete', output)}/quotes"
    )
    table.replace(read_raw_quotes(spark, data_dir))
    return maintenance.apply_deletions(
        table, read_input(spark, data_dir, "quote_fixes")
    )


DELETE_BY_KEYS_SQL = """
FROM rate_quotes ANTI JOIN quote_fixes ON id = quote_id AND fix_kind = 'delete'
"""


def update_by_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply each quote's latest rate correction to a copy of the working table."""
    table = working_table(
        spark, f"{resolve_job_folder(spark, 'update', output)}/quotes"
    )
    table.replace(read_raw_quotes(spark, data_dir))
    return maintenance.apply_updates(table, read_input(spark, data_dir, "quote_fixes"))


UPDATE_BY_KEYS_SQL = f"""
WITH fixes AS (
    FROM quote_fixes WHERE fix_kind = 'update'
    QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY requested_at DESC, fix_id DESC) = 1)
SELECT q.* REPLACE ({sql.map_rates(lambda rate: f"coalesce(fixes.{rate}, q.{rate}) AS {rate}")}),
    fix_id IS NOT NULL AS was_named
FROM rate_quotes q LEFT JOIN fixes ON id = quote_id
"""


def fix_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all fix requests to a copy of the working table and log each outcome."""
    folder = resolve_job_folder(spark, "fix", output)
    table = working_table(spark, f"{folder}/quotes")
    table.replace(read_raw_quotes(spark, data_dir))
    fixes = read_input(spark, data_dir, "quote_fixes")
    return maintenance.apply_fixes(table, fixes, Table(spark, f"{folder}/fix_log"))


_OLD_RATES = sql.map_rates(
    lambda rate: f"CASE WHEN decides THEN q.{rate} END AS old_{rate}"
)
_NEW_RATES = sql.map_rates(
    lambda rate: f"CASE WHEN decides AND fix_kind = 'update' "
    f"THEN coalesce(f.{rate}, q.{rate}) END AS new_{rate}"
)
FIX_OUTCOMES_SQL = f"""
WITH ranked AS (
    SELECT *, coalesce(fix_kind IN ('update', 'delete'), false) AS counts,
        first_value(fix_id) OVER (PARTITION BY quote_id, counts
            ORDER BY fix_kind = 'update', requested_at DESC, fix_id DESC) AS winner,
        counts AND fix_id = winner AS decides
    FROM quote_fixes)
SELECT fix_id, quote_id, requested_at,
    CASE WHEN NOT counts THEN 'ignored' WHEN id IS NULL THEN 'unknown_quote'
        WHEN NOT decides THEN 'superseded' WHEN fix_kind = 'delete' THEN 'deleted'
        WHEN {sql.map_rates(lambda rate: f"f.{rate} <> q.{rate}", " OR ")} THEN 'updated'
        ELSE 'unchanged' END AS outcome,
    CASE WHEN counts AND id IS NOT NULL THEN winner END AS decided_by, {_OLD_RATES}, {_NEW_RATES}
FROM (SELECT * REPLACE (decides AND quote_id IN (SELECT id FROM rate_quotes) AS decides)
    FROM ranked) f
LEFT JOIN rate_quotes q ON id = quote_id
"""


def append_missing_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append missing feed quotes to a copy of the working table and return the new rows."""
    table = Table(spark, f"{resolve_job_folder(spark, 'append', output)}/quotes")
    table.replace(
        read_raw_quotes(spark, data_dir).withColumn(
            "message_id", F.lit(None).cast("bigint")
        )
    )
    appended = maintenance.append_missing(
        table, read_input(spark, data_dir, "quote_feed")
    )
    return appended.select(*QUOTE_KEY, "id", "message_id", *RATES)


APPEND_MISSING_QUOTES_SQL = f"""
SELECT {sql.KEY},
    (SELECT coalesce(max(id), 0) FROM rate_quotes)
        + row_number() OVER (ORDER BY sent_at, message_id) AS id,
    message_id, {sql.RATE_COLUMNS}
FROM {sql.first_per_key(sql.MESSAGES, "sent_at, message_id")}
ANTI JOIN {sql.QUOTES} USING ({sql.KEY})
"""


def upsert_feed_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and revised feed quotes into a table with one row per quote key."""
    folder = resolve_job_folder(spark, "upsert", output)
    table = maintenance.daily_table(spark, f"{folder}/quotes")
    maintenance.initialize_daily_table(table, read_normalized_quotes(spark, data_dir))
    feed = read_input(spark, data_dir, "quote_feed")
    return maintenance.merge_feed(table, feed, Table(spark, f"{folder}/quarantine"))


UPSERT_FEED_QUOTES_SQL = f"""
SELECT {sql.KEY}, {sql.RATE_COLUMNS},
    CASE WHEN is_new THEN 'inserted' WHEN differs THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM {_MERGED}
"""


def refresh_monthly_averages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the monthly averages, then incrementally refresh the months affected by the feed."""
    table = maintenance.monthly_table(
        spark, f"{resolve_job_folder(spark, 'refresh', output)}/monthly"
    )
    quotes = read_raw_quotes(spark, data_dir)
    feed = read_input(spark, data_dir, "quote_feed")
    maintenance.build_monthly_table(table, quotes)
    return maintenance.refresh_monthly_table(table, quotes, feed)


REFRESH_MONTHLY_AVERAGES_SQL = f"""
SELECT source_id, currency, {sql.YEAR} AS rate_year, {sql.MONTH} AS rate_month,
    count(*) AS observations, {sql.map_rates(lambda rate: f"{sql.mean(rate)} AS avg_{rate}")},
    bool_or(is_fed) AS refreshed
FROM {_MERGED} GROUP BY ALL
"""


def quote_revision_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each quote with its validity interval (SCD Type 2).

    The feed is batched by message id hash rather than send time, so many messages arrive late.
    """
    history = RevisionHistory(spark, resolve_job_folder(spark, "history", output))
    history.start(read_raw_quotes(spark, data_dir))
    feed = read_input(spark, data_dir, "quote_feed")
    for batch_id in range(_DELIVERIES):
        history.merge(
            feed.where(F.pmod(F.hash("message_id"), F.lit(_DELIVERIES)) == batch_id)
        )
    return history.versions.read()


QUOTE_REVISION_HISTORY_SQL = f"""
WITH statements AS (
    SELECT {sql.KEY}, {sql.RATE_COLUMNS} FROM {sql.ALL_DAYS}
    UNION ALL BY NAME
    (FROM {sql.MESSAGES}
        QUALIFY message_id = max(message_id) OVER (PARTITION BY {sql.KEY}, sent_at))),
changes AS (
    FROM statements QUALIFY [{sql.RATE_COLUMNS}] IS DISTINCT FROM
        lag([{sql.RATE_COLUMNS}]) OVER (PARTITION BY {sql.KEY} ORDER BY sent_at NULLS FIRST))
SELECT {sql.KEY}, (row_number() OVER in_time)::INTEGER AS version_no, message_id,
    sent_at AS valid_from, lead(sent_at) OVER in_time AS valid_to, {sql.RATE_COLUMNS}
FROM changes WINDOW in_time AS (PARTITION BY {sql.KEY} ORDER BY sent_at NULLS FIRST)
"""
