"""Queries that find and correct misspelled currency labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesieve.operators import profiling, spelling
from ratesieve.operators.cleaning import canonicalize
from ratesieve.operators.label_rules import apply_rule_table
from ratesieve.operators.strays import match_unknown_labels
from ratesieve.policy import SPELLING_RULES
from ratesieve.queries import sql_parts as sql
from ratesieve.queries.common import read_raw_quotes
from ratesieve.sources.inputs import read_input


def label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile currency labels by length and count to reveal padding and typos."""
    return profiling.profile_labels(read_raw_quotes(spark, data_dir), "currency")


LABEL_PROFILE_SQL = """
SELECT upper(rtrim(currency, ' ')) AS label, length(label)::INTEGER AS char_length,
    count(*) AS observations, count(DISTINCT currency) AS spellings
FROM rate_quotes GROUP BY 1
"""


def canonicalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize labels with the manually maintained rule table and count matches per quote."""
    rules = read_input(spark, data_dir, "label_rules")
    return apply_rule_table(read_raw_quotes(spark, data_dir), rules).select(
        "id",
        F.col("currency").alias("raw_currency"),
        F.col("label").alias("currency"),
        F.col("matched").alias("rules_matched"),
    )


CANONICALIZE_LABELS_SQL = f"""
WITH RECURSIVE rules AS (SELECT *, row_number() OVER (ORDER BY rule_no) AS step FROM label_rules),
walk AS (
    SELECT DISTINCT currency AS raw_currency, {sql.LABEL} AS label, 0 AS hits, 0::BIGINT AS done
    FROM rate_quotes
    UNION ALL
    SELECT raw_currency, if(hit, upper(new_label), label), hits + hit::INTEGER, step FROM (
        SELECT *, (match_kind = 'equals' AND label = upper(match_text))
            OR (match_kind = 'contains' AND contains(label, upper(match_text))) AS hit
        FROM walk JOIN rules ON step = done + 1))
SELECT id, raw_currency, label AS currency, hits AS rules_matched
FROM rate_quotes JOIN walk ON rate_quotes.currency = raw_currency
WHERE done = (SELECT count(*) FROM rules)
"""


def label_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an official currency name within edit distance 2 of each unknown label."""
    official_names = read_input(spark, data_dir, "currency_names").withColumnRenamed(
        "currency_name", "name"
    )
    label_counts = spelling.count_labels(read_raw_quotes(spark, data_dir), "currency")
    return spelling.suggest_names(label_counts, official_names, max_distance=2)


def label_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of labels without a reference list of official names."""
    label_counts = spelling.count_labels(read_raw_quotes(spark, data_dir), "currency")
    return spelling.cluster_spelling_variants(label_counts)


def identify_stray_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match quotes with unknown labels to official currencies by rate similarity."""
    quotes = canonicalize(read_raw_quotes(spark, data_dir), SPELLING_RULES)
    return match_unknown_labels(quotes, read_input(spark, data_dir, "currency_names"))


IDENTIFY_STRAY_QUOTES_SQL = f"""
WITH quotes AS (
    SELECT id, source_id, rate_date, {sql.CORRECT_LABEL} AS label,
        {sql.to_millionths("central_rate")} // 100 AS rate,
        label IN (SELECT upper(trim(currency_name, ' ')) FROM currency_names) AS is_official
    FROM rate_quotes WHERE central_rate > 0),
days AS (
    FROM quotes WHERE is_official
    QUALIFY id = min(id) OVER (PARTITION BY source_id, label, rate_date)),
nearest AS (
    SELECT s.id, d.id AS matched_id, d.label AS matched_currency, d.rate AS offered,
        abs(s.rate - d.rate) AS gap, abs(s.rate_date - d.rate_date) AS apart
    FROM quotes s JOIN days d USING (source_id) WHERE NOT s.is_official AND apart <= 14
    QUALIFY row_number() OVER (PARTITION BY s.id, d.label ORDER BY apart, d.rate_date) = 1),
offers AS (FROM nearest WHERE apart > 0 AND 50 * gap <= offered),
winners AS (
    FROM offers a WHERE NOT EXISTS (
        FROM offers b WHERE b.id = a.id
            AND [b.gap * a.offered, b.matched_id] < [a.gap * b.offered, a.matched_id]))
SELECT id, source_id, rate_date, label, matched_currency, matched_id, gap / offered AS distance
FROM quotes LEFT JOIN winners USING (id) WHERE NOT is_official
"""
