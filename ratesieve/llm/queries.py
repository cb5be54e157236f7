"""Predefined corpus queries: functions of ``(spark, data_dir)``, most with one row per document.

Each query applies an operator with production settings to the whole ``documents`` table and reduces
its texts and spans to counts and digests, which are cheap to store and compare across runs. Where
the result is expressible in SQL, ``NAME_SQL`` next to the query gives the DuckDB equivalent.
"""

import os
from itertools import cycle
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesieve.functions.logic import evaluate_once
from ratesieve.llm.alignment import LinkCounts, TokenizerPair
from ratesieve.llm.byte_pairs import BytePairCode, encode_for_training
from ratesieve.llm.collocations import get_top_collocations, find_collocations
from ratesieve.llm.columns import text_or_empty, words
from ratesieve.llm.decontamination import find_leaks
from ratesieve.llm.licenses import find_licenses
from ratesieve.llm.line_quality import fit_line_quality, score_line_quality
from ratesieve.llm.mixing import Source, plan_mix
from ratesieve.llm.quality_rules import (
    apply_cutoffs,
    calibrate_cutoffs,
    compute_text_metrics,
)
from ratesieve.llm.secret_scan import BASE_RULES, find_secrets
from ratesieve.llm.sharding import assign_shards
from ratesieve.llm.simhash import simhash_components
from ratesieve.llm.substrings import remove_repeated_passages
from ratesieve.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from ratesieve.sources.inputs import input_path
from ratesieve.sources.scratch import materialize

SHINGLE_WORDS = 3
SIMHASH_RADIUS = 2
LEAK_WINDOW = 10
PASSAGE_WINDOW = 13
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
SHARDS = 8
PHRASE_WORDS = 4
PHRASE_MIN_COUNT = 30
PHRASE_ABSORBED_SHARE = 0.8
PHRASES_PER_LANGUAGE = 2000

# Vocabulary files, read from the given directory or else the TOKENIZER_DIR environment variable.
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# One in FOLDS documents is held out: no model is trained on its labels.
FOLDS = 5


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(input_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether the ``doc_id`` checksum puts a row in the holdout set. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one label ``column``, excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return labels.select("doc_id", F.col(column).alias("label"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``."""
    return fit_toxicity(
        read_table(spark, data_dir), read_training_labels(spark, data_dir, "toxic")
    )


def rotating_weights(sources: list[Source]) -> dict[Source, int]:
    """Assign ``SOURCE_WEIGHTS`` to the sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in the weighted mix, including repeats."""
    planned = plan_mix(
        read_table(spark, data_dir), rotating_weights, MIX_BUDGET, MAX_REPEATS
    )
    sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    components = simhash_components(
        read_table(spark, data_dir), SHINGLE_WORDS, SIMHASH_RADIUS
    )
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return components.select(
        "doc_id", hex_fingerprint, "component_id", "component_size"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credentials, counted by base kind and listed as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_secrets(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    scanned = find_secrets(read_table(spark, data_dir))
    return scanned.select(
        "doc_id", evaluate_once(F.col("secrets")).alias("secrets")
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_secrets(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_secrets(F.col("secrets")).alias("spans"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, most restrictive usage, and notices as JSON."""
    return find_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "usage",
        F.size("notices").cast("bigint").alias("n_notices"),
        F.to_json("notices").alias("notices"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality: the expected fraction of its content in good lines."""
    docs = read_table(spark, data_dir)
    model = fit_line_quality(docs, read_training_labels(spark, data_dir, "quality"))
    bad_lines = F.filter("line_scores", lambda score: score < 0.5)
    return score_line_quality(docs, model).select(
        *_prediction_columns(QUALITY_THRESHOLD),
        F.size("line_scores").cast("bigint").alias("n_lines"),
        F.size(bad_lines).cast("bigint").alias("n_bad_lines"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_leaks(read_table(spark, data_dir), benchmark, LEAK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        _format_spans("leaks").alias("spans"),
    )


_BARE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_LEAKS_SQL = f"""
WITH docs AS (
    SELECT doc_id, row_number() OVER () AS doc,
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS folded,
        regexp_extract_all(folded, '{_BARE_WORD}') AS words,
        regexp_extract_all(folded, '(?s).*?{_BARE_WORD}') AS pieces
    FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{_BARE_WORD}') AS words,
        least(len(words), 10) AS width
    FROM benchmark WHERE len(words) > 0),
hits AS (
    SELECT doc, item, unnest(range(d, d + width)) AS position
    FROM (
        SELECT doc, d, width, words[d:d + width - 1] AS phrase
        FROM docs, (SELECT DISTINCT width FROM items), range(1, len(words) - width + 2) starts(d))
    JOIN (
        SELECT item, words[i:i + width - 1] AS phrase
        FROM items, range(1, len(words) - width + 2) starts(i)) USING (phrase)),
found AS (
    SELECT doc, list_sort(list_distinct(list(item))) AS ids,
        list_sort(list_distinct(list(position))) AS hit
    FROM docs LEFT JOIN hits USING (doc) GROUP BY doc),
runs AS (
    SELECT *, list_zip([p FOR p IN hit IF p - 1 NOT IN hit], [p FOR p IN hit IF p + 1 NOT IN hit])
        AS runs
    FROM docs JOIN found USING (doc))
SELECT doc_id, len(words) AS n_words, len(hit) AS n_hit, len(ids) AS n_items,
    sha256(array_to_string(ids, ',')) AS items_sha256, n_hit > 0 AS contaminated,
    array_to_string([
        (length(array_to_string(pieces[:run[1]], '')) - length(words[run[1]]))
        || ':' || length(array_to_string(pieces[:run[2]], '')) FOR run IN runs], ',') AS spans
FROM runs
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed as duplicate passages of earlier documents, and hash the rest."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir), PASSAGE_WINDOW)
    digest = F.sha2(F.array_join(words(F.col("kept_text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH docs AS (
    SELECT doc_id, row_number() OVER () AS doc,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
repeats AS (
    SELECT doc, start FROM docs, range(1, len(words) - 11) starts(start)
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY words[start:start + 12])),
cut AS (SELECT DISTINCT doc, unnest(range(start, start + 13)) AS position FROM repeats),
kept AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS kept_text
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM docs)
    ANTI JOIN cut USING (doc, position) GROUP BY doc)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base rules and the cutoffs calibrated for its language."""
    docs = read_table(spark, data_dir).select("doc_id", "lang", "text")
    metrics = materialize(compute_text_metrics(docs).drop("text"))
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    return apply_cutoffs(metrics, calibrate_cutoffs(metrics, labels)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted toxicity and the spans of its toxic sentences."""
    scored = score_toxicity(
        read_table(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        *_prediction_columns(TOXICITY_THRESHOLD),
        _format_spans("sentences").alias("sentences"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, colocating identical texts."""
    docs = read_table(spark, data_dir).withColumn(
        "text_crc32", F.crc32(text_or_empty())
    )
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring collocations for each language.

    ``a`` counts the phrase, ``l`` and ``r`` the two sides of its weakest split, ``n`` all words.
    """
    docs = read_table(spark, data_dir)
    collocations = find_collocations(
        docs, PHRASE_WORDS, PHRASE_MIN_COUNT, PHRASE_ABSORBED_SHARE
    )
    aliases = {"count": "a", "first_count": "l", "rest_count": "r", "n_words": "n"}
    top_phrases = get_top_collocations(
        collocations, PHRASES_PER_LANGUAGE
    ).withColumnsRenamed(aliases)
    return top_phrases.select(
        "lang", "rank", "phrase", *aliases.values(), "score", "preceded", "followed"
    )


PHRASE_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[.,;:!?\x0A-\x0D]')),
        '[^\x20\x09]+') AS words
    FROM documents),
counts AS (
    SELECT lang, words[i:i + width - 1] AS part, count(*) AS f,
        count(*) FILTER (i > 1) AS preceded, count(*) FILTER (i + width <= len(words)) AS followed
    FROM pieces, range(1, 5) widths(width), unnest(range(1, len(words) - width + 2)) starts(i)
    GROUP BY ALL HAVING f >= 30),
weakest AS (
    SELECT c.*, x.f AS l, y.f AS r, (2000000 * c.f::HUGEINT // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(part))) AS k FROM counts) c
    JOIN counts x ON x.lang = c.lang AND x.part = c.part[:k]
    JOIN counts y ON y.lang = c.lang AND y.part = c.part[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.part ORDER BY score, k) = 1),
inner_parts AS (
    SELECT lang, part[i:j] AS part, f FROM counts, range(1, 4) firsts(i), range(2, 5) lasts(j)
    WHERE i < j AND j <= len(counts.part) AND j - i + 1 < len(counts.part)),
kept AS (
    SELECT *, array_to_string(part, ' ') AS phrase FROM weakest w
    ANTI JOIN inner_parts p ON p.lang = w.lang AND p.part = w.part AND 100 * p.f >= 80 * w.f)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, f DESC, phrase) AS rank,
    phrase, f AS a, l, r, n, score, preceded, followed
FROM kept JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = BytePairCode.from_file(
        _tokenizer_path(tokenizer_dir, MULTILINGUAL_RANKS)
    )
    return encode_for_training(read_table(spark, data_dir), tokenizer).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document and report how common its alignments are."""
    tokenizers = TokenizerPair(
        *[_tokenizer_path(tokenizer_dir, name) for name in ALIGNED_TOKENIZERS]
    )
    return LinkCounts(read_table(spark, data_dir), tokenizers).documents()


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def _format_spans(spans_column: str) -> Column:
    formatted = F.transform(
        spans_column, lambda span: F.concat_ws(":", span.start, span.end)
    )
    return F.array_join(formatted, ",")
