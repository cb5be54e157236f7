"""Detect credentials in documents using only built-in Spark functions.

Each rule's regex is compiled to a Boolean trigram query. The posting lists of those trigrams are
intersected to find candidate texts, and the regex is run only on the candidates. A rule without
required trigrams is run on every text.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesieve.llm.columns import (
    bind,
    join_lookup_table,
    unique_column_name,
    text_hash,
    text_or_empty,
)
from ratesieve.llm.trigrams import (
    MATCH_ALL,
    Query,
    build_postings,
    min_match_length,
    build_trigram_query,
)
from ratesieve.sources.scratch import materialize


class SecretRule(NamedTuple):
    """A detection rule: matches of ``pattern`` whose capture ``group`` is ``min_length`` or longer."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Match an ASCII-armoured key through its END line or, if truncated, its headers and base64 body.
_KEY_LABEL = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_COMPLETE_KEY_PATTERN = rf"(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}"
_TRUNCATED_KEY_PATTERN = r"(?:\s*+[A-Z][\w-]*+: [^\n]*+)*+[\w+/=\s]*"

# Documented formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        f"-----BEGIN {_KEY_LABEL}(?:{_COMPLETE_KEY_PATTERN}|{_TRUNCATED_KEY_PATTERN})",
    ),
    SecretRule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s/:@]+:[^\s/:@]+@"),
)

_SPANS_SCHEMA = "array<struct<start: bigint, rule: int, kind: string, end: bigint>>"


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``: each match's ``kind``, ``start`` and ``end``, sorted by start, then rule.

    A span covers the whole match, in zero-based code points with an exclusive end. Each rule yields
    its leftmost non-overlapping matches. ``index`` can supply precomputed :func:`build_postings`
    output for these documents, to avoid rebuilding it when the rules change.

    Null text is treated as empty and has no secrets. Texts are not truncated. A row's result
    depends only on its text, regardless of its id. Empty input returns no rows.
    """
    if empty_match_kinds := [
        rule.kind for rule in rules if not min_match_length(rule.pattern)
    ]:
        raise ValueError(
            f"rules that match the empty text: {', '.join(empty_match_kinds)}"
        )
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    candidates_column = unique_column_name(docs, "to_verify")
    if indexed_queries:
        candidates = materialize(
            find_candidate_texts(docs, indexed_queries, index).withColumnRenamed(
                "rules", candidates_column
            )
        )
        docs = join_lookup_table(docs, candidates, {"text_hash": text_hash()})

    rule_spans = [F.array().cast(_SPANS_SCHEMA)]
    for rule_id, rule in enumerate(rules):
        is_candidate = (
            F.array_contains(candidates_column, rule_id)
            if rule_id in indexed_queries
            else F.lit(True)
        )
        matches = F.when(
            text_or_empty().rlike(rule.pattern),
            _find_rule_spans(text_or_empty(), rule, rule_id),
        )
        rule_spans.append(F.coalesce(F.when(is_candidate, matches), rule_spans[0]))
    spans = F.transform(
        F.sort_array(F.concat(*rule_spans)),
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    return docs.withColumn("secrets", spans).drop(candidates_column)


def find_candidate_texts(
    docs: DataFrame, queries: Mapping[int, Query], index: DataFrame | None = None
) -> DataFrame:
    """Return the ``text_hash`` and matching ``rules`` of texts that satisfy any of ``queries``.

    Posting lists are intersected by grouping on the text, so common trigrams are not hot keys.
    """
    query_trigrams = set().union(*(query.trigrams() for query in queries.values()))
    postings = (
        build_postings(docs, query_trigrams)
        if index is None
        else index.where(F.col("trigram").isin(query_trigrams))
    )
    text_trigrams = postings.groupBy("text_hash").agg(
        F.collect_set("trigram").alias("found")
    )
    matched_ids = [
        F.when(query.holds_for(F.col("found")), rule_id)
        for rule_id, query in queries.items()
    ]
    candidates = text_trigrams.select(
        "text_hash", F.array_compact(F.array(*matched_ids)).alias("rules")
    )
    return candidates.where(F.size("rules") > 0)


def _find_rule_spans(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Return a rule's match spans. End offsets are prefix sums of the gap and match lengths."""

    def get_group_lengths(group: int) -> Column:
        return F.transform(
            F.regexp_extract_all(text, F.lit(rule.pattern), group), F.length
        )

    def build_span(end: Column, size: Column) -> Column:
        return F.struct(end - size, F.lit(rule_id), F.lit(rule.kind), end)

    def locate_matches(sizes: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(sizes))
        ends = _prefix_sums(
            F.zip_with(gaps, sizes, lambda gap, size: F.length(gap) + size)
        )
        return F.zip_with(ends, sizes, build_span)

    valid_spans = F.zip_with(
        bind(get_group_lengths(0), locate_matches).cast(_SPANS_SCHEMA),
        get_group_lengths(rule.group),
        lambda span, length: F.when(length >= rule.min_length, span),
    )
    return F.array_compact(valid_spans)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums of a non-empty array by doubling, since appending would be quadratic."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)
        return F.aggregate(steps, array, add_shifted)

    return bind(values.cast("array<bigint>"), scan)
