"""Quality rules with statistically guaranteed cutoffs, using only built-in Spark functions.

Based on Angelopoulos et al., "Learn then Test" (2021). One third of the labelled texts is used to
propose a cutoff for each rule and stratum. The other two thirds form a holdout set, on which the
cutoffs are tested from very lenient down to the proposed values, with exact binomial p-values,
until a test fails. Fixed-sequence testing within each stratum and a Bonferroni correction across
strata make the guarantee hold for all strata simultaneously.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratesieve.functions.logic import evaluate_once
from ratesieve.llm.columns import (
    bind,
    join_lookup_table,
    unique_column_name,
    text_hash,
    text_or_empty,
    with_struct_fields,
    words,
)
from ratesieve.llm.training import get_consistent_labels
from ratesieve.sources.scratch import materialize

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# Each rule's signal is a ratio, quantized by rounding up to steps of 1 / SCALE.
SCALE = 200

# Cost of rejecting a good text relative to missing a bad one, used when proposing cutoffs.
_REJECTION_COST = 2


def default_rules() -> dict[str, Column]:
    """Return signals over :func:`compute_text_metrics` columns: ratios in [0, 1], higher is worse."""
    return {
        "symbols": F.try_divide("n_symbols", "word_chars"),
        "capitals": F.try_divide("n_capitals", "word_chars"),
        "non_letters": F.try_divide("n_non_letters", "word_chars"),
        "repeated_lines": F.try_divide("n_dup_lines", "n_lines"),
        "repeated_words": F.try_divide("n_repeat_words", "n_words"),
        "short_words": F.try_divide("n_words", "word_chars"),
        "long_words": 1 - F.try_divide("n_words", "word_chars"),
    }


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the counts used by the rules, ``text_hash``, and the ``base_failed`` flag.

    Counts words (``n_words``), their characters (``word_chars``, including ``n_symbols``,
    ``n_capitals`` and ``n_non_letters``), non-blank lines (``n_lines``), duplicates of an earlier
    line (``n_dup_lines``), and words in n-grams that occur more than once (``n_repeat_words``).
    A text fails the fixed base rules if it has too few words or too many repeated words.

    Null text is treated as empty: its counts are zero and it fails. Texts are not truncated. A
    row's metrics depend only on its text. Empty input returns no rows.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))

    def count_matching_chars(pattern: str) -> Column:
        return F.length(F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), ""))

    def build_metrics(parts: Column) -> Column:
        counts = {
            "n_words": F.size(parts.words),
            "word_chars": F.length(F.array_join(parts.words, "")),
            "n_symbols": count_matching_chars(r"[#*$%&|<>]+"),
            "n_capitals": count_matching_chars(r"\p{Lu}+"),
            "n_non_letters": count_matching_chars(r"[^\p{L}\s]+"),
            "n_lines": F.size(parts.lines),
            "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_words(parts.words),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    metrics = bind(
        F.struct(words(text).alias("words"), lines.alias("lines")), build_metrics
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return with_struct_fields(docs, evaluate_once(metrics)).withColumns(
        {
            "text_hash": text_hash(),
            "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive,
        }
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    significance_level: float = 0.1,
    rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Calibrate cutoffs using all of ``labels`` (``doc_id`` and ``label``, where 1 means good).

    With probability at least ``1 - significance_level``, the cutoffs reject at most a ``risk``
    fraction of the distinct good texts that pass the base rules, in every ``stratum``. Returns a
    materialized row for each stratum with enough labels to establish this: its ``cutoffs`` by rule
    in steps of ``1 / SCALE``, the number of good ``holdout`` texts, how many of them are
    ``rejected``, and the ``p_value``.

    Null is treated as its own stratum. Duplicate texts count once, as good if any copy is. Null,
    conflicting and unmatched labels are ignored. Returns no rows if there are no labels.
    """
    signals = metrics.where(~F.col("base_failed")).select(
        "doc_id",
        F.col(stratum).alias("stratum"),
        "text_hash",
        _quantize_signals(rules).alias("steps"),
    )
    texts = signals.join(get_consistent_labels(labels), "doc_id").groupBy(
        "stratum", "text_hash"
    )
    texts = materialize(
        texts.agg(F.max("label").alias("label"), F.first("steps").alias("steps"))
    )
    is_tuning = F.pmod("text_hash", F.lit(3)) == 0
    proposed = materialize(_propose_cutoffs(texts.where(is_tuning)))
    holdout = texts.where(~is_tuning & (F.col("label") == 1))
    tests = _test_margins(holdout, proposed, risk)

    # Rejections only grow as the margin shrinks, so passing tests form a prefix of the sequence.
    passed = tests.where(
        F.col("p_value") <= significance_level / max(proposed.count(), 1)
    )
    strictest = F.min(F.struct("margin", "holdout", "rejected", "p_value")).alias(
        "test"
    )
    selected = passed.groupBy("stratum").agg(strictest).select("stratum", "test.*")
    selected = join_lookup_table(selected, proposed, {"stratum": F.col("stratum")})
    cutoffs = F.transform_values("cutoffs", lambda _, cutoff: cutoff + F.col("margin"))
    return materialize(selected.withColumn("cutoffs", cutoffs).drop("margin"))


def apply_cutoffs(
    metrics: DataFrame,
    cutoffs: DataFrame,
    stratum: str = "lang",
    rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``failed_rules``, and ``kept`` for rows that pass all cutoffs and the base rules.

    A signal equal to its cutoff passes. A stratum without ``cutoffs`` is checked against the base
    rules only.
    """
    cutoffs_column = unique_column_name(metrics, "cutoffs")
    lookup = cutoffs.select("stratum", F.map_entries("cutoffs").alias(cutoffs_column))
    joined = join_lookup_table(metrics, lookup, {"stratum": F.col(stratum)})
    excess = _excess_over_cutoffs(
        _quantize_signals(rules), F.map_from_entries(cutoffs_column)
    )
    failed_rules = F.map_keys(F.map_filter(excess, lambda _, steps: steps > 0))
    evaluated = joined.withColumn(
        "failed_rules", F.coalesce(failed_rules, F.array())
    ).drop(cutoffs_column)
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact probability of at most ``successes``, in log space to avoid underflow."""

    def add_term(acc: Column, count: Column) -> Column:
        log_term = acc.term + F.log(
            (trials - count + 1) / count * probability / (1 - probability)
        )
        log_total = F.greatest(acc.total, log_term) + F.log1p(
            F.exp(-F.abs(acc.total - log_term))
        )
        updated = F.struct(log_term.alias("term"), log_total.alias("total"))
        return F.when(count == 0, acc).otherwise(updated)

    log_prob_zero = trials * math.log1p(-probability)
    initial = F.struct(log_prob_zero.alias("term"), log_prob_zero.alias("total"))
    return F.exp(F.aggregate(F.sequence(F.lit(0), successes), initial, add_term).total)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the ``tokens`` covered by a sliding window (n-gram) that occurs more than once."""
    n_windows = F.size(tokens) - (REPEAT_WINDOW - 1)

    def map_windows(func) -> Column:
        starts = F.sequence(F.lit(1), n_windows)
        return F.transform(
            starts, lambda start: func(F.slice(tokens, start, REPEAT_WINDOW), start)
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window.text.isin(
                F.get(sorted_windows, i - 1).text, F.get(sorted_windows, i + 1).text
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_tokens(starts: Column) -> Column:
        new_token_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(new_token_counts, F.lit(0), lambda acc, x: acc + x)

    window_texts = map_windows(
        lambda window, start: F.struct(
            F.array_join(window, " ").alias("text"), start.alias("start")
        )
    )
    # Distinct hashes imply distinct windows, so most texts can skip the exact comparison.
    hashes = map_windows(lambda window, _: F.xxhash64(window))
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_windows, 0)
        .otherwise(
            bind(
                bind(F.sort_array(window_texts), find_duplicate_starts),
                count_covered_tokens,
            )
        )
    )


def _quantize_signals(rules: Mapping[str, Column] | None) -> Column:
    """Return a map from each rule to its signal in integer steps. Null signals become zero."""
    rules = rules or default_rules()
    steps = [F.ceil(F.coalesce(signal, F.lit(0)) * SCALE) for signal in rules.values()]
    return F.map_from_arrays(F.lit(list(rules)), F.array(*steps))


def _excess_over_cutoffs(steps: Column, cutoffs: Column) -> Column:
    return F.map_zip_with(steps, cutoffs, lambda _, signal, cutoff: signal - cutoff)


def _propose_cutoffs(texts: DataFrame) -> DataFrame:
    """Propose the midpoint of the best split for each stratum and rule with positive gain."""
    gain = F.when(F.col("label") == 1, -_REJECTION_COST).otherwise(1)
    signals = texts.select("stratum", "label", F.explode("steps").alias("rule", "step"))
    histogram = signals.groupBy("stratum", "rule", "step").agg(
        F.sum(gain).alias("gain")
    )
    descending_window = Window.partitionBy("stratum", "rule").orderBy(F.desc("step"))
    candidates = histogram.select(
        "stratum",
        "rule",
        F.sum("gain").over(descending_window).alias("gain"),
        F.floor((F.col("step") + F.lead("step").over(descending_window)) / 2).alias(
            "cutoff"
        ),
    ).where((F.col("gain") > 0) & F.col("cutoff").isNotNull())
    best = candidates.groupBy("stratum", "rule").agg(
        F.max(F.struct("gain", "cutoff")).alias("best")
    )
    cutoffs = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("rule", "best.cutoff")))
    )
    return best.groupBy("stratum").agg(cutoffs.alias("cutoffs"))


def _test_margins(holdout: DataFrame, proposed: DataFrame, risk: float) -> DataFrame:
    """Test the null hypothesis "rejection rate > ``risk``" for cutoffs raised by each ``margin``."""
    joined = join_lookup_table(
        holdout, proposed, {"stratum": F.col("stratum")}, "inner"
    )
    max_excess = F.array_max(
        F.map_values(_excess_over_cutoffs(F.col("steps"), F.col("cutoffs")))
    )
    histogram = joined.groupBy("stratum", max_excess.alias("excess")).count()
    margins = histogram.withColumn(
        "margin", F.explode(F.sequence(F.lit(0), F.lit(SCALE)))
    )
    is_rejected = F.col("excess") > F.col("margin")
    tests = margins.groupBy("stratum", "margin").agg(
        F.sum("count").alias("holdout"),
        F.sum(F.when(is_rejected, F.col("count")).otherwise(0)).alias("rejected"),
    )
    # Above the expected count the p-value exceeds 0.5, so there is no need to compute the CDF.
    within_expected_count = F.col("rejected") <= risk * F.col("holdout")
    p_value = binomial_cdf(F.col("rejected"), F.col("holdout"), risk)
    return tests.withColumn(
        "p_value", F.when(within_expected_count, p_value).otherwise(1.0)
    )
