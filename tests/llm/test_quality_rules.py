"""Test text metrics against a pure Python reference and cutoffs against their risk bound."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ratesieve.llm import quality_rules
from tests.builders import make_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    sort_rows,
    listed,
    make_edge_case_rows,
    random_words,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
METRICS_SCHEMA = "doc_id bigint, text_hash bigint, base_failed boolean, lang string, x double, label int"


def exact_cdf(successes: int, trials: int, probability: str) -> float:
    p_num, denominator = Fraction(probability).as_integer_ratio()
    q_num = denominator - p_num
    terms = (
        math.comb(trials, k) * p_num**k * q_num ** (trials - k)
        for k in range(successes + 1)
    )
    return sum(terms) / denominator**trials


def test_text_metrics_match_python_reference(spark):
    rng = random.Random(16)
    parts = [" ".join(random_words(rng, size)) for size in (1, 7, 8, 9, 15, 30)]
    parts += ["\n", "\n \n", "\r\n", "la " * 9, "<#*$%&|> @!", "😀"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(200)]
    vocab = [f"w{n}" for n in range(85)]
    boundary_cases = [
        vocab[:19],
        vocab[:20],
        *[vocab[:n] + vocab[:15] for n in (84, 85)],
    ]
    rows = [
        *enumerate([*texts, *map(" ".join, boundary_cases), "a\na\n\n\na\r\n a"]),
        *make_edge_case_rows(),
    ]
    actual = listed(
        quality_rules.compute_text_metrics(documents(spark, rows)),
        "doc_id",
        *BASE_METRIC_COLUMNS,
    )
    assert actual == sort_rows(
        (doc_id, *brute_force.compute_base_metrics(text)) for doc_id, text in rows
    )


def test_binomial_cdf_is_accurate_even_when_terms_underflow(spark):
    cases = [(0, 0), (0, 59), (3, 200), (20, 20), (950, 20_000)]
    cases_df = make_dataframe(spark, cases, "k bigint, n bigint")
    cdf_df = cases_df.withColumn(
        "p", quality_rules.binomial_cdf(F.col("k"), F.col("n"), 0.05)
    )
    assert [p for *_, p in listed(cdf_df)] == pytest.approx(
        [exact_cdf(*c, "0.05") for c in cases]
    )


class TestCalibration:
    """Good texts have a metric uniform on [0, bound], so the true risk of any cutoff is known."""

    GOOD_UP_TO = {"apart": 0.2, None: 0.6, "scarce": 0.2} | {
        f"overlap{n}": 0.9 for n in range(8)
    }

    @pytest.fixture(scope="class")
    @classmethod
    def outcome(cls, spark):
        rng, rows = random.Random(17), []
        for stratum, bound in cls.GOOD_UP_TO.items():
            for n in range(40 if stratum == "scarce" else 2400):
                metric = rng.uniform(0, bound) if n % 2 else rng.uniform(0.7, 0.9)
                rows.append(
                    (len(rows), rng.getrandbits(60), False, stratum, metric, n % 2)
                )
        # Duplicates of a text count as a single observation.
        rows += [(-n, 1, False, "scarce", 0.1, 1) for n in range(1, 500)]
        metrics_df = make_dataframe(spark, rows, METRICS_SCHEMA)
        rules = {"x": F.col("x")}
        labels_df = metrics_df.select("doc_id", "label")
        cutoffs_df = quality_rules.calibrate_cutoffs(metrics_df, labels_df, rules=rules)
        result_df = quality_rules.apply_cutoffs(metrics_df, cutoffs_df, rules=rules)
        return {row.stratum: row for row in cutoffs_df.collect()}, result_df.collect()

    def test_false_rejection_rate_is_within_risk_bound_per_stratum(self, outcome):
        cutoffs, _ = outcome
        assert set(cutoffs) == set(self.GOOD_UP_TO) - {"scarce"}
        for stratum, row in cutoffs.items():
            true_risk = (
                1 - row.cutoffs["x"] / quality_rules.SCALE / self.GOOD_UP_TO[stratum]
            )
            assert true_risk <= 0.05

    def test_selects_strictest_cutoff_passing_bonferroni_corrected_test(self, outcome):
        cutoffs, rows = outcome
        alpha = 0.1 / len(self.GOOD_UP_TO)
        for stratum in [f"overlap{n}" for n in range(8)]:
            selected = cutoffs[stratum]
            holdout = [
                r for r in rows if r.lang == stratum and r.label and r.text_hash % 3
            ]
            assert selected.holdout == len(holdout)
            assert selected.rejected == sum(not r.kept for r in holdout)
            assert selected.p_value == pytest.approx(
                exact_cdf(selected.rejected, len(holdout), "0.05")
            )
            rejected_if_stricter = sum(
                r.x * quality_rules.SCALE > selected.cutoffs["x"] - 1 for r in holdout
            )
            assert (
                selected.p_value
                <= alpha
                < exact_cdf(rejected_if_stricter, len(holdout), "0.05")
            )

    def test_classifies_separable_strata_and_keeps_uncalibrated_stratum(self, outcome):
        _, rows = outcome
        assert all(
            r.failed_rules == ["x"][r.label :]
            for r in rows
            if r.lang in ("apart", None)
        )
        assert all(r.kept for r in rows if r.lang == "scarce")
