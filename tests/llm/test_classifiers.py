"""Test the line-quality and toxicity models on held-out documents. All text is synthetic."""

import math
import random
import re
from itertools import product

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from ratesieve.llm.chains import LinearChains
from ratesieve.llm.line_quality import fit_line_quality, score_line_quality
from ratesieve.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from ratesieve.llm.training import collect_labelled_sample, minimize
from tests.builders import make_dataframe
from tests.llm.corpus import (
    LABELS_SCHEMA,
    documents,
    listed,
    make_edge_case_rows,
    prose,
    random_words,
)


def make_toxic_text(rng: random.Random) -> str:
    first, second = (f"zorp{suffix}" for suffix in random_words(rng, 2))
    return f"Vé {first} lo {second} mi."


def junk(rng: random.Random, lines: int = 4) -> str:
    separator = rng.choice([" | ", "$$$ ", "!! "])
    return "\n".join(separator.join(random_words(rng, 15)) for _ in range(lines))


def line_features(line: bytes, previous_lines: list[bytes]) -> list[float]:
    classes = (
        b"a-z",
        b"A-Z",
        b"0-9",
        rb"\s",
        b".,;:'\"()-",
        b"!?",
        rb"#$%&*+/<=>@\[\\\]^_`{|}~",
    )
    counts = [len(re.findall(b"[%s]" % chars, line)) for chars in classes]
    words = line.split()
    ratios = [count / len(line) for count in (*counts, len(line) - sum(counts))]
    ratios.append(
        sum(word == next_word for word, next_word in zip(words, words[1:])) / len(words)
    )
    ratios.append(1 - len(set(words)) / len(words))
    sizes = (
        math.log(len(line) / len(words)) - 2,
        math.log(len(words)) / 4,
        1 / len(words),
    )
    flags = line in previous_lines, line[:1].islower(), line.endswith(b"."), True
    return [*ratios, *map(math.sqrt, ratios), *sizes, *flags]


def test_forward_backward_matches_exhaustive_enumeration():
    lengths, penalty = np.array([3, 0, 1, 5]), 0.7
    unary = np.random.default_rng(0).normal(size=lengths.sum()) * 2
    states = np.array(list(product((0, 1), repeat=len(unary))))
    chain_ids = np.repeat(np.arange(len(lengths)), lengths)
    switches = ((np.diff(states) != 0) & (np.diff(chain_ids) == 0)).sum(axis=1)
    weights = np.exp(states @ unary - penalty * switches)

    log_partition, marginals, expected_switches = LinearChains(lengths).expectations(
        unary, penalty
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))
    assert marginals == pytest.approx(weights @ states / weights.sum())
    assert marginals == pytest.approx(LinearChains(lengths).marginals(unary, penalty))
    assert expected_switches == pytest.approx(weights @ switches / weights.sum())


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = np.array([-2 * (1 - x) - 400 * x * (y - x * x), 200 * (y - x * x)])
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, gradient

    assert minimize(rosenbrock, np.array([0.0, 1.0]), steps=200) == pytest.approx(
        [1, 1], abs=0.01
    )


def test_sample_respects_size_limits_and_excludes_invalid_labels(spark):
    rows = [(n, f"text {n:03}") for n in range(100)] + [
        (100, "text 005"),
        (5, "text 005"),
        (6, ""),
    ]
    labels = [(n, n % 2) for n in range(3, 60)] + [
        (3, 0),
        (2, None),
        (None, 1),
        (900, 1),
        (5, 1),
    ]
    docs = documents(spark, rows)
    labels = make_dataframe(spark, labels, LABELS_SCHEMA)
    texts, is_positive = collect_labelled_sample(
        docs, labels, max_docs=1000, max_bytes=10_000
    )
    assert sorted(zip(texts, is_positive)) == [
        (b"text %03d" % n, n % 2) for n in range(4, 60)
    ]
    assert (
        collect_labelled_sample(docs.coalesce(1), labels, 10, 10_000)[0] == texts[:10]
    )
    assert collect_labelled_sample(docs, labels, 1000, max_bytes=30)[0] == texts[:3]


class TestToxicity:
    @pytest.fixture(scope="class")
    @staticmethod
    def corpus(spark):
        rng = random.Random(11)
        injected = [
            make_toxic_text(rng) if n % 5 == 0 else "Ka lo." for n in range(500)
        ]
        rows = [
            (n, f"{prose(rng)} {text} {prose(rng)}") for n, text in enumerate(injected)
        ]
        docs = documents(spark, rows + make_edge_case_rows())
        labels = make_dataframe(
            spark, [(n, int(n % 5 == 0)) for n in range(300)], LABELS_SCHEMA
        )
        return docs, fit_toxicity(docs, labels), injected

    def test_classifies_held_out_documents_and_locates_toxic_sentences(self, corpus):
        docs, model, injected = corpus
        for row in score_toxicity(
            docs.where("doc_id BETWEEN 300 AND 499"), model
        ).collect():
            toxic_sentences = [
                row.text[span.start : span.end] for span in row.sentences
            ]
            assert toxic_sentences == (
                [injected[row.doc_id]] if row.doc_id % 5 == 0 else []
            )
            assert (row.score >= 0.5) == bool(toxic_sentences)

    def test_score_is_noisy_or_of_sentences_and_independent_of_length(
        self, spark, corpus
    ):
        texts = ["", prose(random.Random(12), 5000), "A zorpka. B zorplo!\nC zorpmi"]
        scored = score_toxicity(
            documents(spark, enumerate(texts)), corpus[1], report_from=0
        )
        empty, long, toxic = scored.orderBy("doc_id").collect()
        assert long.score == empty.score < 0.05
        assert len(toxic.sentences) == 3
        clean_prob = (1 - empty.score) * np.prod(
            [1 - span.score for span in toxic.sentences]
        )
        assert toxic.score == pytest.approx(1 - clean_prob)

    def test_scores_match_brute_force(self, corpus):
        docs, model, _ = corpus
        weights = dict(zip(model.features.tolist(), model.weights))

        def score_word(word: bytes) -> float:
            prefixes = [
                int.from_bytes(word[:n], "little")
                for n in range(4, 9)
                if len(word) >= n
            ]
            return sum(
                weights.get(feature, 0)
                for feature in (xxh3_64_intdigest(word), *prefixes)
            )

        for row in score_toxicity(docs, model).collect():
            clean_prob = math.exp(-model.leak)
            for sentence in re.split(rb"\n|[.!?] ", (row.text or "").encode().lower()):
                logit = model.bias + sum(
                    map(score_word, re.findall(rb"[0-9a-z\x80-\xff]+", sentence))
                )
                clean_prob *= (1 + math.exp(model.bias)) / (1 + math.exp(logit))
            assert row.score == pytest.approx(1 - clean_prob)

    def test_only_toxic_rows_are_dropped(self, corpus):
        docs, model, _ = corpus
        clean = docs.where(
            "NOT (doc_id BETWEEN 0 AND 499 AND doc_id % 5 = 0) OR doc_id IS NULL"
        )
        assert listed(drop_toxic(docs, model)) == listed(clean)

    def test_learns_rare_toxic_term_alongside_frequent_one(self, spark):
        rng = random.Random(16)
        injected = (
            [make_toxic_text(rng) for _ in range(150)]
            + ["Ka quux lo."] * 4
            + ["Ka lo."] * 150
        )
        docs = documents(spark, enumerate(f"{prose(rng)} {text}" for text in injected))
        labels = make_dataframe(
            spark, [(n, int(n < 154)) for n in range(len(injected))], LABELS_SCHEMA
        )
        held_out = documents(
            spark, [(1, f"{prose(rng)} Mi quux."), (2, f"{prose(rng)} Ka lo.")]
        )
        assert listed(drop_toxic(held_out, fit_toxicity(docs, labels)), "doc_id") == [
            (2,)
        ]


class TestLineQuality:
    @pytest.fixture(scope="class")
    @staticmethod
    def corpus(spark):
        rng = random.Random(13)
        docs = documents(
            spark, [(n, prose(rng) if n % 4 else junk(rng)) for n in range(400)]
        )
        labels = make_dataframe(
            spark, [(n, int(n % 4 > 0)) for n in range(250)], LABELS_SCHEMA
        )
        return docs, fit_line_quality(docs, labels)

    def test_classifies_held_out_documents(self, corpus):
        scored = listed(
            score_line_quality(*corpus).where("doc_id >= 250"), "doc_id", "score"
        )
        assert all(
            score > 0.9 if doc_id % 4 else score < 0.1 for doc_id, score in scored
        )

    def test_document_score_is_length_weighted_mean_of_line_scores(self, spark, corpus):
        rng = random.Random(14)
        text = "\n \n".join([prose(rng, 6), junk(rng, 5), prose(rng, 3)])
        scored = score_line_quality(documents(spark, [(1, text), (2, "\n")]), corpus[1])
        mixed, blank = scored.orderBy("doc_id").collect()
        assert [round(prob) for prob in mixed.line_scores] == [1] * 6 + [0] * 5 + [
            1
        ] * 3
        lengths = [len(line.encode()) for line in text.split("\n") if line.strip()]
        assert mixed.score == pytest.approx(
            np.average(mixed.line_scores, weights=lengths)
        )
        assert (blank.score, blank.line_scores) == (0, [])

    def test_scores_match_exhaustive_enumeration_of_line_labels(self, spark, corpus):
        rng, (weights, penalty) = random.Random(17), corpus[1]
        samples = [
            prose(rng, 1),
            junk(rng, 1),
            "Ka lo | mi ren",
            " é é 7?",
            "lo.",
            "A $ (b)",
        ]
        texts = [
            "\n".join(rng.choices(samples, k=rng.randint(1, 7))) for _ in range(30)
        ]
        for row in score_line_quality(
            documents(spark, enumerate(texts)), corpus[1]
        ).collect():
            lines = [line.strip() for line in row.text.encode().split(b"\n")]
            scores = [
                line_features(line, lines[:i]) @ weights for i, line in enumerate(lines)
            ]
            scores = np.pad(scores, ((1, 1), (0, 0)))
            unary = scores[1:-1, 0] + scores[:-2, 1] + scores[2:, 2]
            states = np.array(list(product((0, 1), repeat=len(lines))))
            potentials = np.exp(
                states @ unary - penalty * np.abs(np.diff(states)).sum(axis=1)
            )
            good_ratios = np.average(states, axis=1, weights=list(map(len, lines)))
            assert row.score == pytest.approx(
                np.average(good_ratios, weights=potentials), abs=1e-9
            )

    def test_ambiguous_line_takes_label_of_adjacent_lines(self, spark, corpus):
        rng = random.Random(15)
        line = "Ka lo | mi ren tu dan"
        texts = [
            f"{make_text(rng, 2)}\n{line}\n{make_text(rng, 2)}"
            for make_text in (junk, prose)
        ]
        scored = score_line_quality(documents(spark, enumerate(texts)), corpus[1])
        (_, junk_scores), (_, prose_scores) = listed(scored, "doc_id", "line_scores")
        assert junk_scores[2] < 0.5 < prose_scores[2]


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)]])
def test_scores_are_valid_probabilities_with_insufficient_labels(spark, labels):
    docs = documents(spark, [(1, "a b"), (2, " "), (3, None)])
    labels = make_dataframe(spark, labels, LABELS_SCHEMA)
    toxicity = score_toxicity(docs, fit_toxicity(docs, labels)).select("score")
    quality = score_line_quality(docs, fit_line_quality(docs, labels)).select("score")
    assert all(0 <= score <= 1 for (score,) in toxicity.union(quality).collect())
