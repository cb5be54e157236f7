"""Tests for the predefined queries and the pipeline on the sample corpus."""

import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from itertools import cycle
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ratesieve.llm import queries
from ratesieve.llm.secret_scan import BASE_RULES, SecretRule
from tests.llm import brute_force
from tests.llm.corpus import sort_rows, listed, split_words, write_corpus

QUERIES = (
    corpus_pipeline.run,
    queries.simhash_groups,
    queries.source_mix,
    queries.secret_spans,
    queries.license_notices,
    queries.quality_scores,
    queries.benchmark_leaks,
    queries.repeated_passages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.balanced_shards,
    queries.phrase_collocations,
    queries.token_round_trips,
    queries.token_alignments,
)


def digest(parts, separator=","):
    return sha256(separator.join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(sample_dir):
    def read_rows(name):
        table = pq.read_table(Path(sample_dir, f"{name}.parquet"))
        return sort_rows(tuple(row.values()) for row in table.to_pylist())

    return {name: read_rows(name) for name in ("documents", "labels", "benchmark")}


@pytest.fixture(scope="module")
def texts(tables):
    return [row[:2] for row in tables["documents"]]


@pytest.fixture(scope="module")
def result_of(spark, sample_dir):
    def run_query(query):
        return listed(query(spark, sample_dir))

    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {query: pool.submit(run_query, query) for query in QUERIES}
        yield lambda query: futures[query].result()


def test_simhash_groups(result_of, texts):
    expected = [
        (doc_id, f"{fp:016x}", group)
        for doc_id, fp, group in brute_force.simhash_groups(texts)
    ]
    assert [row[:3] for row in result_of(queries.simhash_groups)] == expected


def test_source_mix(result_of, tables):
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source, _ in tables["documents"]:
        sizes[source] += len(split_words(text))
    weights = dict(zip(sorted(sizes), cycle([5, 2, 1])))
    targets = brute_force.compute_mix_targets(sizes, weights)
    for _, size, source_size, target, n_words, source, _ in result_of(
        queries.source_mix
    ):
        assert (source_size, target) == (sizes[source], float(targets[source]))
        assert n_words in (0, size, 2 * size)
        sampled_words[source] += n_words
    max_size = max(row[1] for row in result_of(queries.source_mix))
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_size / 2 + 1
        for source in sizes
    )


def test_secret_spans(result_of, texts):
    rules = (
        BASE_RULES[0],
        SecretRule("access", "AKIA[A-Z0-9]+", min_length=18),
        SecretRule("hex", "[0-9a-f]+", min_length=16),
    )
    for row, (doc_id, text) in zip(result_of(queries.secret_spans), texts, strict=True):
        spans = brute_force.find_secrets(text, rules)
        counts = [sum(kind == rule.kind for kind, *_ in spans) for rule in rules]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[:5] == (doc_id, *counts, digest(serialized_spans))
        assert set(serialized_spans) <= set(row[5].split(","))


def test_license_notices(result_of, texts):
    phrases = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0.",
        "GPL-3.0": "under the GNU General Public License, version 3.",
        "MIT": "under the MIT License.",
    }
    for row, (_, text) in zip(result_of(queries.license_notices), texts, strict=True):
        assert {name for name in phrases if phrases[name] in text} <= set(
            row[1].split(",")
        )
        assert not row[1] or re.search("(?i)licens|rights", text)


def test_benchmark_leaks(result_of, tables, texts):
    expected = [
        (doc_id, n_words, n_hit, len(items), digest(items), n_hit > 0)
        for doc_id, n_words, n_hit, items in brute_force.find_contamination(
            texts, tables["benchmark"], 10
        )
    ]
    assert [row[:6] for row in result_of(queries.benchmark_leaks)] == expected


def test_repeated_passages(result_of, texts):
    assert result_of(queries.repeated_passages) == [
        (doc_id, n_words, len(removed), digest(retained, " "))
        for doc_id, n_words, removed, retained in brute_force.remove_duplicate_passages(
            texts, 13
        )
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_leaks, queries.BENCHMARK_LEAKS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["benchmark_leaks", "repeated_passages"],
)
def test_query_matches_reference_sql(result_of, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        assert result_of(query) == sort_rows(connection.sql(statement).fetchall())


def test_phrase_collocations(result_of, tables, sample_dir):
    actual = sorted(result_of(queries.phrase_collocations))
    rows = [(lang, text) for _, text, lang, *_ in tables["documents"]]
    assert len(actual) > 100
    assert [row[:8] for row in actual] == brute_force.collocations(rows, 4, 30, 2000)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert actual == sorted(
            connection.sql(queries.PHRASE_COLLOCATIONS_SQL).fetchall()
        )


def test_token_round_trips(result_of, texts):
    encoding = brute_force.library_encoding("byte_bpe_multi_50k.tiktoken")
    for row, (doc_id, text) in zip(
        result_of(queries.token_round_trips), texts, strict=True
    ):
        token_ids = encoding.encode_ordinary(text)
        packed = b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
        assert row == (
            doc_id,
            len(token_ids),
            sha256(packed).hexdigest(),
            digest([text]),
        )


def test_token_alignments(result_of, texts):
    assert result_of(queries.token_alignments) == brute_force.summarize_alignments(
        texts
    )


def test_quality_verdicts(result_of, tables, texts):
    actual = result_of(queries.quality_verdicts)
    assert [row[:7] for row in actual] == [
        (n, *brute_force.compute_base_metrics(text)) for n, text in texts
    ]
    assert not any(row[6] and row[7] for row in actual)
    is_kept = {row[0]: row[7] for row in actual if not row[6]}
    confusion = Counter(
        (label, is_kept[doc_id])
        for doc_id, label, _ in tables["labels"]
        if doc_id in is_kept
    )
    assert confusion[1, False] <= 0.05 * confusion[1, True]
    assert confusion[0, False] > 0


def test_balanced_shards(result_of, texts):
    actual = result_of(queries.balanced_shards)
    loads = Counter()
    for row, (doc_id, text) in zip(actual, texts, strict=True):
        assert row[:4] == (
            doc_id,
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
            "bytes",
        )
        loads[row[4]] += row[1]
    assert sorted(loads) == list(range(8))
    assert max(loads.values()) - min(loads.values()) <= 16


@pytest.mark.parametrize(
    ("query", "column", "least"),
    [(queries.quality_scores, 1, 0.97), (queries.toxicity_scores, 2, 0.94)],
)
def test_scores_meet_holdout_accuracy_without_label_leakage(
    spark, result_of, tables, tmp_path, query, column, least
):
    held_out = {row[0]: row[3] for row in result_of(query) if row[1]}
    assert set(held_out) == {
        n for n, *_ in tables["documents"] if zlib.crc32(b"%d" % n) % 5 == 0
    }
    is_correct = [
        held_out[row[0]] == row[column]
        for row in tables["labels"]
        if row[0] in held_out
    ]
    assert sum(is_correct) >= least * len(is_correct)

    flipped_labels = [
        (n, 1 - a, 1 - b) if n in held_out else (n, a, b)
        for n, a, b in tables["labels"]
    ]
    text_only_docs = [
        (doc_id, text, None, None, None) for doc_id, text, *_ in tables["documents"]
    ]
    corpus_dir = write_corpus(tmp_path, documents=text_only_docs, labels=flipped_labels)
    assert listed(query(spark, corpus_dir)) == result_of(query)


def test_toxicity_recall_and_precision_on_large_holdout(spark, sample_dir):
    corpus_dir = Path(sample_dir).with_name("sf0.1")
    scores_df = queries.toxicity_scores(spark, str(corpus_dir)).where("held_out")
    predicted = dict(listed(scores_df, "doc_id", "predicted"))
    labels = pq.read_table(corpus_dir / "labels.parquet").to_pylist()
    confusion = Counter((row["toxic"], predicted.get(row["doc_id"])) for row in labels)
    true_pos = confusion[1, 1]
    false_neg = confusion[1, 0]
    false_pos = confusion[0, 1]
    assert true_pos + false_neg >= 80
    assert true_pos >= 0.85 * (true_pos + false_neg) and true_pos >= 0.9 * (
        true_pos + false_pos
    )


def test_pipeline_applies_every_stage(result_of, tables, texts):
    toxic_ids = {row[0] for row in result_of(queries.toxicity_scores) if row[3]}
    groups = brute_force.simhash_groups(
        [row for row in texts if row[0] not in toxic_ids]
    )
    contaminated_ids = {row[0] for row in result_of(queries.benchmark_leaks) if row[5]}
    clean_ids = {
        doc_id for doc_id, _, group in groups if doc_id == group
    } - contaminated_ids
    sizes, sampled_words = Counter(), Counter()
    for doc_id, text, _, source, _ in tables["documents"]:
        sizes[source] += len(split_words(text)) * (doc_id in clean_ids)

    actual = result_of(corpus_pipeline.run)
    assert {row[:5] for row in actual} <= {
        row for row in tables["documents"] if row[0] in clean_ids
    }
    assert max(Counter(row[0] for row in actual).values()) == 2
    for row in actual:
        sampled_words[row[3]] += len(split_words(row[1]))
    targets = brute_force.compute_mix_targets(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1])))
    )
    assert sampled_words == {
        source: pytest.approx(float(targets[source]), rel=0.15) for source in sizes
    }
    counts = Counter(row[6] for row in actual)
    assert sorted(row[6:] for row in actual) == [
        (s, n) for s in range(8) for n in range(counts[s])
    ]
