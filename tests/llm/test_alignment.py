"""Test token alignment against a reference that tokenizes full texts and maps bytes to tokens."""

import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ratesieve.llm.alignment import (
    LinkCounts,
    TokenizerPair,
    align_tokens,
    compute_alignment_steps,
)
from ratesieve.session import MAX_BROADCAST_BYTES
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    sort_rows,
    random_edge_case_text,
    listed,
    make_edge_case_rows,
    prose,
    tokenizer_file,
)

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair(tokenizer_file(A), tokenizer_file(B))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [" ", "a ", "a▁b", "x" * 5_001, *(prose(rng) for _ in range(20))]
    return [
        *make_edge_case_rows(),
        *enumerate(texts + [random_edge_case_text(rng, n % 30) for n in range(3_000)]),
    ]


def test_links_overlapping_tokens_and_starts_groups_at_shared_boundaries():
    next_a, next_b, both = 1, 2, 3
    steps = compute_alignment_steps([0, 2, 5, 6, 7], [0, 1, 3, 4, 6, 7])
    assert steps.tolist() == [both, next_b, next_a, next_b, next_b, next_a, both]


def test_chunked_alignment_matches_full_text_alignment(spark, pair, rows):
    docs = documents(spark, rows).withColumns(
        {"a_ids": F.lit("mine"), "_record": F.lit("mine")}
    )
    actual = align_tokens(docs, pair).select(
        *("doc_id", "a_ids", "b_ids"),
        F.arrays_zip("a_starts", "b_starts").alias("starts"),
        F.arrays_zip("a_links", "b_links").alias("links"),
        "_record",
    )
    assert listed(actual) == sort_rows(
        (n, *brute_force.alignment(text), "mine") for n, text in rows
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 8_000, 64 << 20])
def test_link_counts_are_independent_of_broadcast_threshold(
    spark, pair, rows, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES, broadcast_bytes)
    conflicting_columns = {
        name: F.lit("mine") for name in ("row", "summary", "pairs", "n_best")
    }
    counts = LinkCounts(documents(session, rows).withColumns(conflicting_columns), pair)
    assert listed(counts.documents()) == sort_rows(
        brute_force.summarize_alignments(rows)
    )


def test_counts_pairs_once_per_document_and_marks_all_ties_as_best(spark, pair):
    (year,), (space, *digits), _, _ = brute_force.alignment("2016")
    counts = LinkCounts(documents(spark, [(1, "2016 2016"), (2, "2016")]), pair)
    assert sorted(listed(counts.pairs())) == sorted(
        (year, b, 2, True) for b in (space, *digits)
    )
    assert listed(counts.documents(), "doc_id", "n_best", "count_sum") == [
        (1, 10, 20),
        (2, 5, 10),
    ]


def test_unencodable_text_has_no_tokens_and_empty_input_returns_no_rows(spark, pair):
    # The second text is synthetic and deliberately invalid UTF-8.
    texts = F.array(
        F.lit("fine until ▁ here"), F.lit(b"caf\xe9").cast("string"), F.lit(None)
    )
    docs = spark.range(1).select(F.posexplode(texts).alias("doc_id", "text"))
    actual = listed(LinkCounts(docs, pair).documents())
    assert actual == [(n, 0, 0, 0, 0, 0, 0, "") for n in range(3)]
    assert listed(LinkCounts(docs.limit(0), pair).documents()) == []


def test_rejects_tokenizer_that_can_merge_across_words(tmp_path):
    config = json.loads(Path(tokenizer_file(A)).read_text("utf-8"))
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / A).write_text(json.dumps(config))
    for path in (str(tmp_path / A), tokenizer_file("word_bpe_49k.json")):
        with pytest.raises(ValueError, match="byte-level"):
            TokenizerPair(path, tokenizer_file(B))
