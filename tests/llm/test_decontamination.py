"""Tests for benchmark decontamination, checked against a brute-force n-gram lookup."""

import random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from ratesieve.llm.automaton import Automaton
from ratesieve.llm.decontamination import drop_contaminated, find_leaks
from tests.builders import make_dataframe
from tests.comparison import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    TABLE_SCHEMAS,
    documents,
    sort_rows,
    listed,
    make_edge_case_rows,
    prose,
    random_words,
)


@pytest.mark.parametrize("seed", range(20))
def test_automaton_finds_all_matches_including_nested_patterns(seed):
    rng = np.random.default_rng(seed)
    ids = rng.integers(1, 2 + seed % 3, 40)
    text = rng.choice(4, 30 * seed, p=[0.02, 0.6, 0.3, 0.08])
    text[text > ids.max()] = 0
    starts = rng.integers(0, 30, 12)
    lengths = rng.integers(1, 10, 12)
    automaton = Automaton(ids, starts, lengths)
    expected = {
        (offset, offset + length, end)
        for start, length, end in zip(starts, lengths, automaton.ends)
        for offset, ngram in enumerate(brute_force.word_ngrams(text, length))
        if ngram == tuple(ids[start : start + length])
    }
    actual = [match for arrays in automaton.matches(text) for match in zip(*arrays)]
    assert sorted(actual) == sorted(expected)


def test_large_benchmark_uses_single_scan_without_intermediate_writes(
    spark, monkeypatch
):
    rng = random.Random(8)
    items = [(n, " ".join(random_words(rng, 50))) for n in range(12_000)]
    rows = [
        (n, f"{prose(rng)} {rng.choice(items)[1][n : n + 150]} x") for n in range(300)
    ]
    benchmark_df = make_dataframe(spark, items, TABLE_SCHEMAS["benchmark"])
    docs_df = documents(spark, rows)
    monkeypatch.delattr(DataFrameWriter, "parquet")
    leaks_df = find_leaks(docs_df, benchmark_df)
    assert get_physical_plan(leaks_df).count("EvalPython") == 1
    expected = brute_force.find_contamination(rows, items, 10)
    assert listed(leaks_df, "doc_id", "n_words", "n_hit", "items") == expected
    with pytest.raises(ValueError, match="max_benchmark_bytes"):
        find_leaks(docs_df, benchmark_df, max_benchmark_bytes=1 << 20)


def test_leaks_match_brute_force_ngram_lookup(spark):
    rng = random.Random(4)
    texts = [prose(rng, 1) for _ in range(12)]
    items = [
        *enumerate(texts),
        (100, texts[9]),
        (3, "One"),
        (None, "lo mi"),
        (7, None),
        (8, "?!"),
    ]
    rows = make_edge_case_rows()
    for doc_id in range(60):
        passage = rng.choice(texts)[rng.randrange(40) : rng.randrange(60, 250)]
        passage = rng.choice([passage, passage.upper(), passage.replace(" ", "_-\n")])
        rows.append((doc_id, f"{prose(rng, 1)} {passage} {rng.choice([*texts, ''])}"))
    benchmark_df = make_dataframe(spark, items + items[:2], TABLE_SCHEMAS["benchmark"])
    leaks_df = find_leaks(documents(spark, rows), benchmark_df)
    expected = sort_rows(brute_force.find_contamination(rows, items, 10))
    assert listed(leaks_df, "doc_id", "n_words", "n_hit", "items") == expected


def test_question_and_answer_leak_offsets_index_original_text(spark):
    schema = "item_id string, question string, answer string"
    benchmark_df = make_dataframe(
        spark, [("q1", "What is the capital of Éire?", "Dublin city")], schema
    )
    text = "😀 So... IS the   Capital, of Éire!! really dublin-city? Dubliner city."
    leaks_df = find_leaks(
        documents(spark, [(1, text)]), benchmark_df, 4, ("question", "answer")
    )
    ((leaks,),) = listed(leaks_df, "leaks")
    assert [
        (word_start, word_end, text[start:stop])
        for word_start, word_end, start, stop in leaks
    ] == [
        (2, 7, "IS the   Capital, of Éire"),
        (8, 10, "dublin-city"),
    ]


def test_drops_only_contaminated_rows_and_none_for_empty_benchmark(spark):
    rows = [(1, "a b c"), (2, "b a"), (2, "b a"), (3, None)]
    benchmark_df = make_dataframe(spark, [(1, "A, b")], TABLE_SCHEMAS["benchmark"])
    assert listed(drop_contaminated(documents(spark, rows), benchmark_df)) == rows[1:]
    assert (
        listed(drop_contaminated(documents(spark, rows), benchmark_df.limit(0))) == rows
    )
