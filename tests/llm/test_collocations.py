"""Test the FM-index and collocation mining against brute-force n-gram counts on synthetic text."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratesieve.llm import collocations
from ratesieve.llm.collocations import get_top_collocations, find_collocations
from ratesieve.llm.fm_index import LEFT, RIGHT, FmIndex
from tests.builders import make_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, random_edge_case_text, make_edge_case_rows

TEXTS_SCHEMA = "lang string, text string"
OUTPUT_COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "first_count",
    "rest_count",
    "n_words",
    "score",
)


@pytest.mark.parametrize(
    ("alphabet", "depth"), [(1, 3), (2, 7), (3, 4), (9, 5), (300, 2), (5, 1)]
)
def test_fm_index_enumerates_phrases_with_counts_and_extensions(alphabet, depth):
    rng = random.Random(alphabet)
    text = [
        *range(alphabet),
        *rng.choices(range(alphabet), k=900),
        *[alphabet - 1] * 40,
    ]
    expected = Counter()
    for ngram_size in range(1, depth + 1):
        for before, *words, after in brute_force.word_ngrams(
            [*text, 0], ngram_size + 2
        ):
            for metric, counts in enumerate([True, before > 0, after > 0]):
                expected[tuple(words), metric] += counts and 0 not in words

    index, actual = FmIndex(np.array(text), depth), []
    for phrases in index.walk():
        extensions = [index.extensions(phrases, side) for side in (LEFT, RIGHT)]
        for metric, counts in enumerate([phrases.counts, *extensions]):
            actual += [
                ((tuple(words), metric), n)
                for words, n in zip(phrases.words.T, counts)
                if n
            ]
    assert sorted(actual) == sorted((+expected).items())


@pytest.mark.parametrize(
    ("session", "max_words", "min_count", "top", "shard_bytes"),
    [("spark", 4, 3, 2000, 2 << 20), ("cramped_spark", 5, 2, 40, 7000)],
)
def test_collocations_match_brute_force(
    request, session, max_words, min_count, top, shard_bytes
):
    rng = random.Random(1)
    langs = ["en", "en", "", None, "und", "é"]
    phrases = [
        "New York",
        "new  york\tcity",
        "of the",
        "É é",
        "la la la la la",
        "a",
        "b,",
        "Z\r",
    ]
    texts = [
        " ".join(rng.choices(phrases, k=9)) + random_edge_case_text(rng, 30)
        for _ in range(150)
    ]
    rows = [
        (rng.choice(langs), text)
        for text in texts + [text for _, text in make_edge_case_rows()]
    ]
    rows += rows[:5]
    docs = documents(request.getfixturevalue(session), rows, TEXTS_SCHEMA)
    docs_with_conflicts = docs.withColumns(
        {name: F.lit("mine") for name in (*OUTPUT_COLUMNS[1:], "shard", "size")}
    )
    actual = find_collocations(
        docs_with_conflicts, max_words, min_count, shard_bytes=shard_bytes
    )
    expected = brute_force.collocations(rows, max_words, min_count, top)
    assert (
        collect_sorted_rows(get_top_collocations(actual, top), *OUTPUT_COLUMNS)
        == expected
    )


def test_sums_locally_rare_phrases_across_shards_despite_hash_collisions(spark):
    rows = [("en", f"word{n} red wine{' list' * (n < 23)}") for n in range(30)]
    shards = collocations.build_word_shards(
        documents(spark, rows, TEXTS_SCHEMA), shard_bytes=1
    )
    assert shards.count() == 30
    expected = [("", 113, 0, 0), ("red", 30, 30, 30)]
    expected += [("red wine", 30, 30, 23), ("wine", 30, 30, 23)]
    for df in (shards, shards.withColumn("size", F.lit(0))):
        assert (
            collect_sorted_rows(collocations.count_phrases(df, 4, 30).drop("lang"))
            == expected
        )


@pytest.mark.parametrize(("fan_out", "relays"), [(8, 1), (3, 2)])
def test_multi_stage_cell_partitioning_matches_brute_force(
    spark, monkeypatch, fan_out, relays
):
    rng = random.Random(3)
    original_sift = collocations._sift
    splits = []
    words = [f"w{n}" for n in range(40)]
    weights = [1 / n for n in range(1, 41)]
    rows = [
        (rng.choice("ab"), " ".join(rng.choices(words, weights, k=49)))
        for _ in range(100)
    ]

    def sift_spy(*args):
        splits.append(args[3])
        return original_sift(*args)

    monkeypatch.setattr(collocations, "_sift", sift_spy)
    monkeypatch.setattr(collocations, "_FAN_OUT", fan_out)
    monkeypatch.setattr(collocations, "_BUCKET_CELLS", 500)
    actual = find_collocations(
        documents(spark, rows, TEXTS_SCHEMA), 4, 5, shard_bytes=1000
    )
    expected = brute_force.collocations(rows, 4, 5, 999)
    assert (
        len(expected) > 100
        and collect_sorted_rows(get_top_collocations(actual, 999), *OUTPUT_COLUMNS)
        == expected
    )
    assert len(splits[0]) == relays and max(splits[0]) <= fan_out


def test_partitioning_preserves_cell_ids_beyond_32_bits():
    cells = np.array([3, 2**31, 2**40 + 1, 2**41 + 7])
    packs = pa.table(collocations._partition_counts(0, cells, np.ones(4, int), 2**40))
    assert (
        collocations._concat_pack_cells(packs, "bucket", 2**40).tolist()
        == cells.tolist()
    )


def test_long_text_is_split_into_bounded_shards(spark):
    docs = documents(spark, [("en", "one two three. " * 1000)], TEXTS_SCHEMA)
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            collocations.build_word_shards(docs, 1500), "size"
        )
    ]
    assert len(sizes) >= 10 and max(sizes) <= 404


def test_longer_phrase_subsumes_subphrase_at_80_percent_threshold(spark):
    texts = ["a b c"] * 40 + ["a b"] * 10 + ["b c"] * 11
    actual = find_collocations(
        documents(spark, [("en", text) for text in texts], TEXTS_SCHEMA)
    )
    assert collect_sorted_rows(
        actual, "phrase", "count", "cut", "score", "left_extension"
    ) == [
        ("a b c", 40, 1, 792_079, 0),
        ("b c", 51, 1, 910_714, 40),
    ]


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    total, count = 2**63 - 1, 3 * 2**60 + 1
    rows = [
        ("en", p, n, 0, 0)
        for p, n in {"": total, "a": total, "b": total, "a b": count}.items()
    ]
    schema = (
        "lang string, phrase string, count bigint, preceded bigint, followed bigint"
    )
    monkeypatch.setattr(
        collocations, "count_phrases", lambda *_: make_dataframe(spark, rows, schema)
    )
    actual = find_collocations(documents(spark, [], TEXTS_SCHEMA))
    assert collect_sorted_rows(actual, "phrase", "score") == [
        ("a b", 2_000_000 * count // (2 * total))
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", ""), ("en", " .\n")], [("en", "a b")]]
)
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    actual = get_top_collocations(
        find_collocations(documents(spark, rows, TEXTS_SCHEMA)), 5
    )
    assert collect_sorted_rows(actual, *OUTPUT_COLUMNS) == []
