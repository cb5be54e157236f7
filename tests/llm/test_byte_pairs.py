"""Test tree-reduced BPE encoding against tiktoken and a reference that merges pairs one by one."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from ratesieve.llm.batches import BoundedCache
from ratesieve.llm.byte_pairs import (
    BytePairCode,
    decode_ids,
    encode_for_training,
    encode_texts,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    sort_rows,
    random_edge_case_text,
    listed,
    make_edge_case_rows,
    tokenizer_file,
)

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture
def code():
    return BytePairCode.from_file(tokenizer_file(RANKS_FILE))


def apply_bpe_merges(data: bytes, ranks: dict[bytes, int]) -> str:
    parts = [bytes([byte]) for byte in data]
    while merges := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        pos = min(merges)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return "".join(chr(ranks[part]) for part in parts)


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, code):
    rng = random.Random(2)
    encoding = brute_force.library_encoding(RANKS_FILE)
    runs = [
        "a" * 20_001,
        " " * 3_000 + "x",
        "".join(rng.choices("acgt", k=30_000)),
        "1" * 999,
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(runs + [random_edge_case_text(rng, n % 40) for n in range(2_000)]),
    ]
    conflicting_columns = {
        name: F.lit("mine") for name in ("token_ids", "decoded", "a.b c")
    }
    actual = decode_ids(
        encode_texts(documents(spark, rows).withColumns(conflicting_columns), code),
        code,
    )
    expected = [
        (n, encoding.encode_ordinary(t or ""), (t or "").encode(), "mine")
        for n, t in rows
    ]
    assert listed(actual, "doc_id", "token_ids", "decoded", "`a.b c`") == sort_rows(
        expected
    )


@pytest.mark.parametrize("seed", range(40))
def test_join_matches_reference_at_every_split_with_random_ranks(seed):
    rng = random.Random(seed)
    words = [
        bytes(word) for size in range(2, 6) for word in product(b"ab", repeat=size)
    ]
    vocab = [
        *(bytes([byte]) for byte in range(256)),
        *rng.sample(words, rng.randint(2, 45)),
    ]
    ranks = {token: rank for rank, token in enumerate(vocab)}
    bpe = BytePairCode(ranks)
    encoding = brute_force.build_encoding(ranks)
    for data in (
        b"a" * 33,
        b"ab" * 16,
        *(bytes(rng.choices(b"ab", k=n)) for n in (3, 4, 5, 30)),
    ):
        assert bpe.encode(pa.array([data]))[0].tolist() == encoding.encode_ordinary(
            data.decode()
        )
        for split in range(len(data) + 1):
            joined = bpe.join(
                apply_bpe_merges(data[:split], ranks),
                apply_bpe_merges(data[split:], ranks),
            )
            assert joined == apply_bpe_merges(data, ranks)


def test_join_window_expands_to_cover_cascading_merges():
    data = bytes(range(65, 91))
    pairs = [data[i : i + 2] for i in range(len(data) - 1)]
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([n]) for n in range(256)), *pairs])
    }
    suffix_tokens = apply_bpe_merges(data[1:], ranks)
    joined = BytePairCode(ranks).join(chr(65), suffix_tokens)
    assert joined == apply_bpe_merges(data, ranks) and not set(joined) & set(
        suffix_tokens
    )


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_every_code_point(kind):
    ranks = {bytes([byte]): byte for byte in range(256)}
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    encoding = tiktoken.Encoding(
        "bytes", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    (actual,) = BytePairCode(ranks, kind).encode(pa.array([text.encode()]))
    assert np.array_equal(actual, encoding.encode_ordinary(text))


def test_apostrophe_after_newly_assigned_code_point_matches_tiktoken(code):
    text = "a\u088f's \U000323b0'll 1\U00011de0'd é's"
    expected = brute_force.library_encoding(RANKS_FILE).encode_ordinary(text)
    assert code.encode(pa.array([text.encode()]))[0].tolist() == expected


def test_invalid_utf8_round_trips(spark, code):
    # Synthetic input that is deliberately invalid UTF-8.
    invalid_utf8 = b"caf\xe9 \xff\xfe\xf0\x9f"
    docs = spark.range(1).select(F.lit(invalid_utf8).cast("string").alias("text"))
    assert listed(decode_ids(encode_texts(docs, code), code), "decoded") == [
        (invalid_utf8,)
    ]


def test_unknown_ids_decode_to_null(spark, code):
    exprs = [
        "array(64, 65)",
        "array()",
        "null",
        "array(1, null)",
        "array(-7)",
        "array(99999)",
    ]
    exprs.append("array_append(array_repeat(64, 3000), 50256)")
    df = spark.sql(f"SELECT posexplode(array({', '.join(exprs)})) AS (n, token_ids)")
    actual = listed(decode_ids(df, code), "n", "decoded")
    assert actual == list(enumerate([b"ab", b"", *[None] * 5]))


def test_packed_ids_match_tiktoken_for_edge_case_rows(spark, code):
    encoding = brute_force.library_encoding(RANKS_FILE)
    docs = documents(spark, make_edge_case_rows())
    actual = encode_for_training(docs.withColumn("decoded", F.lit(1)), code).collect()
    assert len(actual) == len(make_edge_case_rows())
    for row in actual:
        ids = encoding.encode_ordinary(row.text or "")
        assert row.packed_ids == b"".join(
            token_id.to_bytes(4, "little") for token_id in ids
        )
        assert row.decoded == (row.text or "").encode()
    assert encode_for_training(docs.limit(0), code).collect() == []


def test_custom_pattern_allows_tokens_to_span_words():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"a ": 256, b"a b": 257}
    texts = pa.array([b"a b a"])
    assert BytePairCode(ranks, ".+").encode(texts)[0].tolist() == [257, 32, 97]
    assert BytePairCode(ranks).encode(texts)[0].tolist() == list(b"a b a")


def test_empty_input_returns_no_rows(spark, code):
    actual = decode_ids(encode_texts(documents(spark, []), code), code)
    assert (actual.columns, actual.collect()) == (
        ["doc_id", "text", "token_ids", "decoded"],
        [],
    )


def test_rejects_vocabulary_with_missing_byte():
    with pytest.raises(ValueError, match=r"\[255\]"):
        BytePairCode({bytes([byte]): byte for byte in range(255)})


def test_bounded_cache_limits_entry_count_and_key_length():
    cache = BoundedCache(len, max_entries=3, max_length=5)
    assert [cache["x" * n] for n in range(9)] == list(range(9))
    assert list(cache.values()) == [3, 4, 5]
