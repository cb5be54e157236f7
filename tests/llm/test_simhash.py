"""Tests for SimHash near-duplicate grouping, checked against an all-pairs comparison."""

import random
from itertools import combinations

import pytest

from ratesieve.llm import simhash
from ratesieve.operators.components import connected_components
from tests.builders import make_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    sort_rows,
    listed,
    make_edge_case_rows,
    random_words,
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = ["Two words", "two\tWORDS", "É b c", "é b c"]
    for _ in range(6):
        words = random_words(rng, 900)
        for _ in range(8):
            words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    return [*zip(rng.sample(range(500), len(texts)), texts), *make_edge_case_rows()]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("free", [2**64 - 1, 0x0F0F_0000_3301, 0b1111])
def test_masks_cover_all_bit_flips_within_hamming_radius(free, radius):
    masks = simhash.build_covering_masks(free, radius)
    assert all(0 < mask == mask & free for mask in masks)
    bits = [1 << bit for bit in range(64) if free >> bit & 1]
    assert all(
        any(not mask & sum(flips) for mask in masks)
        for flips in combinations(bits, radius)
    )


def test_fingerprints_and_groups_match_brute_force(spark, rows):
    components_df = simhash.simhash_components(documents(spark, rows))
    actual = listed(components_df, "doc_id", "fingerprint", "component_id")
    expected = brute_force.simhash_groups(rows)
    assert sort_rows(
        (doc_id, fp % 2**64, group) for doc_id, fp, group in actual
    ) == sort_rows(expected)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


@pytest.mark.parametrize("max_bucket", [1, 1024])
def test_splitting_oversized_buckets_preserves_components(cramped_spark, max_bucket):
    rng = random.Random(2)
    center = rng.getrandbits(64)
    cluster = {
        center ^ sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(250)
    }
    fingerprints = {
        fp - 2**63 for fp in cluster | {rng.getrandbits(64) for _ in range(50)}
    }
    df = make_dataframe(
        cramped_spark, [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    roots_df = connected_components(simhash.find_spanning_edges(df, 2, max_bucket))
    expected = {
        fp: min(group)
        for fp, group in brute_force.find_connected_components(fingerprints, 2).items()
    }
    assert dict(listed(roots_df)) == {
        fp: root for fp, root in expected.items() if fp != root
    }
    assert 60 < len(set(expected.values())) < 250


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows):
    expected = brute_force.simhash_groups(rows)
    canonical_rows = {
        row for row, (doc_id, _, group) in zip(rows, expected) if doc_id == group
    }
    assert listed(simhash.drop_near_duplicates(documents(spark, rows))) == sort_rows(
        canonical_rows
    )
