"""Test the search for correlated series against brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesieve.models import comovement
from ratesieve.models.move_matrices import LinkRule
from tests.builders import make_dataframe


def make_moves_df(spark, histories) -> DataFrame:
    """Build a DataFrame with one series per history, using its index as ``source_id``."""
    rows = [
        (-len(history), "X", source_id, month, float(move))
        for source_id, history in enumerate(histories)
        for month, move in enumerate(history)
    ]
    flat_df = make_dataframe(
        spark, rows, "rank int, currency string, source_id int, month int, move double"
    )
    return flat_df.select(
        F.struct("rank", "currency", "source_id").alias("series"), "month", "move"
    )


def make_correlated_history(rng, history: np.ndarray, correlation: float) -> np.ndarray:
    """Generate a history with exactly the given correlation to ``history``."""
    centered, noise = (x - x.mean() for x in (history, rng.normal(size=len(history))))
    noise -= centered * (noise @ centered) / (centered @ centered)
    return (
        correlation * centered / centered.std()
        + math.sqrt(1 - correlation**2) * noise / noise.std()
    )


def find_connected_components(links) -> set[frozenset]:
    component_by_node = {}
    for link in links:
        merged = frozenset().union(
            *[component_by_node.get(node, {node}) for node in link]
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def collect_linked_groups(spark, histories) -> set[frozenset]:
    links_df = comovement._links(
        make_moves_df(spark, histories), comovement.ClusteringSettings()
    )
    return find_connected_components(
        (a.source_id, b.source_id) for a, b in links_df.collect()
    )


def brute_force_groups(histories) -> set[frozenset]:
    pairs = list(combinations(range(len(histories)), 2))
    correlations = np.corrcoef(histories)
    min_z_score = -NormalDist().inv_cdf(1e-7)
    threshold = max(0.7, math.tanh(min_z_score / math.sqrt(len(histories[0]) - 3)))
    return find_connected_components(
        pair for pair in pairs if correlations[pair] >= threshold
    )


def test_links_series_that_do_not_match_their_bucket_leader(
    spark, cramped_spark, monkeypatch
):
    def assign_constant_signature(moves, *_, **__):
        return moves.select("series", F.lit(0).alias("signature")).distinct()

    monkeypatch.setattr(comovement, "_signatures", assign_constant_signature)
    rng, histories = np.random.default_rng(1), []
    for chain_length in (4, 3, 2, 1):
        histories.append(rng.normal(size=60))
        for _ in range(chain_length - 1):
            histories.append(make_correlated_history(rng, histories[-1], 0.75))
    expected = brute_force_groups(histories)
    assert sorted(map(len, expected)) == [2, 3, 4]
    assert (
        collect_linked_groups(spark, histories)
        == collect_linked_groups(cramped_spark, histories)
        == expected
    )


def test_finds_all_pairs_just_above_correlation_threshold(spark):
    rng = np.random.default_rng(2)
    histories = list(rng.normal(size=(70, 48)))
    histories += [make_correlated_history(rng, history, 0.71) for history in histories]
    expected = brute_force_groups(histories)
    assert len(expected) == 70
    assert collect_linked_groups(spark, histories) == expected


def test_unrelated_series_preserve_links_and_grow_candidates_subquadratically(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    original_verify = comovement._verified
    candidate_counts = Counter()
    linked_histories = list(rng.normal(size=(10, 40)))
    linked_histories += [
        make_correlated_history(rng, history, 0.71) for history in linked_histories
    ]

    def count_and_verify(pairs_df, *args):
        candidate_counts[size] += pairs_df.count()
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(comovement, "_verified", count_and_verify)
    for size in (200, 800):
        histories = [
            *linked_histories,
            *rng.normal(size=(size - len(linked_histories), 40)),
        ]
        assert collect_linked_groups(spark, histories) == {
            frozenset({n, n + 10}) for n in range(10)
        }
    assert candidate_counts[800] < 11 * candidate_counts[200]


@pytest.mark.parametrize("bits", [3, 11, 18, 21])
def test_band_count_bounds_false_negative_rate_across_signature_lengths(bits):
    settings = comovement.ClusteringSettings()
    collision_prob = (1 - math.acos(settings.link_correlation) / math.pi) ** bits
    assert (1 - collision_prob) ** comovement._required_band_count(
        bits, settings
    ) <= settings.miss_chance


def test_verifies_only_a_few_candidate_pairs_per_series(spark, monkeypatch):
    rng = np.random.default_rng(4)
    original_verify = comovement._verified
    pair_counts = []
    histories = list(rng.normal(size=(400, 48)))
    histories += [
        make_correlated_history(rng, histories[n % 2], 0.9) for n in range(100)
    ]

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(comovement, "_verified", count_and_verify)
    assert collect_linked_groups(spark, histories) == brute_force_groups(histories)
    assert sum(pair_counts) < 4 * len(histories)


def test_prefilter_preserves_links_for_series_with_gaps_or_low_variance():
    rng = np.random.default_rng(5)
    moves = rng.normal(size=(450, 60))[np.arange(900) % 450] + rng.normal(
        0, 0.55, (900, 60)
    )
    moves[::50] = 3 + moves[::50] / 1e4
    moves[rng.random(moves.shape) < 0.2] = np.nan
    # The last 20 series have no time span in common with the others, so they share no signature.
    sketches = np.where(np.arange(900) < 880, 0, -1).reshape(-1, 1, 1)
    observed_mask = (~np.isnan(moves[:880])).astype(float)
    thresholds = np.maximum(
        0.7, np.tanh(5.2 / np.sqrt(observed_mask @ observed_mask.T - 3))
    )
    adjacency = np.triu(pd.DataFrame(moves[:880].T).corr().to_numpy() >= thresholds, 1)

    rule = LinkRule(
        np.array([[1]]), min_months=12, min_correlation=0.7, min_evidence=5.2
    )
    actual = find_connected_components(
        rule.bridges(moves, sketches, np.arange(900), [np.ones(900, bool)] * 2)
    )
    assert actual == find_connected_components(np.argwhere(adjacency))
    assert 100 < len(actual) < 430
