"""Tests for source mixing: min-cost flow optimality and per-source word targets."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from ratesieve.llm.mixing import (
    mix_sources,
    plan_mix,
    allocate_words,
    compute_source_targets,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCS_SCHEMA,
    documents,
    listed,
    make_edge_case_rows,
    random_words,
    split_words,
)

SOURCE_DOCS_SCHEMA = f"{DOCS_SCHEMA}, source string"

# Every pair of sources shares a text, giving over 10,000 overlap patterns of 18 words each.
MANY_SOURCE_ROWS = [
    (-1, f"{a} {b}" + " filler" * 7, f"crowd {source}")
    for a, b in combinations(range(143), 2)
    for source in (a, b)
]


def test_small_source_shortfall_is_redistributed_by_weight():
    sizes = {"a": 10, "b": 45, "c": 1000, None: 1000, "empty": 0, "unweighted": 50}
    weights = {"a": 5, "b": 2, "c": 1, None: 2, "empty": 9}
    expected = {"a": 20, "b": 90, "c": 100, None: 200, "empty": 0, "unweighted": 0}
    assert compute_source_targets(sizes, weights, 410, max_repeats=2) == expected


@pytest.mark.parametrize("seed", range(40))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    pattern_sources = {1: "ab", 2: "bc", 3: "ac", 4: rng.choice("abc")}
    unique_sizes = {pattern: rng.randint(1, 2) for pattern in pattern_sources}
    cells = [
        (p, source, unique_sizes[p])
        for p in pattern_sources
        for source in pattern_sources[p]
    ]
    cell_ids = {
        source: [i for i, cell in enumerate(cells) if cell[1] == source]
        for source in "abc"
    }
    quotas = {
        source: rng.randint(0, 2 * sum(cells[i][2] for i in cell_ids[source]))
        for source in cell_ids
    }

    def compute_cost(allocation: dict[int, int]) -> int:
        totals = Counter()
        for i, amount in allocation.items():
            totals[cells[i][0]] += amount
        return sum(
            (1, 2, 4, 4)[word // unique_sizes[p]]
            for p in totals
            for word in range(totals[p])
        )

    def list_allocations(source: str) -> list[dict[int, int]]:
        candidates = product(*[range(2 * cells[i][2] + 1) for i in cell_ids[source]])
        return [
            dict(zip(cell_ids[source], amounts))
            for amounts in candidates
            if sum(amounts) == quotas[source]
        ]

    actual = dict(enumerate(allocate_words(cells, unique_sizes, quotas, max_repeats=2)))
    assert all(
        {i: actual[i] for i in cell_ids[source]} in list_allocations(source)
        for source in cell_ids
    )
    assert compute_cost(actual) == min(
        compute_cost(a | b | c) for a, b, c in product(*map(list_allocations, cell_ids))
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [" ".join(random_words(rng, rng.randint(1, 40))) for _ in range(700)]
    sources = rng.choices(["hot", "b", "É", None], [10, 3, 1, 2], k=1000)
    edge_case_rows = [
        (doc_id, text and text[:200], "b") for doc_id, text in make_edge_case_rows()
    ]
    return [
        (n, rng.choice(texts), source) for n, source in enumerate(sources)
    ] + edge_case_rows


@pytest.mark.parametrize(
    "crowd", [[], MANY_SOURCE_ROWS], ids=["few patterns", "many patterns"]
)
def test_each_source_is_within_half_a_document_of_target(spark, rows, crowd):
    rows = rows + crowd + [(*row, "odd") for row in make_edge_case_rows(20_000)]
    weights = {"hot": 2, "b": 1, "É": 5, None: 0.25, "odd": 1} | {
        row[2]: 0.5 for row in crowd
    }
    plan_df = plan_mix(documents(spark, rows, SOURCE_DOCS_SCHEMA), weights, 1.5)
    actual = plan_df.collect()
    sizes = {
        s: sum(len(split_words(row[1])) for row in rows if row[2] == s) for s in weights
    }
    targets = brute_force.compute_mix_targets(sizes, weights)
    assert len(actual) == len(rows)
    assert all(
        row.size == len(split_words(row.text)) and 0 <= row.repeats <= 2
        for row in actual
    )
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sizes[source], float(target))
        }
        max_size = max(row.size for row in source_rows)
        assert (
            abs(sum(row.size * row.repeats for row in source_rows) - target)
            <= (max_size + 1) / 2
        )


def test_mix_depends_on_seed_but_not_partitioning(spark, cramped_spark, rows):
    def run_mix(session, rows, seed):
        return listed(
            mix_sources(
                documents(session, rows, SOURCE_DOCS_SCHEMA),
                {"hot": 1, "b": 1},
                seed=seed,
            )
        )

    baseline = run_mix(spark, rows, seed=1)
    assert {row[2] for row in baseline} == {"hot", "b"}
    assert (
        baseline
        == run_mix(cramped_spark, rows[::-1], seed=1)
        != run_mix(spark, rows, seed=2)
    )


def test_heavily_duplicated_row_is_sampled_only_up_to_budget(cramped_spark):
    docs_df = documents(
        cramped_spark,
        [(None, "a b", "hot")] * 100 + [(1, "c d", "hot")] * 2,
        SOURCE_DOCS_SCHEMA,
    )
    text_counts = Counter(listed(mix_sources(docs_df, {"hot": 1}, budget=0.5), "text"))
    assert text_counts == {("a b",): 47, ("c d",): 4}


@pytest.mark.parametrize(("sources", "passes"), [("ab", 1), ("abc", 2)])
def test_fully_overlapping_sources_sample_texts_evenly(spark, sources, passes):
    rng = random.Random(9)
    texts = [
        " ".join([str(n), *random_words(rng, rng.randrange(30))]) for n in range(1000)
    ]
    docs_df = documents(
        spark,
        [(n, *row) for n, row in enumerate(product(texts, sources))],
        SOURCE_DOCS_SCHEMA,
    )
    mixed_df = mix_sources(
        docs_df, dict(zip(sources, (3, 4, 6))), budget=passes / len(sources)
    )
    text_counts = Counter(text for (text,) in listed(mixed_df, "text"))
    assert sum(text_counts[text] != passes for text in texts) <= len(sources)


@pytest.mark.parametrize("seed", range(3))
def test_selected_documents_minimize_repetition_cost(spark, seed):
    rng = random.Random(seed)
    text_sources = ["ab", "ab", "ab", "bc", "bc", "aab", "abb", "a", "c"]
    rows = [
        (f"text{n}", source)
        for n, sources in enumerate(text_sources)
        for source in sources
    ]
    quotas = {"a": rng.randint(3, 9), "b": rng.randint(3, 9), "c": rng.randint(1, 4)}

    def compute_cost(selection: tuple) -> int:
        return sum(
            sum((1, 2, 4, 4, 8, 8)[:count]) for count in Counter(selection).values()
        )

    candidates = {()}
    for source, quota in quotas.items():
        samples = set(
            combinations(
                sorted([text for text, src in rows if src == source] * 2), quota
            )
        )
        candidates = {
            tuple(sorted(candidate + sample))
            for candidate in candidates
            for sample in samples
        }
    docs_df = documents(
        spark, [(n, *row) for n, row in enumerate(rows)], SOURCE_DOCS_SCHEMA
    )
    mixed = listed(
        mix_sources(docs_df, quotas, sum(quotas.values()) / len(rows)), "text", "source"
    )
    assert Counter(source for _, source in mixed) == quotas
    assert compute_cost([text for text, _ in mixed]) == min(
        map(compute_cost, candidates)
    )


def test_shared_texts_are_assigned_to_source_without_exclusive_texts(spark):
    shared, exclusive = (
        [f"{kind} {n}" for n in range(20)] for kind in ("shared", "own")
    )
    pairs = [*product(shared, ["narrow", "wide"]), *product(exclusive, ["wide"])]
    docs_df = documents(
        spark, [(n, *row) for n, row in enumerate(pairs)], SOURCE_DOCS_SCHEMA
    )
    mixed = listed(
        mix_sources(docs_df, {"narrow": 1, "wide": 1}, budget=2 / 3), "text", "source"
    )
    assert mixed == sorted(
        [*product(shared, ["narrow"]), *product(exclusive, ["wide"])]
    )


@pytest.mark.parametrize(
    "crowd", [[], MANY_SOURCE_ROWS], ids=["few patterns", "many patterns"]
)
def test_duplicates_count_as_repetition_regardless_of_pattern_size(spark, crowd):
    texts = ["much copied"] * 60 + [f"own {n}" for n in range(20)]
    rows = [(n, text, "a") for n, text in enumerate(texts)]
    rows += [(doc_id, f"{text} " * 7, source) for doc_id, text, source in crowd]
    budget = 42 / sum(len(split_words(row[1])) for row in rows)
    plan_df = plan_mix(documents(spark, rows, SOURCE_DOCS_SCHEMA), {"a": 1}, budget)
    selected = listed(plan_df.where("repeats > 0"), "text", "repeats")
    assert selected == [(text, 1) for text in sorted(set(texts))]


def test_no_text_repeats_while_smallest_of_many_patterns_has_unused_texts(spark):
    shared, exclusive = ([f"{kind}{n}" for n in range(4)] for kind in ("shared", "own"))
    pairs = [*product(shared, "abcd"), *product(exclusive, "a")]
    rows = [(n, *row) for n, row in enumerate(pairs)] + MANY_SOURCE_ROWS
    budget = 8 / sum(len(split_words(row[1])) for row in rows)
    mixed = listed(
        mix_sources(documents(spark, rows, SOURCE_DOCS_SCHEMA), {"a": 1}, budget),
        "text",
    )
    assert [text for (text,) in mixed] == exclusive + shared
