"""Tests for largest differencing (Karmarkar-Karp) partitioning and shard assignment invariants."""

import random
from collections import Counter
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ratesieve.llm.sharding import assign_shards, largest_differencing, write_shards
from tests.comparison import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCS_SCHEMA,
    documents,
    sort_rows,
    listed,
    make_edge_case_rows,
)


def compute_shard_loads(partial_loads, num_shards):
    loads = Counter()
    for sizes, shard_ids in zip(
        partial_loads, largest_differencing(partial_loads, num_shards)
    ):
        assert len(set(shard_ids)) == len(sizes)
        loads.update(dict(zip(shard_ids, sizes)))
    return sorted(loads.values())


def test_differencing_matches_textbook_examples():
    sizes = [(8,), (7,), (6,), (5,), (4,)]
    assert compute_shard_loads(sizes, 2) == [14, 16]
    assert compute_shard_loads(sizes, 3) == [8, 11, 11]
    assert compute_shard_loads([(1, 5, 9), (2, 9, 6)], 3) == [10, 11, 11]
    assert compute_shard_loads(sizes, 1) == [30]
    assert compute_shard_loads([], 4) == []


def test_differencing_balances_better_than_greedy_assignment():
    rng = random.Random(6)
    sizes = sorted((rng.randint(1, 10**9) for _ in range(2000)), reverse=True)
    greedy_loads = [0] * 8
    for size in sizes:
        greedy_loads[greedy_loads.index(min(greedy_loads))] += size
    loads = compute_shard_loads([(size,) for size in sizes], 8)
    assert 10 * (loads[-1] - loads[0]) < max(greedy_loads) - min(greedy_loads)


@pytest.mark.parametrize("shards", [2, 3, 4])
def test_differencing_stays_within_approximation_ratio(shards):
    for rng in map(random.Random, range(8)):
        sizes = [rng.randint(1, 10**9) for _ in range(7)]
        optimum = min(
            max(
                sum(size for size, shard in zip(sizes, assignment) if shard == n)
                for n in range(shards)
            )
            for assignment in product(range(shards), repeat=len(sizes))
        )
        loads = compute_shard_loads([(size,) for size in sizes], shards)
        assert loads == brute_force.karmarkar_karp_loads(sizes, shards)
        assert optimum <= loads[-1] <= optimum * (4 / 3 - 1 / (3 * shards))


def validate_shard_loads(sharded_df, rows):
    """Assert that no row is lost, group split or slot skipped; return sorted bytes per shard."""
    actual = listed(sharded_df, "doc_id", "text", "size", "shard", "slot")
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    assert all(size == len((text or "").encode()) + 1 for _, text, size, *_ in actual)
    assert len({(row[1] or "", row[3]) for row in actual}) == len(
        {row[1] or "" for row in rows}
    )
    loads = Counter()
    for shard in {row[3] for row in actual}:
        shard_rows = [row for row in actual if row[3] == shard]
        assert sorted(row[4] for row in shard_rows) == list(range(len(shard_rows)))
        loads[shard] = sum(row[2] for row in shard_rows)
    return sorted(loads.values())


@pytest.mark.parametrize("copies", [0, 800])
def test_blocks_balance_bytes_despite_skewed_group(spark, copies):
    rng = random.Random(7)
    rows = [(n, f"{n}" + "é" * rng.randrange(100)) for n in range(3000)]
    rows += [(-n, "x" * 100) for n in range(copies)]
    loads = validate_shard_loads(
        assign_shards(documents(spark, rows), 4, block_groups=300), rows
    )
    assert len(loads) == 4
    assert loads[-1] - loads[0] <= 20


def test_edge_case_rows_get_unique_slots_and_oversized_group_is_isolated(cramped_spark):
    rows = [
        *make_edge_case_rows(),
        *[(1, "the same row")] * 30,
        *[(n, "y" * n) for n in range(1, 80)],
    ]
    loads = validate_shard_loads(assign_shards(documents(cramped_spark, rows), 3), rows)
    assert loads[2] == max(len((text or "").encode()) for _, text in rows) + 1
    assert loads[1] - loads[0] <= 2


def test_single_block_loads_match_karmarkar_karp(spark):
    sizes = random.Random(8).sample(range(20_000, 30_000), 10)
    rows = [(n, "x" * (size - 1)) for n, size in enumerate(sizes)]
    loads = validate_shard_loads(assign_shards(documents(spark, rows), 4), rows)
    assert loads == brute_force.karmarkar_karp_loads(sizes, 4)


def test_duplicate_rows_are_spaced_apart_within_shard(spark):
    rows = [(n, f"text {n:03}") for n in range(200)] * 3
    sharded_df = assign_shards(documents(spark, rows), 2)
    actual = sorted(listed(sharded_df, "doc_id", "slot"))
    assert sorted(slot for _, slot in actual) == sorted([*range(300)] * 2)
    assert all(
        b - a > 50 for (id_a, a), (id_b, b) in zip(actual, actual[1:]) if id_a == id_b
    )


def test_texts_are_shuffled_only_once_with_duplicate_rows(cramped_spark):
    sharded_df = assign_shards(
        documents(cramped_spark, [(1, "a"), (1, "a"), (2, "b")]), 2
    )
    assert "Exchange" not in get_physical_plan(sharded_df).partition("SortMergeJoin")[0]


def test_shard_rows_are_written_in_slot_order(spark, output):
    docs_df = documents(
        spark,
        [(n, "ab", f"site{n % 4}") for n in range(40)],
        f"{DOCS_SCHEMA}, site string",
    )
    write_shards(assign_shards(docs_df, 2, group="site"), output)
    for shard in range(2):
        files = sorted(Path(output, f"shard={shard}").glob("*.parquet"))
        rows = [row for path in files for row in pq.read_table(path).to_pylist()]
        assert [row["slot"] for row in rows] == list(range(20))
        assert len({row["site"] for row in rows}) == 2
