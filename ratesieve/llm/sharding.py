"""Size-balanced sharding that keeps groups intact, using Karmarkar-Karp differencing.

Groups are hashed into blocks, each block is partitioned in its own task, and the resulting partial
partitions are merged with the same algorithm. A single block cannot offset a group larger than
itself, so heavy groups are assigned first, and the imbalance they leave is split across enough
blocks to compensate for it.
"""

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesieve.llm.columns import unique_column_name, uniform, text_or_empty
from ratesieve.llm.copies import assign_results_to_copies
from ratesieve.llm.running_totals import with_preceding_weight
from ratesieve.operators.skew import Lookup
from ratesieve.sources.inputs import create_small_dataframe
from ratesieve.sources.scratch import materialize

# Block id for heavy groups. The blocks that offset their imbalance are merged into it.
_HEAVY_BLOCK_ID = -1

# A group is heavy if it exceeds this fraction of an average block's bytes per shard.
_HEAVY_SHARE = 0.25

_GOLDEN_SECTION = (3 - math.sqrt(5)) / 2

_ASSIGNMENT_SCHEMA = "group bigint, bytes bigint, block bigint, part int"


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: str | None = None,
    seed: int = 0,
    block_groups: int = 20_000,
) -> DataFrame:
    """Assign rows to balanced shards, co-locating rows with the same text or ``group`` value.

    Adds ``size`` (the text's UTF-8 bytes plus a separator), ``shard`` and ``slot``, a contiguous
    zero-based row index within the shard, shuffled by ``seed``. Each task partitions about
    ``block_groups`` groups at a time, or the square root of the group count if that is larger.

    Null text is treated as empty, and a null ``group`` is an ordinary key. Groups are never split:
    an oversized group overfills its shard, and the other shards are balanced. Ties are broken by
    hash, independent of partitioning. Texts count at their full size, however long. Rows with the
    same group and id (including null) are spread evenly over their shard's slots. Empty input
    produces empty output.
    """
    keys = {"group": F.xxhash64(group or text_or_empty()), "doc_id": F.col("doc_id")}
    # Compute sizes before the join so the text is never shuffled if the caller drops it.
    size_col = unique_column_name(docs, "size")
    sized_df = docs.withColumn(
        size_col, F.octet_length(text_or_empty()).cast("bigint") + 1
    )
    grouped = sized_df.groupBy(*[value.alias(name) for name, value in keys.items()])
    entries_df = materialize(
        grouped.agg(F.sum(size_col).alias("bytes"), F.count("*").alias("rows"))
    )
    num_entries, max_copies = entries_df.agg(F.count("*"), F.max("rows")).first()
    groups_df = materialize(
        entries_df.groupBy("group").agg(F.sum("bytes").alias("bytes"))
    )
    assigned_df = materialize(
        entries_df.join(balance_groups(groups_df, num_shards, block_groups), "group")
    )
    randomized_df = assigned_df.withColumns(
        {"draw": uniform(seed, *keys), "weight": F.col("rows")}
    )
    offsets_df = with_preceding_weight(randomized_df, "shard", list(keys), num_entries)

    def build_shard_columns(entry: Column, copy_index: Column) -> dict[str, Column]:
        slot = (
            (entry.before + copy_index).cast("decimal(19,0)")
            * entry.stride
            % entry.slots
        )
        return {
            "size": F.col(size_col),
            "shard": entry.shard,
            "slot": slot.cast("bigint"),
        }

    positions_df = _compute_strides(assigned_df).join(
        offsets_df.select(*keys, "shard", "before", "rows")
    )
    return assign_results_to_copies(
        sized_df, positions_df, keys, max_copies or 0, build_shard_columns
    ).drop(size_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned as ``shard=N``.

    Reading a shard's Parquet files in filename order yields its rows in slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def balance_groups(
    groups_df: DataFrame, num_shards: int, block_groups: int
) -> DataFrame:
    """Assign a ``shard`` to each ``group``, given a materialized table of their ``bytes``."""
    num_groups, total_bytes, max_group_bytes = groups_df.agg(
        F.count("*"), F.sum("bytes"), F.max("bytes")
    ).first()
    num_blocks = math.ceil(num_groups / max(block_groups, math.isqrt(num_groups))) or 1
    heavy_threshold = _HEAVY_SHARE * (total_bytes or 0) / (num_blocks * num_shards)
    is_heavy = F.col("bytes") > heavy_threshold
    block = F.when(is_heavy, _HEAVY_BLOCK_ID).otherwise(
        F.pmod(F.xxhash64("group"), F.lit(num_blocks))
    )
    blocked_df = groups_df.select("group", "bytes", block.alias("block"))

    if num_groups and max_group_bytes > heavy_threshold:
        heavy_df = _partition_blocks(blocked_df.where(is_heavy), num_shards)
        loads = _collect_part_sizes(heavy_df, num_shards)[_HEAVY_BLOCK_ID]
        deficit_bytes = num_shards * max(loads) - sum(loads)
        light_bytes = total_bytes - sum(loads)
        num_balancing_blocks = min(
            num_blocks, math.ceil(2 * deficit_bytes * num_blocks / (light_bytes or 1))
        )
        assigned_df = heavy_df.union(
            _partition_blocks(
                blocked_df.where(~is_heavy), num_shards, loads, num_balancing_blocks
            )
        )
    else:
        assigned_df = _partition_blocks(blocked_df, num_shards)

    loads = _collect_part_sizes(assigned_df, num_shards)
    mapping_rows = [
        (block, part, shard)
        for block, shard_ids in zip(
            loads, largest_differencing(list(loads.values()), num_shards)
        )
        for part, shard in enumerate(shard_ids)
    ]
    mapping_df = create_small_dataframe(
        groups_df.sparkSession, mapping_rows, "block bigint, part int, shard int"
    )
    return (
        Lookup(mapping_df, ["block", "part"], is_stored=True)
        .join(assigned_df)
        .select("group", "shard")
    )


def largest_differencing(
    partial_partitions: Sequence[Sequence[int]], num_shards: int
) -> list[list[int]]:
    """Return the shard for each part of each partial partition (up to ``num_shards`` loads each).

    Repeatedly merges the two partitions with the largest spread, pairing the heaviest part of one
    with the lightest of the other, until one remains. Parts of a partition get distinct shards.
    """

    def make_heap_entry(parts: list[tuple[int, list]], partition_id: int) -> tuple:
        parts.sort(key=lambda part: -part[0])
        return (
            (parts[-1][0] if len(parts) == num_shards else 0) - parts[0][0],
            partition_id,
            parts,
        )

    heap = [
        make_heap_entry(
            [(load, [(partition_id, i)]) for i, load in enumerate(loads)], partition_id
        )
        for partition_id, loads in enumerate(partial_partitions)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, partition_id, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        # Empty parts are implicit; the heaviest parts of the second partition fill them.
        num_empty = num_shards - len(first)
        for i, (load, members) in enumerate(second[num_empty:], 1):
            smaller, larger = sorted((members, first[-i][1]), key=len)
            larger += smaller
            first[-i] = (first[-i][0] + load, larger)
        heapq.heappush(heap, make_heap_entry(first + second[:num_empty], partition_id))

    assignments = [[0] * len(loads) for loads in partial_partitions]
    for shard, (_, members) in enumerate(heap[0][2] if heap else ()):
        for partition_id, i in members:
            assignments[partition_id][i] = shard
    return assignments


def _compute_strides(assigned_df: DataFrame) -> Lookup:
    """Compute each shard's number of ``slots`` and a coprime ``stride`` that visits them all.

    A golden-section stride keeps any run of consecutive indices spread far apart.
    """
    rows = []
    for shard, num_slots in assigned_df.groupBy("shard").sum("rows").collect():
        candidates = range(round(num_slots * _GOLDEN_SECTION), num_slots)
        rows.append(
            (
                shard,
                num_slots,
                next(
                    stride for stride in candidates if math.gcd(stride, num_slots) == 1
                ),
            )
        )
    strides_df = create_small_dataframe(
        assigned_df.sparkSession, rows, "shard int, slots bigint, stride bigint"
    )
    return Lookup(strides_df, ["shard"], is_stored=True)


def _partition_blocks(
    groups_df: DataFrame,
    num_shards: int,
    heavy_loads: Sequence[int] = (),
    num_balancing_blocks: int = 0,
) -> DataFrame:
    """Partition each block, splitting ``heavy_loads`` across the first ``num_balancing_blocks``."""

    def partition_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("group")
        block_id = block["block"][0].as_py()
        sizes = [(size,) for size in block["bytes"].to_pylist()]
        if 0 <= block_id < num_balancing_blocks:
            initial_loads = [
                (load + block_id) // num_balancing_blocks for load in heavy_loads
            ]
            heavy_parts, *assignments = largest_differencing(
                [initial_loads, *sizes], num_shards
            )
            block_id, parts = _HEAVY_BLOCK_ID, [
                heavy_parts.index(part) for (part,) in assignments
            ]
        else:
            parts = [part for (part,) in largest_differencing(sizes, num_shards)]
        result = block.drop_columns("block").append_column(
            "block", pa.repeat(block_id, len(parts))
        )
        return result.append_column("part", pa.array(parts, pa.int32()))

    return materialize(
        groups_df.groupBy("block").applyInArrow(partition_block, _ASSIGNMENT_SCHEMA)
    )


def _collect_part_sizes(
    assigned_df: DataFrame, num_shards: int
) -> dict[int, list[int]]:
    """Collect byte totals by block and part. The block count is bounded by the groups per block."""
    loads: dict[int, list[int]] = {}
    for block, part, size in sorted(
        assigned_df.groupBy("block", "part").sum("bytes").collect()
    ):
        loads.setdefault(block, [0] * num_shards)[part] = size
    return loads
