"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

Based on Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Pagh,
"Locality-sensitive Hashing without False Negatives" (2016). Any two fingerprints within the Hamming
radius match under at least one of a few bit masks, so comparing within buckets finds every pair.
"""

from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ratesieve.llm.batches import map_texts
from ratesieve.llm.columns import join_lookup_table, unique_column_name, text_hash
from ratesieve.operators.components import connected_components
from ratesieve.operators.skew import Lookup
from ratesieve.sources.scratch import materialize

BITS = 64
SHINGLE_SEED = 42

# Shingles per bit-counting batch, small enough not to overflow a 16-bit counter.
_SHINGLE_BATCH_SIZE = 50_000


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Find connected components of documents, linking fingerprints within Hamming ``radius``.

    Returns one row per input row: ``doc_id``, ``text_hash``, the signed ``fingerprint``,
    ``component_id`` (the component's minimum id), ``component_size`` in rows, and ``is_leader``,
    which flags the document with that id. Buckets larger than ``max_bucket_size`` are split
    further, never truncated.

    Null texts and texts with no words have fingerprint zero and are matched normally. Long texts
    are not truncated. Duplicate rows get the same result, and rows that share only an id are
    handled independently. A null id is the component id and leader only if the component has no
    other id. Empty input produces empty output.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprints_df = materialize(
        docs.select(
            "doc_id",
            text_hash().alias("text_hash"),
            map_texts(fingerprint_fn, "bigint", F.col("text")).alias("fingerprint"),
        )
    )
    edges_df = find_spanning_edges(
        fingerprints_df.select("fingerprint").distinct(), radius, max_bucket_size
    )
    roots_df = connected_components(edges_df).toDF("fingerprint", "root")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    members_df = fingerprints_df.join(roots_df, "fingerprint", "left").withColumns(
        {"root": F.coalesce("root", "fingerprint"), "rank": rank}
    )
    components_df = members_df.groupBy("root").agg(
        F.min("rank").alias("leader"), F.count("*").alias("rows")
    )
    component_lookup = Lookup(components_df.where(F.col("rows") > 1), ["root"])
    leader = F.coalesce("leader", "rank")
    return component_lookup.join(members_df, "left").select(
        *fingerprints_df.columns,
        leader.doc_id.alias("component_id"),
        F.coalesce("rows", F.lit(1)).alias("component_size"),
        (F.col("rank") == leader).alias("is_leader"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Keep the row with the smallest id in each component found by :func:`simhash_components`.

    If that row has duplicates, only one copy is kept. All columns are returned unchanged.
    """
    keys = {"doc_id": F.col("doc_id"), "text_hash": text_hash()}
    components_df = simhash_components(docs, shingle_words, radius, max_bucket_size)
    counts_df = (
        components_df.where(F.col("component_size") > 1)
        .groupBy(*keys, "is_leader")
        .count()
    )
    duplicates_df = materialize(
        counts_df.where(~F.col("is_leader") | (F.col("count") > 1))
    )
    unique_df = join_lookup_table(docs, duplicates_df.select(*keys), keys, "anti")
    duplicated_leaders_df = duplicates_df.where("is_leader").select(*keys)
    if duplicated_leaders_df.isEmpty():
        return unique_df
    digest_col = unique_column_name(docs, "digest")
    leader_copies_df = join_lookup_table(docs, duplicated_leaders_df, keys, "semi")
    deduplicated_df = leader_copies_df.withColumn(
        digest_col, text_hash()
    ).dropDuplicates(["doc_id", digest_col])
    return unique_df.union(deduplicated_df.drop(digest_col))


def find_spanning_edges(
    fingerprints_df: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Return edges with the same connectivity as all distinct fingerprint pairs within ``radius``.

    Oversized buckets are split with covering masks over the bits their mask excludes. Members
    differ only in those k bits, so a bucket holds at most 2**k of them and splitting terminates.
    Each bucket emits fewer edges than it has members.
    """
    is_oversized = F.col("count") > max(max_bucket_size, 2**radius)
    pending_df, masks, completed_dfs = (
        fingerprints_df.withColumn("mask", F.lit(0).cast("bigint")),
        [0],
        [],
    )
    while masks:
        candidates_df = materialize(_find_candidate_buckets(pending_df, masks, radius))
        completed_dfs.append(candidates_df.where(~is_oversized))
        pending_df = candidates_df.where(is_oversized)
        masks = [row.mask for row in pending_df.select("mask").distinct().collect()]
    buckets = reduce(DataFrame.union, completed_dfs).groupBy("mask", "key")
    members_df = buckets.agg(
        F.sort_array(F.collect_list("fingerprint")).alias("members")
    )
    link_fn = partial(_link_buckets, radius=radius)
    return members_df.select("members").mapInArrow(link_fn, "node bigint, root bigint")


def build_covering_masks(free_bits: int, radius: int) -> list[int]:
    """Build submasks of ``free_bits`` such that any ``radius`` bits are all excluded by some mask.

    Each bit is assigned a non-zero binary vector of length ``radius + 1``, and each vector's mask
    contains the bits that are not orthogonal to it. For any ``radius`` vectors, some vector is
    orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bits = [bit for bit in range(BITS) if free_bits >> bit & 1]
    vector_by_bit = {bit: vectors[i % len(vectors)] for i, bit in enumerate(bits)}
    return [
        sum(1 << bit for bit in bits if (vector_by_bit[bit] & vector).bit_count() % 2)
        for vector in vectors
    ]


def _find_candidate_buckets(
    entries_df: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Bucket each entry under every refinement of its mask, dropping singleton buckets."""
    refined_masks = [
        [
            _to_signed_int64(mask | extra_bits)
            for extra_bits in build_covering_masks(~mask, radius)
        ]
        for mask in masks
    ]
    refinements = F.map_from_arrays(
        F.lit(masks).cast("array<bigint>"),
        F.lit(refined_masks).cast("array<array<bigint>>"),
    )
    bucketed_df = entries_df.select(
        "fingerprint", F.explode(refinements[F.col("mask")]).alias("mask")
    )
    bucketed_df = bucketed_df.withColumn(
        "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    if len({mask for family in refined_masks for mask in family}) < sum(
        map(len, refined_masks)
    ):
        bucketed_df = bucketed_df.distinct()
    sizes_df = bucketed_df.groupBy("mask", "key").count().where(F.col("count") > 1)
    return Lookup(sizes_df, ["mask", "key"]).join(bucketed_df)


def _to_signed_int64(bits: int) -> int:
    return (bits + 2 ** (BITS - 1)) % 2**BITS - 2 ** (BITS - 1)


def _link_buckets(batches, radius: int):
    for batch in batches:
        buckets = batch.column("members")
        members = buckets.flatten().to_numpy()
        bucket_ends = np.cumsum(buckets.value_lengths().to_numpy())[:-1]
        roots = np.concatenate(
            [
                _find_component_roots(bucket, radius)
                for bucket in np.split(members, bucket_ends)
            ]
        )
        is_non_root = members != roots
        yield pa.record_batch(
            {"node": members[is_non_root], "root": roots[is_non_root]}
        )


def _find_component_roots(members: np.ndarray, radius: int) -> np.ndarray:
    """Map each of the sorted ``members`` to the smallest reachable via edges within ``radius``."""
    bits = members.view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= radius
    labels = adjacency.argmax(axis=1).astype(np.int32)
    while (
        (new_labels := np.where(adjacency, labels[labels], len(bits)).min(axis=1))
        < labels
    ).any():
        labels = new_labels
    return members[labels]


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    fingerprint_bits = np.zeros((len(texts), BITS), bool)
    for bits, text in zip(fingerprint_bits, texts):
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            hash_bytes = hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            bit_counts += (
                np.unpackbits(hash_bytes, bitorder="little")
                .reshape(-1, BITS)
                .sum(0, np.uint16)
            )
        bits[:] = 2 * bit_counts > len(hashes)
    return np.packbits(fingerprint_bits, axis=1, bitorder="little").view("<i8").ravel()
