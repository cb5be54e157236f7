"""Substring deduplication: remove passages that already appear in an earlier document.

Based on Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022), using
Rabin-Karp hashes of word windows instead of a suffix array.

Each window has two independent 64-bit hashes: one routes it to a bucket and the other is compared
within the bucket. Bucket size stays constant as the corpus grows, so the false-match probability
per window stays near 1e-13 at any scale. Windows are shuffled in binary packs, grouped by bucket,
at about ten bytes per window. When there are too many buckets to fill a pack for each, packs are
routed to bucket ranges first and then repartitioned within each range, as in a radix sort.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ratesieve.llm.batches import (
    as_bytes,
    iter_chunk_slices,
    map_texts,
    merge_intervals,
    find_run_starts,
)
from ratesieve.llm.columns import (
    join_lookup_table,
    unique_column_name,
    text_hash,
    with_struct_fields,
)
from ratesieve.sources.scratch import materialize

# Base of the polynomial hash. It is odd, so it is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)

# Sentinel hash for windows already identified as duplicates before the shuffle.
_DUPLICATE_MARKER = 0

# Bytes of text per chunk for map-side window comparison and packing.
_PACK_BYTES = 4 << 20

# Using several buckets per task reduces skew from hash partitioning.
_BUCKETS_PER_TASK = 6

_POSITION_COLUMNS = ("doc_id", "variant", "start")
_PACK_SCHEMA = "bucket bigint, hashes binary, onward binary, places binary"
_RESULT_SCHEMA = (
    "n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, "
    "kept_text binary"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, bucket_bytes: int = 8 << 20, fan_out: int = 4096
) -> DataFrame:
    """Remove every run of ``window`` words that also appears in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, the maximal ``removed`` intervals (zero-based word positions,
    end exclusive) and ``kept_text``, which preserves whitespace between the remaining words. Words
    are compared without normalization, and all windows are evaluated against the original input.
    Each task step compares the windows of about ``bucket_bytes`` of text and partitions them into
    at most ``fan_out`` packs. With the defaults, windows are shuffled once for up to 32 GiB of
    text and twice for up to 128 TiB.

    Null text has no words and an empty ``kept_text``. Long texts are not truncated. Rows with the
    same id, identical or not, are never deduplicated against each other, and rows with a null id
    are excluded from matching. Empty input produces empty output.
    """
    variant_col = unique_column_name(docs, "variant")
    starts_col = unique_column_name(docs, "starts")
    variants_df = _with_variant(docs, variant_col)
    texts = variants_df.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"),
        F.col(variant_col).alias("variant"),
        as_bytes(F.col("text")).alias("text"),
    )
    positions_df = _find_duplicate_windows(texts, window, bucket_bytes, fan_out)
    bitmaps_df = materialize(_build_start_bitmaps(positions_df, starts_col))
    keys = {"doc_id": F.col("doc_id"), "variant": F.col(variant_col)}
    joined_df = join_lookup_table(variants_df, bitmaps_df, keys)
    result_struct = map_texts(
        partial(_remove_windows_from_texts, window=window),
        _RESULT_SCHEMA,
        F.col("text"),
        F.col(starts_col),
    )
    result_df = with_struct_fields(joined_df, result_struct).drop(
        variant_col, starts_col
    )
    return result_df.withColumn("kept_text", F.col("kept_text").cast("string"))


def rolling_hashes(values: np.ndarray, window: int) -> np.ndarray:
    """Compute the polynomial hash, modulo 2**64, of every run of ``window`` consecutive values."""
    num_windows = max(len(values) - window + 1, 0)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), _HASH_BASE, np.uint64)),
        out=prefix_sums[1:],
    )
    return (prefix_sums[window:] - prefix_sums[:num_windows]) * np.cumprod(
        np.full(num_windows, _HASH_BASE_INVERSE, np.uint64)
    )


def pack_by_bucket(
    texts: DataFrame, window: int, buckets: int, fan_out: int
) -> DataFrame:
    """Pack the windows of ``texts`` by ``bucket``, using at least ``buckets`` buckets.

    Identical windows end up in the same bucket unless an earlier stage marked them as duplicates.
    """
    num_stages = max(math.ceil(math.log(buckets, fan_out)), 1)
    ways = math.ceil(buckets ** (1 / num_stages))
    spans = [ways**remaining_stages for remaining_stages in reversed(range(num_stages))]
    pack_fn = partial(_pack_windows, window=window, ways=ways, span=spans[0])
    packed_df = texts.mapInArrow(pack_fn, _PACK_SCHEMA)
    for span in spans[1:]:
        packed_df = _repartition_packs(_group_by_bucket(packed_df, buckets), ways, span)
    return packed_df


def _with_variant(docs: DataFrame, output_col: str) -> DataFrame:
    """Add a text hash to distinguish rows sharing an id. Others get zero, which compresses well."""
    duplicate_ids_df = (
        docs.groupBy("doc_id")
        .agg((F.count("*") > 1).alias(output_col))
        .where(F.col(output_col))
    )
    flagged_df = join_lookup_table(
        docs, materialize(duplicate_ids_df), {"doc_id": F.col("doc_id")}
    )
    return flagged_df.withColumn(
        output_col, F.when(F.col(output_col), text_hash()).otherwise(0)
    )


def _find_duplicate_windows(
    texts: DataFrame, window: int, bucket_bytes: int, fan_out: int
) -> DataFrame:
    """Return the position of each window that also appears in a document with a smaller id."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(
        math.ceil(total_bytes / bucket_bytes), _BUCKETS_PER_TASK * num_partitions
    )
    packed_df = pack_by_bucket(texts, window, buckets, fan_out)
    schema = ", ".join(f"{name} bigint" for name in _POSITION_COLUMNS)
    return _group_by_bucket(packed_df, buckets).applyInArrow(
        _find_duplicate_positions, schema
    )


def _group_by_bucket(packed_df: DataFrame, buckets: int) -> GroupedData:
    """Group packs by bucket, scaling the partition count to keep task size constant."""
    return packed_df.repartition(
        math.ceil(buckets / _BUCKETS_PER_TASK), "bucket"
    ).groupBy("bucket")


def _build_start_bitmaps(positions_df: DataFrame, output_col: str) -> DataFrame:
    """Build a bitmap of each text's duplicate window starts: one bit per word, in 64-bit blocks."""
    block = F.shiftright("start", 6).alias("block")
    bits = F.bit_or(F.expr("shiftleft(1L, int(start & 63))")).alias("bits")
    blocks_df = positions_df.groupBy("doc_id", "variant", block).agg(bits)
    bitmap = F.collect_list(F.struct("block", "bits"))
    return blocks_df.groupBy("doc_id", "variant").agg(bitmap.alias(output_col))


def _pack_windows(
    batches, window: int, ways: int, span: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"], _PACK_BYTES):
            # Rows with the same id and text get the same result, so process only one of them.
            keys = np.array([batch["doc_id"][row_slice], batch["variant"][row_slice]])
            _, unique_indices = np.unique(keys, axis=1, return_index=True)
            hashes, routing_keys, positions = _windows(
                batch[row_slice].take(unique_indices), window
            )
            if len(hashes):
                yield _partition_windows(
                    hashes, routing_keys, positions, range(0, ways * span, span)
                )


def _repartition_packs(grouped_packs: GroupedData, ways: int, span: int) -> DataFrame:
    """Repartition each bucket range's packs into ``ways`` subranges of ``span`` buckets."""
    range_width = ways * span

    def repartition_group(packs: pa.Table) -> pa.Table:
        hashes, positions = _unpack_windows(packs)
        routing_keys = _concat_buffers(
            packs["onward"], np.min_scalar_type(range_width)
        ).astype(np.uint64)
        range_start = packs["bucket"][0].as_py() // range_width * range_width
        return pa.table(
            _partition_windows(
                hashes,
                routing_keys,
                positions,
                range(range_start, range_start + range_width, span),
            )
        )

    return grouped_packs.applyInArrow(repartition_group, _PACK_SCHEMA)


def _partition_windows(
    hashes: np.ndarray,
    routing_keys: np.ndarray,
    positions: np.ndarray,
    range_starts: range,
) -> pa.RecordBatch:
    """Build one pack for each non-empty bucket range starting at one of ``range_starts``.

    Each pack is staged in an arbitrary bucket of its range. ``onward`` holds each window's routing
    key for the next stage.
    """
    span = range_starts.step
    compressor = zstandard.ZstdCompressor(level=1)
    # To avoid skew from very common passages, forward each hash once and scatter its duplicates.
    is_duplicate = (hashes == _DUPLICATE_MARKER) | _has_earlier_duplicate(
        hashes, positions[0], routing_keys
    )
    hashes = np.where(is_duplicate, _DUPLICATE_MARKER, hashes)
    routing_keys = np.where(
        is_duplicate,
        (positions[0] + positions[2] // 1024).view(np.uint64),
        routing_keys,
    )
    range_indices = (routing_keys % len(range_starts)).astype(
        np.min_scalar_type(len(range_starts))
    )
    next_routing_keys = (routing_keys // len(range_starts) % span).astype(
        np.min_scalar_type(span)
    )
    bucket_offset = xxh3_64_intdigest(positions.sum(axis=1).tobytes()) % span

    order = np.argsort(range_indices, kind="stable")
    pack_indices = np.split(order, find_run_starts(range_indices[order]))[1:]
    return pa.record_batch(
        {
            "bucket": [
                range_starts[range_indices[indices[0]]] + bucket_offset
                for indices in pack_indices
            ],
            "hashes": [hashes[indices].tobytes() for indices in pack_indices],
            "onward": [
                next_routing_keys[indices].tobytes() if span > 1 else b""
                for indices in pack_indices
            ],
            "places": [
                compressor.compress(_encode_positions(positions[:, indices]))
                for indices in pack_indices
            ],
        }
    )


def _unpack_windows(packs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode the window hashes and positions stored in ``packs``."""
    buffers = map(zstandard.ZstdDecompressor().decompress, packs["places"].to_pylist())
    positions = np.concatenate(
        [_decode_positions(buffer) for buffer in buffers], axis=1
    )
    return _concat_buffers(packs["hashes"], np.uint64), positions


def _concat_buffers(buffers: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(buffers.to_pylist()), dtype)


def _windows(
    batch: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the comparison hashes, routing keys and 3 x N positions of the batch's windows."""
    digests = [
        b"".join(map(xxh3_128_digest, text.split()))
        for text in batch["text"].to_pylist()
    ]
    word_hashes = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    word_counts = np.array([len(digest) // 16 for digest in digests])
    window_counts = np.maximum(word_counts - window + 1, 0)
    window_offsets = np.cumsum(window_counts) - window_counts
    positions = np.repeat(
        [batch["doc_id"], batch["variant"], -window_offsets], window_counts, axis=1
    )
    positions[2] += np.arange(window_counts.sum())
    word_offsets = (
        np.repeat(np.cumsum(word_counts) - word_counts, window_counts) + positions[2]
    )
    hashes, routing_keys = (
        rolling_hashes(lane, window)[word_offsets] for lane in word_hashes.T
    )
    return np.maximum(hashes, _DUPLICATE_MARKER + 1), routing_keys, positions


def _find_duplicate_positions(bucket: pa.Table) -> pa.Table:
    hashes, positions = _unpack_windows(bucket)
    is_duplicate = (hashes == _DUPLICATE_MARKER) | _has_earlier_duplicate(
        hashes, positions[0]
    )
    return pa.table(
        dict(zip(_POSITION_COLUMNS, np.ascontiguousarray(positions[:, is_duplicate])))
    )


def _has_earlier_duplicate(
    hashes: np.ndarray, doc_ids: np.ndarray, *extra_hashes: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows that also appear under a smaller document id."""
    order = np.argsort(hashes)
    run_starts = find_run_starts(*(lane[order] for lane in (hashes, *extra_hashes)))
    ids = doc_ids[order]
    min_ids = np.repeat(
        np.minimum.reduceat(ids, run_starts), np.diff(run_starts, append=len(ids))
    )
    is_duplicate = np.zeros(len(ids), bool)
    is_duplicate[order[ids > min_ids]] = True
    return is_duplicate


def _encode_positions(positions: np.ndarray) -> bytes:
    """Delta-encode and byte-shuffle positions, producing long runs of zeros that compress well."""
    deltas = np.ascontiguousarray(np.diff(positions, prepend=0))
    return deltas.view(np.uint8).reshape(-1, 8).T.tobytes()


def _decode_positions(encoded: bytes) -> np.ndarray:
    deltas = np.ascontiguousarray(
        np.frombuffer(encoded, np.uint8).reshape(8, -1).T
    ).view(np.int64)
    return deltas.reshape(len(_POSITION_COLUMNS), -1).cumsum(axis=1)


def _remove_windows_from_texts(
    texts: list[bytes], bitmaps: list, window: int
) -> list[tuple]:
    return [
        (
            _remove_marked_windows(text, bitmap, window)
            if bitmap
            else (len(text.split()), 0, [], text)
        )
        for text, bitmap in zip(texts, bitmaps)
    ]


def _remove_marked_windows(text: bytes, bitmap: list[dict], window: int) -> tuple:
    blocks, bits = (
        np.array([entry[key] for entry in bitmap], "<i8") for key in ("block", "bits")
    )
    set_bits = np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))
    starts = blocks[set_bits // 64] * 64 + set_bits % 64
    removed = merge_intervals(starts, starts + window)

    text_bytes = np.frombuffer(text, np.uint8)
    in_word = (text_bytes != 0x20) & ((text_bytes < 0x09) | (text_bytes > 0x0D))
    offsets = np.r_[np.flatnonzero(in_word & ~np.r_[False, in_word[:-1]]), len(text)]
    boundaries = [0, *offsets[np.ravel(removed)].tolist(), len(text)]
    kept_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        len(offsets) - 1,
        sum(end - start for start, end in removed),
        removed,
        kept_text,
    )
