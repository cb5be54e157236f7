"""Collocation mining using an FM-index of each corpus shard.

Most phrases are rare, but a shard cannot determine global frequency on its own. A first pass
therefore builds a count sketch: each phrase increments the cell it hashes to, which gives an upper
bound on its count for under two bytes. Each shard then traverses its index, pruning phrases in
infrequent cells, and the remaining candidates are aggregated by their exact text. Hash collisions
add work but never affect the counts.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ratesieve.llm.batches import as_bytes, find_run_starts
from ratesieve.llm.fm_index import BOUNDARY, LEFT, RIGHT, FmIndex, Phrases
from ratesieve.operators.numbering import number_large_groups, number_small_groups
from ratesieve.operators.skew import Lookup
from ratesieve.sources.scratch import materialize

UNKNOWN_LANGUAGE = "und"

# A ``bytes.translate`` table that lowercases ASCII letters, maps phrase delimiters to a period and
# maps other word delimiters to a space.
_STOPS = b".,;:!?\n\v\f\r"
_PLAIN = bytes.maketrans(b"\t" + _STOPS, b" " + b"." * len(_STOPS)).lower()

# Sketch cells aggregated per task. The sketch has about one cell per two phrase occurrences.
_BUCKET_CELLS = 1 << 25

# Maximum number of buckets a shard's cells are split into per stage, to avoid tiny packs.
# A pack is one row holding a shard's compressed cells for one bucket.
_FAN_OUT = 4096

# Number of shards whose phrase counts one task pre-aggregates before the shuffle.
_SHARDS_PER_TASK = 32

_HASH_BASE = 0x9E3779B97F4A7C15

_SHARDS = (
    "size bigint, langs array<binary>, word_langs binary, words binary, text binary"
)
_PACKS = "shard bigint, bucket int, cells binary"
_COUNTED_PACKS = f"{_PACKS}, counts binary"
_TALLIES = ("count", "preceded", "followed")
_COUNTS = (
    f"lang binary, phrase binary, {', '.join(f'{name} bigint' for name in _TALLIES)}"
)


def find_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    subsumption_ratio: float = 0.8,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Find each ``phrase`` of 2 to ``max_words`` words seen ``min_count``+ times in a ``lang``.

    Words are split on spaces and tabs, ASCII case is ignored, and phrases never cross a line break
    or any of ``.,;:!?``. Overlapping occurrences are all counted. Each phrase is scored at its
    weakest two-way split, the earliest on ties. ``score`` is that split's Dice coefficient in
    integer millionths, computed from ``count``, ``first_count`` and ``rest_count``. A phrase is
    dropped if a longer candidate containing it has at least ``subsumption_ratio`` of its count,
    even if that candidate is itself dropped.

    Also returns the language's ``n_words``, how often a word ``preceded`` and ``followed`` the
    phrase, and the counts of its most frequent ``left_extension`` and ``right_extension`` (0 if
    none meets the length and count limits).

    A null ``lang`` becomes ``und``. Null and empty texts contribute no words, and texts are never
    truncated. Rows are not deduplicated, and only ``lang`` and ``text`` are read. Empty input
    returns an empty DataFrame.
    """
    counts = materialize(
        count_phrases(build_word_shards(docs, shard_bytes), max_words, min_count)
    )
    splits = _split_phrases(counts)
    scored = _find_weakest_splits(splits, counts).join(
        _get_max_extension_counts(splits), ["lang", "phrase"], "left"
    )
    ratio = Fraction(str(subsumption_ratio))
    max_extension = F.greatest("left_extension", "right_extension")
    not_subsumed = (
        _to_decimal(max_extension) * ratio.denominator
        < _to_decimal(F.col("count")) * ratio.numerator
    )
    totals = counts.where(F.col("phrase") == "").select(
        "lang", F.col("count").alias("n_words")
    )
    return Lookup(totals, ["lang"]).join(scored.fillna(0).where(not_subsumed))


def get_top_collocations(collocations: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` collocations per language, with a 1-based ``rank``.

    Rows are ordered by descending score and count, then by phrase bytes. Each language is salted
    to select a local top k, and a distributed sort ranks those candidates. Empty input returns an
    empty DataFrame.
    """
    materialized = materialize(collocations)
    order = [F.desc("score"), F.desc("count"), "phrase"]
    salt = F.pmod(
        F.xxhash64("phrase"), F.lit(math.isqrt(materialized.count() // top_k) + 1)
    )
    ranked = number_small_groups(
        materialized.withColumn("lane", salt), ["lang", "lane"], order, "rank"
    )
    candidates = ranked.where(F.col("rank") <= top_k).drop("lane", "rank")
    return number_large_groups(candidates, ["lang"], order, "rank").where(
        F.col("rank") <= top_k
    )


def build_word_shards(docs: DataFrame, shard_bytes: int = 2 << 20) -> DataFrame:
    """Materialize a table of word ids with one row per ``shard`` of about ``shard_bytes`` of text.

    Shards are built within existing partitions, without a shuffle, and long texts are split only at
    phrase boundaries. The same word gets a separate id in each language.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).cast(
        "binary"
    )
    texts = docs.select(lang.alias("lang"), as_bytes(F.col("text")).alias("text"))
    shards = texts.mapInArrow(partial(_build_shard_batches, size=shard_bytes), _SHARDS)
    return materialize(shards.withColumn("shard", F.monotonically_increasing_id()))


def count_phrases(shards: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Return exact counts for each ``lang`` and ``phrase`` occurring at least ``min_count`` times.

    Single words are included, and the empty phrase holds the language's total word count.
    """
    n_shards, size = shards.agg(F.count("*"), F.sum("size")).first()
    n_cells = (size or 0) * max_words // 2
    n_cores = shards.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(math.ceil(n_cells / _BUCKET_CELLS), min(n_cores, n_shards), 1)
    n_stages = max(math.ceil(math.log(n_buckets, _FAN_OUT)), 1)
    ways = math.ceil(n_buckets ** (1 / n_stages))
    tasks = max(n_cores, n_shards // _SHARDS_PER_TASK)
    sketch = _Sketch(max_words, ways, width=n_cells // ways + 1)

    packs = shards.mapInArrow(partial(_pack_counts, sketch=sketch), _COUNTED_PACKS)
    frequent_cells = _sift(
        packs, n_shards, sketch, [ways] * (n_stages - 1), min_count, tasks
    )
    shard_groups, cell_groups = (
        df.repartition(tasks, "shard").groupBy("shard")
        for df in (shards, frequent_cells)
    )
    candidates = shard_groups.cogroup(cell_groups).applyInArrow(
        lambda a, b: _count_candidate_phrases(a, b, sketch), _COUNTS
    )

    group_keys = [F.col(name).cast("string").alias(name) for name in ("lang", "phrase")]
    totals = candidates.groupBy(*group_keys).agg(
        *[F.sum(name).alias(name) for name in _TALLIES]
    )
    return totals.where(F.col("count") >= min_count)


def _sift(
    packs: DataFrame,
    n_shards: int,
    sketch: "_Sketch",
    splits: Sequence[int],
    min_count: int,
    tasks: int,
) -> DataFrame:
    """Filter each pack to the cells whose total count across shards is at least ``min_count``.

    Each fan-out in ``splits`` adds an aggregation stage, in which a ``relay`` group sums that many
    packs of a bucket and, acting as a shard, repartitions their cells into that many sub-buckets.
    Frequent cells propagate back through the same stages. This keeps pack and group sizes stable
    regardless of the number of buckets.
    """
    if not splits:
        buckets = packs.repartitionById(sketch.buckets, "bucket").groupBy("bucket")
        return buckets.applyInArrow(
            lambda group: _filter_frequent_cells(group, sketch.width, min_count), _PACKS
        )

    def group_by_relay(df: DataFrame) -> GroupedData:
        return df.repartition(tasks, "relay", "bucket").groupBy("relay", "bucket")

    ways = splits[0]
    n_relays = math.ceil(n_shards / splits[0])
    width = sketch.width // ways + 1
    next_sketch = _Sketch(sketch.depth, sketch.buckets * ways, width)
    keyed_packs = materialize(
        packs.withColumn("relay", F.pmod(F.xxhash64("shard"), F.lit(n_relays)))
    )
    merged_packs = group_by_relay(keyed_packs).applyInArrow(
        lambda group: _merge_and_repartition_packs(group, ways, width), _COUNTED_PACKS
    )
    frequent_packs = _sift(
        merged_packs, n_relays, next_sketch, splits[1:], min_count, tasks
    ).selectExpr(
        "shard AS relay",
        f"int(bucket div {ways}) AS bucket",
        f"bucket % {ways} AS way",
        "cells",
    )
    cogrouped = group_by_relay(keyed_packs.drop("counts")).cogroup(
        group_by_relay(materialize(frequent_packs))
    )
    return cogrouped.applyInArrow(
        lambda original, frequent: _propagate_replies(original, frequent, width), _PACKS
    )


def _split_phrases(counts: DataFrame) -> DataFrame:
    """Explode each phrase into one row per split point ``cut``, with its ``first`` and ``rest``."""
    positions = F.sequence(F.lit(1), F.regexp_count("phrase", F.lit(" ")))
    splits = counts.where(F.col("phrase").contains(" ")).withColumn(
        "cut", F.explode(positions)
    )
    first = F.expr("substring_index(phrase, ' ', cut)")
    return splits.withColumns(
        {"first": first, "rest": F.substr("phrase", F.length(first) + 2)}
    )


def _find_weakest_splits(splits: DataFrame, counts: DataFrame) -> DataFrame:
    # A part is at least as frequent as its phrase, so the inner joins drop no rows. Each join is
    # followed by a shuffle on other keys, so Spark can split partitions skewed by common words.
    for part in ("first", "rest"):
        part_counts = counts.select("lang", "phrase", "count").toDF(
            "lang", part, f"{part}_count"
        )
        splits = splits.join(part_counts, ["lang", part])
    parts_total = _to_decimal(F.col("first_count")) + F.col("rest_count")
    score = F.call_function(
        "div", _to_decimal(F.col("count")) * 2_000_000, parts_total
    ).alias("score")
    weakest = F.min(F.struct(score, "cut", "first_count", "rest_count")).alias(
        "weakest"
    )
    group_keys = ["lang", "phrase", *_TALLIES]
    return splits.groupBy(*group_keys).agg(weakest).select(*group_keys, "weakest.*")


def _get_max_extension_counts(splits: DataFrame) -> DataFrame:
    """Return the count of each phrase's most frequent one-word extension on each side.

    Longer extensions cannot be more frequent, so they are not checked.
    """
    sides = [
        splits.where(~F.col(word_col).contains(" ")).select(
            "lang", F.col(phrase_col).alias("phrase"), F.col("count").alias(side)
        )
        for word_col, phrase_col, side in (
            ("first", "rest", "left"),
            ("rest", "first", "right"),
        )
    ]
    extensions = DataFrame.unionByName(*sides, allowMissingColumns=True)
    max_counts = [F.max(side).alias(f"{side}_extension") for side in ("left", "right")]
    return (
        extensions.where(F.col("phrase").contains(" "))
        .groupBy("lang", "phrase")
        .agg(*max_counts)
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(19,0)")


class _Sketch(NamedTuple):
    """Count sketch layout for phrases of up to ``depth`` words: ``buckets`` of ``width`` cells."""

    depth: int
    buckets: int
    width: int

    def cells(self, hashes: np.ndarray) -> np.ndarray:
        n_cells = self.buckets * self.width
        return ((hashes >> 8) % n_cells).astype(np.min_scalar_type(-n_cells - 1))


class _Shard:
    """A deserialized :func:`build_word_shards` row. Phrase hashes are consistent across shards."""

    def __init__(self, row: dict):
        self.text = _unpack_integers(row["text"])
        self.word_langs = _unpack_integers(row["word_langs"])
        self.words = zstandard.decompress(row["words"]).split(b" ")
        self.langs = row["langs"]
        word_hashes, lang_hashes = (
            np.fromiter(map(xxh3_64_intdigest, values), np.uint64)
            for values in (self.words, self.langs)
        )
        self._hashes = word_hashes + lang_hashes[self.word_langs]

    def phrase_hashes(self, phrases: Phrases) -> np.ndarray:
        hashes = np.zeros(len(phrases.counts), np.uint64)
        for ids in phrases.words:
            hashes = (hashes + self._hashes[ids]) * _HASH_BASE
        return hashes

    def window_hashes(self, depth: int) -> Iterator[np.ndarray]:
        word_hashes = self._hashes[self.text]
        is_word = self.text != BOUNDARY
        hashes = np.zeros(len(word_hashes) + 1, np.uint64)
        is_phrase = np.ones(len(word_hashes) + 1, bool)
        for offset in range(depth):
            hashes = (hashes[:-1] + word_hashes[offset:]) * _HASH_BASE
            is_phrase = is_phrase[:-1] & is_word[offset:]
            yield hashes[is_phrase]


def _build_shard_batches(batches, size: int) -> Iterator[pa.RecordBatch]:
    passages, buffered_bytes = [], 0
    for lang, passage in _iter_passages(batches, size):
        passages.append((lang, passage))
        if (buffered_bytes := buffered_bytes + len(passage)) >= size:
            yield pa.RecordBatch.from_pylist([_encode_words(*zip(*passages))])
            passages, buffered_bytes = [], 0
    if passages:
        yield pa.RecordBatch.from_pylist([_encode_words(*zip(*passages))])


def _iter_passages(batches, size: int) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(lang, passage)`` pairs of normalized text. Each passage starts with a period."""
    for lang, text in (row for batch in batches for row in zip(*batch.columns)):
        normalized = b"." + text.as_py().translate(_PLAIN)
        start = 0
        while (end := normalized.find(b".", start + size)) > 0:
            yield lang.as_py(), normalized[start:end]
            start = end
        yield lang.as_py(), normalized[start:]


def _encode_words(langs: Sequence[bytes], texts: Sequence[bytes]) -> dict:
    # Ids are assigned in order of appearance, so the leading period gets the BOUNDARY id.
    tokens = pc.split_pattern(
        pa.array([text.replace(b".", b" . ") for text in texts]), " "
    )
    is_word = pc.not_equal(tokens.flatten(), b"")
    langs = pa.array(langs).dictionary_encode()
    words = tokens.flatten().filter(is_word).dictionary_encode()
    word_ids = words.indices.to_numpy().astype(np.int64)
    lang_ids = langs.indices.take(
        pc.list_parent_indices(tokens).filter(is_word)
    ).to_numpy()
    ids = pa.array(
        word_ids * len(texts) + lang_ids * (word_ids != BOUNDARY)
    ).dictionary_encode()
    word_indices, word_langs = np.divmod(ids.dictionary.to_numpy(), len(texts))
    vocabulary = words.dictionary.take(word_indices).to_numpy(zero_copy_only=False)
    return {
        "size": len(ids),
        "langs": langs.dictionary.to_pylist(),
        "word_langs": _pack_integers(word_langs),
        "words": zstandard.compress(b" ".join(vocabulary)),
        "text": _pack_integers(ids.indices.to_numpy()),
    }


def _pack_counts(batches, sketch: _Sketch) -> Iterator[pa.RecordBatch]:
    """Yield the delta-encoded nonzero ``cells`` and their counts for each shard and bucket."""
    for row in (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        ngram_cells = [
            sketch.cells(hashes) for hashes in _Shard(row).window_hashes(sketch.depth)
        ]
        cells, counts = np.unique(np.concatenate(ngram_cells), return_counts=True)
        if len(cells):
            yield _partition_counts(row["shard"], cells, counts, sketch.width)


def _partition_counts(
    shard: int, cells: np.ndarray, counts: np.ndarray, width: int, first_bucket: int = 0
) -> pa.RecordBatch:
    bucket_ids, cells = np.divmod(cells, width)
    starts = find_run_starts(bucket_ids)
    packs = [slice(*bounds) for bounds in pairwise([*starts, len(cells)])]
    return pa.record_batch(
        {
            "shard": [shard] * len(packs),
            "bucket": bucket_ids[starts].astype(np.int32) + first_bucket,
            "cells": [
                _pack_integers(np.diff(cells[pack], prepend=0)) for pack in packs
            ],
            "counts": [_pack_integers(counts[pack]) for pack in packs],
        }
    )


def _merge_and_repartition_packs(packs: pa.Table, ways: int, width: int) -> pa.Table:
    """Sum packs from one bucket and repartition them into ``ways`` buckets of ``width`` cells."""
    cells, inverse = np.unique(
        np.concatenate([*_iter_pack_cells(packs)]), return_inverse=True
    )
    counts = np.concatenate(
        [_unpack_integers(packed.as_py()) for packed in packs["counts"]]
    )
    relay = packs["relay"][0].as_py()
    bucket = packs["bucket"][0].as_py()
    return pa.table(
        _partition_counts(
            relay, cells, np.bincount(inverse, counts), width, bucket * ways
        )
    )


def _propagate_replies(
    packs: pa.Table, frequent_packs: pa.Table, width: int
) -> pa.Table:
    """Filter a relay group's input packs to the cells present in ``frequent_packs``."""
    frequent = np.sort(_concat_pack_cells(frequent_packs, "way", width))
    return _filter_pack_cells(
        packs,
        lambda cells: frequent.searchsorted(cells, "right")
        > frequent.searchsorted(cells),
    )


def _filter_frequent_cells(packs: pa.Table, width: int, min_count: int) -> pa.Table:
    """Filter each pack in a bucket to the cells whose total count is at least ``min_count``."""
    totals = np.zeros(width, np.min_scalar_type(min_count))
    for cells, counts in zip(_iter_pack_cells(packs), packs["counts"]):
        increments = _unpack_integers(counts.as_py()).clip(max=min_count)
        totals[cells] = np.minimum(totals[cells] + increments, min_count)
    return _filter_pack_cells(packs, lambda cell_ids: totals[cell_ids] == min_count)


def _filter_pack_cells(
    packs: pa.Table, is_frequent: Callable[[np.ndarray], np.ndarray]
) -> pa.Table:
    filtered = [
        _pack_integers(np.diff(cells[is_frequent(cells)], prepend=0))
        for cells in _iter_pack_cells(packs)
    ]
    return packs.select(["shard", "bucket"]).append_column("cells", pa.array(filtered))


def _iter_pack_cells(packs: pa.Table) -> Iterator[np.ndarray]:
    return (_unpack_integers(deltas.as_py()).cumsum() for deltas in packs["cells"])


def _concat_pack_cells(packs: pa.Table, bucket_col: str, width: int) -> np.ndarray:
    """Concatenate the packs' cells, offsetting each by its ``bucket_col`` value times ``width``."""
    bucket_cells = zip(packs[bucket_col].to_pylist(), _iter_pack_cells(packs))
    return np.concatenate([bucket * width + cells for bucket, cells in bucket_cells])


def _count_candidate_phrases(
    shard_table: pa.Table, frequent_packs: pa.Table, sketch: _Sketch
) -> pa.Table:
    """Count one shard's phrases that hash to frequent cells, plus its total words per language."""
    if not len(frequent_packs):
        return pa.table({})
    shard = _Shard(shard_table.to_pylist()[0])
    frequent_cells = pa.array(
        _concat_pack_cells(frequent_packs, "bucket", sketch.width)
    )

    def is_candidate(phrases: Phrases) -> np.ndarray:
        cells = sketch.cells(shard.phrase_hashes(phrases)).astype(np.int64)
        return np.asarray(pc.is_in(cells, frequent_cells))

    index = FmIndex(shard.text, sketch.depth)
    words = pa.array(shard.words)
    langs = pa.array(shard.langs)
    n_words = np.bincount(
        shard.word_langs[shard.text[shard.text != BOUNDARY]], None, len(langs)
    )
    results = [[langs, [b""] * len(langs), n_words, 0 * n_words, 0 * n_words]]
    for phrases in index.walk(is_candidate):
        lang = langs.take(shard.word_langs[phrases.words[0]])
        phrase_texts = pc.binary_join_element_wise(
            *map(words.take, phrases.words), b" "
        )
        extension_counts = [index.extensions(phrases, side) for side in (LEFT, RIGHT)]
        results.append([lang, phrase_texts, phrases.counts, *extension_counts])
    return pa.concat_tables(
        pa.table(columns, ["lang", "phrase", *_TALLIES]) for columns in results
    )


def _pack_integers(values: np.ndarray) -> bytes:
    """Serialize integers as an item-size byte followed by compressed byte planes.

    Byte shuffling produces long runs of zeros, which compress well.
    """
    size = 4 if values.max(initial=0) < 2**31 else 8
    planes = values.astype(f"<i{size}").view(np.uint8).reshape(-1, size).T
    return bytes([size]) + zstandard.compress(np.concatenate(planes).data, 1)


def _unpack_integers(packed: bytes) -> np.ndarray:
    size = packed[0]
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8)
    return np.column_stack(planes.reshape(size, -1)).ravel().view(f"<i{size}")
