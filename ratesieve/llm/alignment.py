"""Align two tokenizations of the same texts for cross-tokenizer distillation.

For each tokenizer, token end offsets (in bytes) are mapped to token indices. Offsets common to both
split the two sequences into groups, and overlapping tokens within a group are linked. Texts are
first split at boundaries that neither tokenizer can merge across, so that a repeated word is
aligned only once per task.
"""

import json
from collections.abc import Sequence
from functools import cached_property, partial
from hashlib import sha256
from itertools import batched, chain, compress, count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ratesieve.llm.batches import as_bytes, map_slices
from ratesieve.llm.columns import with_struct_fields
from ratesieve.llm.parts import (
    PartCache,
    from_buffer_and_offsets,
    to_buffer_and_offsets,
    find_split_boundaries,
)
from ratesieve.operators.skew import Lookup
from ratesieve.session import max_broadcast_bytes
from ratesieve.sources.scratch import materialize

# "normalizer_spec { add_dummy_prefix: false }" as a protobuf. Later fields override earlier ones.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"

# Step codes relative to the previous link: advance A, advance B, or advance both to a new group.
_NEXT_A, _NEXT_B, _NEXT_GROUP = 1, 2, 3

# Sentinel for a part that B cannot round-trip: an all-zero link (three int32s: A id, B id, step).
_MISSING_MARKER = bytes(12)

# Conservative size estimate for an id pair and its count in a broadcast hash table.
_BYTES_PER_PAIR = 80

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_SUMMARY_SCHEMA = (
    f"{', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, groups_sha256 string, "
    "pairs array<bigint>, repeats array<int>"
)


class Alignment(NamedTuple):
    """A text's token ids, with the 0-based token indices of each group start and each link."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_starts: np.ndarray
    b_starts: np.ndarray
    a_links: np.ndarray
    b_links: np.ndarray


class TokenizerPair:
    """A byte-level tokenizer in JSON (A) and a whitespace-preserving SentencePiece model (B).

    Both are read from local files and serialized with each task. Raises if either could merge
    across a word boundary, or merge a letter with the punctuation that follows it.
    """

    def __init__(self, a_path: str, b_path: str):
        self._a_file = Path(a_path).read_text("utf-8")
        self._b_file = Path(b_path).read_bytes()
        config = json.loads(self._a_file)
        pre_tokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
        required = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
        has_custom_tokens = not all(
            token["special"] for token in config["added_tokens"]
        )
        if (
            config["normalizer"]
            or has_custom_tokens
            or not required.items() <= pre_tokenizer.items()
        ):
            raise ValueError(f"{a_path} is not a plain byte-level tokenizer")
        model, b_vocab = _load_sentencepiece_tokenizer(self._b_file)
        preserves_spaces = (
            to_buffer_and_offsets(b_vocab.take(model.encode("  a ")))[0].tobytes()
            == b"  a "
        )
        if (
            not preserves_spaces
            or find_split_boundaries(
                np.frombuffer(bytes(3).join(b_vocab.to_pylist()), "u1")
            ).any()
        ):
            raise ValueError(
                f"{b_path} drops spaces or has pieces that run past a word"
            )

    def align(self, texts: pa.Array) -> list[Alignment]:
        """Align each text, given as bytes. A space is prepended to non-empty texts."""
        prefixed = pa.array(
            [text and b" " + text for text in texts.to_pylist()], pa.large_binary()
        )
        alignments = []
        for path in self._paths.apply(prefixed).to_pylist():
            links = np.frombuffer(path, np.int32).reshape(-1, 3).T
            a, b, steps = links if links[2].all() else links[:, :0]
            is_new_a = steps != _NEXT_B
            is_new_b = steps != _NEXT_A
            is_start = steps == _NEXT_GROUP
            a_pos, b_pos = _steps_to_positions(steps)
            alignments.append(
                Alignment(
                    a[is_new_a],
                    b[is_new_b],
                    a_pos[is_start],
                    b_pos[is_start],
                    a_pos,
                    b_pos,
                )
            )
        return alignments

    def spell(self, alignment: Alignment) -> bytes:
        """Serialize the token ids by group, e.g. ``1,2|7;3|8,9``."""
        a, b, a_starts, b_starts, *_ = alignment
        a_ends = np.append(a_starts, len(a))[1:]
        b_ends = np.append(b_starts, len(b))[1:]
        indices = np.empty(len(a) + len(b), np.int32)
        indices[np.arange(len(a)) + b_starts.repeat(a_ends - a_starts)] = 3 * a
        indices[np.arange(len(b)) + a_ends.repeat(b_ends - b_starts)] = 3 * b
        indices[a_ends + b_starts] += 1
        indices[a_starts + b_starts] += 2
        return to_buffer_and_offsets(self._numerals.take(indices))[0][1:].tobytes()

    @cached_property
    def _sides(
        self,
    ) -> tuple[tuple[Tokenizer, pa.Array], tuple[SentencePieceProcessor, pa.Array]]:
        return _load_byte_level_tokenizer(self._a_file), _load_sentencepiece_tokenizer(
            self._b_file
        )

    @cached_property
    def _numerals(self) -> pa.Array:
        """Lookup table of ids prefixed by ``,`` (mid-list), ``|`` (first B) and ``;`` (first A)."""
        ids = range(max(len(vocab) for _, vocab in self._sides))
        return pa.array(
            [b"%c%d" % (sep, i) for i in ids for sep in b",|;"], pa.large_binary()
        )

    @cached_property
    def _paths(self) -> PartCache:
        return PartCache(self._link_parts)

    def _link_parts(self, parts: list[bytes]) -> list[bytes]:
        """Compute each part's links, aligning all parts that round-trip as a single sequence."""
        (tokenizer, a_vocab), (model, b_vocab) = self._sides
        texts = [part.decode(errors="replace") for part in parts]
        raw_parts = pa.array(parts)
        b_encoded = pa.array(model.encode(texts, num_threads=1), pa.list_(pa.int32()))
        decoded, offsets = to_buffer_and_offsets(b_vocab.take(b_encoded.flatten()))
        lossless_mask = np.asarray(
            pc.equal(
                from_buffer_and_offsets(decoded, offsets[b_encoded.offsets]), raw_parts
            )
        )
        batches = batched(compress(texts, lossless_mask), 64)
        a_encoded = (
            tokenizer.encode(batch, None, True, add_special_tokens=False).ids
            for batch in batches
        )
        a = np.fromiter(chain.from_iterable(a_encoded), np.int32)
        b = b_encoded.filter(lossless_mask).flatten().to_numpy()

        (decoded, a_ends), (_, b_ends) = to_buffer_and_offsets(
            a_vocab.take(a)
        ), to_buffer_and_offsets(b_vocab.take(b))
        raw_bytes, part_offsets = to_buffer_and_offsets(raw_parts.filter(lossless_mask))
        if not np.array_equal(decoded, raw_bytes):
            raise ValueError("the byte-level tokenizer does not spell every byte")
        steps = compute_alignment_steps(a_ends.tolist(), b_ends.tolist())
        a_pos, b_pos = _steps_to_positions(steps)
        path_offsets = np.searchsorted(a_ends[a_pos], part_offsets) * len(
            _MISSING_MARKER
        )
        paths = from_buffer_and_offsets(
            np.column_stack([a[a_pos], b[b_pos], steps]).ravel(), path_offsets
        )
        paths = iter(paths.to_numpy(zero_copy_only=False))
        return [
            next(paths) if is_lossless else _MISSING_MARKER
            for is_lossless in lossless_mask.tolist()
        ]


def compute_alignment_steps(a_ends: Sequence[int], b_ends: Sequence[int]) -> np.ndarray:
    """Compute each link's step code from both lists of token end offsets, each with a leading 0.

    No two tokens share an end offset inside a group, so the side whose token ends first advances.
    """
    a_index = dict(zip(a_ends, count()))
    b_index = dict(zip(b_ends, count()))
    shared_ends = sorted(a_index.keys() & b_index.keys())
    boundaries = zip(map(a_index.get, shared_ends), map(b_index.get, shared_ends))
    steps = bytearray()
    for (a_pos, b_pos), (a_stop, b_stop) in pairwise(boundaries):
        steps.append(_NEXT_GROUP)
        while a_pos + 1 < a_stop or b_pos + 1 < b_stop:
            if a_ends[a_pos + 1] < b_ends[b_pos + 1]:
                a_pos += 1
                steps.append(_NEXT_A)
            else:
                b_pos += 1
                steps.append(_NEXT_B)
    return np.frombuffer(steps, np.uint8)


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Prepend a space to each text, encode it with both tokenizers and align the tokens.

    Adds the :class:`Alignment` fields as array columns, overwriting columns with the same names.
    Special-token strings are treated as plain text.

    All six arrays are empty if the text is null or empty, or does not round-trip byte for byte
    through both tokenizers. Long texts are not truncated. Rows are aligned independently, including
    duplicates. Empty input returns an empty DataFrame.
    """
    schema = ", ".join(f"{name} array<int>" for name in Alignment._fields)
    return with_struct_fields(
        docs, map_slices(tokenizers.align, schema, as_bytes(F.col("text")))
    )


class LinkCounts:
    """Document frequencies of linked token id pairs, and per-document scores based on them.

    Rows are aligned as in :func:`align_tokens`. Each counts as one document, regardless of its id
    and other columns. Texts are scanned once, and only their distinct id pairs are materialized.
    """

    def __init__(self, docs: DataFrame, tokenizers: TokenizerPair):
        summarize = partial(_summarize, tokenizers=tokenizers)
        summary = map_slices(summarize, _SUMMARY_SCHEMA, as_bytes(F.col("text"))).alias(
            "summary"
        )
        summary_df = docs.select("doc_id", summary).select("doc_id", "summary.*")
        self._rows = materialize(
            summary_df.withColumn("row", F.monotonically_increasing_id())
        )
        links = self._rows.select(
            "row", "repeats", F.posexplode("pairs").alias("at", "pair")
        )
        self._links = links.select(
            "row", "pair", F.get("repeats", "at").alias("repeats")
        )
        counts = materialize(
            self._links.groupBy("pair").agg(F.count("*").alias("n_docs"))
        )
        counts = counts.withColumn("a_id", F.shiftright("pair", 32).cast("int"))
        max_counts = Lookup(
            counts.groupBy("a_id").agg(F.max("n_docs").alias("highest")), ["a_id"]
        )
        is_best = F.col("n_docs") == F.col("highest")
        self._counts = max_counts.join(counts).withColumn("is_best", is_best)

    def pairs(self) -> DataFrame:
        """Return ``n_docs`` for each linked id pair. ``is_best`` flags the maximum per ``a_id``."""
        b_id = F.col("pair").bitwiseAND(2**32 - 1).cast("int").alias("b_id")
        return self._counts.select("a_id", b_id, "n_docs", "is_best")

    def documents(self) -> DataFrame:
        """Return each row's ``doc_id`` with its token, group and link counts.

        ``n_best`` counts the links whose pair ``is_best``, including ties, and ``count_sum`` sums
        ``n_docs`` over all links. ``groups_sha256`` is the hash of the grouped ids, serialized like
        ``1,2|7;3|8,9``. Rows without tokens have zero counts and an empty digest.
        """
        totals = (
            self._counted_links()
            .groupBy("row")
            .agg(
                F.sum(F.when(F.col("is_best"), F.col("repeats"))).alias("n_best"),
                F.sum(F.col("repeats") * F.col("n_docs")).alias("count_sum"),
            )
        )
        scored_df = self._rows.join(totals, "row", "left").fillna(
            0, ["n_best", "count_sum"]
        )
        return scored_df.select(
            "doc_id", *_COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256"
        )

    def _counted_links(self) -> DataFrame:
        """Join links to counts: broadcast the most frequent pairs that fit and shuffle the rest."""
        counts = self._counts.select("pair", "n_docs", "is_best")
        freq_bucket = F.floor(F.log2("n_docs"))
        capacity = max_broadcast_bytes(counts.sparkSession) // _BYTES_PER_PAIR
        for bucket, n_pairs in sorted(
            counts.groupBy(freq_bucket).count().collect(), reverse=True
        ):
            if (capacity := capacity - n_pairs) < 0:
                frequent_pairs = F.broadcast(counts.where(freq_bucket > bucket))
                rare_links = self._links.join(frequent_pairs, "pair", "anti").join(
                    counts, "pair"
                )
                return self._links.join(frequent_pairs, "pair").union(rare_links)
        return self._links.join(F.broadcast(counts), "pair")


def _summarize(texts: pa.Array, tokenizers: TokenizerPair) -> list[tuple]:
    summaries = []
    for alignment in tokenizers.align(texts):
        a, b, a_starts, _, a_links, b_links = alignment
        pairs = a[a_links].astype(np.int64) << 32 | b[b_links]
        pairs, pair_counts = np.unique(pairs, return_counts=True)
        digest = sha256(tokenizers.spell(alignment)).hexdigest() if len(a) else ""
        sizes = len(a), len(b), len(a_starts), len(a_links)
        summaries.append((*sizes, digest, pairs, pair_counts.astype(np.int32)))
    return summaries


def _steps_to_positions(steps: np.ndarray) -> list[np.ndarray]:
    return [
        np.cumsum(steps != skip_step, dtype=np.int32) - 1
        for skip_step in (_NEXT_B, _NEXT_A)
    ]


def _load_byte_level_tokenizer(content: str) -> tuple[Tokenizer, pa.Array]:
    """Load tokenizer A and its id-to-bytes lookup table.

    The vocabulary represents visible bytes as themselves and the rest as code points from 256 up.
    """
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    remapped_bytes = [
        code for code in range(256) if code == 0x20 or not chr(code).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    tokens = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    vocab = [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens
    ]
    return tokenizer, pa.array(vocab, pa.large_binary())


def _load_sentencepiece_tokenizer(
    content: bytes,
) -> tuple[SentencePieceProcessor, pa.Array]:
    """Load tokenizer B and its id-to-bytes lookup table.

    The dummy prefix is disabled because the leading space is added once per text, not per part.
    """
    model = SentencePieceProcessor(model_proto=content + _NO_DUMMY_PREFIX)
    vocab = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in enumerate(model.id_to_piece(list(range(len(model)))))
    ]
    return model, pa.array(vocab, pa.large_binary())
