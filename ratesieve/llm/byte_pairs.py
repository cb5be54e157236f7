"""Byte-level byte-pair encoding (BPE) and decoding, implemented as tree reductions.

Encodings form a monoid: two encoded texts can be concatenated by re-encoding a window around their
boundary. Text is therefore split recursively into single bytes and the encodings are joined.

A window is sufficient because a token sequence is the encoding of its bytes if and only if every
adjacent pair is the encoding of its own bytes: the first merge across a boundary would also occur
with only that pair present (cf. Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
If re-encoding leaves a window's outer tokens unchanged, all adjacent pairs are known to be valid.
"""

import heapq
import re
from base64 import b64decode
from collections.abc import Callable, Mapping
from functools import cached_property, partial
from itertools import accumulate, pairwise
from pathlib import Path
from weakref import proxy

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesieve.llm.batches import (
    BoundedCache,
    as_bytes,
    map_slices,
    broadcast_with_code,
)
from ratesieve.llm.columns import with_struct_fields
from ratesieve.llm.parts import PartCache, to_buffer_and_offsets

# The published pre-tokenization pattern for byte-level BPE. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The code points that became letters or digits after Unicode 16.0, in hexadecimal.
_NEWER_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_RANGES = re.sub(
    r"(\w+)\s*", lambda code: chr(int(code[1], 16)), _NEWER_CHARACTERS.strip()
)
_NEWER_CHARACTER_PATTERN = re.compile(f"[{_NEWER_RANGES}]")

# A noncharacter, which no version of Unicode will assign.
_UNASSIGNED_CHARACTER = "\uffff"

# Maximum number of token ids looked up at one leaf of the decoding tree.
_LEAF_IDS = 2048

# Token ids stored as a string with one code point per id: compact, and fast to slice and hash.
Tokens = str


class BytePairCode:
    """A BPE tokenizer whose token ids are merge ranks. The lowest-ranked pair merges first.

    To match tiktoken, the pattern's letter and digit classes follow Unicode 16.0, even though the
    ``regex`` package supports newer characters.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the vocabulary lacks the single bytes {missing}")
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._spellings = {chr(rank): token for token, rank in self._ranks.items()}

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCode":
        """Load a local ``.tiktoken`` file. The file does not need to exist on executors."""
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({b64decode(token): int(rank) for token, rank in entries}, pattern)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each text, given as bytes, into an array of token ids."""
        if self._pattern.pattern == SPLIT_PATTERN:
            packed_ids = self._parts.apply(texts).to_pylist()
        else:
            packed_ids = self._encode_each(texts.to_pylist())
        return [np.frombuffer(ids, "<i4") for ids in packed_ids]

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode ``ids`` to bytes by recursive halving. Return None if any id is unknown."""
        if len(ids) > _LEAF_IDS:
            halves = self.decode(ids[: len(ids) // 2]), self.decode(
                ids[len(ids) // 2 :]
            )
            return None if None in halves else halves[0] + halves[1]
        token_bytes = self._table.take(ids.clip(-1, len(self._table) - 2) + 1)
        return (
            None
            if token_bytes.null_count
            else to_buffer_and_offsets(token_bytes)[0].tobytes()
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        if not left or not right:
            return left + right
        n_left = n_right = 1
        while True:
            window = self._windows[left[-n_left:] + right[:n_right]]
            is_left_stable = n_left >= len(left) or window[0] == left[-n_left]
            is_right_stable = n_right >= len(right) or window[-1] == right[n_right - 1]
            if is_left_stable and is_right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left *= 1 if is_left_stable else 2
            n_right *= 1 if is_right_stable else 2

    # The caches use weak references to avoid cycles, so they are freed along with the tokenizer.

    @cached_property
    def _parts(self) -> PartCache:
        return PartCache(
            partial(BytePairCode._encode_each, proxy(self)), max_parts=640_000
        )

    @cached_property
    def _subtrees(self) -> BoundedCache:
        return BoundedCache(partial(BytePairCode._reduce, proxy(self)))

    @cached_property
    def _windows(self) -> BoundedCache:
        return BoundedCache(partial(BytePairCode._merge, proxy(self)))

    @cached_property
    def _table(self) -> pa.Array:
        """Lookup table from id to bytes, with a null sentinel at each end for out-of-range ids."""
        token_bytes = map(
            self._spellings.get, map(chr, range(max(self._ranks.values()) + 1))
        )
        return pa.array([None, *token_bytes, None], pa.large_binary())

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        """Encode each pre-token independently, skipping merges if it is in the vocabulary."""
        encodings = []
        for text in texts:
            tokens = []
            for pretoken in self._split(text.decode("utf-8", "surrogateescape")):
                data = pretoken.encode("utf-8", "surrogateescape")
                tokens.append(
                    chr(self._ranks[data])
                    if data in self._ranks
                    else self._reduce(data)
                )
            encodings.append("".join(tokens))
        ids = np.fromiter(map(ord, "".join(encodings)), "<i4").tobytes()
        return [
            ids[4 * a : 4 * b]
            for a, b in pairwise(accumulate(map(len, encodings), initial=0))
        ]

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not _NEWER_CHARACTER_PATTERN.search(text):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(
            _NEWER_CHARACTER_PATTERN.sub(_UNASSIGNED_CHARACTER, text)
        )
        return [text[match.start() : match.end()] for match in matches]

    def _reduce(self, data: bytes) -> Tokens:
        if len(data) < 2:
            return chr(self._ranks[data]) if data else ""
        middle = len(data) // 2
        return self.join(self._subtrees[data[:middle]], self._subtrees[data[middle:]])

    def _merge(self, window: Tokens) -> Tokens:
        """Re-encode a window's bytes, applying all merges in rank order, leftmost first on ties."""
        data = b"".join(map(self._spellings.get, window))
        get_rank = self._ranks.get
        size = len(data)
        # Linked list indexed by token start offset: the token's end and the previous token's start.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if ends[start] != boundary or ends[boundary] != end:
                continue
            ends[start], ends[boundary], prev_starts[end] = end, None, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return "".join(
            [chr(get_rank(data[start:end])) for start, end in enumerate(ends) if end]
        )


def encode_texts(docs: DataFrame, code: BytePairCode) -> DataFrame:
    """Tokenize each text into ``token_ids`` without a shuffle. Special tokens are not recognized.

    Null text yields an empty array. Texts and pre-tokens are never truncated, and invalid UTF-8 is
    encoded losslessly. Rows are encoded independently, including duplicates. An existing
    ``token_ids`` column is replaced. Empty input returns an empty DataFrame.
    """
    ids = _map_with_tokenizer(
        docs, code, BytePairCode.encode, "array<int>", as_bytes(F.col("text"))
    )
    return docs.withColumn("token_ids", ids)


def decode_ids(docs: DataFrame, code: BytePairCode) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may end mid-character.

    An empty array yields empty bytes. A null array, or one with a null or unknown id, yields null.
    Arrays are never truncated. An existing ``decoded`` column is replaced. Empty input returns an
    empty DataFrame.
    """
    decoded = _map_with_tokenizer(
        docs, code, _decode_lists, "binary", F.col("token_ids")
    )
    return docs.withColumn("decoded", decoded)


def encode_for_training(docs: DataFrame, code: BytePairCode) -> DataFrame:
    """Add each text's ``packed_ids`` (little-endian int32) and their ``decoded`` bytes.

    Equivalent to :func:`encode_texts` followed by :func:`decode_ids`, including edge cases, but
    runs in a single UDF so the token arrays never pass through Spark.
    """
    schema = "packed_ids binary, decoded binary"
    text = as_bytes(F.col("text"))
    return with_struct_fields(
        docs, _map_with_tokenizer(docs, code, _encode_and_decode, schema, text)
    )


def _map_with_tokenizer(
    docs: DataFrame, code: BytePairCode, func: Callable, schema: str, column: Column
) -> Column:
    """Apply ``func`` with a broadcast tokenizer, so workers reuse its vocabulary and caches."""
    broadcast_tokenizer = broadcast_with_code(docs.sparkSession, code)
    return map_slices(
        lambda values: func(broadcast_tokenizer.value, values), schema, column
    )


def _decode_lists(code: BytePairCode, lists: pa.Array) -> list[bytes | None]:
    id_arrays = (
        row.values.fill_null(-1).to_numpy() if row.is_valid else None for row in lists
    )
    return [None if ids is None else code.decode(ids) for ids in id_arrays]


def _encode_and_decode(
    code: BytePairCode, texts: pa.Array
) -> list[tuple[bytes, bytes]]:
    return [(ids.tobytes(), code.decode(ids)) for ids in code.encode(texts)]
