"""Detect benchmark contamination in documents with a single Aho-Corasick automaton.

The automaton holds every word n-gram of the normalized benchmark. Each document is normalized the
same way and scanned once, without a shuffle, regardless of benchmark size.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import count, pairwise, repeat

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ratesieve.llm.automaton import UNKNOWN, Automaton
from ratesieve.llm.batches import (
    WORD_NORMALIZATION_TABLE,
    as_bytes,
    map_texts,
    find_match_spans,
    merge_intervals,
    broadcast_with_code,
)
from ratesieve.llm.columns import with_struct_fields

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

_LEAKS_SCHEMA = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, items array<string>, leaks {_LEAKS_SCHEMA}"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_cols: Sequence[str] = ("text",),
    max_benchmark_bytes: int = 256 << 20,
) -> DataFrame:
    """Find the spans of each document that match ``window`` consecutive words of a benchmark item.

    ``benchmark`` has an ``item_id`` and the columns ``text_cols``, such as a question and an
    answer. Benchmark texts shorter than ``window`` must match in full. ASCII case and punctuation
    are ignored. Adds ``n_words``, ``n_hit``, the sorted string ids of the matched ``items``, and
    the merged spans in ``leaks``. Spans are 0-based and end-exclusive, given as both word and code
    point offsets into the original text.

    Every Python worker holds the automaton, which is about 20 times the benchmark's size for
    10-word windows. The size is checked first, and exceeding ``max_benchmark_bytes`` raises
    ``ValueError``.

    Texts on either side that are null or have no words never match. Texts are never truncated.
    Document rows are scanned independently, regardless of id. Item ids are deduplicated, and items
    with a null id produce hits but are not listed. Empty ``docs`` returns an empty DataFrame, and
    an empty benchmark produces no hits.
    """
    item_id = F.col("item_id").cast("string").alias("item_id")
    texts = F.explode(F.array(*[as_bytes(F.col(name)) for name in text_cols]))
    items = benchmark.select(item_id, texts.alias("text")).distinct()
    item_bytes = F.octet_length("text") + F.octet_length(F.concat_ws("", "item_id"))
    if (total := items.agg(F.sum(item_bytes)).first()[0] or 0) > max_benchmark_bytes:
        raise ValueError(
            f"the benchmark has {total} bytes, more than max_benchmark_bytes allows"
        )
    matcher = broadcast_with_code(
        docs.sparkSession, _BenchmarkMatcher(items.collect(), window)
    )
    scan = partial(_scan_texts, matcher=matcher)
    return with_struct_fields(docs, map_texts(scan, _RESULT_SCHEMA, F.col("text")))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds a match, leaving the rest unchanged."""
    wrapped = docs.select("text", F.struct("*").alias("row"))
    return (
        find_leaks(wrapped, benchmark, window)
        .where(F.col("n_hit") == 0)
        .select("row.*")
    )


class _BenchmarkMatcher:
    """Holds the benchmark vocabulary, the n-gram automaton and an index from n-grams to items."""

    def __init__(self, items: list[Row], window: int):
        vocab = defaultdict(count(UNKNOWN + 1).__next__)
        texts = [
            np.fromiter(map(vocab.__getitem__, _tokenize(text)), np.int32)
            for _, text in items
        ]
        self._word_ids = dict(vocab)
        self._item_ids = [item_id for item_id, _ in items]

        n_words = np.fromiter(map(len, texts), np.int64)
        n_windows = np.maximum(n_words - window + 1, n_words > 0)
        item_indices = np.repeat(np.arange(len(items), dtype=np.int32), n_windows)
        n_trailing = n_words - n_windows
        starts = (
            np.arange(len(item_indices))
            + (np.cumsum(n_trailing) - n_trailing)[item_indices]
        )
        ids = np.concatenate([*texts, [UNKNOWN]])
        self._automaton = Automaton(
            ids, starts, np.minimum(n_words, window)[item_indices]
        )
        order = np.argsort(self._automaton.ends)
        self._ends = self._automaton.ends[order]
        self._owners = item_indices[order]

    def scan(self, texts: list[bytes]) -> list[tuple]:
        """Scan the texts in one pass, separated by unknown tokens, and return a result for each."""
        words = [[*_tokenize(text), b""] for text in texts]
        get_id = self._word_ids.get
        ids = [
            np.fromiter(map(get_id, tokens, repeat(UNKNOWN)), np.int32)
            for tokens in words
        ]
        matches = np.hstack(
            [np.empty((3, 0), int), *self._automaton.matches(np.concatenate(ids))]
        )
        starts, stops, states = matches[:, np.argsort(matches[0])]
        offsets = np.cumsum([0, *map(len, words)])

        results = [(len(tokens) - 1, 0, [], []) for tokens in words]
        for i, (low, high) in enumerate(
            pairwise(np.searchsorted(starts, offsets).tolist())
        ):
            if low < high:
                hits = merge_intervals(
                    starts[low:high] - offsets[i], stops[low:high] - offsets[i]
                )
                spans = find_match_spans(
                    _WORD_PATTERN, texts[i].decode(errors="replace")
                )
                leaks = [
                    (first, end, spans[first, 0], spans[end - 1, 1])
                    for first, end in hits
                ]
                n_hit = sum(end - first for first, end in hits)
                results[i] = (
                    len(spans),
                    n_hit,
                    self._items_of(np.unique(states[low:high])),
                    leaks,
                )
        return results

    def _items_of(self, states: np.ndarray) -> list[str]:
        bounds = (
            self._ends.searchsorted(states.astype(np.int32), s)
            for s in ("left", "right")
        )
        indices = np.unique(
            np.concatenate([self._owners[low:high] for low, high in zip(*bounds)])
        )
        return sorted({self._item_ids[i] for i in indices.tolist()} - {None})


def _tokenize(text: bytes) -> list[bytes]:
    return bytes(text).translate(WORD_NORMALIZATION_TABLE).split()


def _scan_texts(texts: list[bytes], matcher: Broadcast) -> list[tuple]:
    return matcher.value.scan(texts)
