"""A bidirectional FM-index over the word ids of one shard.

A phrase is represented by two intervals of equal length: one in the sorted rotations of the text,
and one in those of the reversed text (Lam et al., "High Throughput Short Read Alignment via
Bi-directional BWT", 2009). The first transform lists the words to the left of each occurrence, and
the second those to the right. Rotations are sorted only up to the maximum phrase length, which is
sufficient for search (Petri et al., "Backwards Search in Context Bound Text Transformations",
2011).
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from ratesieve.llm.batches import find_run_starts

# Separator id between word sequences. It never appears in a phrase.
BOUNDARY = 0

LEFT, RIGHT = 0, 1


class Phrases(NamedTuple):
    """Distinct phrases of equal length, one per column of ``words`` and interval ``starts``."""

    words: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def where(self, mask: np.ndarray) -> "Phrases":
        """Filter the phrases by a boolean ``mask``."""
        return Phrases(*(values.compress(mask, axis=-1) for values in self))


def burrows_wheeler(text: np.ndarray, depth: int) -> np.ndarray:
    """Compute the Burrows-Wheeler transform, sorting rotations by their first ``depth`` ids.

    Each pass shifts all rotations back by one position and stable-sorts them by the id there.
    """
    positions = np.arange(len(text), dtype=np.int32)
    for _ in range(depth):
        positions = (
            positions[_sort_with_indices(text.take(positions, mode="wrap"))[1]] - 1
        )
    return text.take(positions, mode="wrap")


class FmIndex:
    """An index of phrases of up to ``depth`` words. The text must start with ``BOUNDARY``."""

    def __init__(self, text: np.ndarray, depth: int):
        self._size, self._depth = len(text), depth
        transforms = (burrows_wheeler(ids, depth) for ids in (text, text[::-1].copy()))
        self._last_to_first = [
            _sort_with_indices(transform) for transform in transforms
        ]

    def walk(
        self, predicate: Callable[[Phrases], np.ndarray] | None = None
    ) -> Iterator[Phrases]:
        """Yield the phrases of each length from one word up, extending left and right alternately.

        Phrases that fail ``predicate`` are pruned: they are neither yielded nor extended.
        """
        empty = np.zeros((0, 1), np.int32), np.zeros((2, 1), np.int64)
        phrases = Phrases(*empty, np.array([self._size]))
        for length in range(self._depth):
            phrases = self.extend(phrases, RIGHT if length % 2 else LEFT)
            if predicate:
                phrases = phrases.where(predicate(phrases))
            yield phrases

    def extend(self, phrases: Phrases, side: int) -> Phrases:
        """Return all one-word extensions of ``phrases`` on the given ``side``."""
        ids, rows = self._last_to_first[side]
        deltas = np.zeros(self._size + 1, np.int32)
        labels = np.arange(1, len(phrases.counts) + 1)
        deltas[phrases.starts[side]] = labels
        deltas[phrases.starts[side] + phrases.counts] -= labels
        phrase_ids = (np.cumsum(deltas, dtype=np.int32) - 1)[rows]

        # The LF mapping sends an interval's rows with the same word id to a contiguous interval.
        starts = find_run_starts(ids, phrase_ids)
        counts = np.diff(starts, append=self._size)
        has_parent = phrase_ids[starts] >= 0
        parents, order = _sort_with_indices(phrase_ids[starts[has_parent]])
        starts = starts[has_parent][order]
        counts = counts[has_parent][order]
        # On the opposite side, the extensions partition their parent's interval in word id order.
        offsets = phrases.starts[1 - side] - (
            np.cumsum(phrases.counts) - phrases.counts
        )
        opposite_starts = np.cumsum(counts) - counts + offsets[parents]

        step = -1 if side == RIGHT else 1
        words = np.vstack([ids[starts], phrases.words.take(parents, axis=1)][::step])
        return Phrases(
            words, np.vstack([starts, opposite_starts][::step]), counts
        ).where(ids[starts] != BOUNDARY)

    def extensions(self, phrases: Phrases, side: int) -> np.ndarray:
        """Count the occurrences of each phrase that have a non-boundary word on ``side``."""
        ids, rows = self._last_to_first[side]
        boundaries = rows[ids == BOUNDARY]
        starts = phrases.starts[side]
        ends = starts + phrases.counts
        return phrases.counts - (
            np.searchsorted(boundaries, ends) - np.searchsorted(boundaries, starts)
        )


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted values and their original indices.

    Sorting packed integers is much faster than ``argsort``.
    """
    packed = np.sort(values.astype(np.int64) << 32 | np.arange(len(values)))
    return (packed >> 32).astype(np.int32), packed.astype(np.int32)
