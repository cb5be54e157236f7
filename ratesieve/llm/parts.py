"""Split texts at byte-level pre-tokenization boundaries so repeated words are processed once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Longer parts rarely repeat, so they are not cached.
_MAX_PART_BYTES = 48


class PartCache:
    """Apply ``compute``, which maps a list of parts to bytes per part, to whole texts.

    Caches results for about ``max_parts`` parts and clears the cache when it is full.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], list[bytes]], max_parts: int = 1 << 19
    ):
        self._compute = compute
        self._max_parts = max_parts
        self._known: dict[bytes, bytes] = {}

    def apply(self, texts: pa.Array) -> pa.Array:
        """Split each text with :func:`find_split_boundaries` and concatenate its parts' results."""
        data, offsets = to_buffer_and_offsets(texts)
        is_boundary = np.append(find_split_boundaries(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        parts = from_buffer_and_offsets(data, boundaries).dictionary_encode()
        results = self._results(
            parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        result_data, result_offsets = to_buffer_and_offsets(
            pa.array(results, pa.large_binary()).take(parts.indices)
        )
        return from_buffer_and_offsets(
            result_data, result_offsets[np.searchsorted(boundaries, offsets)]
        )

    def _results(self, parts: list[bytes]) -> list[bytes]:
        results = list(map(self._known.get, parts))
        if cache_misses := [i for i, result in enumerate(results) if result is None]:
            if len(self._known) >= self._max_parts:
                self._known.clear()
            for i, result in zip(
                cache_misses, self._compute([parts[i] for i in cache_misses])
            ):
                results[i] = result
                if len(parts[i]) <= _MAX_PART_BYTES:
                    self._known[parts[i]] = result
        return results


def find_split_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes where the standard split regex starts a match in any wider context.

    These are punctuation after an ASCII letter, and a space or line feed after a character that
    cannot be whitespace. All non-ASCII whitespace starts with byte C2, E1, E2 or E3.
    """
    padded = np.pad(data, (3, 0))
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    after_non_whitespace = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    after_letter = (prev1 | 0x20 >= ord("a")) & (prev1 | 0x20 <= ord("z"))
    is_punctuation = np.logical_or.reduce([data == byte for byte in b".,;:!?"])
    return after_letter & is_punctuation | after_non_whitespace & (
        (data == ord(" ")) | (data == ord("\n"))
    )


def to_buffer_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of ``values``, and their start offsets plus the end offset."""
    values = (
        values if values.type == pa.large_binary() else values.cast(pa.large_binary())
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffer_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array. This is the inverse of :func:`to_buffer_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
