"""An Aho-Corasick automaton over word ids, stored in flat arrays using 16 bytes per state."""

from collections.abc import Iterator

import numpy as np

# UNKNOWN is the id of words that appear in no pattern. ROOT is the initial, empty-match state.
UNKNOWN = ROOT = 0

# Words per lane. A text is split into lanes that are scanned together with vectorized operations.
_LANE_WORDS = 96


class Automaton:
    """Multi-pattern matcher for the patterns ``ids[start:start + length]``, with 1-based word ids.

    States are numbered by depth, then by parent and word, so the sorted (parent, word) edge list
    encodes the whole trie. Duplicate patterns share the same terminal state in ``ends``.
    """

    def __init__(self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._n_ids = np.int64(ids.max(initial=0)) + 1
        self.ends = np.zeros(len(starts), np.int32)
        levels = [np.array([-1])]
        offsets = [ROOT, 1]
        for depth in range(lengths.max(initial=1)):
            is_active = lengths > depth
            edge_keys = (
                self.ends[is_active] * self._n_ids + ids[starts[is_active] + depth]
            )
            edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            self.ends[is_active] = offsets[-1] + edge_indices
            levels.append(edges)
            offsets.append(offsets[-1] + len(edges))
        self._from_root = np.zeros(self._n_ids, np.int32)
        self._from_root[levels[1]] = np.arange(1, offsets[2])
        self._edges = np.concatenate(levels)
        self._firsts = np.array(offsets)
        del levels

        # A state's failure link points to its longest proper suffix in the trie, and its output
        # link to its longest suffix that is a complete pattern.
        self._failure, self._output = np.zeros((2, offsets[-1]), np.int32)
        self._output[self.ends] = self.ends
        for level in map(slice, offsets[2:], offsets[3:]):
            parents, words = np.divmod(self._edges[level], self._n_ids)
            self._failure[level] = suffixes = self._advance(
                self._failure[parents], words
            )
            self._output[level] = np.maximum(
                self._output[level], self._output[suffixes]
            )

    def matches(
        self, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all matches as arrays of start offsets, stop offsets and terminal states."""
        states = self._output[self._states(word_ids)]
        stops = np.arange(1, len(word_ids) + 1)
        while (is_match := states != ROOT).any():
            stops, states = stops[is_match], states[is_match]
            yield stops + 1 - np.searchsorted(
                self._firsts, states, "right"
            ), stops, states
            states = self._output[self._failure[states]]

    def _states(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the state after each word. Lanes overlap so each starts in the correct state."""
        overlap = len(self._firsts) - 3
        padded = np.pad(word_ids, (overlap, -len(word_ids) % _LANE_WORDS))
        lane_starts = np.arange(0, len(word_ids), _LANE_WORDS)
        states = [np.zeros(len(lane_starts), np.int32)]
        for step in range(overlap + min(_LANE_WORDS, len(word_ids))):
            states.append(self._advance(states[-1], padded[lane_starts + step]))
        return np.column_stack(states)[:, overlap + 1 :].ravel()[: len(word_ids)]

    def _advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the next states, following failure links until a transition matches each word."""
        next_states = self._from_root[words]
        lanes = np.flatnonzero((states != ROOT) & (words != UNKNOWN))
        states = states[lanes]
        while len(lanes):
            edge_keys = states * self._n_ids + words[lanes]
            children = np.searchsorted(self._edges, edge_keys, "right") - 1
            has_edge = self._edges[children] == edge_keys
            next_states[lanes[has_edge]] = children[has_edge]
            states = self._failure[states]
            is_active = ~has_edge & (states != ROOT)
            lanes = lanes[is_active]
            states = states[is_active]
        return next_states
