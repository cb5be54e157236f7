"""Matrix arithmetic on the monthly moves of the series that one task holds."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks carry this code with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Series are screened this many against this many, which keeps the products in the CPU's cache.
_CHUNK_SIZE = 384

# The screen gives away this share of each sum of squares: far more than single precision loses.
_TOLERANCE = 1e-3


def build_move_matrix(histories: pa.RecordBatch, months: np.ndarray) -> np.ndarray:
    """A row per series and a column for each of the sorted ``months``, NaN where it has no move."""
    values = histories["moves"].flatten().to_numpy(zero_copy_only=False)
    sizes = histories["moves"].value_lengths().to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    month = (
        np.arange(len(values))
        + (histories["first"].to_numpy() + sizes - sizes.cumsum())[row]
    )
    known = ~np.isnan(values)
    moves = np.full((len(sizes), len(months)), np.nan)
    moves[row[known], np.searchsorted(months, month[known])] = values[known]
    return moves


@dataclass(frozen=True)
class LinkRule:
    """Linked series agree in some span on all bits of one of the ``masks``, and move together."""

    masks: np.ndarray
    min_months: int
    min_correlation: float
    min_evidence: float

    def bridges(
        self,
        moves: np.ndarray,
        sketches: np.ndarray,
        groups: np.ndarray,
        sides: list[np.ndarray],
    ) -> Iterator[tuple[int, int]]:
        """Just enough links between two ``sides`` to connect the ``groups`` as all links would.

        A side marks rows of ``moves``. The two are equal or have no row in common.
        """
        groups = groups.copy()
        # Chunks of one large group can be skipped whole, and the others span fewer months.
        large = np.where(np.bincount(groups)[groups] >= _CHUNK_SIZE, groups, -1)
        order = np.lexsort((np.isnan(moves).argmin(axis=1), large))
        left, right = (
            np.split(order[s[order]], range(_CHUNK_SIZE, s.sum(), _CHUNK_SIZE))
            for s in sides
        )
        is_one_side = np.array_equal(*sides)
        right_powers = [_compute_masked_powers(moves[others]) for others in right]
        for at, rows in enumerate(left):
            powers = _compute_masked_powers(moves[rows])
            for others, other_powers in list(zip(right, right_powers))[
                at if is_one_side else 0 :
            ]:
                if not (apart := groups[rows, None] != groups[others]).any():
                    continue
                found = np.nonzero(apart & self._may_link(powers, other_powers))
                pairs = np.stack([rows[found[0]], others[found[1]]], axis=1)
                while len(pairs):
                    tried = slice(None, None, len(pairs) // _CHUNK_SIZE + 1)
                    for pair in pairs[tried]:
                        own, other = groups[pair]
                        if own != other and self._links(moves[pair], sketches[pair]):
                            groups[groups == other] = own
                            yield tuple(pair)
                    pairs = np.delete(pairs, tried, axis=0)
                    pairs = pairs[groups[pairs[:, 0]] != groups[pairs[:, 1]]]

    def _may_link(self, own: np.ndarray, other: np.ndarray) -> np.ndarray:
        """For all pairs of two chunks' :func:`_powers`: false only if they correlate too little."""
        (common,) = np.nonzero(own[0].any(axis=0) & other[0].any(axis=0))
        months = slice(common[0], common[-1] + 1) if len(common) else slice(0)
        (has_x, x, xx), (has_y, y, yy) = own[..., months], other[..., months].transpose(
            0, 2, 1
        )
        count = has_x @ has_y
        sum_x = x @ has_y
        sum_y = has_x @ y
        weight = count * (1 - _TOLERANCE)
        with np.errstate(all="ignore"):
            spread = np.sqrt(weight * (xx @ has_y) - sum_x**2)
            spread *= np.sqrt(weight * (has_x @ yy) - sum_y**2)
            needed = np.fmax(
                np.tanh(self.min_evidence / np.sqrt(count - 3)), self.min_correlation
            )
        # A spread that is lost in the slack is NaN, and lets its pair through.
        return (count >= self.min_months) & ~(
            count * (x @ y) - sum_x * sum_y < needed * spread
        )

    def _links(self, moves: np.ndarray, sketches: np.ndarray) -> bool:
        """Whether two series with enough months in common are linked."""
        shared = moves[:, ~np.isnan(moves).any(axis=0)]
        if not np.ptp(shared, axis=1).all():
            return False
        correlation = np.corrcoef(shared)[0, 1].round(6)
        with np.errstate(all="ignore"):
            evidence = np.arctanh(correlation) * np.sqrt(shared.shape[1] - 3)
        if correlation < self.min_correlation or evidence <= self.min_evidence:
            return False
        own, other = sketches[:, (sketches[..., 0] >= 0).all(axis=0)]
        return any(
            not (self.masks & differing).any(axis=1).all() for differing in own ^ other
        )


def _compute_masked_powers(moves: np.ndarray) -> np.ndarray:
    """The moves to the powers 0, 1 and 2 in single precision, all zero where there is no move."""
    values = np.nan_to_num(moves)
    return np.array([~np.isnan(moves), values, values**2], np.float32)
