"""Batched forward-backward inference on linear chains of binary variables."""

import numpy as np

from ratesieve.llm.training import sigmoid


class LinearChains:
    """A batch of linear chains of the given lengths, concatenated into one flat array.

    The score of a labeling is the sum of ``unary`` over nodes in state 1, minus ``switch_cost`` for
    each adjacent pair in different states. Messages are log odds to avoid overflow on long chains.
    """

    def __init__(self, lengths: np.ndarray):
        lengths = np.asarray(lengths, np.int64)
        longest_first = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        self.lasts = (np.cumsum(lengths) - 1)[longest_first]
        self.firsts = self.lasts + 1 - lengths[longest_first]
        self.is_followed = np.ones(lengths.sum(), bool)
        self.is_followed[self.lasts] = False
        # Number of chains still active after each step.
        steps = np.arange(1, lengths.max(initial=0))
        self._going = np.searchsorted(-lengths[longest_first], -steps).tolist()

    def marginals(self, unary: np.ndarray, switch_cost: float) -> np.ndarray:
        """Return the marginal probability of state 1 at each node."""
        forward, backward = self._messages(unary, switch_cost)
        return sigmoid(forward + backward - unary)

    def expectations(
        self, unary: np.ndarray, switch_cost: float
    ) -> tuple[float, np.ndarray, float]:
        """Return the log partition function, marginals and expected number of state changes."""
        forward, backward = self._messages(unary, switch_cost)
        left = np.flatnonzero(self.is_followed)
        log_partition = np.logaddexp(0, forward - switch_cost * self.is_followed).sum()
        log_switch = np.logaddexp(forward[left], backward[left + 1]) - switch_cost
        log_stay = np.logaddexp(0, forward[left] + backward[left + 1])
        return (
            log_partition,
            sigmoid(forward + backward - unary),
            sigmoid(log_switch - log_stay).sum(),
        )

    def _messages(
        self, unary: np.ndarray, switch_cost: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's forward and backward log odds, both including its own unary score."""
        forward = unary.astype(float)
        backward = unary.astype(float)
        for logits, starts, direction in (
            (forward, self.firsts, 1),
            (backward, self.lasts, -1),
        ):
            for step, n_active in enumerate(self._going):
                i = starts[:n_active] + step * direction
                message = np.logaddexp(logits[i], -switch_cost) - np.logaddexp(
                    0, logits[i] - switch_cost
                )
                logits[i + direction] += message
        return forward, backward
