"""A linear-chain conditional random field over hashed features, with two tags: inside and outside a span.

Every sequence starts and ends in the outside state, so a bias and one inside-to-inside weight can express any
transition matrix. Messages are stored as odds, which makes each forward-backward step a linear fractional
transformation. These compose, so a whole batch is solved in a logarithmic number of array operations, regardless of
the individual sequence lengths.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

_HASH_BITS = 20
_MAX_SCORE = 30.0
# Small training sets run for extra epochs to reach at least this many weight updates.
_MIN_UPDATES = 60


@dataclass(frozen=True)
class SequenceBatch:
    """Concatenated sequences. Sequence ``i`` spans columns ``bounds[i]:bounds[i + 1]`` of the 64-bit ``features``."""

    features: np.ndarray
    bounds: np.ndarray

    def slots(self) -> np.ndarray:
        """Return each feature's index into the weight vector."""
        return (self.features >> np.uint64(64 - _HASH_BITS)).view(np.int64)

    def follows(self) -> np.ndarray:
        """Return a mask of the tokens that have a predecessor in the same sequence, plus a trailing ``False``."""
        has_previous = np.ones(self.features.shape[1] + 1, bool)
        has_previous[self.bounds] = False
        return has_previous

    def owners(self) -> np.ndarray:
        """Return the sequence index of each token."""
        return np.repeat(np.arange(self.bounds.size - 1), np.diff(self.bounds))


@dataclass
class ChainCrf:
    """CRF that scores each inside token with ``bias`` and ``weights``, and each adjacent pair with ``cohesion``."""

    weights: np.ndarray = field(
        default_factory=lambda: np.zeros(1 << _HASH_BITS, np.float32)
    )
    bias: float = -6.0
    cohesion: float = 0.0

    def token_scores(self, batch: SequenceBatch) -> np.ndarray:
        scores = self.bias + self.weights[batch.slots()].sum(axis=0, dtype=np.float64)
        return np.clip(scores, -_MAX_SCORE, _MAX_SCORE)

    def marginals(self, batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get the probability that each token, and each adjacent pair, is inside a span."""
        odds = np.exp(self.token_scores(batch))
        has_previous = batch.follows()
        transition_factor = np.exp(self.cohesion)
        forward = _messages(odds, has_previous[:-1], transition_factor)
        backward = _messages(odds[::-1], has_previous[:0:-1], transition_factor)[::-1]
        inside_odds = forward * backward / odds
        pair_potentials = transition_factor * forward[:-1] * backward[1:]
        return inside_odds / (1 + inside_odds), has_previous[1:-1] * pair_potentials / (
            1 + forward[:-1] + backward[1:] + pair_potentials
        )

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[SequenceBatch, np.ndarray]],
        epochs: int,
        learning_rate: float = 1.0,
    ) -> ChainCrf:
        """Maximize the likelihood of each batch's boolean tags with AdaGrad, processing batches in the given order."""
        model = cls()
        weight_grad_sq_sum = np.ones_like(model.weights)
        scalar_grad_sq_sum = np.ones(2)
        for _ in range(max(epochs, math.ceil(_MIN_UPDATES / len(batches)))):
            for batch, tags in batches:
                token_probs, pair_probs = model.marginals(batch)
                residuals = tags - token_probs
                weight_indices, inverse_indices = np.unique(
                    batch.slots(), return_inverse=True
                )
                gradient = np.bincount(
                    inverse_indices.ravel(), np.tile(residuals, len(batch.features))
                )
                weight_grad_sq_sum[weight_indices] += gradient**2
                model.weights[weight_indices] += (
                    learning_rate
                    * gradient
                    / np.sqrt(weight_grad_sq_sum[weight_indices])
                )

                inside_pairs = tags[:-1] & tags[1:] & batch.follows()[1:-1]
                gradient = np.array(
                    [residuals.sum(), inside_pairs.sum() - pair_probs.sum()]
                )
                scalar_grad_sq_sum += gradient**2
                step = learning_rate * gradient / np.sqrt(scalar_grad_sq_sum)
                model.bias, model.cohesion = (
                    model.bias + step[0],
                    model.cohesion + step[1],
                )
        return model


def _messages(
    odds: np.ndarray, has_previous: np.ndarray, transition_factor: float
) -> np.ndarray:
    """Compute ``m[t] = odds[t] * (1 + transition_factor * m[t - 1]) / (1 + m[t - 1])``, resetting at each sequence."""
    return _solve_recurrence(
        odds * transition_factor * has_previous, odds, has_previous.astype(np.float64)
    )


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1)``, starting at zero, by pairwise composition."""
    if b.size <= 1:
        return b
    even = slice(0, -1, 2)
    odd = slice(1, None, 2)
    next_even = slice(2, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    x = np.empty_like(b)
    x[0] = b[0]
    x[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = x[1:-1:2]
    x[next_even] = (a[next_even] * previous + b[next_even]) / (
        c[next_even] * previous + 1
    )
    return x
