"""Find all maximal scoring segments of a sequence and estimate their statistical significance."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    stop: int
    score: float


class _Candidate(NamedTuple):
    """A segment with the prefix sums at its ends. ``below`` indexes the last earlier one with a smaller ``low``."""

    start: int
    stop: int
    low: float
    high: float
    below: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the top-scoring segment and, recursively, those on either side of it.

    Runs in a single linear scan (Ruzzo and Tompa, 1999).
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_idx = np.flatnonzero(scores > 0)
    candidates: list[_Candidate] = []
    for position, low, high in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        start, prev_idx = position, len(candidates) - 1
        while prev_idx >= 0:
            previous = candidates[prev_idx]
            if previous.low < low:
                if previous.high >= high:
                    break
                start, low = previous.start, previous.low
                del candidates[prev_idx:]
            prev_idx = previous.below
        candidates.append(_Candidate(start, position + 1, low, high, prev_idx))
    return [
        Segment(start, stop, high - low) for start, stop, low, high, _ in candidates
    ]


class ExtremeValueDistribution(NamedTuple):
    """Null model that expects ``rate * exp(-decay * (s - floor))`` segments per token with a score of at least s.

    The maximum score in a sequence then follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    rate: float
    decay: float
    floor: float

    def surprise(self, score: float, length: int) -> float:
        """Return the negative log E-value (expected segment count) of ``score`` in ``length`` tokens."""
        return self.decay * (score - self.floor) - math.log(self.rate * length)

    def p_value(self, score: float, length: int) -> float:
        return -math.expm1(-math.exp(-self.surprise(score, length)))

    def evidence(self, scores: Sequence[float], length: int) -> float:
        """Return the negative log joint probability of the top r segments, maximised over r and floored at 0.

        This is the tail of the sum statistic of Karlin and Altschul (1993), under which several moderate
        segments can outweigh a single strong one.
        """
        best = total = 0.0
        for r, score in enumerate(sorted(scores, reverse=True), 1):
            total += self.surprise(score, length)
            best = max(
                best,
                total
                - (r - 1) * math.log(max(total, r))
                + math.lgamma(r + 1)
                + math.lgamma(r),
            )
        return best
