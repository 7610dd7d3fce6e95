"""Maximal-scoring segments of a sequence, and Gumbel calibration of their scores."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores at its start (`low`) and end (`high`).

    `lower` is the index of the nearest preceding candidate with a smaller `low`, or -1 if none.
    """

    start: int
    end: int
    low: float
    high: float
    lower: int


def maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Find the highest-scoring segment and, recursively, those to its left and right.

    Uses the linear-time algorithm of Ruzzo and Tompa (1999). Every segment has a positive sum, as
    does each of its non-empty prefixes and suffixes.
    """
    stack: list[_Candidate] = []
    total = 0.0
    for position, score in enumerate(scores):
        start = position
        low = total
        total = total + score
        prev_idx = len(stack) - 1
        if score <= 0:
            continue
        while prev_idx >= 0 and (
            stack[prev_idx].low >= low or stack[prev_idx].high < total
        ):
            prev = stack[prev_idx]
            if prev.low < low:
                start, low = prev.start, prev.low
                del stack[prev_idx:]
            prev_idx = prev.lower
        stack.append(_Candidate(start, position + 1, low, total, prev_idx))
    return [
        Segment(segment.start, segment.end, segment.high - segment.low)
        for segment in stack
    ]


@dataclass(frozen=True)
class GumbelCalibration:
    """Maps a text's segment evidence to the probability of a positive label.

    The maximum segment score of a random text follows a Gumbel distribution (Karlin and Altschul,
    1990). The probability is the Gumbel CDF of the evidence, rescaled to start at `floor`: the
    positive rate among texts with no segments, whose evidence is negative infinity.
    """

    location: float = 0.0
    scale: float = 1.0
    floor: float = 0.0

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        exponent = np.minimum((self.location - evidence) / self.scale, 50)
        return self.floor + (1 - self.floor) * np.exp(-np.exp(exponent))

    @classmethod
    def fit(
        cls, evidence: np.ndarray, positives: np.ndarray, negatives: np.ndarray
    ) -> "GumbelCalibration":
        """Fit by maximum likelihood from the positive and negative counts per `evidence` value.

        Uses a grid search, so the fit stays bounded even if the labels are perfectly separable.
        """
        no_hits = np.isneginf(evidence)
        floor = positives[no_hits].sum() / (
            positives[no_hits].sum() + negatives[no_hits].sum() + 1
        )

        def log_likelihood(model: "GumbelCalibration") -> float:
            probabilities = model.probability(evidence).clip(1e-4, 1 - 1e-4)
            return positives @ np.log(probabilities) + negatives @ np.log1p(
                -probabilities
            )

        locations = sorted(np.arange(-6, 40, 0.5).tolist(), key=abs)
        grid = (
            cls(mu, scale, float(floor))
            for mu in locations
            for scale in (1, 1.5, 2, 3, 5, 8)
        )
        return max(grid, key=log_likelihood)
