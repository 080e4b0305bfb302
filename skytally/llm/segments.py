"""Find the maximal scoring segments of a score sequence and estimate their statistical significance."""

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """Positions `first` to `last` inclusive, with the cumulative score before and after the segment."""

    first: int
    last: int
    before: float
    after: float

    @property
    def score(self) -> float:
        return self.after - self.before


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal scoring segments, from left to right, in linear time (Ruzzo and Tompa, 1999).

    These are the highest-scoring segment and, recursively, the highest-scoring ones on either side of it. No segment
    has a prefix or suffix with a non-positive score. The Python loop only iterates over positive scores.
    """
    positive_idx = np.flatnonzero(scores > 0)
    if not len(positive_idx):
        return []
    cumsum = np.concatenate(([0.0], np.cumsum(scores)))
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier one that starts at a lower cumulative score, or -1 if none.
    prev_lower: list[int] = []
    for pos, before, after in zip(
        positive_idx.tolist(),
        cumsum[positive_idx].tolist(),
        cumsum[positive_idx + 1].tolist(),
    ):
        current = Segment(pos, pos, before, after)
        candidate_idx = len(segments) - 1
        while True:
            while (
                candidate_idx >= 0 and segments[candidate_idx].before >= current.before
            ):
                candidate_idx = prev_lower[candidate_idx]
            if candidate_idx < 0 or segments[candidate_idx].after >= current.after:
                break
            current = current._replace(
                first=segments[candidate_idx].first,
                before=segments[candidate_idx].before,
            )
            merge_start = candidate_idx
            candidate_idx = prev_lower[candidate_idx]
            del segments[merge_start:], prev_lower[merge_start:]
        segments.append(current)
        prev_lower.append(candidate_idx)
    return segments


class ExtremeValues(NamedTuple):
    """The Gumbel distribution of segment scores under the null model (Karlin and Altschul, 1990).

    In a sequence of n scores, the number of segments scoring at least s is Poisson with mean rate * n * exp(-decay * s).
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, n_positions: float, n_segments: float, total_score: float
    ) -> "ExtremeValues":
        """Fit the distribution by maximum likelihood to sequences drawn from the null model.

        A pseudocount of one segment with score 1 handles the case of no segments, as true log-odds have a decay of 1.
        """
        return cls(
            (n_segments + 1) / (n_positions + 1), (n_segments + 1) / (total_score + 1)
        )

    def surprise(self, scores: list[float], length: int) -> np.ndarray:
        """Return the negative log p-value of each score.

        The p-value is the probability that a random sequence of `length` contains a segment scoring at least as high.
        """
        log_expected = np.log(self.rate * max(length, 1)) - self.decay * np.asarray(
            scores, float
        )
        # In the far tail the p-value equals the expected segment count, so use its log directly to avoid underflow.
        return np.maximum(
            -np.log(-np.expm1(-np.exp(np.maximum(log_expected, -30.0)))), -log_expected
        )
