"""Find all maximal scoring segments of score sequences in linear time (Ruzzo and Tompa 1999)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rayfold.llm.text_arrays import lengths_to_offsets


class Segment(NamedTuple):
    """A half-open index range `[start, stop)` and the sum of its scores."""

    start: int
    stop: int
    score: int


class _Candidate(NamedTuple):
    start: int
    stop: int
    sum_before: int
    sum_after: int
    last_lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return, in order, the segments that outscore all their proper subsegments and lie in no other such segment.

    Each run of positive scores is merged with earlier candidates while that increases the score. Each candidate
    points back to the nearest earlier one that starts at a lower prefix sum, so no candidate is skipped over twice.
    """
    prefix_sums = lengths_to_offsets(scores)
    positive_runs = np.flatnonzero(
        np.diff(scores > 0, prepend=False, append=False)
    ).reshape(-1, 2)
    candidates = []
    for (start, stop), (sum_before, sum_after) in zip(
        positive_runs.tolist(), prefix_sums[positive_runs].tolist()
    ):
        prev_index = len(candidates) - 1
        while prev_index >= 0:
            prev = candidates[prev_index]
            if prev.sum_before < sum_before:
                if prev.sum_after >= sum_after:
                    break
                start, sum_before = prev.start, prev.sum_before
                del candidates[prev_index:]
            prev_index = prev.last_lower
        candidates.append(_Candidate(start, stop, sum_before, sum_after, prev_index))
    return [Segment(c.start, c.stop, c.sum_after - c.sum_before) for c in candidates]


def find_high_scoring_segments(
    scores: np.ndarray, offsets: np.ndarray, min_score: int
) -> Iterator[tuple[int, Segment]]:
    """Yield `(sequence index, segment)` for each maximal segment that scores at least `min_score`.

    `scores` holds concatenated sequences delimited by `offsets`. A sequence whose positive scores sum to less than
    `min_score` cannot contain such a segment and is skipped.
    """
    positive_sums = np.diff(lengths_to_offsets(np.maximum(scores, 0))[offsets])
    for row in np.flatnonzero(positive_sums >= min_score).tolist():
        row_start = int(offsets[row])
        for start, stop, score in find_maximal_segments(
            scores[row_start : offsets[row + 1]]
        ):
            if score >= min_score:
                yield row, Segment(row_start + start, row_start + stop, score)
