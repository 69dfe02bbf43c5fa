"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, ISMB 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class _CandidateSegment(NamedTuple):
    start: int
    stop: int
    # Cumulative score before and after the segment.
    low: float
    high: float
    # Index of the nearest earlier candidate with a smaller ``low``, or -1 if there is none.
    lower: int


def find_maximal_segments(
    positions: Iterable[int], scores: Iterable[float], default_score: float
) -> list[tuple[int, int, float]]:
    """Return ``(start, stop, score)`` for every maximal segment, in order.

    The sequence has positive ``scores`` at the ascending ``positions`` and the negative
    ``default_score`` everywhere else. A segment is maximal if all its proper subsegments score
    lower and no enclosing segment has that property. Ties go to the shorter segment.
    """
    candidates: list[_CandidateSegment] = []
    cumulative_score, stop = 0.0, 0
    for position, score in zip(positions, scores):
        start = position
        low = cumulative_score + (position - stop) * default_score
        cumulative_score, stop = low + score, position + 1
        while True:
            lower_idx = len(candidates) - 1
            while lower_idx >= 0 and candidates[lower_idx].low >= low:
                lower_idx = candidates[lower_idx].lower
            if lower_idx < 0 or candidates[lower_idx].high >= cumulative_score:
                break
            start = candidates[lower_idx].start
            low = candidates[lower_idx].low
            del candidates[lower_idx:]
        candidates.append(
            _CandidateSegment(start, stop, low, cumulative_score, lower_idx)
        )
    return [
        (segment.start, segment.stop, segment.high - segment.low)
        for segment in candidates
    ]
