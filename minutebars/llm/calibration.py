"""Isotonic calibration: fit a non-decreasing mapping from raw scores to probabilities."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, least, lit

_NUM_BINS = 2000


class CalibrationCurve(NamedTuple):
    """A non-decreasing piecewise linear curve, constant beyond its first and last points."""

    scores: tuple[float, ...]
    probabilities: tuple[float, ...]

    def apply(self, scores: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each raw score."""
        return np.interp(scores, self.scores, self.probabilities)


def fit_isotonic(
    scored_df: DataFrame, min_score: float, max_score: float
) -> CalibrationCurve:
    """Fit a calibration curve to the ``raw`` score and ``label`` columns.

    Spark aggregates the rows into a fixed number of bins between ``min_score`` and ``max_score``.
    Adjacent bins whose positive rates do not increase are merged (pool adjacent violators), and the
    curve interpolates between the pool centroids. Empty input gives a constant probability of 0.5.
    """
    clipped_score = greatest(lit(min_score), least(lit(max_score), "raw"))
    bins = scored_df.groupBy(
        floor(
            (clipped_score - min_score) * (_NUM_BINS / (max_score - min_score))
        ).alias("bin")
    ).agg(F.count("*"), F.sum(clipped_score), F.sum("label"))
    pools: list[tuple[float, float, float]] = []
    for _, count, score_sum, label_sum in sorted(bins.collect()):
        while pools and pools[-1][2] * count >= label_sum * pools[-1][0]:
            prev_count, prev_score_sum, prev_label_sum = pools.pop()
            count, score_sum, label_sum = (
                count + prev_count,
                score_sum + prev_score_sum,
                label_sum + prev_label_sum,
            )
        pools.append((count, score_sum, label_sum))
    centroids = [
        (score_sum / count, label_sum / count) for count, score_sum, label_sum in pools
    ]
    return CalibrationCurve(*zip(*centroids or [(min_score, 0.5)]))
