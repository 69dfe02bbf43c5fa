"""Quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate a Gaussian kernel, which makes
the fit linear. Each partition computes partial sums of the normal equations, so every labelled row
is used and only a fixed-size matrix is collected. The sums are kept per fold, so holding out a fold
is a subtraction, and calibration uses only out-of-fold scores.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from minutebars.llm.arrays import list_array_to_matrix, matrix_to_list_array
from minutebars.llm.calibration import CalibrationCurve, fit_isotonic
from minutebars.llm.frames import aggregate_binary_labels, select_id_and_text
from minutebars.llm.text_joins import split_by_bloom_filter
from minutebars.llm.text_statistics import STATISTICS, compute_text_statistics
from minutebars.sources.scratch import materialize

KEEP_THRESHOLD = 0.3

_NUM_FOLDS = 4
_ROWS_PER_PARTITION = 50_000
# Floor on the standard deviation, so scaling does not inflate near-constant statistics.
_MIN_STDDEV = 0.02
# Clip outliers to this z-score so they stay similar to their nearest training examples.
_MAX_Z_SCORE = 4.0


class RandomFourierFeatures(NamedTuple):
    """Random features whose inner products approximate a Gaussian kernel on standardized rows."""

    center: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @property
    def width(self) -> int:
        """The number of features, including the intercept."""
        return len(self.phases) + 1

    def apply(self, statistics: np.ndarray) -> np.ndarray:
        """Return the features of each row, with a constant 1 appended for the intercept."""
        z_scores = np.clip(
            (statistics - self.center) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        features = np.cos(z_scores @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack((features, np.ones(len(features))))


class QualityModel(NamedTuple):
    """A fitted quality classifier that takes only the text as input."""

    features: RandomFourierFeatures
    weights: np.ndarray
    calibration: CalibrationCurve

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality. Nulls are scored as empty strings."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            raw_scores = (
                self.features.apply(compute_text_statistics(texts)) @ self.weights
            )
            return pa.array(self.calibration.apply(raw_scores))

        return quality_score(text)


def _build_training_examples(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return ``statistics``, ``label`` and ``fold`` for each labelled document.

    Duplicate texts are assigned to the same fold.
    """

    @arrow_udf("array<double>")
    def text_statistics(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(compute_text_statistics(texts))

    labels_df = materialize(aggregate_binary_labels(labels_df), "labels")
    candidates_df = split_by_bloom_filter(
        select_id_and_text(docs_df), labels_df, ["doc_id"]
    ).likely
    fold = pmod(xxhash64("text"), lit(_NUM_FOLDS)).alias("fold")
    stats_df = candidates_df.select(
        "doc_id", text_statistics("text").alias("statistics"), fold
    )
    return materialize(stats_df.join(labels_df, "doc_id").drop("doc_id"), "examples")


def _sample_fourier_features(
    examples_df: DataFrame, count: int, bandwidth: float, seed: int
) -> RandomFourierFeatures:
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    means, stddevs = examples_df.agg(
        array(*(coalesce(avg(column), lit(0.0)) for column in columns)),
        array(*(greatest(stddev_pop(column), lit(_MIN_STDDEV)) for column in columns)),
    ).first()
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(scale=1 / bandwidth, size=(len(columns), count))
    phases = rng.uniform(0, 2 * np.pi, count)
    return RandomFourierFeatures(
        np.array(means), np.array(stddevs), frequencies, phases
    )


def _compute_normal_equations(
    examples_df: DataFrame, features: RandomFourierFeatures
) -> np.ndarray:
    """Return each fold's Gram matrix ``X^T X``, with ``X^T y`` appended as the last column."""
    shape = (_NUM_FOLDS, features.width, features.width + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                (
                    features.apply(list_array_to_matrix(batch["statistics"])),
                    batch["label"],
                )
            )
            for fold in range(_NUM_FOLDS):
                fold_rows = rows[np.asarray(batch["fold"]) == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    num_partitions = max(ceil(examples_df.count() / _ROWS_PER_PARTITION), 1)
    cells = (
        examples_df.repartition(num_partitions)
        .mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    equations = np.zeros(shape)
    equations.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return equations


def _solve_ridge(equations: np.ndarray, reg_param: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + reg_param * np.eye(len(equations)), equations[:, -1]
    )


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    reg_param: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Fit the classifier on ``docs_df`` (doc_id, text) joined to ``labels_df`` (doc_id, label).

    Label 1 is high quality and 0 is low quality. Other labels and null ids are ignored, and
    multiple labels for one document are averaged. Documents are not deduplicated. With no training
    examples, every score is 0.5. ``bandwidth`` is the kernel width in standard deviations of the
    statistics.
    """
    examples_df = _build_training_examples(docs_df, labels_df)
    features = _sample_fourier_features(examples_df, n_features, bandwidth, seed)
    fold_equations = _compute_normal_equations(examples_df, features)
    total_equations = fold_equations.sum(axis=0)
    out_of_fold_weights = np.array(
        [
            _solve_ridge(total_equations - held_out, reg_param)
            for held_out in fold_equations
        ]
    )

    @arrow_udf("double")
    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        feature_matrix = features.apply(list_array_to_matrix(statistics))
        return pa.array(
            np.einsum(
                "ij,ij->i", feature_matrix, out_of_fold_weights[np.asarray(folds)]
            )
        )

    out_of_fold_df = examples_df.select(
        score_out_of_fold("statistics", "fold").alias("raw"), "label"
    )
    return QualityModel(
        features,
        _solve_ridge(total_equations, reg_param),
        fit_isotonic(out_of_fold_df, -0.5, 1.5),
    )


def filter_by_quality_score(
    docs_df: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Filter to rows whose ``text`` scores at least ``threshold``. Requires no shuffle."""
    return docs_df.filter(model.score() >= threshold)
