"""NumPy kernels that run inside Spark tasks on batches of bounded size."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with task closures so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A variance this small relative to the sum of squares is unreliable (catastrophic cancellation).
_CANCELLATION_TOLERANCE = 1e-6


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each element in the flattened lists."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def sigma_clip_lists(
    lists: pa.ListArray, num_sigmas: float, tolerance: float
) -> pa.StructArray:
    """Iteratively sigma-clip each list. All lists must be non-empty.

    Returns each list's minimum and maximum retained values, iteration count and final mean.
    """
    values = lists.flatten().to_numpy()
    parent_indices = _list_parent_indices(lists)
    iterations = np.zeros(len(lists), dtype=np.int32)
    while True:
        counts = np.bincount(parent_indices)
        means = np.bincount(parent_indices, values) / counts
        deviations = np.abs(values - means[parent_indices])
        thresholds = (
            num_sigmas * np.sqrt(np.bincount(parent_indices, deviations**2) / counts)
            + tolerance
        )
        is_outlier = deviations > thresholds[parent_indices]
        if not is_outlier.any():
            break
        iterations[np.unique(parent_indices[is_outlier])] += 1
        values = values[~is_outlier]
        parent_indices = parent_indices[~is_outlier]
    offsets = np.cumsum(counts) - counts
    return pa.StructArray.from_arrays(
        [
            np.minimum.reduceat(values, offsets),
            np.maximum.reduceat(values, offsets),
            iterations,
            means,
        ],
        names=["low", "high", "rounds", "avg_close"],
    )


def to_dense_matrix(
    labels: pa.ListArray, values: pa.ListArray, columns: np.ndarray
) -> np.ndarray:
    """Convert sparse rows to a dense matrix over the sorted ``columns``. Missing values are NaN."""
    matrix = np.full((len(labels), len(columns)), np.nan)
    col_indices = np.searchsorted(columns, labels.flatten().to_numpy())
    matrix[_list_parent_indices(labels), col_indices] = values.flatten().to_numpy()
    return matrix


def _stable_correlation(x: np.ndarray, y: np.ndarray) -> float:
    overlap_mask = ~(np.isnan(x) | np.isnan(y))
    x, y = x[overlap_mask], y[overlap_mask]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan


def correlate_rows(
    left: np.ndarray, right: np.ndarray, min_overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the pairwise-complete Pearson correlation of each left row with each right row.

    Returns the correlations and the counts of overlapping observations. A correlation is NaN if
    fewer than ``min_overlap`` observations overlap or if either row is constant over the overlap.
    """
    mask_x = (~np.isnan(left)).astype(float)
    mask_y = (~np.isnan(right)).astype(float)
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    overlap = mask_x @ mask_y.T
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    scaled_sum_sq_x = overlap * (x**2 @ mask_y.T)
    scaled_sum_sq_y = overlap * (mask_x @ (y**2).T)
    scaled_var_x = scaled_sum_sq_x - sum_x**2
    scaled_var_y = scaled_sum_sq_y - sum_y**2

    is_eligible = (
        (overlap >= min_overlap) & (scaled_sum_sq_x > 0) & (scaled_sum_sq_y > 0)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        one_pass_corr = (overlap * (x @ y.T) - sum_x * sum_y) / np.sqrt(
            scaled_var_x * scaled_var_y
        )
    correlation = np.where(is_eligible, np.clip(one_pass_corr, -1, 1), np.nan)
    is_unstable = (scaled_var_x <= _CANCELLATION_TOLERANCE * scaled_sum_sq_x) | (
        scaled_var_y <= _CANCELLATION_TOLERANCE * scaled_sum_sq_y
    )
    for row, column in np.argwhere(is_eligible & is_unstable):
        correlation[row, column] = _stable_correlation(left[row], right[column])
    return correlation, overlap.astype(np.int64)


def top_k_per_row(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's ``k`` largest entries.

    Ties are broken by the lowest column index.
    """
    remaining = np.where(np.isnan(matrix), -np.inf, matrix).copy(order="C")
    row_indices = np.arange(len(remaining))
    top_indices = [np.empty((2, 0), dtype=int)]
    for _ in range(min(k, remaining.shape[1])):
        col_indices = remaining.argmax(axis=1)
        top_indices.append(
            np.stack([row_indices, col_indices])[
                :, remaining[row_indices, col_indices] > -np.inf
            ]
        )
        remaining[row_indices, col_indices] = -np.inf
    return tuple(np.hstack(top_indices))


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node ID in its connected component.

    Node IDs run from 0 to ``num_nodes - 1``. ``src`` and ``dst`` define the undirected edges.
    """
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        edge_roots = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, edge_roots[1], edge_roots[0])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
