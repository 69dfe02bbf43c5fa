"""Ragged array, hashing and batching utilities for executor-side code."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of about this size to keep temporary arrays in the CPU cache.
_MAX_SLICE_BYTES = 1 << 19


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of 64-bit integers. ``left`` must already be hashed."""
    return mix64(left.view(np.uint64) * 0x9E3779B97F4A7C15 + right.view(np.uint64))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to the group index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums followed by the total. Sums of hashes wrap on overflow."""
    sums = np.cumsum(values)
    return np.concatenate((np.zeros(1, sums.dtype), sums))


def sum_by_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each group. Empty groups sum to 0."""
    return np.diff(prefix_sums(values)[offsets])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sort_within_groups(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a copy of ``values`` sorted within each group."""
    sorted_values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        sorted_values[start:stop].sort()
    return sorted_values


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and group offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a float64 matrix, one row per list."""
    return np.asarray(pc.list_flatten(list_array), np.float64).reshape(
        len(list_array), -1
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array, one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def iter_text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    """Iterate over consecutive row slices of bounded byte size, without splitting any text."""
    byte_sizes = np.asarray(pc.binary_length(texts).fill_null(0)) + 1
    bounds = find_run_offsets(counts_to_offsets(byte_sizes)[:-1] // _MAX_SLICE_BYTES)
    return (slice(start, stop) for start, stop in pairwise(bounds.tolist()))


def _release_freed_memory() -> None:
    """Release unused memory from Arrow's memory pool and glibc malloc (used by NumPy) to the OS.

    Spark reuses Python workers across different kinds of tasks. One allocator cannot reuse memory
    freed by another, so the worker's footprint would otherwise grow to the sum of their peaks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))


def iter_bounded_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows in batches bounded by the byte size of the ``text`` column.

    First releases any memory freed by earlier tasks on the same worker.
    """
    _release_freed_memory()
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield batch[row_slice]
