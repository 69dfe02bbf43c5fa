"""Word shingling and exact Jaccard comparison of a bounded number of shingle sets."""

import string
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from minutebars.llm.arrays import (
    counts_to_offsets,
    counts_to_group_ids,
    hash_pairs,
    concat_ranges,
    find_run_offsets,
    sort_within_groups,
    sum_by_group,
    iter_text_slices,
)
from minutebars.llm.words import scan_words, window_hashes

_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
# Size ratio of a fine sketch to a coarse one. A coarse sketch has about two bits per element.
_SKETCH_FOLDS = 16


class ShingleSets(NamedTuple):
    """Sorted sets of 64-bit shingle hashes, concatenated into one flat array."""

    hashes: np.ndarray
    sizes: np.ndarray


def _shingle_slice(texts: pa.Array, shingle_size: int) -> ShingleSets:
    words = scan_words(texts, _LOWERCASE_TABLE)
    starts, counts = words.windows(shingle_size)
    is_short = (words.counts > 0) & (counts == 0)
    short_lengths = words.counts[is_short]
    positional_hashes = hash_pairs(
        words.hashes[concat_ranges(words.offsets[:-1][is_short], short_lengths)],
        concat_ranges(0, short_lengths),
    )
    hashes = np.insert(
        window_hashes(words.hashes, shingle_size)[starts],
        counts_to_offsets(counts)[:-1][is_short],
        sum_by_group(positional_hashes, counts_to_offsets(short_lengths)),
    )
    offsets = counts_to_offsets(counts + is_short)
    hashes = sort_within_groups(hashes, offsets)
    run_offsets = find_run_offsets(hashes, counts_to_group_ids(counts + is_short))
    return ShingleSets(
        hashes[run_offsets[:-1]], np.diff(np.searchsorted(run_offsets, offsets))
    )


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> ShingleSets:
    """Return each text's distinct shingles of ``shingle_size`` words, after ASCII lowercasing.

    Requires at least one text. A text with fewer than ``shingle_size`` words produces a single
    shingle, and a text with no words produces none.
    """
    chunks = [
        _shingle_slice(texts[row_slice], shingle_size)
        for row_slice in iter_text_slices(texts)
    ]
    return ShingleSets(*map(np.concatenate, zip(*chunks)))


def max_symmetric_difference(
    sizes: np.ndarray, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the largest symmetric difference at which two sets meet the Jaccard threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        (sizes + other_sizes) * (denominator - numerator) // (denominator + numerator)
    )


def _build_parity_sketches(sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
    """Build a coarse and a fine bit sketch per set, where each element flips the bit it hashes to.

    The Hamming distance between two sketches is a lower bound on the symmetric difference size.
    """
    sketch_width = (int(sets.sizes.mean()) // 32 + 1) * _SKETCH_FOLDS
    sketches = np.zeros(len(sets.sizes) * sketch_width, np.uint64)
    flat_idx = counts_to_group_ids(sets.sizes) * sketch_width + (
        (sets.hashes >> 6) % sketch_width
    ).view(np.int64)
    np.bitwise_xor.at(sketches, flat_idx, np.uint64(1) << (sets.hashes & 63))
    folds = sketches.reshape(len(sets.sizes), _SKETCH_FOLDS, -1)
    return np.bitwise_xor.reduce(folds, axis=1), sketches.reshape(-1, sketch_width)


def merge_similar_groups(
    sets: ShingleSets, group_ids: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Merge the groups of similar sets and return the minimum group id in each set's component.

    Already connected sets are not compared, so each near-duplicate costs one comparison. Coarse
    sketches prune clearly dissimilar pairs, and fine sketches prune those just below the threshold.
    """
    hashes_by_set = np.split(sets.hashes, counts_to_offsets(sets.sizes)[1:-1])
    sketches = _build_parity_sketches(sets)
    component_ids = group_ids.copy()
    for i, hashes in enumerate(hashes_by_set[:-1]):
        candidates = i + 1 + np.flatnonzero(component_ids[i + 1 :] != component_ids[i])
        if not len(candidates):
            continue
        max_diffs = max_symmetric_difference(
            sets.sizes[candidates], sets.sizes[i], threshold
        )
        for sketch in sketches:
            within_bound = (
                np.bitwise_count(sketch[candidates] ^ sketch[i]).sum(axis=1)
                <= max_diffs
            )
            candidates = candidates[within_bound]
            max_diffs = max_diffs[within_bound]
        for j, max_diff in zip(candidates.tolist(), max_diffs.tolist()):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            if (
                min_id != max_id
                and len(np.setxor1d(hashes, hashes_by_set[j], assume_unique=True))
                <= max_diff
            ):
                component_ids[component_ids == max_id] = min_id
    return component_ids
