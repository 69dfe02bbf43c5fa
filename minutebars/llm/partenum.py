"""PartEnum signature generation: any two sufficiently similar sets share at least one signature.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (VLDB 2006). Within a band
of set sizes, a Jaccard threshold allows at most k differing elements. The domain is hashed into
groups of three partitions, and a set has one signature for each pair of partitions in a group: the
hash of its elements in that pair. A single difference leaves one of the group's signatures intact,
so it takes two to change them all. With more than k / 2 groups, similar sets must share a signature.

A few extra groups are added for prefix filtering. Every set orders its signatures by descending
element count and keeps the shortest prefix that k differences cannot change entirely. The first
signature that two similar sets share is in both prefixes. This prunes most of the nearly empty
signatures, which unrelated sets would share. Signatures that are common in the corpus, such as
those from boilerplate, are ranked last, so only sets consisting mostly of such content use them.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from minutebars.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    hash_pairs,
    concat_ranges,
    prefix_sums,
)
from minutebars.llm.shingles import ShingleSets, max_symmetric_difference

_PARTITIONS_PER_GROUP = 3
_GROUP_COUNT_FACTOR = 1.25
_MIN_BAND_RATIO = 1.5
_MAX_SET_SIZE = 1 << 32
_FULL = 63

# Size of the common-signature bitmap. A false positive only affects signature ranking.
_BITMAP_BYTES = 1 << 22
_MIN_BATCH_OCCURRENCES = 3


class _EnumeratedSignatures(NamedTuple):
    """All signatures for a batch of sets, generated once per (set, size band) pair."""

    # Per (set, size band): the set index, group count and maximum symmetric difference.
    signer: np.ndarray
    groups: np.ndarray
    differences: np.ndarray
    # Per signature: the hash and element count.
    keys: np.ndarray
    fullness: np.ndarray


def _compute_band_upper_bounds(threshold: Fraction) -> np.ndarray:
    """Return each band's maximum set size. Similar sets fall in the same or adjacent bands."""
    ratio = max(float(threshold) ** -2, _MIN_BAND_RATIO)
    upper_bounds = [4]
    while upper_bounds[-1] * threshold < _MAX_SET_SIZE:
        upper_bounds.append(int(upper_bounds[-1] * ratio) + 1)
    return np.array(upper_bounds)


def _select_prefix_signatures(
    scores: np.ndarray, group_counts: np.ndarray, max_diffs: np.ndarray
) -> np.ndarray:
    """Return the indices of each set's top-scoring signatures.

    Selects enough that ``max_diffs`` differing elements cannot change them all.
    """
    signature_counts = group_counts * _PARTITIONS_PER_GROUP
    sort_keys = (_FULL - np.minimum(scores, _FULL)) << 32 | np.arange(len(scores))
    # Changing a group's first signature costs one difference, and changing its last costs another.
    keys_by_partition = sort_keys.reshape(-1, _PARTITIONS_PER_GROUP).T
    costs = np.zeros(len(sort_keys), np.int8)
    for ufunc in (np.minimum, np.maximum):
        costs[ufunc.reduce(list(keys_by_partition)) & 0xFFFFFFFF] = 1
    order = (
        np.sort(counts_to_group_ids(signature_counts) << 38 | sort_keys) & 0xFFFFFFFF
    )
    prefix_costs = prefix_sums(costs[order])
    return order[
        prefix_costs[:-1]
        <= np.repeat(
            prefix_costs[counts_to_offsets(signature_counts)[:-1]] + max_diffs,
            signature_counts,
        )
    ]


def _leave_one_out_sums(values: np.ndarray) -> np.ndarray:
    """For each partition, sum the values of the other partitions in its group."""
    return (
        np.repeat(
            sum(values.reshape(-1, _PARTITIONS_PER_GROUP).T), _PARTITIONS_PER_GROUP
        )
        - values
    )


def _enumerate_signatures(
    sets: ShingleSets, threshold: Fraction
) -> _EnumeratedSignatures:
    """Enumerate all signatures of each set, before prefix filtering.

    A pair is matched in the band of its larger set, so a set near a band's upper bound also gets
    signatures for the next band. A set too small to match anything but an identical set gets none.
    """
    upper_bounds = _compute_band_upper_bounds(threshold)
    max_match_sizes = sets.sizes * threshold.denominator // threshold.numerator
    first_band = np.searchsorted(upper_bounds, sets.sizes)
    last_band = np.searchsorted(upper_bounds, max_match_sizes)
    may_differ = max_symmetric_difference(sets.sizes, max_match_sizes, threshold) > 0
    band_counts = (last_band - first_band + 1) * may_differ
    set_indices = counts_to_group_ids(band_counts)
    band_ids = concat_ranges(first_band, band_counts)
    sizes = sets.sizes[set_indices]
    band_max = upper_bounds[band_ids]

    group_counts = (
        max_symmetric_difference(band_max, band_max, threshold)
        * (_GROUP_COUNT_FACTOR / 2)
    ).astype(np.int64) + 2
    partition_counts = group_counts * _PARTITIONS_PER_GROUP
    offsets = counts_to_offsets(partition_counts)
    elements = sets.hashes[
        concat_ranges(counts_to_offsets(sets.sizes)[set_indices], sizes)
    ]
    partition_ids = (elements >> 33).view(np.int64) * np.repeat(
        partition_counts, sizes
    ) >> 31
    flat_indices = np.repeat(offsets[:-1], sizes) + partition_ids
    hash_sums = np.zeros(offsets[-1], np.uint64)
    np.add.at(hash_sums, flat_indices, elements)

    max_diffs = max_symmetric_difference(
        sizes, np.minimum(max_match_sizes[set_indices], band_max), threshold
    )
    element_counts = _leave_one_out_sums(
        np.bincount(flat_indices, minlength=offsets[-1])
    )
    position_hashes = mix64(
        concat_ranges(band_ids << 32, partition_counts).view(np.uint64)
    )
    keys = hash_pairs(position_hashes, _leave_one_out_sums(hash_sums))
    return _EnumeratedSignatures(
        set_indices, group_counts, max_diffs, keys, element_counts
    )


def find_recurring_signatures(sets: ShingleSets, threshold: Fraction) -> np.ndarray:
    """Return signatures seen at least ``_MIN_BATCH_OCCURRENCES`` times before prefix filtering."""
    keys = np.sort(_enumerate_signatures(sets, threshold).keys)
    shifted_keys = keys[_MIN_BATCH_OCCURRENCES - 1 :]
    return np.unique(shifted_keys[shifted_keys == keys[: len(shifted_keys)]])


def _locate_bits(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = keys.view(np.int64)
    return (keys >> 3) & (_BITMAP_BYTES - 1), np.uint8(1) << (keys & 7).astype(np.uint8)


def build_common_bitmap(keys: np.ndarray) -> np.ndarray:
    """Build a fixed-size bitmap that marks the given signatures as common."""
    bitmap = np.zeros(_BITMAP_BYTES, np.uint8)
    np.bitwise_or.at(bitmap, *_locate_bits(keys))
    return bitmap


def generate_signatures(
    sets: ShingleSets, threshold: Fraction, common_bitmap: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix-filtered signatures of ``sets`` and the set index of each.

    ``common_bitmap`` is the output of ``build_common_bitmap``.
    """
    set_indices, group_counts, max_diffs, keys, element_counts = _enumerate_signatures(
        sets, threshold
    )
    byte_indices, bit_masks = _locate_bits(keys)
    selected = _select_prefix_signatures(
        np.where(
            common_bitmap[byte_indices] & bit_masks,
            element_counts > 0,
            2 * element_counts,
        ),
        group_counts,
        max_diffs,
    )
    return (
        keys[selected],
        np.repeat(set_indices, group_counts * _PARTITIONS_PER_GROUP)[selected],
    )
