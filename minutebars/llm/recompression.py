"""Locally consistent parsing by recompression: identical passages get the same interior symbols.

Based on Jeż, "Recompression: A Simple and Powerful Technique for Word Equations" (JACM 2016). Each
round replaces every run of one symbol with a new symbol, then partitions the alphabet into left and
right symbols and replaces every left-right pair. A symbol's id and side are hashes of its content,
so all tasks assign the same ids without a shared dictionary.

Occurrences of a passage may parse differently near its boundaries. Each symbol therefore tracks its
context, the range of words it depends on. Wherever those words recur, so does the symbol. A
window's anchor is the highest-level symbol whose context is contained in the window, so identical
windows are guaranteed to have the same anchor.
"""

from math import log
from typing import NamedTuple

import numpy as np

from minutebars.llm.arrays import mix64, hash_pairs, find_run_offsets, prefix_sums

_LEVEL_BITS = 5


class Symbols(NamedTuple):
    """A parsed sequence: symbol ids (``names``) and each context's first and last word index."""

    names: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def derive(
        self, symbol_ids: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> "Symbols":
        """Create symbols whose contexts span the current symbols ``left_idx`` to ``right_idx``.

        A symbol that depends on an index past either end gets a context that no window contains.
        """
        padded_first = np.concatenate((self.first, [-1]))
        padded_last = np.concatenate((self.last, self.last[-1:] + 1))
        return Symbols(symbol_ids, padded_first[left_idx], padded_last[right_idx])


def compress_runs(symbols: Symbols) -> Symbols:
    """Replace each maximal run with one symbol whose context includes the delimiting neighbors."""
    offsets = find_run_offsets(symbols.names)
    symbol_ids = symbols.names[offsets[:-1]]
    run_lengths = np.diff(offsets)
    run_idx = np.flatnonzero(run_lengths > 1)
    symbol_ids[run_idx] = hash_pairs(symbol_ids[run_idx], run_lengths[run_idx])
    return symbols.derive(symbol_ids, offsets[:-1] - 1, offsets[1:])


def compress_pairs(symbols: Symbols, level: int) -> Symbols:
    """Replace each adjacent left-right pair with one symbol.

    A left symbol's context extends to the next symbol, and a right symbol's to the previous one.
    """
    is_left = mix64(symbols.names + np.uint64(level)).view(np.int64) < 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    starts = np.flatnonzero(~np.roll(is_pair_start, 1))
    symbol_ids = symbols.names[starts]
    pair_idx = np.flatnonzero(is_pair_start[starts])
    symbol_ids[pair_idx] = hash_pairs(
        symbol_ids[pair_idx], symbols.names[starts[pair_idx] + 1]
    )
    right_idx = starts + is_left[starts]
    return symbols.derive(symbol_ids, right_idx - 1, right_idx)


def count_rounds_for_window(window_size: int) -> int:
    """Return the number of rounds after which a typical context covers 3/4 of a window.

    A typical context is 10 * (4/3)^rounds - 9 words long.
    """
    return min(
        max(int(log((0.75 * window_size + 9) / 10, 4 / 3)), 1), 2**_LEVEL_BITS - 1
    )


def compute_window_anchors(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the anchor of each sliding window of ``window_size`` words, indexed by start position.

    An anchor stores its level in the high bits and a hash of its symbol id and context in the low
    bits, so the maximum anchor has the highest level.
    """
    num_windows = len(hashes) - window_size + 1
    if num_windows <= 0:
        return np.zeros(0, np.uint64)
    hash_sums = prefix_sums(hashes)
    floor_log2 = np.array(
        [0, *(size.bit_length() - 1 for size in range(1, window_size + 1))]
    )
    # sparse_table[scale, start] is a candidate anchor for the 2^scale windows beginning at start.
    sparse_table = np.zeros((window_size.bit_length(), num_windows), np.uint64)
    # Fall back to word hashes, the only symbols guaranteed to be stable inside a long run.
    sparse_table[0] = hashes[:num_windows] >> _LEVEL_BITS

    positions = np.arange(len(hashes))
    symbols = Symbols(hashes, positions, positions)
    for level in range(1, count_rounds_for_window(window_size) + 1):
        symbols = compress_pairs(compress_runs(symbols), level)
        range_start = np.maximum(symbols.last - window_size + 1, 0)
        range_stop = np.minimum(symbols.first + 1, num_windows)
        valid_idx = np.flatnonzero(range_start < range_stop)
        symbol_ids, first, last, range_start, range_stop = (
            column[valid_idx] for column in (*symbols, range_start, range_stop)
        )
        anchors = (
            hash_pairs(symbol_ids, hash_sums[last + 1] - hash_sums[first])
            >> _LEVEL_BITS
        )
        anchors |= np.uint64(level << (64 - _LEVEL_BITS))
        scale = floor_log2[range_stop - range_start]
        for start in (range_start, range_stop - (1 << scale)):
            np.maximum.at(
                sparse_table.reshape(-1), scale * num_windows + start, anchors
            )

    for scale in range(len(sparse_table) - 1, 0, -1):
        parent_row = sparse_table[scale]
        child_row = sparse_table[scale - 1]
        half_span = 1 << (scale - 1)
        np.maximum(child_row, parent_row, out=child_row)
        np.maximum(
            child_row[half_span:], parent_row[:-half_span], out=child_row[half_span:]
        )
    return sparse_table[0]
