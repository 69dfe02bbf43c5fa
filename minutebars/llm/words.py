"""Vectorized word splitting and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from minutebars.llm.arrays import (
    mix64,
    counts_to_offsets,
    hash_pairs,
    concat_ranges,
    sum_by_group,
)

# Words are delimited by ASCII whitespace: space and the control characters from tab to carriage return.
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """The words in a batch of texts. ``data`` concatenates the texts, each followed by a line feed."""

    data: np.ndarray
    # Per text: the offsets of its first byte and first word.
    byte_offsets: np.ndarray
    offsets: np.ndarray
    # Per word: its byte range and 64-bit hash.
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every window that fits within one text, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts


def hash_bytes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash byte ranges eight bytes at a time. ``data`` must extend seven bytes past every range."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    block_counts = (stops - starts + 7) >> 3
    positions = np.repeat(starts, block_counts) + 8 * concat_ranges(0, block_counts)
    remaining = np.repeat(stops, block_counts) - positions
    values = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return sum_by_group(
        hash_pairs(mix64(values), remaining), counts_to_offsets(block_counts)
    )


def scan_words(
    texts: pa.Array | pa.ChunkedArray, byte_map: bytes | None = None
) -> Words:
    """Split UTF-8 texts into words after translating bytes with ``byte_map``. Null texts have no words."""
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    byte_offsets = counts_to_offsets(
        np.array([len(text) + 1 for text in encoded], np.int64)
    )
    data = np.frombuffer(b"\n".join([*encoded, b" " * 8]).translate(byte_map), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[0::2].copy()
    stops = boundaries[1::2].copy()
    offsets = np.searchsorted(starts, byte_offsets)
    return Words(
        data, byte_offsets, offsets, starts, stops, hash_bytes(data, starts, stops)
    )


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes. The result is indexed by window start."""
    current_width = 1
    fingerprints = hashes + np.uint64(seed)
    while current_width < width:
        step = min(current_width, width - current_width)
        fingerprints = hash_pairs(fingerprints[:-step], fingerprints[step:])
        current_width += step
    return fingerprints
