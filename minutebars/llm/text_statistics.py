"""Document-level text quality statistics for any language with whitespace-delimited words."""

import string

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
from minutebars.llm.words import Words, scan_words, window_hashes

STATISTICS = (
    "upper_case_share",
    "digit_share",
    "sentence_mark_share",
    "symbol_share",
    "log_words",
    "log_word_length",
    "short_word_share",
    "long_word_share",
    "doubled_word_share",
    "repeated_word_share",
    "repeated_triple_share",
    "log_words_per_line",
    "repeated_line_share",
)

_SENTENCE_MARKS = ".,;:?'\"-()"
_SYMBOLS = "".join(char for char in string.punctuation if char not in _SENTENCE_MARKS)
_CLASSES = (string.ascii_uppercase, string.digits, _SENTENCE_MARKS, _SYMBOLS)
_CLASS_OF_BYTE = bytes(
    next(
        (class_id for class_id, chars in enumerate(_CLASSES, 1) if chr(byte) in chars),
        0,
    )
    for byte in range(256)
)


def _char_class_ratios(words: Words) -> list[np.ndarray]:
    byte_classes = np.frombuffer(
        words.data.tobytes().translate(_CLASS_OF_BYTE), np.uint8
    )
    byte_counts = np.diff(words.byte_offsets)
    return [
        np.diff(
            np.searchsorted(
                np.flatnonzero(byte_classes == class_id), words.byte_offsets
            )
        )
        / byte_counts
        for class_id in range(1, len(_CLASSES) + 1)
    ]


def _consecutive_duplicate_ratio(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's items that duplicate the previous item."""
    run_offsets = np.searchsorted(
        find_run_offsets(hashes, counts_to_group_ids(counts)), counts_to_offsets(counts)
    )
    return (counts - np.diff(run_offsets)) / np.maximum(counts, 1)


def _duplicate_ratio(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's items that duplicate any earlier item."""
    return _consecutive_duplicate_ratio(
        sort_within_groups(hashes, counts_to_offsets(counts)), counts
    )


def _word_statistics(words: Words) -> list[np.ndarray]:
    lengths = words.stops - words.starts
    divisor = np.maximum(words.counts, 1)
    trigram_starts, trigram_counts = words.windows(3)
    return [
        np.log1p(words.counts),
        np.log1p(sum_by_group(lengths, words.offsets) / divisor),
        sum_by_group(lengths <= 3, words.offsets) / divisor,
        sum_by_group(lengths >= 10, words.offsets) / divisor,
        _consecutive_duplicate_ratio(words.hashes, words.counts),
        _duplicate_ratio(words.hashes, words.counts),
        _duplicate_ratio(
            window_hashes(words.hashes, 3)[trigram_starts], trigram_counts
        ),
    ]


def _line_statistics(words: Words) -> list[np.ndarray]:
    line_ends = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    line_offsets = np.union1d([0], line_ends)
    line_hashes = sum_by_group(
        hash_pairs(words.hashes, concat_ranges(0, np.diff(line_offsets))), line_offsets
    )
    line_counts = np.diff(np.searchsorted(line_offsets, words.offsets))
    return [
        np.log1p(words.counts / np.maximum(line_counts, 1)),
        _duplicate_ratio(line_hashes, line_counts),
    ]


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Null or empty texts get all zeros."""
    stats = np.empty((len(texts), len(STATISTICS)))
    for row_slice in iter_text_slices(texts):
        words = scan_words(texts[row_slice])
        stats[row_slice] = np.column_stack(
            [
                *_char_class_ratios(words),
                *_word_statistics(words),
                *_line_statistics(words),
            ]
        )
    return stats
