"""Exact substring deduplication: keep only the first occurrence of each long passage in a corpus.

1. Recompression assigns each word window an anchor symbol shared by identical windows. Adjacent
   windows usually have the same anchor, so far fewer anchors than words are shuffled.
2. Windows with a repeated anchor are verified by fingerprinting their full content. A window is a
   duplicate if it matches an earlier one.
3. Words covered by duplicate windows are removed from their texts.

Between steps, a document's windows are stored as spans: a start and a stop packed into one integer.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    octet_length,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from minutebars.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    counts_to_group_ids,
    hash_pairs,
    concat_ranges,
    find_run_offsets,
    iter_bounded_batches,
    sum_by_group,
)
from minutebars.llm.frames import sum_as_int
from minutebars.llm.postings import (
    Postings,
    Shard,
    pack_by_shard,
    match_postings,
    estimate_shard_count,
    unpack_shard,
)
from minutebars.llm.recompression import compute_window_anchors
from minutebars.llm.text_joins import join_texts
from minutebars.llm.words import scan_words, window_hashes
from minutebars.sources.scratch import materialize

# Identifies and orders documents in the corpus. The variant is 0 unless different texts share an id.
_DOCUMENT_KEYS = ["place", "variant"]
_SPANS_SCHEMA = "place long, variant long, spans array<long>"
_SPAN_START_SHIFT = 32
_SPAN_STOP_MASK = (1 << _SPAN_START_SHIFT) - 1

# Rough ratios for shard sizing, used to estimate words from bytes and anchors from windows.
_BYTES_PER_WORD = 6
_ANCHORS_PER_WINDOW_LENGTH = 5


def _with_document_keys(docs: DataFrame) -> DataFrame:
    """Return each row's document keys and ``text``, with the other columns nested in ``rest``."""
    null_id_sentinel = lit(np.iinfo(np.int64).max)
    keyed_df = docs.select(
        coalesce(col("doc_id").cast("long"), null_id_sentinel).alias("place"),
        col("text").cast("string").alias("text"),
        struct(*(col(f"`{name}`") for name in docs.columns if name != "text")).alias(
            "rest"
        ),
    )
    text_hash = xxhash64("text")
    ids_df = keyed_df.groupBy("place").agg(
        (F.min(text_hash) != F.max(text_hash)).alias("clashes")
    )
    flagged_df = join_texts(
        keyed_df,
        materialize(ids_df.filter("clashes"), "clashing-ids"),
        ["place"],
        "left",
    )
    variant = when(col("clashes"), text_hash).otherwise(0).alias("variant")
    return flagged_df.select("place", variant, "text", "rest")


def _merge_spans(
    group_ids: np.ndarray, spans: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each group. Return sorted group ids and spans."""
    starts = np.sort(group_ids << _SPAN_START_SHIFT | spans >> _SPAN_START_SHIFT)
    stops = np.sort(group_ids << _SPAN_START_SHIFT | spans & _SPAN_STOP_MASK)
    is_new_span = np.ones(len(spans), bool)
    is_new_span[1:] = starts[1:] > stops[:-1]
    starts = starts[is_new_span]
    stops = stops[np.roll(is_new_span, -1)]
    return (
        starts >> _SPAN_START_SHIFT,
        (starts & _SPAN_STOP_MASK) << _SPAN_START_SHIFT | stops & _SPAN_STOP_MASK,
    )


def _flatten_spans(span_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of row indices and spans."""
    counts = np.asarray(pc.list_value_length(span_lists).fill_null(0))
    return counts_to_group_ids(counts), np.asarray(pc.list_flatten(span_lists))


def _merge_spans_by_document(
    place: np.ndarray, variant: np.ndarray, spans: np.ndarray
) -> list[np.ndarray]:
    """Group spans by document and merge them, returning the same three columns."""
    order = np.lexsort((variant, place))
    offsets = find_run_offsets(place[order], variant[order])
    doc_indices, merged_spans = _merge_spans(
        counts_to_group_ids(np.diff(offsets)), spans[order]
    )
    first_rows = order[offsets[doc_indices]]
    return [place[first_rows], variant[first_rows], merged_spans]


def _collect_span_lists(bundles: pa.Table) -> pa.Table:
    place, variant, spans = _merge_spans_by_document(*unpack_shard(bundles))
    offsets = find_run_offsets(place, variant)
    columns = [
        place[offsets[:-1]],
        variant[offsets[:-1]],
        to_list_array(spans, offsets),
    ]
    return pa.table(columns, names=[*_DOCUMENT_KEYS, "spans"])


def _find_duplicate_spans(
    df: DataFrame,
    build_postings: Callable[[pa.RecordBatch], Postings],
    expected_postings: float,
    only_repeats: bool,
) -> DataFrame:
    """Return the merged ``spans`` of matching postings per document.

    With ``only_repeats``, first occurrences are excluded.
    """
    n_shards = estimate_shard_count(expected_postings)

    def partition_by_document(shard: Shard) -> pa.Table:
        selection = shard.is_repeat if only_repeats else slice(None)
        place, variant, spans = _merge_spans_by_document(
            *(column[selection] for column in shard.owner)
        )
        bundles = pack_by_shard(
            hash_pairs(variant, place), n_shards, (place, variant, spans)
        )
        return pa.table(bundles, names=["home", *_DOCUMENT_KEYS, "span"])

    schema = "home long, place array<long>, variant array<long>, span array<long>"
    owner_cols = [*_DOCUMENT_KEYS, "span"]
    matches_df = match_postings(
        df,
        build_postings,
        partition_by_document,
        schema,
        owner=owner_cols,
        expected=expected_postings,
    )
    return materialize(
        matches_df.groupBy("home").applyInArrow(_collect_span_lists, _SPANS_SCHEMA),
        "spans",
    )


def _join_spans(texts_df: DataFrame, spans_df: DataFrame, how: str) -> DataFrame:
    return join_texts(texts_df, spans_df, _DOCUMENT_KEYS, how, 8 * size("spans") + 16)


def _build_owner_columns(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray | int,
) -> list[np.ndarray]:
    """Build the document key and span columns for postings covering ``counts`` windows from ``starts``."""
    return [
        *(np.asarray(batch[name])[rows] for name in _DOCUMENT_KEYS),
        starts << _SPAN_START_SHIFT | starts + counts,
    ]


def _find_candidate_windows(texts_df: DataFrame, window: int) -> DataFrame:
    """Find windows whose anchor occurs more than once."""

    def build_postings(batch: pa.RecordBatch) -> Postings:
        words = scan_words(batch["text"])
        starts, counts = words.windows(window)
        anchors = compute_window_anchors(words.hashes, window)[starts]
        rows = counts_to_group_ids(counts)
        offsets = find_run_offsets(anchors, rows)
        # Split runs that contain identical windows, since a single posting would hide the duplicates.
        run_ids = counts_to_group_ids(np.diff(offsets)).view(np.uint64)
        fingerprints = window_hashes(words.hashes, window)[starts] + run_ids
        sorted_hashes = np.sort(fingerprints)
        is_repeated = pc.is_in(
            fingerprints,
            pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
        )
        offsets = find_run_offsets(run_ids, np.cumsum(np.asarray(is_repeated)))
        run_starts = offsets[:-1]
        rows, keys = rows[run_starts], anchors[run_starts]
        span_starts = starts[run_starts] - words.offsets[rows]
        return Postings(
            keys, keys, _build_owner_columns(batch, rows, span_starts, np.diff(offsets))
        )

    n_words = sum_as_int(texts_df, octet_length("text")) / _BYTES_PER_WORD
    expected_postings = n_words * min(_ANCHORS_PER_WINDOW_LENGTH / window, 1)
    return _find_duplicate_spans(
        texts_df, build_postings, expected_postings, only_repeats=False
    )


def _find_duplicate_windows(texts_df: DataFrame, window: int) -> DataFrame:
    """Find windows that duplicate an earlier window."""

    def build_postings(batch: pa.RecordBatch) -> Postings:
        words = scan_words(batch["text"])
        rows, spans = _flatten_spans(batch["spans"])
        counts = (spans & _SPAN_STOP_MASK) - (spans >> _SPAN_START_SHIFT)
        rows = np.repeat(rows, counts)
        starts = concat_ranges(spans >> _SPAN_START_SHIFT, counts)
        positions = words.offsets[rows] + starts
        shard_key, match_key = (
            window_hashes(words.hashes, window, seed)[positions] for seed in (0, 1)
        )
        return Postings(
            shard_key, match_key, _build_owner_columns(batch, rows, starts, 1)
        )

    def add_span_length(acc: Column, span: Column) -> Column:
        return (
            acc + span.bitwiseAND(_SPAN_STOP_MASK) - shiftright(span, _SPAN_START_SHIFT)
        )

    candidates_df = _find_candidate_windows(texts_df, window)
    n_postings = sum_as_int(
        candidates_df, aggregate("spans", lit(0).cast("long"), add_span_length)
    )
    return _find_duplicate_spans(
        _join_spans(texts_df, candidates_df, "inner"),
        build_postings,
        n_postings,
        only_repeats=True,
    )


def _remove_duplicate_spans(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Remove passages covered by duplicate windows, including their trailing whitespace."""
    words = scan_words(batch["text"])
    rows, spans = _flatten_spans(batch["spans"])
    rows, spans = _merge_spans(rows, spans + window - 1)
    start_word = words.offsets[rows] + (spans >> _SPAN_START_SHIFT)
    end_word = words.offsets[rows] + (spans & _SPAN_STOP_MASK)
    text_ends = words.byte_offsets[1:] - 1
    cut_starts = words.starts[start_word]
    cut_stops = np.minimum(
        np.append(words.starts, len(words.data))[end_word], text_ends[rows]
    )

    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    for low, high in pairwise(find_run_offsets(rows).tolist()):
        row = rows[low]
        starts = [words.byte_offsets[row], *cut_stops[low:high]]
        stops = [*cut_starts[low:high], text_ends[row]]
        texts[row] = b"".join(
            words.data[start:stop] for start, stop in zip(starts, stops)
        )
    n_removed = sum_by_group(
        end_word - start_word,
        counts_to_offsets(np.bincount(rows, minlength=len(batch))),
    )
    columns = [
        batch["rest"],
        pa.array(texts, batch["text"].type),
        words.counts,
        n_removed,
    ]
    return pa.record_batch(columns, names=["rest", "text", "n_words", "n_removed"])


def _deduplicate_substrings(docs: DataFrame, window: int) -> DataFrame:
    """Return ``rest``, the deduplicated ``text``, ``n_words`` and ``n_removed`` for each row."""
    if window < 1:
        raise ValueError("the window must hold at least one word")

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_duplicate_spans(batch, window)
            for batch in iter_bounded_batches(batches)
        )

    keyed_df = _with_document_keys(docs)
    duplicates_df = _find_duplicate_windows(
        keyed_df.select(*_DOCUMENT_KEYS, "text"), window
    )
    result_fields = StructType.fromDDL("text string, n_words long, n_removed long")
    schema = StructType([keyed_df.schema["rest"], *result_fields])
    return (
        _join_spans(keyed_df, duplicates_df, "left")
        .drop(*_DOCUMENT_KEYS)
        .mapInArrow(deduplicate_batches, schema)
    )


def remove_duplicate_substrings(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove duplicate passages from ``docs`` (doc_id, text).

    Returns one row per input row: doc_id, deduplicated text, ``n_words`` and ``n_removed``.

    A word is removed if it is part of ``window`` consecutive words that also start earlier in the
    input, either in a document with a lower id or in the same document. The remaining text and
    whitespace are preserved, and null text stays null. Rows with the same id and text count as one
    document and get the same result. Null ids sort last, and different texts that share an id are
    ordered by hash.
    """
    deduplicated_df = _deduplicate_substrings(docs.select("doc_id", "text"), window)
    return deduplicated_df.select("rest.doc_id", "text", "n_words", "n_removed")


def apply_substring_dedup(docs: DataFrame, window: int = 20) -> DataFrame:
    """Deduplicate as in ``remove_duplicate_substrings``, keeping all columns and dropping emptied rows."""
    deduplicated_df = _deduplicate_substrings(docs, window).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduplicated_df.select(
        *(
            name if name == "text" else col("rest")[name].alias(name)
            for name in docs.columns
        )
    )
