"""BPE encoding and decoding, with a chunk cache so that repeated text is encoded only once.

Content-defined chunking with a rolling hash picks boundaries that depend only on nearby characters,
so a passage yields the same chunks wherever it appears. Duplicate chunks are encoded from one source
document and joined to every document that contains them. A boundary may fall inside a word, so a
growing window around it is re-encoded until the result matches the token ids on both sides.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    collect_list,
    collect_set,
    count,
    size,
    struct,
    xxhash64,
)

from minutebars.llm.arrays import (
    to_list_array,
    mix64,
    counts_to_offsets,
    iter_bounded_batches,
)
from minutebars.llm.frames import select_id_and_text
from minutebars.llm.text_joins import bloom_filter_join, join_texts
from minutebars.llm.tokenizer import ID_TYPE, WORD_END, SharedEncoder
from minutebars.operators.skew import join_skewed
from minutebars.sources.scratch import materialize

_ROLLING_WINDOW = 31
_BYTE_HASH_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
# Number of characters on each side of a chunk boundary considered in the first re-encoding attempt.
_INITIAL_BOUNDARY_WINDOW = 16

# A chunk's start and stop offsets in its text, and its 128-bit digest.
Chunk = tuple[int, int, bytes]


def find_chunks(texts: list[str], mean_length: int) -> list[list[Chunk]]:
    """Return each text's cacheable chunks: those that are long enough and contain a word end."""
    concatenated = "".join(texts)
    offsets = counts_to_offsets(np.array([len(text) for text in texts], np.int64))
    low_bytes = np.frombuffer(concatenated.encode("utf-32-le"), np.uint8)[::4]
    prefix_sums = np.cumsum(_BYTE_HASH_TABLE.take(low_bytes), dtype=np.uint32)
    rolling_hashes = prefix_sums[_ROLLING_WINDOW:] - prefix_sums[:-_ROLLING_WINDOW]
    boundaries = np.flatnonzero(rolling_hashes < 2**32 // mean_length) + _ROLLING_WINDOW
    has_full_window = (
        boundaries - offsets[np.searchsorted(offsets, boundaries, "right") - 1]
        >= _ROLLING_WINDOW
    )
    boundaries = np.union1d(boundaries[has_full_window], offsets)
    is_long_enough = np.diff(boundaries) >= mean_length // 4
    starts = boundaries[:-1][is_long_enough]
    stops = boundaries[1:][is_long_enough]
    rows = np.searchsorted(offsets, starts, "right") - 1

    chunks: list[list[Chunk]] = [[] for _ in texts]
    spans = np.column_stack((rows, starts - offsets[rows], stops - offsets[rows]))
    for row, start, stop in spans.tolist():
        if WORD_END.search(chunk := texts[row][start:stop]):
            chunks[row].append((start, stop, xxhash.xxh3_128_digest(chunk.encode())))
    return chunks


def _append_token_ids(
    ids: bytearray,
    text: str,
    start: int,
    stop: int,
    new_ids: bytes,
    encode: Callable[[str], bytes],
) -> None:
    """Append the ids of ``text[start:stop]`` to those of ``text[:start]``, re-encoding the boundary."""
    window_size = _INITIAL_BOUNDARY_WINDOW
    id_size = ID_TYPE.itemsize
    while True:
        left_word_end = WORD_END.search(text, max(start - window_size, 0), start)
        right_word_end = WORD_END.search(text, start + window_size // 2, stop)
        if left_word_end or window_size >= start:
            low = 0 if window_size >= start else left_word_end.start()
            high = right_word_end.start() if right_word_end else stop
            left_ids, right_ids, window_ids = map(
                encode, (text[low:start], text[start:high], text[low:high])
            )
            left_matches = low == 0 or (
                ids.endswith(left_ids) and window_ids[:id_size] == left_ids[:id_size]
            )
            right_matches = not right_word_end or (
                new_ids.startswith(right_ids)
                and window_ids[-id_size:] == right_ids[-id_size:]
            )
            if left_matches and right_matches:
                ids[len(ids) - len(left_ids) :] = window_ids + new_ids[len(right_ids) :]
                return
        window_size *= 2


def encode_with_cached_chunks(
    text: str,
    chunks: Iterable[Chunk],
    cache: Mapping[bytes, bytes],
    encode: Callable[[str], bytes],
) -> bytes:
    """Encode ``text`` to packed token ids, reusing the ids of any chunks found in ``cache``."""
    ids, offset = bytearray(), 0
    cache_hits = [
        (start, stop, cache[digest])
        for start, stop, digest in chunks
        if digest in cache
    ]
    for start, stop, cached_ids in [*cache_hits, (len(text), len(text), b"")]:
        for low, high, new_ids in (
            (offset, start, encode(text[offset:start])),
            (start, stop, cached_ids),
        ):
            if 0 < low < high:
                _append_token_ids(ids, text, low, high, new_ids, encode)
            elif low < high:
                ids += new_ids
        offset = stop
    return bytes(ids)


def _build_chunk_cache(
    texts_df: DataFrame, encoder: SharedEncoder, mean_length: int
) -> DataFrame:
    """Return, per text ``key``, the ``chunks`` (digest, ids) that are repeated in the corpus."""

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            chunks_per_text = find_chunks(batch["text"].to_pylist(), mean_length)
            keys = np.repeat(batch["key"], [len(chunks) for chunks in chunks_per_text])
            digests = pa.array(
                [chunk[2] for chunks in chunks_per_text for chunk in chunks],
                pa.binary(),
            )
            yield pa.record_batch({"key": keys, "digest": digests})

    def encode_duplicate_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = encoder.get().encode
        for batch in iter_bounded_batches(batches):
            texts, target_digests = batch["text"].to_pylist(), set(
                batch["wanted"].flatten().to_pylist()
            )
            ids_by_digest = {
                digest: encode(text[start:stop])
                for text, chunks in zip(texts, find_chunks(texts, mean_length))
                for start, stop, digest in chunks
                if digest in target_digests
            }
            columns = [
                pa.array(list(values), pa.binary())
                for values in (ids_by_digest, ids_by_digest.values())
            ]
            yield pa.record_batch(columns, names=["digest", "ids"])

    digests_df = texts_df.select("key", "text").mapInArrow(
        hash_chunks, "key long, digest binary"
    )
    chunks_df = materialize(digests_df, "chunks")
    counts_df = chunks_df.groupBy("digest").agg(
        F.min("key").alias("key"), count("*").alias("uses")
    )
    duplicates_df = (
        counts_df.filter("uses > 1")
        .groupBy("key")
        .agg(collect_list("digest").alias("wanted"))
    )
    duplicates_df = materialize(duplicates_df, "shared-chunks")
    source_texts_df = join_texts(
        texts_df, duplicates_df, ["key"], payload_bytes=24 * size("wanted")
    )
    encoded_df = source_texts_df.mapInArrow(
        encode_duplicate_chunks, "digest binary, ids binary"
    ).distinct()
    occurrences_df = join_skewed(chunks_df, encoded_df, ["digest"])
    return occurrences_df.groupBy("key").agg(
        collect_set(struct("digest", "ids")).alias("chunks")
    )


def encode_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    chunk_length: int = 1024,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row of ``docs_df`` (doc_id, text), returning ``doc_id`` and token ``ids``.

    The ids match the ``tokenizers`` library without added special tokens, truncation or padding.
    Null text is treated as empty; duplicate rows and null document ids are preserved. If ``decoded``
    is true, a column of that name holds the decoded text. ``chunk_length`` is the mean chunk size in
    characters and does not affect the result.
    """
    encoder = SharedEncoder(docs_df.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_encoder = encoder.get()
        for batch in iter_bounded_batches(batches):
            texts = batch["text"].to_pylist()
            entries = batch["chunks"].flatten()
            cache = dict(
                zip(
                    entries.field("digest").to_pylist(),
                    entries.field("ids").to_pylist(),
                )
            )
            chunks_per_text = (
                find_chunks(texts, chunk_length) if cache else [[]] * len(texts)
            )
            ids = [
                np.frombuffer(
                    encode_with_cached_chunks(
                        text, chunks, cache, local_encoder.encode
                    ),
                    "<i4",
                )
                for text, chunks in zip(texts, chunks_per_text)
            ]
            id_lists = to_list_array(
                np.concatenate(ids),
                counts_to_offsets([len(token_ids) for token_ids in ids]),
            )
            extra_columns = (
                {"decoded": pa.array(map(local_encoder.decode, ids), pa.string())}
                if decoded
                else {}
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": id_lists, **extra_columns}
            )

    texts_df = select_id_and_text(docs_df).withColumn("key", xxhash64("doc_id", "text"))
    cache_df = materialize(
        _build_chunk_cache(texts_df, encoder, chunk_length), "chunk-ids"
    )
    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    return bloom_filter_join(texts_df, cache_df, ["key"], "left").mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode rows of (doc_id, ids) to ``doc_id`` and ``text``, preserving special tokens and nulls."""
    encoder = SharedEncoder(encoded_df.sparkSession, tokenizer_path)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        local_encoder = encoder.get()
        texts = (
            local_encoder.decode(np.asarray(ids.values)) if ids.is_valid else None
            for ids in id_lists
        )
        return pa.array(texts, pa.string())

    return encoded_df.select("doc_id", decode(array_compact("ids")).alias("text"))
