"""Pack documents into training sequences of several context sizes.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Documents are hash-partitioned into
pools of bounded size, which mixes sources and makes the result independent of input partitioning.
Within each pool:

1. Each document is assigned to the smallest tier (context size) that fits it. Oversized documents
   are first split into full windows of the largest tier.
2. Tiers are packed from largest to smallest, greedily taking the longest piece that still fits.
3. Remaining capacity is filled from smaller tiers, and any final gap by splitting one piece.
4. Sequences with the same tier and similar attention cost form a training step, balanced across
   ranks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from minutebars.llm.arrays import iter_bounded_batches
from minutebars.llm.frames import select_id_and_text, sum_as_int
from minutebars.llm.tokenizer import ID_TYPE, SharedEncoder

_INTEGER_COLUMNS = "doc_id start length doc_tokens sequence_id offset context_size step_id rank".split()
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)

# Sequence and step IDs store the shard number in the high bits and a per-shard counter in the low.
_SHARD_SHIFT = 32
# Per-document memory overhead, so that pools of empty texts are also bounded.
_DOCUMENT_OVERHEAD_BYTES = 100
# Tasks emit pieces in batches of about this size to avoid holding a pool's token IDs twice.
_MAX_BATCH_BYTES = 1 << 19


class Piece(NamedTuple):
    """A contiguous span of token IDs from one document in a pool."""

    length: int
    document: int
    start: int


class _TieredPieceQueue:
    """Queue of unpacked pieces, grouped by tier and sorted by length."""

    def __init__(self, context_sizes: Sequence[int], doc_lengths: Iterable[int]):
        self.sizes = context_sizes
        self.waiting: list[list[Piece]] = [[] for _ in context_sizes]
        for doc_index, length in enumerate(doc_lengths):
            for start in range(0, length, context_sizes[-1]):
                self._route(
                    Piece(min(length - start, context_sizes[-1]), doc_index, start)
                )

    def _route(self, piece: Piece) -> None:
        insort(self.waiting[bisect_left(self.sizes, piece.length)], piece)

    def _take(self, tier: int, capacity: int) -> Piece:
        """Pop the longest piece that fits from this tier or below, or else split the shortest."""
        for pieces in self.waiting[tier::-1]:
            if n_fitting := bisect_left(pieces, (capacity + 1,)):
                return pieces.pop(n_fitting - 1)
        shortest = next(pieces for pieces in self.waiting if pieces).pop(0)
        self._route(
            Piece(
                shortest.length - capacity, shortest.document, shortest.start + capacity
            )
        )
        return shortest._replace(length=capacity)

    def fill_window(self, tier: int) -> list[Piece]:
        """Pop pieces for one sequence until it is full or the queue is empty."""
        window, capacity = [], self.sizes[tier]
        while capacity and any(self.waiting):
            window.append(self._take(tier, capacity))
            capacity -= window[-1].length
        return window


def _attention_cost(window: Sequence[Piece]) -> int:
    return sum(piece.length**2 for piece in window)


def plan_steps(
    doc_lengths: Iterable[int], context_sizes: Sequence[int], ranks: int
) -> Iterator[tuple[int, list[tuple[int, list[Piece]]]]]:
    """Yield training steps for the given document lengths as (context_size, [(rank, pieces)]).

    Each rank gets as many sequences per step as fit in the largest context. Sequences are sorted by
    attention cost and assigned to ranks in snake order. Only the last step can be incomplete, and
    at most one sequence is partially filled.
    """
    queue = _TieredPieceQueue(context_sizes, doc_lengths)
    rank_order = [*range(ranks), *reversed(range(ranks))]
    for tier, context_size in reversed(list(enumerate(context_sizes))):
        windows_per_step = ranks * (context_sizes[-1] // context_size)
        windows = []
        while queue.waiting[tier] or (
            len(windows) % windows_per_step and any(queue.waiting)
        ):
            windows.append(queue.fill_window(tier))
        for step in batched(
            sorted(windows, key=_attention_cost, reverse=True), windows_per_step
        ):
            yield context_size, [
                (rank_order[i % len(rank_order)], window)
                for i, window in enumerate(step)
            ]


def _batch_by_bytes(rows: Iterable[tuple], max_bytes: int) -> Iterator[list[tuple]]:
    """Yield batches of about ``max_bytes``. Each row's last field holds its serialized token IDs."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row[-1]) + _DOCUMENT_OVERHEAD_BYTES
        if batch_bytes >= max_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _iter_packed_pieces(
    shard: int, pools: Iterable[list[tuple]], context_sizes: Sequence[int], ranks: int
) -> Iterator[tuple]:
    bytes_per_token = ID_TYPE.itemsize
    sequence_id = step_id = shard << _SHARD_SHIFT
    for pool in pools:
        doc_lengths = [len(token_ids) // bytes_per_token for _, token_ids in pool]
        for context_size, step in plan_steps(doc_lengths, context_sizes, ranks):
            for rank, window in step:
                offset = 0
                for length, doc_index, start in window:
                    doc_id, token_ids = pool[doc_index]
                    placement = (sequence_id, offset, context_size, step_id, rank)
                    piece_token_ids = token_ids[
                        start * bytes_per_token : (start + length) * bytes_per_token
                    ]
                    yield doc_id, start, length, doc_lengths[
                        doc_index
                    ], *placement, piece_token_ids
                    offset += length
                sequence_id += 1
            step_id += 1


def _pack_shard(
    shard: int, pools: Iterable[list[tuple]], context_sizes: Sequence[int], ranks: int
) -> Iterator[pa.RecordBatch]:
    for rows in _batch_by_bytes(
        _iter_packed_pieces(shard, pools, context_sizes, ranks), _MAX_BATCH_BYTES
    ):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_PIECE_SCHEMA)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    context_sizes: Sequence[int] = (512, 1024, 2048),
    ranks: int = 8,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize and pack ``docs`` (doc_id, text), appending ``end_id`` to each document.

    Returns one row per piece:

    - ``doc_id``, ``start`` and ``length``: its span within the document's ``doc_tokens`` tokens
    - ``sequence_id`` and ``offset``: its packed position. Sequence IDs are unique but have gaps.
    - ``context_size``, ``step_id`` and ``rank``: the sequence's tier, training step and rank
    - ``ids``: the token IDs, as little-endian unsigned 32-bit integers

    Every token belongs to exactly one piece. At most one sequence is partially filled per pool of
    about ``shard_bytes`` of text. A null or empty text produces only ``end_id``. Every row is
    packed, including duplicates and null IDs. Ties in piece length are broken by ``doc_id``.
    """
    sizes = sorted(set(context_sizes))
    if not sizes or sizes[0] < 1 or ranks < 1:
        raise ValueError("context sizes and ranks must be positive")
    texts = select_id_and_text(docs)
    n_shards = max(
        ceil(
            sum_as_int(texts, octet_length("text") + _DOCUMENT_OVERHEAD_BYTES)
            / shard_bytes
        ),
        1,
    )
    encoder = SharedEncoder(docs.sparkSession, tokenizer_path)
    end_token_bytes = np.array([end_id], ID_TYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder.get().encode
        rows = (
            row for batch in iter_bounded_batches(batches) for row in batch.to_pylist()
        )
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            encoded = (
                (row["doc_id"], encode(row["text"]) + end_token_bytes)
                for row in shard_rows
            )
            # A shard of the expected size fits in a single pool.
            pools = _batch_by_bytes(encoded, ID_TYPE.itemsize * shard_bytes)
            yield from _pack_shard(shard, pools, sizes, ranks)

    return (
        texts.withColumn("shard", pmod(xxhash64("doc_id", "text"), lit(n_shards)))
        .repartition("shard")
        .sortWithinPartitions("shard", "doc_id", "text")
        .mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to the context size and piece ``lengths``.

    Trainers need the lengths to mask attention across document boundaries.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "parts"
    )
    group_keys = ["step_id", "rank", "sequence_id", "context_size"]
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    context_bytes = (col("context_size") * ID_TYPE.itemsize).cast("int")
    padded_ids = rpad(
        token_ids, context_bytes, lit(np.array([pad_id], ID_TYPE).tobytes())
    )
    sequences = pieces.groupBy(*group_keys).agg(sorted_pieces)
    return sequences.select(
        *group_keys, padded_ids.alias("ids"), col("parts.length").alias("lengths")
    )
