"""Group postings by fingerprint when there is roughly one posting per word in the corpus.

A posting is a fingerprint plus its owner, such as a document and a position. One Spark row per
posting would cost more than the texts themselves, so postings are shuffled as arrays, one row per
shard. The shard count scales with the input so that each shard fits in a task.

Duplicate fingerprints are first detected map-side, within each buffer. Only the posting with the
minimum owner is sent to the fingerprint's shard; the rest are known duplicates and are spread
across all shards to avoid skew. Even for a hot fingerprint, its shard receives one posting per
buffer, and flushes the duplicates while reading if too many accumulate.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from minutebars.llm.arrays import (
    to_list_array,
    mix64,
    counts_to_group_ids,
    find_run_offsets,
    iter_bounded_batches,
)

_BUFFER_POSTINGS = 400_000
_SHARD_POSTINGS = 400_000

# Duplicate state of a posting before its shard is fully merged: no duplicate seen (ALONE),
# duplicates with larger owners only (LEADS), or a duplicate with a smaller owner (FOLLOWS).
ALONE, LEADS, FOLLOWS = 0, 1, 2


class Postings(NamedTuple):
    """Fingerprints and their owners, as columns of 64-bit integers.

    ``route`` is the partition key and ``key`` is compared within a shard. If they are independent
    hashes, the collision probability depends on the shard size rather than the corpus size.
    """

    route: np.ndarray
    key: np.ndarray
    owner: Sequence[np.ndarray]


class Shard(NamedTuple):
    """The postings of a shard whose fingerprint occurs more than once in the corpus."""

    key: np.ndarray
    owner: Sequence[np.ndarray]
    state: np.ndarray
    # The fingerprint's minimum owner. Unknown for postings in the FOLLOWS state.
    first: Sequence[np.ndarray]

    @property
    def is_repeat(self) -> np.ndarray:
        """Whether each posting's fingerprint also occurs with a smaller owner."""
        return (self.state == FOLLOWS) | _rows_differ(self.owner, self.first)


def estimate_shard_count(expected: float) -> int:
    """Return the number of shards needed for the expected number of postings."""
    return max(ceil(expected / _SHARD_POSTINGS), 1)


def pack_by_shard(
    partition_key: np.ndarray, num_shards: int, columns: Iterable[np.ndarray]
) -> list[pa.Array]:
    """Pack columns into one row per shard: the shard id and a list of values for each column."""
    shard_ids = (partition_key % num_shards).astype(np.min_scalar_type(num_shards))
    order = np.argsort(shard_ids, kind="stable")
    offsets = find_run_offsets(shard_ids[order])
    list_columns = (to_list_array(column[order], offsets) for column in columns)
    return [pa.array(shard_ids[order[offsets[:-1]]], pa.int64()), *list_columns]


def unpack_shard(table: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Flatten a shard's list columns into NumPy arrays, dropping the shard id."""
    return [np.asarray(pc.list_flatten(column)) for column in table.columns[1:]]


def _rows_differ(
    left_cols: Sequence[np.ndarray], right_cols: Sequence[np.ndarray]
) -> np.ndarray:
    return np.logical_or.reduce(
        [left != right for left, right in zip(left_cols, right_cols)]
    )


def _find_first_occurrences(key: np.ndarray, owner: Sequence[np.ndarray]) -> np.ndarray:
    """For each row, return the index of the first row with the same key and the minimum owner."""
    first_idx = np.arange(len(key))
    order = np.argsort(key)
    sizes = np.diff(find_run_offsets(key[order]))
    duplicate_idx = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    candidates = duplicate_idx
    group_ids = counts_to_group_ids(sizes)
    for column in (*owner, first_idx):
        values = column[candidates]
        is_min = (
            values
            == np.minimum.reduceat(values, find_run_offsets(group_ids)[:-1])[group_ids]
        )
        candidates = candidates[is_min]
        group_ids = group_ids[is_min]
    first_idx[duplicate_idx] = np.repeat(candidates, sizes)
    return first_idx


def _iter_buffers(chunks: Iterable[Postings]) -> Iterator[list[np.ndarray]]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(
            (chunk.route.view(np.uint64), chunk.key.view(np.int64), *chunk.owner)
        )
        size += len(chunk.key)
        if size >= _BUFFER_POSTINGS:
            columns = list(map(np.concatenate, zip(*buffer)))
            buffer = []
            size = 0
            yield columns
    if size:
        yield list(map(np.concatenate, zip(*buffer)))


def _mark_duplicates(
    state: np.ndarray, key: np.ndarray, owner: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mark duplicates and return the updated states, first-occurrence indices and a keep mask.

    The mask excludes exact copies of a first occurrence (same key and owner).
    """
    row_idx = np.arange(len(key))
    active_idx = np.flatnonzero(state != FOLLOWS)
    first_idx = row_idx.copy()
    first_idx[active_idx] = active_idx[
        _find_first_occurrences(
            key[active_idx], [column[active_idx] for column in owner]
        )
    ]
    is_repeat = _rows_differ(owner, [column[first_idx] for column in owner])
    new_state = np.where(is_repeat, FOLLOWS, state)
    new_state[first_idx[is_repeat | (state == LEADS)]] = LEADS
    return new_state, first_idx, is_repeat | (first_idx == row_idx)


def _partition_buffer(
    columns: list[np.ndarray], num_shards: int, keep_keys: bool
) -> list[pa.Array]:
    """Partition a buffer into one row per shard, with its states, keys and owners."""
    partition_key, key, *owner = columns
    state, _, keep_mask = _mark_duplicates(
        np.full(len(key), ALONE, np.int8), key, owner
    )
    if not keep_keys:
        key = np.where(state == FOLLOWS, 0, key)
    partition_key = np.where(
        state == FOLLOWS,
        mix64(owner[0].view(np.uint64) + partition_key.sum()),
        partition_key,
    )
    return pack_by_shard(
        partition_key[keep_mask],
        num_shards,
        (column[keep_mask] for column in (state, key, *owner)),
    )


def _merge_shard_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
    """Merge batches into one ``Shard``, flushing known duplicates early if it grows too large."""
    buffer = []
    size = 0
    flush_threshold = 2 * _SHARD_POSTINGS
    for batch in batches:
        buffer.append(unpack_shard(batch))
        size += len(buffer[-1][0])
        if size > flush_threshold:
            state, key, *owner = map(np.concatenate, zip(*buffer))
            state, _, keep_mask = _mark_duplicates(state, key, owner)
            is_repeat = state == FOLLOWS
            repeat_owners = [column[is_repeat] for column in owner]
            yield Shard(key[is_repeat], repeat_owners, state[is_repeat], repeat_owners)
            buffer = [
                [column[keep_mask & ~is_repeat] for column in (state, key, *owner)]
            ]
            size = len(buffer[0][0])
            flush_threshold = max(flush_threshold, 2 * size)

    state, key, *owner = map(np.concatenate, zip(*buffer))
    new_state, first_idx, _ = _mark_duplicates(state, key, owner)
    has_match = new_state != ALONE
    first_owners = [column[first_idx[has_match]] for column in owner]
    yield Shard(
        key[has_match],
        [column[has_match] for column in owner],
        state[has_match],
        first_owners,
    )


def match_postings(
    rows: DataFrame,
    extract_postings: Callable[[pa.RecordBatch], Postings],
    reduce_shard: Callable[[Shard], pa.Table],
    schema: str,
    *,
    owner: Sequence[str],
    expected: float,
    keep_keys: bool = False,
) -> DataFrame:
    """Extract postings from rows with a ``text`` column and reduce the duplicates in one shuffle.

    ``reduce_shard`` returns rows matching ``schema``. ``owner`` names the owner columns,
    ``expected`` is the estimated number of postings, and ``keep_keys`` controls whether postings
    in the FOLLOWS state must retain their key.
    """
    num_shards = estimate_shard_count(expected)
    column_types = {"shard": "long", "state": "array<byte>"}
    column_types |= dict.fromkeys(["key", *owner], "array<long>")

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _iter_buffers(
            map(extract_postings, iter_bounded_batches(batches))
        ):
            yield pa.record_batch(
                _partition_buffer(columns, num_shards, keep_keys),
                names=list(column_types),
            )

    def merge_and_reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _merge_shard_batches(batches):
            yield from reduce_shard(shard).to_batches()

    # A posting's shard depends on its buffer, so sort to make buffers deterministic on task retry.
    sorted_df = rows.sortWithinPartitions(owner[0], "text")
    sharded_df = sorted_df.mapInArrow(
        map_partition,
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
    )
    return sharded_df.groupBy("shard").applyInArrow(merge_and_reduce, schema)
