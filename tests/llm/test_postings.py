"""Tests for matching postings across buffers and shards, without Spark."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from minutebars.llm import postings
from minutebars.llm.arrays import mix64

HOT_KEY = 7


@pytest.mark.parametrize("shard_postings", [10, 10_000])
def test_finds_all_duplicates_and_avoids_hot_key_skew(monkeypatch, shard_postings):
    monkeypatch.setattr(postings, "_SHARD_POSTINGS", shard_postings)
    rng = np.random.default_rng(0)
    owners_by_key = defaultdict(set)
    shards = defaultdict(list)
    for _ in range(60):
        keys = np.concatenate((rng.integers(1, 6000, 200), [HOT_KEY] * 100))
        owners = np.concatenate(
            (rng.integers(3, size=200), rng.integers(10**6, size=100))
        )
        for key, owner in zip(keys, owners):
            owners_by_key[key].add(owner)
        columns = postings._partition_buffer(
            [mix64(keys.view(np.uint64)), keys, owners], 20, keep_keys=True
        )
        partitioned = pa.record_batch(columns, names=["shard", "state", "key", "owner"])
        for i, shard in enumerate(partitioned["shard"].to_pylist()):
            shards[shard].append(partitioned.slice(i, 1))
    shard_sizes = [
        sum(len(batch["key"].flatten()) for batch in shard) for shard in shards.values()
    ]
    assert max(shard_sizes) < 1.3 * np.mean(shard_sizes)

    first_postings = set()
    duplicates = set()
    follower_keys = set()
    leaders = {}
    for shard in (
        chunk
        for batches in shards.values()
        for chunk in postings._merge_shard_batches(batches)
    ):
        rows = zip(shard.key, *shard.owner, shard.state, *shard.first, shard.is_repeat)
        for key, owner, state, first_owner, is_duplicate in rows:
            (duplicates if is_duplicate else first_postings).add((key, owner))
            if state == postings.FOLLOWS:
                follower_keys.add(key)
            elif state == postings.LEADS:
                leaders[key] = first_owner
    assert first_postings == {
        (key, min(ids)) for key, ids in owners_by_key.items() if len(ids) > 1
    }
    assert duplicates == {
        (key, owner_id)
        for key, ids in owners_by_key.items()
        for owner_id in ids - {min(ids)}
    }
    assert all(leaders[key] == min(owners_by_key[key]) for key in follower_keys)
