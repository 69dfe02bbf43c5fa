"""Tests for Python worker memory usage within and across tasks."""

import random
import re
import tracemalloc
from pathlib import Path
from platform import libc_ver

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from minutebars.llm import packing
from minutebars.llm.arrays import iter_bounded_batches
from minutebars.llm.tokenizer import ID_TYPE, Encoder

MIB = 1 << 20


def make_byte_tokenizer() -> Tokenizer:
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    tokenizer = Tokenizer(
        models.BPE({byte: token_id for token_id, byte in enumerate(alphabet)}, [])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def resident_bytes() -> int:
    return (
        int(re.search(r"RssAnon:\s+(\d+) kB", Path("/proc/self/status").read_text())[1])
        << 10
    )


def test_word_cache_uses_bounded_memory_and_preserves_token_ids():
    rng = random.Random(1)
    tokenizer = make_byte_tokenizer()
    # Synthetic words of random CJK ideographs: each is a cache miss and encodes to 118 token IDs.
    cjk_chars = [chr(code_point) for code_point in range(0x4E00, 0x5E00)]
    words = ("".join(rng.choices(cjk_chars, k=39)) for _ in range(90_000))
    texts = [" ".join(next(words) for _ in range(300)) for _ in range(300)]
    encoder = Encoder(tokenizer.to_str())

    tracemalloc.start()
    try:
        for text in texts:
            encoder.encode(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert 16 * MIB < peak_bytes < 40 * MIB
    for text in texts[::23]:
        assert (
            np.frombuffer(encoder.encode(text), ID_TYPE).tolist()
            == tokenizer.encode(text).ids
        )


def test_pack_shard_yields_bounded_batches_with_all_token_ids():
    ids = np.arange(2_000_000, dtype=ID_TYPE)
    encoded_docs = [
        (doc_id, token_ids.tobytes())
        for doc_id, token_ids in enumerate(np.array_split(ids, 700))
    ]
    batches = list(packing._pack_shard(0, [encoded_docs], [512, 1024, 2048], 8))
    assert max(batch.nbytes for batch in batches) < 2 * MIB

    sort_keys = [("doc_id", "ascending"), ("start", "ascending")]
    pieces = pa.Table.from_batches(batches).sort_by(sort_keys)
    assert b"".join(pieces["ids"].to_pylist()) == ids.tobytes()


@pytest.mark.skipif(libc_ver()[0] != "glibc", reason="measures the GNU C allocator")
def test_freed_memory_is_returned_to_os_at_task_start():
    batch = pa.record_batch({"text": ["one", None]})
    blocks = [np.ones(64 << 10, np.uint8) for _ in range(1600)]
    # Keep a few blocks allocated so the allocator cannot trim the heap automatically.
    blocks = blocks[49::50]
    rss_before = resident_bytes()
    assert list(iter_bounded_batches([batch])) == [batch]
    assert resident_bytes() < rss_before - 50 * MIB
