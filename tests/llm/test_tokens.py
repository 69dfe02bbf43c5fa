"""Tests for encoding, decoding and sequence packing against the tokenizers library."""

import os
import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from minutebars.llm.chunked_bpe import (
    decode_documents,
    encode_documents,
    find_chunks,
    encode_with_cached_chunks,
)
from minutebars.llm.packing import assemble_sequences, pack_documents, plan_steps
from minutebars.llm.queries import ENCODING_VOCABULARY, PACKING_VOCABULARY
from minutebars.llm.tokenizer import ID_TYPE, Encoder, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    prose,
)
from tests.support import assert_same_rows, make_df, collect_rows

needs_vocabularies = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR does not name the vocabularies",
)
pytestmark = needs_vocabularies

VOCABULARIES = [ENCODING_VOCABULARY, PACKING_VOCABULARY]
FRAGMENTS = [
    *" \n\t\r.,'sΣéİ7!́\xa0\x1c\x85 ᠎​東😀",
    *[" ", " ", "  ", "the", "ing", "'ll", "<|endoftext|>", "<|startoftext|>"],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), min_size=40, max_size=250).map("".join)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(vocabulary_path(name)).read_text(encoding="utf-8"))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def unpack_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, ID_TYPE).tolist()


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=300, deadline=None, database=None)
@given(text=TEXTS, step=st.integers(1, 3))
def test_chunked_encoding_matches_full_text_encoding(name, text, step):
    encode, (chunks,) = encoder(name).encode, find_chunks([text], 8)
    chunk_cache = {
        digest: encode(text[start:stop]) for start, stop, digest in chunks[::step]
    }
    assert unpack_ids(encode(text)) == reference_token_ids(name, text)
    assert unpack_ids(
        encode_with_cached_chunks(text, chunks, chunk_cache, encode)
    ) == reference_token_ids(name, text)


def test_falls_back_to_full_text_when_tokenizer_cannot_encode_per_word():
    prefix_tokenizer = Tokenizer.from_file(vocabulary_path(PACKING_VOCABULARY))
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encode = Encoder(prefix_tokenizer.to_str()).encode
    text = prose(random.Random(8), 300)
    (chunks,) = find_chunks([text], 64)
    chunk_cache = {digest: encode(text[start:stop]) for start, stop, digest in chunks}
    assert (
        unpack_ids(encode_with_cached_chunks(text, chunks, chunk_cache, encode))
        == prefix_tokenizer.encode(text).ids
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_word_at_line_start_reuses_cache_entry(name):
    fresh_encoder = Encoder(encoder(name).definition)
    text = "Word one\nWord two.\nWord"
    assert unpack_ids(fresh_encoder.encode(text)) == reference_token_ids(name, text)
    assert [word for word in fresh_encoder._ids if "Word" in word] == ["Word"]


def test_shifted_passage_mostly_hits_chunk_cache():
    passage = prose(random.Random(9), 3000)
    encode = encoder(VOCABULARIES[0]).encode
    cache_misses = []
    shifted = f"Some new words. {passage}"
    original_chunks, shifted_chunks = find_chunks([passage, shifted], 1024)
    chunk_cache = {
        digest: encode(passage[start:stop]) for start, stop, digest in original_chunks
    }
    encode_with_cached_chunks(
        shifted,
        shifted_chunks,
        chunk_cache,
        lambda text: cache_misses.append(text) or encode(text),
    )
    assert sum(map(len, cache_misses)) < len(passage) / 3


def make_corpus() -> list[tuple]:
    rng = random.Random(10)
    shared_words = prose(rng, 600).split(" ")
    texts = [
        " ".join(apply_random_edits(rng, shared_words, num_edits))
        for num_edits in (0, 0, 1, 5, 30)
    ]
    texts += [prose(rng, rng.choice([10, 40, 150, 400])) for _ in range(80)]
    rows = list(enumerate([*texts, prose(rng, 30_000), *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, texts[2])]


def assert_round_trip(spark, name):
    rows, path = make_corpus(), vocabulary_path(name)
    encoded_df = encode_documents(
        make_documents_df(spark, rows), path, chunk_length=128, decoded=True
    )
    expected_ids = [(doc_id, reference_token_ids(name, text)) for doc_id, text in rows]
    expected = [
        (*row, library(name).decode(row[1], skip_special_tokens=False))
        for row in expected_ids
    ]
    assert_same_rows(encoded_df, expected)
    return decode_documents(encoded_df, path)


def test_token_ids_and_decoded_text_match_reference_tokenizer(spark):
    assert_round_trip(spark, ENCODING_VOCABULARY)


def test_round_trip_is_lossless_without_broadcast(spark, as_if_huge):
    decoded_df = assert_round_trip(spark, PACKING_VOCABULARY)
    assert_same_rows(
        decoded_df, [(doc_id, text or "") for doc_id, text in make_corpus()]
    )


def test_handles_empty_input_and_null_token_ids(spark):
    path = vocabulary_path(PACKING_VOCABULARY)
    assert encode_documents(make_documents_df(spark, []), path).collect() == []
    assert pack_documents(make_documents_df(spark, []), path, 1).collect() == []
    null_ids_df = make_df(
        spark, [(1, None), (2, [None, 64])], "doc_id long, ids array<int>"
    )
    assert collect_rows(decode_documents(null_ids_df, path)) == [(1, None), (2, "a")]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 200), min_size=1, max_size=120), st.integers(1, 4))
def test_plan_assigns_every_token_with_at_most_one_partial_sequence(lengths, num_ranks):
    steps = list(plan_steps(lengths, [8, 32, 64], num_ranks))
    windows = [(size, window) for size, step in steps for _, window in step]
    pieces = [piece for _, window in windows for piece in window]
    assigned_tokens = [
        (piece.document, piece.start + i)
        for piece in pieces
        for i in range(piece.length)
    ]
    assert sorted(assigned_tokens) == [
        (doc, i) for doc, size in enumerate(lengths) for i in range(size)
    ]
    pad_lengths = [
        size - sum(piece.length for piece in window) for size, window in windows
    ]
    assert (
        min(pad_lengths) >= 0 and sum(pad_length > 0 for pad_length in pad_lengths) <= 1
    )
    rank_loads = [(size, Counter(rank for rank, _ in step)) for size, step in steps]
    assert (
        sum(
            load != dict.fromkeys(range(num_ranks), 64 // size)
            for size, load in rank_loads
        )
        <= 1
    )


def test_long_context_window_is_filled_with_unsplit_short_documents():
    steps = list(plan_steps([50, 8, 6, 5, 3], [8, 64], 1))
    lengths = [
        (size, [piece.length for piece in window])
        for size, step in steps
        for _, window in step
    ]
    assert lengths == [(64, [50, 8, 6]), (8, [5, 3])]


def test_packing_is_lossless_and_independent_of_row_order_and_partitioning(spark):
    rows = make_corpus()[1:]
    path = vocabulary_path(PACKING_VOCABULARY)
    packed_df = pack_documents(
        make_documents_df(spark, rows), path, 1, shard_bytes=100_000
    )
    pieces = packed_df.collect()
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(by_document[piece.doc_id])
        by_document[piece.doc_id] += unpack_ids(piece.ids)
    assert by_document == {
        doc_id: [*reference_token_ids(PACKING_VOCABULARY, text), 1]
        for doc_id, text in rows
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(by_sequence[piece.sequence_id])
        assert piece.doc_tokens == len(by_document[piece.doc_id])
        by_sequence[piece.sequence_id] += unpack_ids(piece.ids)

    for sequence in assemble_sequences(packed_df, pad_id=9).collect():
        ids = by_sequence.pop(sequence.sequence_id)
        assert sum(sequence.lengths) == len(ids) <= sequence.context_size
        assert unpack_ids(sequence.ids) == ids + [9] * (
            sequence.context_size - len(ids)
        )
    assert not by_sequence
    reordered_df = make_documents_df(spark, rows[::-1]).coalesce(1)
    assert set(
        pack_documents(reordered_df, path, 1, shard_bytes=100_000).collect()
    ) == set(pieces)


def test_duplicate_rows_are_packed_separately(spark):
    docs_df = make_documents_df(spark, [(1, None)] * 700)
    packed_df = pack_documents(
        docs_df, vocabulary_path(PACKING_VOCABULARY), 1, shard_bytes=5000
    )
    assert len(set(collect_rows(packed_df.select("sequence_id", "offset")))) == 700
