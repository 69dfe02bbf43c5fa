"""Tests for substring deduplication against a brute-force reference that indexes every window."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from minutebars.llm.arrays import mix64
from minutebars.llm.recompression import compute_window_anchors
from minutebars.llm.substring_dedup import (
    remove_duplicate_substrings,
    apply_substring_dedup,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_words,
)
from tests.support import assert_same_rows, collect_rows

SYMBOL_LISTS = st.one_of(
    *(st.lists(st.integers(1, max_symbol), max_size=60) for max_symbol in (2, 4, 1000))
)


@settings(max_examples=500, deadline=None, database=None)
@given(
    SYMBOL_LISTS,
    SYMBOL_LISTS,
    SYMBOL_LISTS,
    SYMBOL_LISTS,
    st.sampled_from([1, 2, 5, 8, 20, 33]),
)
def test_equal_windows_have_equal_anchors_at_any_position(
    prefix, passage, separator, suffix, width
):
    anchor_by_window = {}
    for text in (passage, prefix + passage + separator + passage + suffix):
        anchors = compute_window_anchors(mix64(np.array(text, np.uint64)), width)
        for window, anchor in zip(
            brute_force.windows(text, width), anchors, strict=True
        ):
            assert anchor_by_window.setdefault(window, anchor) == anchor


def test_non_repeating_text_has_few_distinct_anchors():
    anchors = compute_window_anchors(mix64(np.arange(1, 20_000, dtype=np.uint64)), 20)
    assert len(set(anchors)) < 0.3 * len(anchors)


def make_edge_case_corpus() -> list[tuple]:
    """Build (doc_id, text) rows that cover substring deduplication edge cases.

    Includes duplicates below, at and above the window size, single-word runs, periodic text,
    near-duplicates and the shared edge-case texts.
    """
    rng = random.Random(7)
    passage = random_words(rng, 80)
    long_text = random_words(rng, 100_000)
    texts = [
        random_words(rng, rng.randrange(30))
        + passage[start : start + length]
        + random_words(rng, rng.randrange(30))
        for start in range(0, 60, 7)
        for length in (19, 20, 21, 55)
    ]
    texts += [random_words(rng, period) * (45 // period + 1) for period in range(1, 24)]
    texts += [
        (random_words(rng, period) * 30)[: 20 + period] for period in range(1, 12)
    ]
    texts += [rng.choices("ab", k=300) for _ in range(10)]
    texts += [apply_random_edits(rng, passage, 2) for _ in range(40)] + [
        long_text,
        long_text[500:90_000],
    ]
    joined_texts = [rng.choice([" ", "\n", " \t "]).join(text) for text in texts]
    rng.shuffle(joined_texts)
    return list(enumerate([*joined_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], -5))


def assert_matches_brute_force(spark, window):
    rows = make_edge_case_corpus()
    expected_words = brute_force.deduplicate_substrings(rows, window)
    actual = collect_rows(
        remove_duplicate_substrings(make_documents_df(spark, rows), window)
    )
    assert {
        doc_id: brute_force.split(text) for doc_id, text, *_ in actual
    } == expected_words
    word_counts = {doc_id: len(brute_force.split(text)) for doc_id, text in rows}
    expected = [
        (doc_id, count, count - len(expected_words[doc_id]))
        for doc_id, count in word_counts.items()
    ]
    assert_same_rows([(doc_id, *counts) for doc_id, _, *counts in actual], expected)


@pytest.mark.parametrize("window", [3, 20])
def test_dedup_matches_brute_force(spark, window):
    assert_matches_brute_force(spark, window)


def test_dedup_matches_brute_force_with_many_shards_and_no_broadcast(spark, as_if_huge):
    assert_matches_brute_force(spark, 20)


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b z"),
        (2, "p q r"),
        (2, "s p q"),
        (3, None),
    ]
    actual = collect_rows(
        remove_duplicate_substrings(make_documents_df(spark, rows), 2)
    )
    assert sorted(row[3] for row in actual if row[0] == 2) == [0, 2]
    expected = [
        (1, "a b c", 3, 0),
        (1, "a b c", 3, 0),
        (None, "z", 3, 2),
        (3, None, 0, 0),
    ]
    assert_same_rows([row for row in actual if row[0] != 2], expected)


def test_dedup_preserves_schema_and_whitespace_and_drops_fully_duplicated_docs(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b c"), (2, " x\n\na b c y\n"), (3, "a  b c"), (4, "")]
    )
    deduped_df = apply_substring_dedup(docs_df, 3)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(1, "a b c"), (2, " x\n\ny\n"), (4, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []
