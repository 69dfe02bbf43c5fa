"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from minutebars.llm import jaccard_join
from minutebars.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from minutebars.llm.partenum import (
    build_common_bitmap,
    find_recurring_signatures,
    generate_signatures,
)
from minutebars.llm.shingles import ShingleSets, merge_similar_groups
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_words,
)
from tests.support import assert_same_rows

EMPTY_COMMON_BITMAP = build_common_bitmap(np.zeros(0, np.uint64))
BITMAPS = [EMPTY_COMMON_BITMAP, EMPTY_COMMON_BITMAP | 0b10110, ~EMPTY_COMMON_BITMAP]


@settings(max_examples=400, deadline=None, database=None)
@given(
    union=st.integers(2, 400),
    split=st.floats(0, 1),
    threshold=st.sampled_from(
        [Fraction(4, 5), Fraction(1, 2), Fraction(19, 20), Fraction(1, 10)]
    ),
    seed=st.integers(0, 2**32),
)
def test_sets_at_similarity_threshold_share_a_signature(union, split, threshold, seed):
    elements = np.random.default_rng(seed).integers(0, 2**64, union, dtype=np.uint64)
    n_differing = int(union * (1 - threshold))
    n_left_only = round(n_differing * split)
    left = elements[: union - (n_differing - n_left_only)]
    right = elements[n_left_only:]
    sets = ShingleSets(np.concatenate((left, right)), np.array([len(left), len(right)]))
    for common_bitmap in BITMAPS:
        keys, set_ids = generate_signatures(sets, threshold, common_bitmap)
        assert not n_differing or set(keys[set_ids == 0]) & set(keys[set_ids == 1])


def test_shared_boilerplate_does_not_create_candidates():
    elements = np.random.default_rng(0).integers(0, 2**64, (1000, 140), dtype=np.uint64)
    elements[:, :70] = elements[0, :70]
    sets = ShingleSets(elements.ravel(), np.full(1000, 140))
    threshold = Fraction(4, 5)

    def count_candidates(common_bitmap) -> int:
        keys, set_ids = generate_signatures(sets, threshold, common_bitmap)
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return len(set(set_ids[counts[inverse] > 1]))

    assert count_candidates(EMPTY_COMMON_BITMAP) > 900
    assert (
        count_candidates(
            build_common_bitmap(find_recurring_signatures(sets, threshold))
        )
        < 100
    )


def make_edge_case_corpus() -> list[tuple]:
    """Build rows with near-threshold clusters, a transitive chain, boilerplate and edge cases."""
    rng = random.Random(5)
    texts = []
    for length in (5, 8, 9, 14, 30, 60, 130, 400):
        original = random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(length // 25 + 2))
            for _ in range(12)
        ]
        texts += [
            original + random_words(rng, n_extra) for n_extra in (1, (length - 4) // 4)
        ]
    chain_words = random_words(rng, 400)
    boilerplate = random_words(rng, 60)
    long_doc = random_words(rng, 30_000)
    texts += [chain_words[i : i + 100] for i in range(0, 300, 10)]
    texts += [random_words(rng, rng.randrange(20)) + boilerplate for _ in range(60)]
    texts += [long_doc, apply_random_edits(rng, long_doc, 50), *[texts[70]] * 40]
    texts = [
        *map(" ".join, texts),
        " ".join(texts[80]).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -20))
    return [
        *rows,
        rows[3],
        (None, texts[4]),
        (5, " ".join(boilerplate)),
        (2**63 - 1, texts[9]),
    ]


def test_clusters_match_brute_force(spark):
    rows = make_edge_case_corpus()
    assert_same_rows(
        cluster_by_jaccard(make_documents_df(spark, rows)),
        brute_force.jaccard_groups(rows),
    )


@pytest.mark.parametrize(
    ("threshold", "width"), [(Fraction(4, 5), 5), (Fraction(3, 5), 2)]
)
def test_splitting_blocks_into_tiles_preserves_clusters(
    spark, as_if_huge, threshold, width
):
    rows = [row for row in make_edge_case_corpus() if len(row[1] or "") < 10_000]
    clusters = cluster_by_jaccard(
        make_documents_df(spark, rows), float(threshold), width, tile_shingles=900
    )
    assert_same_rows(clusters, brute_force.jaccard_groups(rows, threshold, width))


@pytest.fixture
def texts_moved(monkeypatch) -> list[int]:
    """Record the number of texts shuffled to tiles in each comparison pass."""
    counts, original_links = [], jaccard_join._links

    def spy_on_links(tiles, *args):
        counts.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_links", spy_on_links)
    return counts


def test_edited_copies_are_not_compared_redundantly_across_blocks(spark, texts_moved):
    rng = random.Random(7)
    original = random_words(rng, 200)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, original, rng.randrange(1, 12))))
        for doc_id in range(300)
    ]
    assert_same_rows(
        cluster_by_jaccard(make_documents_df(spark, rows)),
        brute_force.jaccard_groups(rows),
    )
    assert sum(texts_moved) < 1.5 * len(rows)


def test_near_duplicates_scale_linearly_with_dissimilar_pivot(spark, texts_moved):
    rng = random.Random(8)
    original = random_words(rng, 100)
    texts = [
        original[:86] + random_words(rng, 14),
        *([*original, str(i)] for i in range(1000)),
    ]
    rows = list(enumerate(map(" ".join, texts)))
    clusters = cluster_by_jaccard(make_documents_df(spark, rows), tile_shingles=10_000)
    assert_same_rows(
        clusters.drop("n_shingles"), [(doc_id, min(doc_id, 1)) for doc_id, _ in rows]
    )
    assert sum(texts_moved) < 3 * len(rows)


def test_pairs_just_below_threshold_are_pruned_before_exact_comparison(monkeypatch):
    elements = np.random.default_rng(0).integers(0, 2**64, (200, 400), dtype=np.uint64)
    elements[:, :350] = elements[0, :350]
    elements[-1, :356] = elements[0, :356]
    sets = ShingleSets(np.sort(elements).ravel(), np.full(200, 400))
    setxor_spy = Mock(wraps=np.setxor1d)
    monkeypatch.setattr(np, "setxor1d", setxor_spy)
    assert merge_similar_groups(sets, np.arange(200), Fraction(4, 5)).tolist() == [
        *range(199),
        0,
    ]
    assert setxor_spy.call_count < 200


@pytest.mark.parametrize("broadcasts", [True, False])
def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(
    spark, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("as_if_huge")
    text = " ".join(random_words(random.Random(6), 100))
    rows = [
        (2, text),
        (1, f"{text} more"),
        (1, f"{text} more"),
        (3, None),
        (4, None),
        (None, text),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(deduplicated.select("doc_id", "text"), rows[2:])


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(make_documents_df(spark, [])).collect() == []
