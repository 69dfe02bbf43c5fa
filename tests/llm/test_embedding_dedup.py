"""Tests for embedding deduplication against the full cosine similarity matrix."""

import numpy as np
import pytest

from minutebars.llm.cover_tree import Node, traverse_dual_tree, normalize_vectors
from minutebars.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    find_similar_pairs,
)
from tests.llm.brute_force import connected_components
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, make_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(seed: int, count: int, dim: int) -> np.ndarray:
    """Generate tight to loose clusters spanning the similarity threshold, plus scattered points."""
    rng = np.random.default_rng(seed)
    noise_scales = np.array([1e-9, 0.01, 0.1, 0.15, 0.4, 50])
    cluster_ids = rng.integers(len(noise_scales), size=count)
    noise = rng.normal(size=(count, dim)) * noise_scales[cluster_ids, None]
    return rng.normal(size=(len(noise_scales), dim))[cluster_ids] + noise


@pytest.mark.parametrize("size", [1, 2, 3, 8, 64])
@pytest.mark.parametrize("cosine", [0.98, 0.5, -0.5])
def test_traversal_reports_each_similar_pair_once(size, cosine):
    points = normalize_vectors(make_clustered_vectors(size, 1500, size))
    match_counts = np.zeros((1500, 1500), int)
    left = Node.root(points, np.arange(900))
    right = Node.root(points, np.arange(600, 1500))
    for rows, columns, is_similar in traverse_dual_tree(left, right, cosine):
        match_counts[np.ix_(rows, columns)] += is_similar
    assert (match_counts[:900, 600:] == (points[:900] @ points[600:].T >= cosine)).all()


def test_covering_radii_prune_most_pairs_in_low_dimensions():
    tree = Node.root(
        normalize_vectors(np.random.default_rng(0).normal(size=(5000, 3))),
        np.arange(5000),
    )
    assert (
        sum(block.linked.size for block in traverse_dual_tree(tree, tree, 0.98))
        < 0.15 * 5000**2
    )


@pytest.mark.parametrize("cell_points", [4096, 40])
def test_neighbor_counts_and_components_match_brute_force(spark, cell_points):
    points = make_clustered_vectors(1, 400, 8)
    points = np.vstack(
        (points, points[[0] * 50], points[1] * 2.0 ** np.arange(-30, 30)[:, None])
    )
    labels = np.array([int(i % 5 == 4) for i in range(len(points))])
    normalized = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    component_ids = connected_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, int(adjacency[i].sum()) - 1, component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]
    vectors = make_df(
        spark, zip(range(len(points)), points.tolist(), labels.tolist()), VECTORS_SCHEMA
    )
    assert_same_rows(
        find_near_duplicate_vectors(vectors.repartition(3), 0.98, cell_points), expected
    )


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    unmatched = [(i, vector, 1) for i, vector in enumerate(invalid, 10)]
    unmatched += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0, 0.0], 1),
    ]
    unmatched += [(None, [1.0, 0.0], 1), (33, [1.0, 0.0], 2)]
    matched = [
        (1, [1e300, 0.0], 1),
        (2, [1e-320, 0.0], 1),
        (3, [1.0, 0.1], 1),
        (3, [1.0, 0.1], 1),
    ]
    vectors = with_conflicting_columns(
        make_df(spark, unmatched + matched, VECTORS_SCHEMA)
    )
    expected = [(i, 0, i, True) for i, *_ in unmatched] + [
        (i, 3, 1, i == 1) for i, *_ in matched
    ]
    assert_same_rows(find_near_duplicate_vectors(vectors), expected)
    assert_same_rows(find_similar_pairs(vectors), [(1, 2), (1, 3), (2, 3)])


def test_empty_input_returns_no_matches(spark):
    assert (
        find_near_duplicate_vectors(make_df(spark, [], VECTORS_SCHEMA)).collect() == []
    )
