"""Cover trees and dual-tree traversal for a bounded number of unit vectors.

Based on Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (ICML 2006). Each node
is a ball whose children cover its points with balls of half its radius. A pair of balls is pruned if
their minimum distance exceeds the threshold, and fully matches if their maximum distance is below it.
"""

from collections.abc import Iterator
from functools import cached_property
from math import sqrt
from typing import NamedTuple

import numpy as np

# Padding added to radii, far larger than any floating-point error in a distance.
DISTANCE_TOLERANCE = 1e-6

_MAX_LEAF_POINTS = 64
_LEAF_RADIUS = 100 * DISTANCE_TOLERANCE
_BLOCK_ROWS = 128


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows, avoiding intermediate overflow and underflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return sqrt(2 - 2 * cosine)


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between two sets of unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * (left @ right.T), 0))


class CoverLevel(NamedTuple):
    """The centers and radii of a set of covering balls, and each point's ``ball`` index."""

    centers: np.ndarray
    radii: np.ndarray
    ball: np.ndarray


def build_cover(points: np.ndarray, radius: float) -> CoverLevel:
    """Cover the points with balls of at most ``radius`` whose centers are over ``radius`` apart."""
    assignments = np.empty(len(points), np.int64)
    distances = np.empty(len(points))
    centers, uncovered = [], np.arange(len(points))
    while len(uncovered):
        block = points[uncovered[:_BLOCK_ROWS]]
        is_separated = pairwise_distances(block, block) > radius
        is_center = np.ones(len(block), bool)
        for row in range(len(block)):
            if is_center[row]:
                is_center[row + 1 :] &= is_separated[row, row + 1 :]
        nearest = (points[uncovered] @ block[is_center].T).argmax(axis=1)
        assignments[uncovered] = len(centers) + nearest
        distances[uncovered] = np.linalg.norm(
            points[uncovered] - block[is_center][nearest], axis=1
        )
        centers.extend(block[is_center])
        uncovered = uncovered[distances[uncovered] > radius + DISTANCE_TOLERANCE]
    radii = np.zeros(len(centers))
    np.maximum.at(radii, assignments, distances)
    return CoverLevel(np.array(centers), radii + DISTANCE_TOLERANCE, assignments)


class Node:
    """A ball holding ``points`` and their indices (``rows``). Children are built lazily."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, center: np.ndarray):
        self.points = points
        self.rows = rows
        self.center = center
        self.radius = np.linalg.norm(points - center, axis=1).max() + DISTANCE_TOLERANCE

    @classmethod
    def root(cls, points: np.ndarray, rows: np.ndarray) -> "Node":
        """Create the root node for the given rows of a matrix."""
        return cls(points[rows], rows, points[rows[0]])

    @cached_property
    def level(self) -> CoverLevel:
        """The cover of this node's points by balls of half its radius."""
        return build_cover(self.points, self.radius / 2)

    @cached_property
    def branches(self) -> dict[int, "Node"]:
        """The internal child nodes, keyed by ball index. All other balls are leaves."""
        if self.radius <= _LEAF_RADIUS:
            return {}
        centers, _, assignments = self.level
        return {
            index: Node(
                self.points[assignments == index],
                self.rows[assignments == index],
                centers[index],
            )
            for index in np.flatnonzero(np.bincount(assignments) > _MAX_LEAF_POINTS)
        }


class MatchBlock(NamedTuple):
    """Row indices from two trees, and a boolean matrix marking the matching pairs."""

    left: np.ndarray
    right: np.ndarray
    linked: np.ndarray


def _find_leaf_matches(
    left: Node, right: Node, min_cosine: float
) -> Iterator[MatchBlock]:
    """Yield batched matches for the pairs of children in which at least one is a leaf."""
    left_level, right_level = left.level, right.level
    is_left_branch = np.isin(np.arange(len(left_level.radii)), list(left.branches))
    is_right_branch = np.isin(np.arange(len(right_level.radii)), list(right.branches))
    order = np.argsort(left_level.ball, kind="stable")
    for rows in np.split(order, range(_BLOCK_ROWS, len(order), _BLOCK_ROWS)):
        balls, row_to_ball = np.unique(left_level.ball[rows], return_inverse=True)
        max_distance = (
            cosine_to_distance(min_cosine)
            + left_level.radii[balls, None]
            + right_level.radii
        )
        is_candidate = (
            left_level.centers[balls] @ right_level.centers.T >= 1 - max_distance**2 / 2
        )
        is_candidate &= ~(is_left_branch[balls, None] & is_right_branch)
        has_candidate = is_candidate.any(axis=1)[row_to_ball]
        rows = rows[has_candidate]
        columns = np.flatnonzero(is_candidate.any(axis=0)[right_level.ball])
        if len(rows):
            is_match = left.points[rows] @ right.points[columns].T >= min_cosine
            is_match &= is_candidate[
                np.ix_(row_to_ball[has_candidate], right_level.ball[columns])
            ]
            yield MatchBlock(left.rows[rows], right.rows[columns], is_match)


def traverse_dual_tree(
    left: Node, right: Node, min_cosine: float
) -> Iterator[MatchBlock]:
    """Yield blocks that mark each left-right pair with similarity >= ``min_cosine`` exactly once."""
    center_distance = np.linalg.norm(left.center - right.center)
    radius_sum = left.radius + right.radius
    if center_distance + radius_sum < cosine_to_distance(min_cosine):
        yield MatchBlock(
            left.rows,
            right.rows,
            np.broadcast_to(True, (len(left.rows), len(right.rows))),
        )
    elif center_distance - radius_sum <= cosine_to_distance(min_cosine):
        yield from _find_leaf_matches(left, right, min_cosine)
        for left_child in left.branches.values():
            for right_child in right.branches.values():
                yield from traverse_dual_tree(left_child, right_child, min_cosine)
