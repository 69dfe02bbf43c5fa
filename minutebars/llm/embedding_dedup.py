"""Find near-duplicate embeddings with an exact dual-tree traversal of cover trees.

Identical vectors are first deduplicated into one weighted point. Spark builds and traverses the top
of each label's tree one level at a time: a cell too large for a task is split around centers half
its radius apart, and cell pairs are pruned by their covering radii. Each remaining cell pair is
processed by one task, which builds and traverses the lower levels.

Pruning relies on clustered data. It has little effect on uniformly distributed high-dimensional
vectors, where the cost is quadratic in a label's distinct vectors, though task size stays bounded.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    md5,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
    zip_with,
)

from minutebars.llm.arrays import list_array_to_matrix, matrix_to_list_array
from minutebars.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    MatchBlock,
    Node,
    cosine_to_distance,
    traverse_dual_tree,
    normalize_vectors,
)
from minutebars.operators.components import connected_components
from minutebars.operators.skew import join_skewed
from minutebars.sources.scratch import materialize

_POINT_COLUMNS = ["cell", "digest", "node", "weight", "embedding"]
# Approximate sample size per cell for selecting centers. Radii are computed over all points.
_NUM_CENTER_CANDIDATES = 256
_LEAST_CHILDREN, _MOST_CHILDREN = 4, 16
_MAX_CHILD_FRACTION = 0.9


def _assign_root_cells(vectors_df: DataFrame) -> DataFrame:
    """Assign each row a root ``cell`` and a vector ``digest``, which is null for invalid rows."""
    embedding = col("embedding")
    is_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = is_finite & exists(embedding, lambda x: x != 0)
    is_valid &= col("label").isNotNull() & col("vec_id").isNotNull()
    cell = to_json(struct("label", size(embedding).alias("size")))
    return vectors_df.select(
        col("vec_id").cast("long").alias("vec_id"),
        cell.alias("cell"),
        when(is_valid, md5(concat(cell, embedding.cast("string")))).alias("digest"),
        "embedding",
    )


def _select_centers(candidates: pa.Table) -> pa.Table:
    """Select a cell's child centers from the most populated balls of half its radius.

    If nearly all points would fall in one child, all children get the same center.
    """
    points = normalize_vectors(
        list_array_to_matrix(candidates.sort_by("digest")["embedding"])
    )
    max_children = candidates["children"][0].as_py()
    centers, _, assignments = Node.root(points, np.arange(len(points))).level
    centers = centers[
        np.argsort(-np.bincount(assignments), kind="stable")[:max_children]
    ]
    if np.bincount(
        (points @ centers.T).argmax(axis=1)
    ).max() > _MAX_CHILD_FRACTION * len(points):
        centers = centers[[0] * max_children]
    parent = candidates.select(["cell", "parts"]).take([0] * len(centers))
    return parent.append_column("child", [np.arange(len(centers))]).append_column(
        "center", [matrix_to_list_array(centers)]
    )


def _assign_to_nearest_child(members: pa.Table, children: pa.Table) -> pa.Table:
    """Add each point's nearest ``child`` and distance (``gap``). Split by hash if all centers are equal."""
    assignments = np.zeros(0, np.int64)
    distances = np.zeros(0)
    if len(members):
        points = normalize_vectors(list_array_to_matrix(members["embedding"]))
        centers = list_array_to_matrix(children.sort_by("child")["center"])
        if (centers == centers[0]).all():
            assignments = members["draw"].to_numpy() % len(centers)
        else:
            assignments = (points @ centers.T).argmax(axis=1)
        distances = np.linalg.norm(points - centers[assignments], axis=1)
    return (
        members.select(_POINT_COLUMNS)
        .append_column("child", [assignments])
        .append_column("gap", [distances])
    )


def _split_large_cells(
    points_df: DataFrame, large_cells_df: DataFrame, max_cell_points: int
) -> tuple[DataFrame, DataFrame]:
    """Split large cells, returning the reassigned points and the new cells with their ``parent``."""
    num_parts = ceil(col("size") / max_cell_points)
    num_children = least(
        greatest(2 * num_parts, lit(_LEAST_CHILDREN)), lit(_MOST_CHILDREN)
    )
    split_plan_df = large_cells_df.select(
        "cell", "size", num_parts.alias("parts"), num_children.alias("children")
    )
    members_df = join_skewed(points_df, split_plan_df, ["cell"]).withColumn(
        "draw", xxhash64("cell", "digest")
    )
    candidates_by_cell = members_df.filter(
        pmod("draw", "size") < _NUM_CENTER_CANDIDATES
    ).groupBy("cell")
    schema = "cell string, parts long, child long, center array<double>"
    centers_df = materialize(
        candidates_by_cell.applyInArrow(_select_centers, schema), "centers"
    )

    members_by_part = members_df.withColumn("part", pmod("draw", "parts")).groupBy(
        "cell", "part"
    )
    replicated_centers_df = centers_df.withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    schema = (
        points_df.select(*_POINT_COLUMNS)
        .schema.add("child", "long")
        .add("gap", "double")
    )
    assigned_df = members_by_part.cogroup(
        replicated_centers_df.groupBy("cell", "part")
    ).applyInArrow(_assign_to_nearest_child, schema)
    assigned_df = materialize(assigned_df, "points")

    child_cell_id = concat_ws("/", "cell", "child").alias("cell")
    child_stats_df = assigned_df.groupBy("cell", "child").agg(
        (F.max("gap") + DISTANCE_TOLERANCE).alias("radius"), count("*").alias("size")
    )
    cells_df = child_stats_df.join(centers_df, ["cell", "child"])
    return (
        assigned_df.select(child_cell_id, *_POINT_COLUMNS[1:]),
        cells_df.select(
            col("cell").alias("parent"), child_cell_id, "size", "center", "radius"
        ),
    )


def _expand_cell_pairs(
    pairs_df: DataFrame, cells_df: DataFrame, min_cosine: float
) -> DataFrame:
    """Expand cell pairs into child pairs, pruning those too far apart to contain a match."""
    ball = struct("cell", "center", "radius")
    left_df = cells_df.select(col("parent").alias("left"), ball.alias("ours"))
    right_df = cells_df.select(col("parent").alias("right"), ball.alias("theirs"))
    squared_diffs = zip_with("ours.center", "theirs.center", lambda x, y: (x - y) ** 2)
    center_distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    is_candidate = center_distance <= cosine_to_distance(min_cosine) + col(
        "ours.radius"
    ) + col("theirs.radius")
    is_canonical_pair = (col("left") != col("right")) | (
        col("ours.cell") <= col("theirs.cell")
    )
    child_pairs_df = (
        pairs_df.join(left_df, "left")
        .join(right_df, "right")
        .filter(is_canonical_pair & is_candidate)
    )
    return child_pairs_df.select(
        col("ours.cell").alias("left"), col("theirs.cell").alias("right")
    )


def _group_by_cell_pair(
    vectors_df: DataFrame, min_cosine: float, max_cell_points: int
) -> GroupedData:
    """Group points by each cell pair (``left``, ``right``) that may contain a match."""
    if not -1 <= min_cosine <= 1 or max_cell_points < 1:
        raise ValueError(
            "the cosine must lie from -1 to 1, and a cell must hold a point"
        )
    points_df = vectors_df.filter(col("digest").isNotNull()).groupBy(
        "cell", "digest", "embedding"
    )
    points_df = points_df.agg(F.min("vec_id").alias("node"), count("*").alias("weight"))
    points_df = materialize(points_df.select(*_POINT_COLUMNS), "points")
    root_bounds = {"center": array().cast("array<double>"), "radius": lit(2.0)}
    cells_df = (
        points_df.groupBy("cell").agg(count("*").alias("size")).withColumns(root_bounds)
    )
    cells_df = materialize(cells_df, "cells")
    pairs_df = cells_df.select("cell", "cell").toDF("left", "right")
    finalized_dfs = []

    while not (
        large_cells_df := cells_df.filter(col("size") > max_cell_points)
    ).isEmpty():
        small_cells_df = cells_df.filter(col("size") <= max_cell_points).withColumn(
            "parent", col("cell")
        )
        finalized_dfs.append(
            join_skewed(points_df, small_cells_df.select("cell"), ["cell"])
        )
        points_df, child_cells_df = _split_large_cells(
            points_df, large_cells_df, max_cell_points
        )
        cells_df = materialize(child_cells_df.unionByName(small_cells_df), "cells")
        pairs_df = materialize(
            _expand_cell_pairs(pairs_df, cells_df, min_cosine), "cell-pairs"
        )

    pair_cells_df = pairs_df.withColumn(
        "cell", explode(array_distinct(array("left", "right")))
    )
    all_points_df = reduce(DataFrame.unionByName, finalized_dfs, points_df)
    return all_points_df.join(pair_cells_df, "cell").groupBy("left", "right")


def _iter_match_blocks(cell_pair: pa.Table, min_cosine: float) -> Iterator[MatchBlock]:
    """Yield the match blocks for a cell pair, marking each matching pair of rows once."""
    points = normalize_vectors(list_array_to_matrix(cell_pair["embedding"]))
    is_left = pc.equal(cell_pair["cell"], cell_pair["left"]).to_numpy()
    left_tree = Node.root(points, np.flatnonzero(is_left))
    if not is_left.all():
        yield from traverse_dual_tree(
            left_tree, Node.root(points, np.flatnonzero(~is_left)), min_cosine
        )
        return
    for rows, columns, is_match in traverse_dual_tree(left_tree, left_tree, min_cosine):
        yield MatchBlock(rows, columns, is_match & (rows[:, None] < columns))


def _union_matches(roots: np.ndarray, block: MatchBlock) -> None:
    """Merge matching rows in the union-find array ``roots``, one match per row at a time."""
    while (
        unmerged := block.linked & (roots[block.left, None] != roots[block.right])
    ).any():
        for source_rows, target_rows, mask in (
            (*block[:2], unmerged),
            (block.right, block.left, unmerged.T),
        ):
            has_match = mask.any(axis=1)
            source_roots = roots[source_rows[has_match]]
            target_roots = roots[target_rows[mask.argmax(axis=1)[has_match]]]
            np.minimum.at(
                roots,
                np.maximum(source_roots, target_roots),
                np.minimum(source_roots, target_roots),
            )
            while (roots != roots[roots]).any():
                roots[:] = roots[roots]


def find_similar_pairs(
    vectors_df: DataFrame, min_cosine: float = 0.98, max_cell_points: int = 4096
) -> DataFrame:
    """Return the id pairs (``low``, ``high``) of distinct vectors that match.

    Matching follows ``find_near_duplicate_vectors``. Identical vectors appear only under their
    minimum id. The output can still be quadratic in the size of a dense cluster.
    """

    def list_matches(cell_pair: pa.Table) -> pa.Table:
        nodes = cell_pair["node"].to_numpy()
        edges = [np.zeros((2, 0), np.int64)]
        for left, right, is_match in _iter_match_blocks(cell_pair, min_cosine):
            rows, columns = np.nonzero(is_match)
            edges.append(np.sort([nodes[left[rows]], nodes[right[columns]]], axis=0))
        return pa.table(list(np.hstack(edges)), names=["low", "high"])

    cell_pairs = _group_by_cell_pair(
        _assign_root_cells(vectors_df), min_cosine, max_cell_points
    )
    return cell_pairs.applyInArrow(list_matches, "low long, high long")


def find_near_duplicate_vectors(
    vectors_df: DataFrame, min_cosine: float = 0.98, max_cell_points: int = 4096
) -> DataFrame:
    """Assign each row of ``vectors_df`` (vec_id, embedding, label) to a near-duplicate cluster.

    Two rows match if they have the same label and dimension and their double-precision cosine
    similarity is at least ``min_cosine``. A row never matches if its id or label is null, or its
    vector is null, empty, zero or contains a null or non-finite value.

    ``n_links`` counts the other matching rows, including exact duplicates. ``component_id`` is the
    minimum id in the row's connected component, where rows sharing an id are connected, and ``kept``
    is true if that is the row's own id. Matches are counted within tasks without materializing the
    pairs. ``max_cell_points`` sets task size without affecting the result.
    """

    def count_matches(cell_pair: pa.Table) -> pa.Table:
        weights = cell_pair["weight"].to_numpy()
        nodes = cell_pair["node"].to_numpy()
        match_counts = np.zeros(len(cell_pair), np.int64)
        roots = np.arange(len(cell_pair))
        for block in _iter_match_blocks(cell_pair, min_cosine):
            match_counts[block.left] += np.einsum(
                "ij,j->i", block.linked, weights[block.right]
            )
            match_counts[block.right] += np.einsum(
                "ij,i->j", block.linked, weights[block.left]
            )
            _union_matches(roots, block)
        if cell_pair["left"][0] == cell_pair["right"][0]:
            match_counts += weights - 1
        columns = {
            "digest": cell_pair["digest"],
            "links": match_counts,
            "node": nodes,
            "root": nodes[roots],
        }
        return pa.table(columns).filter(match_counts > 0)

    assigned_df = _assign_root_cells(vectors_df)
    schema = "digest string, links long, node long, root long"
    partial_counts_df = _group_by_cell_pair(
        assigned_df, min_cosine, max_cell_points
    ).applyInArrow(count_matches, schema)
    partial_counts_df = materialize(partial_counts_df, "links")
    counts_df = partial_counts_df.groupBy("digest", "node").agg(
        F.sum("links").alias("links")
    )
    vector_counts_df = join_skewed(
        assigned_df.select("vec_id", "digest"), counts_df, ["digest"], "left"
    )
    vector_counts_df = materialize(vector_counts_df.drop("digest"), "vectors")
    edges_df = partial_counts_df.select("node", "root").union(
        vector_counts_df.select("vec_id", "node")
    )
    components_df = connected_components(edges_df).toDF("vec_id", "component")
    component_id = coalesce("component", "vec_id")
    return vector_counts_df.join(components_df, "vec_id", "left").select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
