"""Merge heavily overlapping blocks of candidate documents.

Near-duplicates share signatures in many different combinations, so each can appear in hundreds of
blocks, and the same texts would be shuffled and compared in every one. A union of blocks contains
all of their candidate pairs, so merging affects only the cost, never the resulting matches.

A document's primary block (``home``) is its largest one. Each block's merge target (``aim``) is the
most common primary block among its members. Blocks with the same target are merged if their union
is cheaper to process than the separate blocks. Blocks with little overlap therefore stay separate
once their union exceeds the tile size.
"""

from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, max_by, struct

from minutebars.operators.skew import join_skewed
from minutebars.sources.scratch import materialize

# Keep merging while the last pass reduced the cost by this factor and another pass still could.
_MIN_MERGE_GAIN = 1.25


def _estimate_tiles_per_member(block_size: Column, tile_shingles: int) -> Column:
    """Estimate how many tiles each block member appears in, assuming few members are similar."""
    return greatest(block_size / tile_shingles, lit(1))


def _with_block_size(blocks: DataFrame) -> DataFrame:
    """Add each block's total weight as ``size`` and drop singleton blocks."""
    block_stats = blocks.groupBy("pivot").agg(
        count("*").alias("count"), F.sum("weight").alias("size")
    )
    non_singleton_sizes = block_stats.filter(col("count") > 1).drop("count")
    return materialize(join_skewed(blocks, non_singleton_sizes, ["pivot"]), "members")


def _estimate_tile_cost(members: DataFrame, tile_shingles: int) -> tuple[float, float]:
    """Estimate total tile weight and its lower bound (each document only in its primary block)."""
    member_cost = col("weight") * _estimate_tiles_per_member(col("size"), tile_shingles)
    doc_costs = members.groupBy("doc_id").agg(
        F.sum(member_cost).alias("all"), F.max(member_cost).alias("home")
    )
    total_cost, min_cost = doc_costs.agg(F.sum("all"), F.sum("home")).first()
    return total_cost or 0, min_cost or 0


def _choose_merge_targets(members: DataFrame) -> DataFrame:
    """Return each block's ``pivot``, ``size`` and merge target (``aim``).

    Ties are broken in favor of the block itself, then the larger block.
    """
    primary_blocks = members.groupBy("doc_id").agg(
        F.max(struct("size", "pivot")).alias("home")
    )
    votes = (
        members.join(primary_blocks, "doc_id").groupBy("pivot", "size", "home").count()
    )
    rank_key = struct("count", col("home.pivot") == col("pivot"), "home")
    targets = votes.groupBy("pivot", "size").agg(
        max_by("home.pivot", rank_key).alias("aim")
    )
    return materialize(targets, "aims")


def _run_merge_pass(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Run one merge pass. Each merged block takes the minimum pivot of its source blocks."""
    targets = _choose_merge_targets(members)
    blocks = members.drop("size")
    block_cost = col("size") * _estimate_tiles_per_member(col("size"), tile_shingles)
    union_members = (
        join_skewed(blocks, targets, ["pivot"])
        .select("aim", "doc_id", "weight")
        .distinct()
    )
    union_sizes = union_members.groupBy("aim").agg(F.sum("weight").alias("size"))
    unmerged_costs = targets.groupBy("aim").agg(
        F.sum(block_cost).alias("apart"), F.min("pivot").alias("least")
    )
    accepted_merges = (
        union_sizes.join(unmerged_costs, "aim")
        .filter(block_cost < col("apart"))
        .select("aim", "least")
    )
    pivot_mapping = materialize(
        join_skewed(targets, accepted_merges, ["aim"]).select("pivot", "least"), "moves"
    )
    new_pivot = coalesce("least", "pivot").alias("pivot")
    merged_blocks = join_skewed(blocks, pivot_mapping, ["pivot"], "left").select(
        new_pivot, "doc_id", "weight"
    )
    return materialize(merged_blocks.distinct(), "blocks")


def merge_blocks(blocks: DataFrame, tile_shingles: int) -> DataFrame:
    """Merge overlapping blocks while preserving every candidate pair.

    ``blocks`` has one row per member, with ``pivot``, ``doc_id`` and the document's ``weight``. The
    result adds the block's total weight as ``size`` and excludes singleton blocks.
    """
    members = _with_block_size(blocks)
    previous_cost = inf
    while True:
        cost, min_cost = _estimate_tile_cost(members, tile_shingles)
        if not min_cost * _MIN_MERGE_GAIN < cost < previous_cost / _MIN_MERGE_GAIN:
            return members
        members = _with_block_size(_run_merge_pass(members, tile_shingles))
        previous_cost = cost
