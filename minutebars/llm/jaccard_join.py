"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

1. Documents with identical shingle sets are deduplicated, with the minimum ID as representative.
2. Each PartEnum signature has a pivot, the minimum document ID with that signature. A pivot's block
   contains all documents with a signature assigned to that pivot, so any two similar documents
   share a block. Heavily overlapping blocks are merged to avoid comparing their pairs repeatedly.
3. Blocks are split into tiles of bounded size. A task compares a tile's sets exactly and returns
   only a spanning forest of the similarity graph, never the full list of pairs.
4. If a block spans several tiles, members outside its largest component are then compared with all
   others. Pairs within that component are skipped, so large near-duplicate clusters take linear
   time.

Shingles are compared by 64-bit hash and whole sets by 128-bit hash.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from minutebars.llm.arrays import (
    to_list_array,
    mix64,
    counts_to_offsets,
    iter_bounded_batches,
    sum_by_group,
)
from minutebars.llm.blocks import merge_blocks
from minutebars.llm.frames import select_id_and_text, materialize_join_side, sum_as_int
from minutebars.llm.partenum import (
    build_common_bitmap,
    find_recurring_signatures,
    generate_signatures,
)
from minutebars.llm.postings import ALONE, FOLLOWS, Postings, Shard, match_postings
from minutebars.llm.shingles import merge_similar_groups, build_shingle_sets
from minutebars.llm.text_joins import join_texts
from minutebars.operators.components import connected_components
from minutebars.operators.skew import join_skewed
from minutebars.sources.scratch import materialize

_SET_DIGEST_COLUMNS = ["n_shingles", "sum", "mixed_sum"]
_TILE_KEYS = ["pivot", "low", "high"]
# Per-document overhead added to the shingle count, so tiles of tiny texts have bounded row counts.
_MEMBER_WEIGHT = 50
# About one in this many block members is replicated to a second chunk.
_MEMBERS_PER_BRIDGE = 8
_SLICES_PER_BATCH = 4
# A higher limit would saturate the common-signature bitmap with false positives.
_MAX_COMMON_SIGNATURES = 500_000


def _compute_set_digests(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute each row's shingle set digest.

    The first row of each batch also lists that batch's ``recurring`` signatures.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(
            pa.concat_batches, batched(iter_bounded_batches(batches), _SLICES_PER_BATCH)
        ):
            sets = build_shingle_sets(batch["text"], width)
            offsets, keys = counts_to_offsets(sets.sizes), find_recurring_signatures(
                sets, threshold
            )
            hash_arrays = sets.hashes, mix64(sets.hashes)
            hash_sums = [
                sum_by_group(hashes.view(np.int64), offsets) for hashes in hash_arrays
            ]
            recurring = to_list_array(
                keys.view(np.int64), [0] + [len(keys)] * len(batch)
            )
            columns = [batch["doc_id"], sets.sizes, *hash_sums, recurring]
            yield pa.record_batch(
                columns, names=["doc_id", *_SET_DIGEST_COLUMNS, "recurring"]
            )

    schema = (
        "doc_id long, n_shingles long, sum long, mixed_sum long, recurring array<long>"
    )
    return materialize(texts.mapInArrow(digest_batches, schema), "sets")


def _broadcast_common_signatures(digests: DataFrame) -> Broadcast:
    """Broadcast a bitmap of the signatures that recur in the most batches.

    The bitmap is only an optimization and does not affect which documents match.
    """
    key_counts = (
        digests.select(explode("recurring").alias("key")).groupBy("key").count()
    )
    keys = (
        key_counts.orderBy(desc("count"), "key")
        .limit(_MAX_COMMON_SIGNATURES)
        .toArrow()["key"]
    )
    return digests.sparkSession.sparkContext.broadcast(
        build_common_bitmap(keys.to_numpy())
    )


def _find_identical_sets(digests: DataFrame) -> DataFrame:
    """Return each row's ``n_shingles`` and ``original``, the minimum ID with the same set."""
    min_ids = (
        digests.filter("n_shingles > 0")
        .groupBy(*_SET_DIGEST_COLUMNS)
        .agg(F.min("doc_id").alias("least"))
    )
    original_id = when(col("doc_id").isNotNull(), coalesce("least", "doc_id")).alias(
        "original"
    )
    joined = join_skewed(digests, min_ids, _SET_DIGEST_COLUMNS, "left")
    return materialize(joined.select("doc_id", "n_shingles", original_id), "profiles")


def _assign_pivots(shard: Shard) -> pa.Table:
    """Assign pivots to documents. ``FOLLOWS`` rows get a null pivot, resolved later by signature."""
    columns = {
        "doc_id": shard.owner[0],
        "pivot": pa.array(shard.first[0], mask=shard.state == FOLLOWS),
        "signature": pa.array(shard.key, mask=shard.state == ALONE),
    }
    return pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])


def _build_candidate_blocks(
    texts: DataFrame,
    profiles: DataFrame,
    common_bitmap: Broadcast,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the representative documents in each block as ``pivot``, ``doc_id`` and ``weight``."""

    def build_postings(batch: pa.RecordBatch) -> Postings:
        keys, set_indices = generate_signatures(
            build_shingle_sets(batch["text"], width), threshold, common_bitmap.value
        )
        return Postings(keys, keys, [np.asarray(batch["doc_id"])[set_indices]])

    expected_postings = (
        sum_as_int(profiles, col("n_shingles")) * 2.25 * float(1 / threshold - 1)
    )
    schema = "doc_id long, pivot long, signature long"
    matches = match_postings(
        texts,
        build_postings,
        _assign_pivots,
        schema,
        owner=["doc_id"],
        expected=expected_postings,
        keep_keys=True,
    )
    matches = materialize(matches, "signatures")
    resolved = matches.filter(col("pivot").isNotNull())
    pivot_lookup = (
        resolved.filter(col("signature").isNotNull())
        .select("signature", "pivot")
        .distinct()
    )
    unresolved = matches.filter(col("pivot").isNull()).drop("pivot")
    members = resolved.unionByName(join_skewed(unresolved, pivot_lookup, ["signature"]))
    representatives = profiles.filter(col("doc_id") == col("original")).groupBy(
        "doc_id"
    )
    weights = representatives.agg(
        (F.max("n_shingles") + _MEMBER_WEIGHT).alias("weight")
    )
    blocks = members.select("pivot", "doc_id").distinct().join(weights, "doc_id")
    return materialize(blocks, "blocks")


def _hash_to_chunk(count: str) -> Column:
    return pmod(xxhash64("pivot", "doc_id"), col(count))


def _build_intra_chunk_tiles(members: DataFrame) -> DataFrame:
    """Split each block into ``chunks`` tiles, placing the pivot in all and some members in two.

    The replicated members connect near-duplicates across chunks even if none matches the pivot.
    """
    pivot_chunks = when(
        col("doc_id") == col("pivot"), sequence(lit(0), col("chunks") - 1)
    )
    replica_chunk = pmod(xxhash64("doc_id"), col("chunks") * _MEMBERS_PER_BRIDGE)
    member_chunks = F.filter(
        array(_hash_to_chunk("chunks"), replica_chunk),
        lambda chunk: chunk < col("chunks"),
    )
    assignments = members.withColumn(
        "low", explode(pivot_chunks.otherwise(array_distinct(member_chunks)))
    )
    return assignments.withColumns({"high": col("low"), "group": col("doc_id")})


def _build_cross_chunk_tiles(
    members: DataFrame, components: DataFrame, tile_shingles: int
) -> DataFrame:
    """Build two-chunk tiles pairing members outside a block's largest component with all others."""
    labeled = members.join(components.toDF("doc_id", "group"), "doc_id", "left")
    labeled = materialize(
        labeled.withColumn("group", coalesce("group", "doc_id")), "members"
    )
    weights = labeled.groupBy("pivot", "group").agg(F.sum("weight").alias("weight"))
    block_stats = weights.groupBy("pivot").agg(
        F.max(struct("weight", "group"))["group"].alias("largest"),
        ceil(F.max("weight") / tile_shingles).alias("inside"),
        ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("outside"),
    )
    is_in_largest = col("group") == col("largest")
    n_outside_chunks = col("outside")
    chunk_id = when(
        is_in_largest, n_outside_chunks + _hash_to_chunk("inside")
    ).otherwise(_hash_to_chunk("outside"))
    n_paired_chunks = when(is_in_largest, n_outside_chunks).otherwise(
        n_outside_chunks + col("inside")
    )
    return (
        join_skewed(labeled, block_stats.filter(n_outside_chunks > 0), ["pivot"])
        .withColumn("own", chunk_id)
        .withColumn("other", explode(sequence(lit(0), n_paired_chunks - 1)))
        .filter(col("own") != col("other"))
        .withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    candidate_ids = materialize(members.select("doc_id").distinct(), "candidates")
    return join_texts(texts, candidate_ids, ["doc_id"], "left_semi").distinct()


def _links(
    tiles: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return edges between groups that connect all similar documents within each tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        groups = tile["group"].to_numpy()
        merged = merge_similar_groups(
            build_shingle_sets(tile["text"], width), groups, threshold
        )
        return pa.table(
            {"node": groups[merged != groups], "component": merged[merged != groups]}
        )

    tile_texts = texts.join(
        materialize_join_side(tiles.select(*_TILE_KEYS, "doc_id", "group"), "tiles"),
        "doc_id",
    )
    return tile_texts.groupBy(*_TILE_KEYS).applyInArrow(
        find_tile_edges, "node long, component long"
    )


def cluster_by_jaccard(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Cluster ``docs`` (doc_id, text) into connected components of near-duplicates.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` for every input row.

    Two documents match if the Jaccard similarity of their ``width``-word shingle sets is greater
    than or equal to ``threshold``. ``component_id`` is the minimum ID in the component. ASCII
    letters are lowercased, a text with fewer than ``width`` words is a single shingle, and a text
    that is null or has no words matches nothing. Rows sharing an ID are treated as one document.
    A row with a null ID gets a null component. ``tile_shingles`` controls the work per task and
    does not affect the result.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width positive"
        )
    ratio = Fraction(threshold).limit_denominator(10_000)
    digests = _compute_set_digests(select_id_and_text(docs), width, ratio)
    profiles = _find_identical_sets(digests)
    texts = select_id_and_text(docs).filter(col("doc_id").isNotNull())

    blocks = _build_candidate_blocks(
        texts, profiles, _broadcast_common_signatures(digests), width, ratio
    )
    n_chunks = ceil(col("size") / tile_shingles)
    members = merge_blocks(blocks, tile_shingles).withColumn("chunks", n_chunks)
    candidates = _get_member_texts(members, texts)

    components = connected_components(
        _links(_build_intra_chunk_tiles(members), candidates, width, ratio)
    )
    split_blocks = members.filter("chunks > 1")
    if not split_blocks.isEmpty():
        tiles = _build_cross_chunk_tiles(split_blocks, components, tile_shingles)
        candidates = _get_member_texts(split_blocks, texts)
        components = connected_components(
            components.union(_links(tiles, candidates, width, ratio))
        )

    labeled = join_skewed(
        profiles, components.toDF("original", "component"), ["original"], "left"
    )
    component_id = coalesce("component", "original").alias("component_id")
    return labeled.select("doc_id", "n_shingles", component_id)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each ``cluster_by_jaccard`` cluster, unchanged.

    If several rows share that ID, keep one whose text sorts first. All rows with null IDs are kept.
    """
    clusters = cluster_by_jaccard(docs, threshold, width).filter(
        col("doc_id").isNotNull()
    )
    id_counts = clusters.groupBy("doc_id", "component_id").count()
    is_representative = col("doc_id") == col("component_id")
    is_duplicate_id = col("count") > 1
    duplicates = materialize(
        id_counts.filter(~is_representative | is_duplicate_id), "duplicates"
    )
    row = struct(*(col(f"`{name}`") for name in docs.columns))
    deduplicated = (
        join_texts(docs, duplicates.filter(is_representative), ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(min_by(row, struct("text", to_json(row))).alias("row"))
    )
    return deduplicated.select("row.*").unionByName(
        join_texts(docs, duplicates, ["doc_id"], "left_anti")
    )
