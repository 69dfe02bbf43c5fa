"""Tests for merging candidate blocks."""

from collections import defaultdict

from minutebars.llm.blocks import merge_blocks
from tests.support import make_df


def test_merges_only_blocks_with_high_overlap(spark, as_if_huge):
    overlapping = {pivot: set(range(pivot, pivot + 40)) for pivot in range(10)}
    hub = {100: set(range(100, 130))}
    spokes = {100 + i: {100 + i, 129, 200 + i} for i in range(1, 29)}
    blocks = overlapping | hub | spokes | {500: {500}}
    rows = [
        (pivot, doc_id, 10) for pivot, members in blocks.items() for doc_id in members
    ]
    result = merge_blocks(
        make_df(spark, rows, "pivot long, doc_id long, weight long"), 100
    ).collect()

    merged = defaultdict(set)
    for row in result:
        merged[row.pivot].add(row.doc_id)
    assert merged == {0: set(range(49))} | hub | spokes
    assert len(result) == sum(map(len, merged.values()))
    assert all(row.size == 10 * len(merged[row.pivot]) for row in result)
