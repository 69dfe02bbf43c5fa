"""Tests for text joins that avoid shuffling unmatched rows, compared with standard joins."""

import pytest
from pyspark.sql.functions import col, count, count_if

from minutebars.llm import text_joins
from minutebars.llm.text_joins import join_texts, split_by_bloom_filter
from tests.support import assert_same_rows, make_df, collect_rows

JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]
TEXTS_SCHEMA = "doc_id int, text string, block string, bits string"
SIDE_SCHEMA = "doc_id long, spans array<long>"


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize(
    "side", [[], [(1, [1]), (1, None), (-5, []), (None, [2]), (2**40, [3])]]
)
def test_join_texts_matches_standard_join(spark, as_if_huge, how, side):
    doc_ids = [1, 1, 2, -5, None, None, 0]
    texts_df = make_df(
        spark,
        [(doc_id, None if doc_id else "", "a", "b") for doc_id in doc_ids],
        TEXTS_SCHEMA,
    )
    side = make_df(spark, side, SIDE_SCHEMA)
    expected = collect_rows(texts_df.join(side, "doc_id", how))
    assert_same_rows(join_texts(texts_df, side, ["doc_id"], how), expected)


@pytest.mark.parametrize("most_blocks, most_false_marks", [(8192, 0.04), (1, 0.5)])
def test_bloom_filter_has_full_recall_and_bounded_false_positives(
    spark, monkeypatch, most_blocks, most_false_marks
):
    monkeypatch.setattr(text_joins, "_MOST_BLOCKS", most_blocks)
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 5), ["id"]
    )
    match_count, candidate_count = candidates_df.agg(
        count_if(col("id") % 5 == 0), count("*")
    ).first()
    assert (
        match_count == 20_000
        and candidate_count - match_count < most_false_marks * 80_000
    )
    assert candidate_count + unmatched_df.count() == 100_000
