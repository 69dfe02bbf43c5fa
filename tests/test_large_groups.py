import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from minutebars.operators import skew
from minutebars.operators.asof import asof_join
from minutebars.operators.ordered import OrderedGroups
from minutebars.operators.skew import join_skewed, split_by_group_size
from tests.support import assert_same_rows, collect_column, make_df, physical_plan


@pytest.mark.parametrize("limit", [3, 25, 1000])
def test_window_results_are_independent_of_group_segmentation(
    spark, max_group_rows, limit
):
    max_group_rows(limit)
    rng = random.Random(limit)
    groups = {
        key: [rng.choice([None, None, rng.randrange(9)]) for _ in range(size)]
        for key, size in {"large": 70, None: 30, "small": 3}.items()
    }
    rows = [
        (key, *entry) for key, values in groups.items() for entry in enumerate(values)
    ]
    rng.shuffle(rows)

    result = (
        OrderedGroups.of(
            make_df(spark, rows, "key string, at int, value long"), ["key"], ["at"]
        )
        .with_trailing(
            5, lambda window: {"recent": F.sum("value").over(window.rowsBetween(-5, 0))}
        )
        .with_previous(previous=col("value"))
        .with_total_before(total=col("value"))
    )

    def build_expected_row(key, index, value):
        trailing = [
            v for v in groups[key][max(index - 5, 0) : index + 1] if v is not None
        ]
        preceding = [v for v in groups[key][:index] if v is not None]
        previous = preceding[-1] if preceding else None
        return (
            key,
            index,
            value,
            sum(trailing) if trailing else None,
            previous,
            sum(preceding),
        )

    assert_same_rows(result.rows(), [build_expected_row(*row) for row in rows])


def test_duplicate_rows_are_distributed_across_segments(spark, max_group_rows):
    max_group_rows(1000)
    duplicates_df = spark.range(0, 8000, 1, 16).select(
        lit("hot").alias("key"), lit(1).alias("place")
    )
    groups = OrderedGroups.of(duplicates_df, ["key"], ["place"])
    assert (
        max(collect_column(groups.segments.rows.groupBy("_segment").count(), "count"))
        <= 1500
    )
    numbered_df = groups.with_total_before(number=lit(1)).rows()
    assert sorted(collect_column(numbered_df, "number")) == list(range(8000))


@pytest.mark.parametrize("listed", [1, 100])
def test_split_isolates_only_oversized_groups(
    spark, max_group_rows, monkeypatch, listed
):
    monkeypatch.setattr(skew, "_MAX_LISTED_GROUPS", listed)
    df = make_df(spark, [("a",)] * 3 + [(None,)] * 4 + [("b",)] * 5, "key string")
    assert split_by_group_size(df, ["key"]).oversized is None
    max_group_rows(3)
    split = split_by_group_size(df, ["key"])
    assert collect_column(split.fitting, "key") == ["a"] * 3
    assert (split.oversized.count(), split.excess) == (9, 3)


def test_oversized_group_filter_is_pushed_down(spark, max_group_rows, tmp_path):
    make_df(spark, [("hot",)] * 9 + [("cold",)], "key string").write.parquet(
        str(tmp_path / "rows")
    )
    max_group_rows(3)
    split = split_by_group_size(spark.read.parquet(str(tmp_path / "rows")), ["key"])
    plan = physical_plan(split.oversized)
    assert "EqualTo(key,hot)" in plan and "Join" not in plan


def test_aqe_skew_join_applies_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 50_000, 1, 8).selectExpr(
        "if(id % 50 = 0, id, 1) AS key", "id"
    )
    min_ids_df = skewed_df.groupBy("key").agg(F.min("id").alias("least"))
    count_above_min = count_if(col("id") > col("least")).alias("above")
    result = (
        join_skewed(skewed_df, min_ids_df, ["key"]).groupBy("key").agg(count_above_min)
    )
    assert sum(row.above for row in result.collect()) == 50_000 - 1001
    assert "skew=true" in physical_plan(result)


def test_asof_join_matches_latest_row_at_or_before_timestamp(spark):
    left_rows = [("a", 0), ("a", 1), ("a", 5), ("a", None), ("b", 9), (None, 9)]
    right_rows = [("a", 1, 1), ("a", 1, 2), ("a", 6, 3), ("a", None, 4), (None, 1, 5)]
    joined_df = asof_join(
        make_df(spark, left_rows, "key string, at int"),
        make_df(spark, right_rows, "key string, at int, id int"),
        ["key"],
        "at",
        "id",
        "match",
    )
    assert_same_rows(
        joined_df.select("key", "at", "match.id"),
        [(*row, 2 if row in [("a", 1), ("a", 5)] else None) for row in left_rows],
    )
