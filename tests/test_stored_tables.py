"""Tests for tables that are updated in place and their scratch storage."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from minutebars.jobs.daily_summary import DailySummary
from minutebars.jobs.feed_merge import MergedBars
from minutebars.operators.corrections import upsert_feed, get_affected_bars
from minutebars.schemas import BARS_SCHEMA, FEED_SCHEMA
from minutebars.session import run_concurrently
from minutebars.sources import files, scratch
from minutebars.sources.stored import StoredTable
from tests.support import (
    Stop,
    assert_same_rows,
    bar,
    collect_column,
    day,
    make_df,
    make_daily_bars,
    collect_rows,
    snapshot,
    stop,
)


def make_message(message_id, hour, close, **fields):
    return message_id, datetime(2015, 10, 7, hour), *bar(close, **fields)


def select_closes(table: MergedBars):
    return table.bars().select("datetrans", "closeprice", "message_id")


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    table = MergedBars(spark, str(tmp_path))
    table.start_from(make_df(spark, make_daily_bars([1, 2]) * 2))
    before = snapshot(tmp_path / "bars")
    older_batch = [
        make_message(1, 9, 10, day=day(0)),
        make_message(2, 9, 30, day="bad"),
        make_message(3, 9, 5, ticker=None),
    ]
    newer_batch = [make_message(4, 10, None, day=day(0))]
    for batch in (newer_batch, older_batch * 2, older_batch):
        table.merge(make_df(spark, batch, FEED_SCHEMA))

    duplicates = [(day(1), 2.0, None)] * 2
    assert_same_rows(
        select_closes(table), [(day(0), None, 4), ("bad", 30.0, 2), *duplicates]
    )
    assert collect_column(table.quarantine(), "message_id") == [3]
    assert snapshot(tmp_path / "bars") == before


def test_merge_can_be_retried_after_partial_write(spark, tmp_path, monkeypatch):
    table = MergedBars(spark, str(tmp_path))
    table.start_from(make_df(spark, [bar(1)]))
    feed_df = make_df(
        spark,
        [make_message(1, 9, 10), make_message(2, 9, 20, transid="2")],
        FEED_SCHEMA,
    )
    append = StoredTable.append
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            StoredTable, "append", lambda target, df: stop(append(target, df.limit(1)))
        )
        table.merge(feed_df)
    table.merge(feed_df)
    assert_same_rows(
        select_closes(table), [("20150701", 10.0, 1), ("20150701", 20.0, 2)]
    )


def test_interrupted_compaction_recovers_without_scratch_data(
    spark, tmp_path, monkeypatch
):
    table = MergedBars(spark, str(tmp_path))
    table.start_from(make_df(spark, [bar(1), bar(2, transid="2")]))
    table.merge(make_df(spark, [make_message(2, 9, 10)], FEED_SCHEMA))
    overwrite = StoredTable.overwrite

    def truncate_and_crash(target, df, partitions):
        stop(overwrite(target, df.limit(0), partitions))

    with monkeypatch.context() as patch, pytest.raises(Stop), scratch.scratch_scope():
        patch.setattr(StoredTable, "overwrite", truncate_and_crash)
        table.fold()
    assert spark.read.parquet(str(tmp_path / "bars")).count() == 0
    assert len(list(tmp_path.glob("bars.staged-*"))) == 1

    expected = [("20150701", 10.0, 2), ("20150701", 2.0, None)]
    assert_same_rows(select_closes(table), expected)
    table.fold()
    assert not list((tmp_path / "changes").glob("period=*"))
    assert len(list(tmp_path.glob("bars.staged-*"))) == 1
    table.merge(make_df(spark, [make_message(1, 8, 77)], FEED_SCHEMA))
    assert_same_rows(select_closes(table), expected)


def test_rejects_bars_not_partitioned_by_day(spark, tmp_path):
    (tmp_path / "bars" / "period=201507").mkdir(parents=True)
    with pytest.raises(ValueError, match="not split by day"):
        MergedBars(spark, str(tmp_path))


def test_interrupted_marker_write_preserves_previous_value(
    spark, tmp_path, monkeypatch
):
    marker_path = str(tmp_path / "LATEST")
    write = files._write
    files.write_marker(spark, marker_path, "old")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            files,
            "_write",
            lambda session, path, content: stop(write(session, path, b"")),
        )
        files.write_marker(spark, marker_path, "new")
    assert files.read_marker(spark, marker_path) == "old"
    files.write_marker(spark, marker_path, "new")
    assert files.read_marker(spark, marker_path) == "new"


def test_summary_update_recomputes_only_dependent_days(spark, tmp_path):
    bars_df = make_df(
        spark,
        make_daily_bars(range(1, 71)) + make_daily_bars(range(1, 71), ticker="BBB"),
    )
    feed_df = make_df(spark, [make_message(1, 9, 500, day=day(25))], FEED_SCHEMA)
    merged_df = upsert_feed(bars_df, feed_df)
    summary = DailySummary(spark, str(tmp_path / "summary"))
    rebuilt_summary = DailySummary(spark, str(tmp_path / "rebuilt"))
    summary.build(bars_df)
    rebuilt_summary.build(merged_df)
    march_snapshot = snapshot(tmp_path / "summary" / "month=201503")

    for _ in range(2):
        changed_df = summary.update(merged_df, feed_df)
        dependent_keys = [("AAA", day(offset)) for offset in range(25, 35)]
        assert_same_rows(changed_df.select("ticker", "datetrans"), dependent_keys)
        assert_same_rows(summary.read(), collect_rows(rebuilt_summary.read()))
    assert snapshot(tmp_path / "summary" / "month=201503") == march_snapshot


def test_summary_update_reads_only_affected_partitions(spark, tmp_path):
    bars_df = make_df(
        spark, make_daily_bars([1, 2, 3]) + make_daily_bars([4, 5, 6], ticker="BBB")
    )
    bars_df.write.partitionBy("datetrans").parquet(str(tmp_path / "bars"))
    for path in (tmp_path / "bars" / f"datetrans={day(0)}").glob("part-*"):
        path.write_text("corrupted for the test, so that reading this day fails")
    stored_df = spark.read.schema(BARS_SCHEMA).parquet(str(tmp_path / "bars"))
    affected_df = get_affected_bars(
        stored_df, make_df(spark, [make_message(1, 9, 500, day=day(1))], FEED_SCHEMA)
    )
    assert collect_column(affected_df, "closeprice") == [2]


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = scratch.create_scratch_folder(spark, "test")
    with scratch.scratch_scope():
        (scoped_folder,) = run_concurrently(
            spark, [lambda: scratch.create_scratch_folder(spark, "test")]
        )
        assert Path(scoped_folder).parent == Path(unscoped_folder).parent
    assert files.exists(spark, unscoped_folder) and not files.exists(
        spark, scoped_folder
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "test"
        )
