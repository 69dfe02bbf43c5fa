"""Tests for streaming jobs with out-of-order delivery, late duplicates and crashes."""

import os
import time
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from minutebars.plans import streams
from minutebars.schemas import CALENDAR_SCHEMA, FEED_SCHEMA, FILLS_SCHEMA
from minutebars.sources.tables import load_table
from minutebars.sources.text import stream_bars
from minutebars.streaming.base import stream_table
from minutebars.streaming.days import CrossoverAlerts, DailyRange
from minutebars.streaming.fills import FillSlippage
from minutebars.streaming.ingest import FeedIngest, append_new_files
from minutebars.streaming.tickers import FileLiquidity, LatestQuotes
from minutebars.streaming.windows import FeedAlarms, TenMinuteLiquidity
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    bar,
    collect_column,
    make_df,
    session_time,
    collect_rows,
    snapshot,
    stop,
)

MARKET_OPEN = datetime(2015, 7, 1, 9, 16)

JOBS = {
    FeedIngest: streams.STREAM_INGEST_BARS_SQL,
    LatestQuotes: streams.STREAM_LATEST_QUOTES_SQL,
    TenMinuteLiquidity: streams.STREAM_TEN_MINUTE_LIQUIDITY_SQL,
    DailyRange: streams.STREAM_DAILY_RANGE_SQL,
    CrossoverAlerts: streams.STREAM_INTRADAY_CROSSOVERS_SQL,
    FeedAlarms: streams.STREAM_FEED_ALARMS_SQL,
    FillSlippage: streams.STREAM_FILL_SLIPPAGE_SQL,
}


@pytest.mark.parametrize("kind", JOBS)
def test_result_matches_sql_after_out_of_order_batches_and_crash(
    spark, messy_market, tmp_path, monkeypatch, kind
):
    extra_args = (
        [load_table(spark, messy_market, "trading_days")] if kind is FeedAlarms else []
    )
    job = kind(spark, str(tmp_path / "job"), *extra_args)
    table_names = ["trade_fills", "bar_feed"] if kind is FillSlippage else ["bar_feed"]
    inputs = {
        str(tmp_path / name): load_table(spark, messy_market, name)
        for name in table_names
    }

    def write_batch(offset):
        for input_dir, df in inputs.items():
            batch_df = make_df(spark, collect_rows(df)[offset::2], df.schema)
            batch_df.coalesce(1).write.mode("append").parquet(input_dir)

    def run_job():
        sources = [
            stream_table(spark, input_dir, df.schema)
            for input_dir, df in inputs.items()
        ]
        return job.run(*sources)

    write_batch(0)
    apply = job.apply
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            job, "apply", lambda batch_df, batch_id: stop(apply(batch_df, batch_id))
        )
        run_job()
    write_batch(1)
    assert_matches_sql(run_job(), messy_market, JOBS[kind])


def apply_batches(job, *batches):
    """Apply batches of (sent_minute, bar_minute, close) tuples, yielding the result after each.

    FillSlippage jobs also receive one fill at the time of each bar.
    """
    for batch_id, batch in enumerate(batches):
        messages = [
            (
                sent_minute * 1000 + bar_minute,
                MARKET_OPEN + timedelta(minutes=sent_minute),
                *bar(close, time=session_time(bar_minute)),
            )
            for sent_minute, bar_minute, close in batch
        ]
        fills = [
            (
                bar_minute,
                1,
                1,
                "AAA",
                "20150701",
                session_time(bar_minute),
                "buy",
                1,
                9,
                9,
            )
            for _, bar_minute, _ in batch
        ]
        inputs = (
            [make_df(job.spark, fills, FILLS_SCHEMA)]
            if isinstance(job, FillSlippage)
            else []
        )
        job.apply(
            job.prepare(*inputs, make_df(job.spark, messages, FEED_SCHEMA)), batch_id
        )
        yield job.result()


@pytest.mark.parametrize(
    "kind", [DailyRange, CrossoverAlerts, TenMinuteLiquidity, FillSlippage]
)
def test_incremental_batch_does_not_read_or_rewrite_earlier_partitions(
    spark, tmp_path, kind
):
    history = [(minute, minute, 10 + minute * 7 % 5) for minute in [*range(44), 50, 70]]
    latest_batch = [(71, 71, 1), (80, 80, 99)]
    (expected_df,) = apply_batches(
        kind(spark, str(tmp_path / "at-once")), history + latest_batch
    )
    job_dir = tmp_path / "in-steps"
    results = apply_batches(kind(spark, str(job_dir)), history, latest_batch)
    next(results)

    def list_earlier_partitions(table_glob: str) -> list:
        partitions = sorted(job_dir.glob(f"{table_glob}/slot=20150701????"))
        return [partition for partition in partitions if partition.name[-4:] < "1020"]

    for path in (
        path
        for partition in list_earlier_partitions("journal")
        for path in partition.glob("part-*")
    ):
        path.write_text("corrupted for the test, so that reading this slot fails")
    before = list(map(snapshot, list_earlier_partitions("*")))
    assert_same_rows(next(results), collect_rows(expected_df))
    assert (
        len(before) > 6 and list(map(snapshot, list_earlier_partitions("*"))) == before
    )


def test_rejects_changed_slot_minutes_for_existing_job(spark, tmp_path):
    DailyRange(spark, str(tmp_path), slot_minutes=60)
    with pytest.raises(ValueError, match="slots of 60 minutes"):
        DailyRange(spark, str(tmp_path))


def backdate_files(*paths):
    for path in paths:
        os.utime(path, (time.time() - 30 * 86_400,) * 2)


def test_processes_backdated_feed_files_without_changing_session_config(
    spark, tmp_path, monkeypatch
):
    job = LatestQuotes(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    monkeypatch.setattr(spark.conf, "set", stop)
    for ticker in ("NEW", "OLD"):
        make_df(spark, [(1, MARKET_OPEN, *bar(5, ticker))], FEED_SCHEMA).write.parquet(
            str(input_dir / ticker)
        )
        backdate_files(*input_dir.glob("OLD/*"))
        quotes_df = job.run(stream_table(spark, str(input_dir), FEED_SCHEMA))
    assert sorted(collect_column(quotes_df, "ticker")) == ["NEW", "OLD"]


def test_correction_retracts_alert(spark, tmp_path):
    job = CrossoverAlerts(spark, str(tmp_path))
    results = apply_batches(job, [(0, 0, 10), (1, 1, 12), (2, 2, 5)], [], [(3, 2, 15)])
    assert [collect_column(result, "signal") for result in results] == [
        ["exit"],
        ["exit"],
        [],
    ]


def test_correction_lowers_daily_high(spark, tmp_path):
    job = DailyRange(spark, str(tmp_path))
    results = apply_batches(job, [(0, 0, 10), (1, 1, 99)], [(500, 1, 11)], [(2, 1, 77)])
    assert [collect_column(result, "day_high") for result in results] == [
        [99],
        [11],
        [11],
    ]


def test_silent_alarm_is_raised_then_revised_by_late_batch(spark, tmp_path):
    calendar_df = make_df(
        spark, [("20150701", "09:16:00", "15:30:00")], CALENDAR_SCHEMA
    )
    job = FeedAlarms(spark, str(tmp_path), calendar_df)
    results = apply_batches(job, [(4, 4, 1)], [(19, 19, 1)], [(14, 0, 1)])
    assert [
        collect_column(result.orderBy("window_start"), "alarm") for result in results
    ] == [
        [None],
        [None, "silent", "silent", None],
        [None, "silent", "degraded", None],
    ]


def test_ingests_each_file_once_regardless_of_age(spark, raw_folder, tmp_path):
    job = FileLiquidity(spark, str(tmp_path / "job"))
    table_path = str(tmp_path / "table")

    def ingest_and_count():
        append_new_files(
            spark, str(raw_folder), table_path, f"{table_path}-progress"
        ).awaitTermination()
        liquidity_df = job.run(stream_bars(spark, str(raw_folder)))
        return spark.read.parquet(table_path).count(), sum(
            collect_column(liquidity_df, "bars")
        )

    assert ingest_and_count() == (9, 9)
    before = snapshot(tmp_path / "job" / "liquidity")
    assert ingest_and_count() == (9, 9)
    assert snapshot(tmp_path / "job" / "liquidity") == before
    (raw_folder / "three.csv").write_text("10,AAA\n")
    backdate_files(raw_folder / "three.csv")
    assert ingest_and_count() == (10, 10)
