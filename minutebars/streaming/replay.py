"""Replay of historical data through a streaming job, for backfills and testing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hour,
    least,
    lit,
    lpad,
    minute,
    pmod,
    unix_date,
    when,
    width_bucket,
)
from pyspark.sql.streaming import StreamingQuery

from minutebars.functions.clock import bar_time
from minutebars.sources import files
from minutebars.sources.archive import restore_files
from minutebars.sources.scratch import create_scratch_folder
from minutebars.sources.text import stream_bars
from minutebars.streaming.base import stream_table

DEFAULT_NUM_BATCHES = 3


@dataclass(frozen=True)
class ReplaySource:
    """Staged files that are moved into a stream's input folder in batches."""

    spark: SparkSession
    waiting: str
    entries: Sequence[str]
    inbox: str
    stream: DataFrame

    def release(self, batch_index: int, num_batches: int) -> None:
        """Move one of ``num_batches`` evenly sized batches of files into the input folder."""
        for index, entry in enumerate(self.entries):
            if index * num_batches // len(self.entries) == batch_index:
                files.move(
                    self.spark, f"{self.waiting}/{entry}", f"{self.inbox}/{entry}"
                )


def _create_replay_source(
    spark: SparkSession, staging_dir: str, read_stream: Callable[[str], DataFrame]
) -> ReplaySource:
    input_dir = create_scratch_folder(spark, "inbox")
    return ReplaySource(
        spark,
        staging_dir,
        files.entries(spark, staging_dir),
        input_dir,
        read_stream(input_dir),
    )


def stage_rows(
    df: DataFrame, arrival_time: Column, num_batches: int = DEFAULT_NUM_BATCHES
) -> ReplaySource:
    """Stage rows in equal-width buckets of the numeric ``arrival_time`` expression."""
    spark = df.sparkSession
    arrival_time = arrival_time.cast("double")
    min_time, max_time = df.agg(F.min(arrival_time), F.max(arrival_time)).first()
    bucket = width_bucket(
        arrival_time, lit(min_time or 0.0), lit(max_time or 0.0), num_batches
    )
    partition = lpad(least(bucket, lit(num_batches)).cast("string"), 6, "0")
    staging_dir = create_scratch_folder(spark, "recording")
    df.withColumn("part", partition).write.mode("append").partitionBy("part").parquet(
        staging_dir
    )
    return _create_replay_source(
        spark, staging_dir, lambda input_dir: stream_table(spark, input_dir, df.schema)
    )


def _to_minutes(timestamp: Column) -> Column:
    days = unix_date(timestamp.cast("date")).cast("long")
    return days * 1440 + hour(timestamp) * 60 + minute(timestamp)


def stage_feed(feed: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES) -> ReplaySource:
    """Stage feed messages in ``sent_at`` order."""
    return stage_rows(feed, _to_minutes(col("sent_at")), num_batches)


def stage_fills(
    fills: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> ReplaySource:
    """Stage fills in execution order, since they have no arrival timestamp.

    One in twenty is delayed a day to simulate late broker reports. Fills without a time come last.
    """
    delay_minutes = when(pmod(F.hash("fill_id"), lit(20)) == 0, 1440).otherwise(0)
    return stage_rows(fills, _to_minutes(bar_time()) + delay_minutes, num_batches)


def stage_files(raw_lines: DataFrame) -> ReplaySource:
    """Restore archived lines to their original text files and stage them to stream as typed bars."""
    spark = raw_lines.sparkSession
    return _create_replay_source(
        spark, restore_files(raw_lines), lambda input_dir: stream_bars(spark, input_dir)
    )


def replay(
    start_job: Callable[..., StreamingQuery],
    *sources: ReplaySource,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay sources through a job in batches, restarting the job between batches.

    ``start_job`` takes one stream per source and starts a query that terminates once caught up.
    """
    for batch_index in range(num_batches):
        for source in sources:
            source.release(batch_index, num_batches)
        start_job(*[source.stream for source in sources]).awaitTermination()
