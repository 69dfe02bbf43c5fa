"""Exactly-once ingestion of the live feed and newly arrived files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from minutebars.functions.clock import Period, format_period
from minutebars.schemas import FEED_SCHEMA
from minutebars.session import run_concurrently
from minutebars.sources.stored import StoredTable, repartition_for_write
from minutebars.sources.text import stream_bars
from minutebars.streaming.base import (
    INVALID,
    SLOT_MINUTES,
    StreamJob,
    get_time_slot,
    start_query,
    with_status,
)

_DERIVED_COLUMNS_SCHEMA = (
    "bar_time timestamp_ntz, status string, slot string, sent_day string"
)


class FeedIngest(StreamJob):
    """Appends each feed message once to ``bars``, or to ``quarantine`` if it is invalid.

    Both tables are partitioned by ``sent_day``. A redelivery is an exact copy, so it has the same
    slot as the original however late it arrives, and Parquet statistics let deduplication skip the
    other slots. A batch retried after a restart is deduplicated the same way.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = StructType(
            [*FEED_SCHEMA, *StructType.fromDDL(_DERIVED_COLUMNS_SCHEMA)]
        )
        self._bars = StoredTable(spark, f"{folder}/bars", schema, "sent_day")
        self._quarantine = StoredTable(
            spark, f"{folder}/quarantine", schema, "sent_day"
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        sent_at = col("sent_at")
        time_columns = {
            "slot": get_time_slot(sent_at, SLOT_MINUTES),
            "sent_day": format_period(sent_at, Period.DAY),
        }
        return with_status(feed).withColumns(time_columns)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Safe to collect: the number of days and slots is bounded by the date range.
        days, slots = batch.agg(collect_set("sent_day"), collect_set("slot")).first()
        if not slots:
            return
        in_slots = col("slot").isin(slots)

        def append_new_messages(messages: DataFrame, table: StoredTable) -> None:
            existing_ids = table.read(days).filter(in_slots).select("message_id")
            new_messages = messages.distinct().join(
                existing_ids, "message_id", "left_anti"
            )
            table.append(repartition_for_write(new_messages, "sent_day", "slot"))

        is_invalid = col("status") == INVALID
        run_concurrently(
            self.spark,
            [
                partial(append_new_messages, batch.filter(~is_invalid), self._bars),
                partial(
                    append_new_messages, batch.filter(is_invalid), self._quarantine
                ),
            ],
        )

    def result(self) -> DataFrame:
        return (
            self._bars.read()
            .unionByName(self._quarantine.read())
            .drop("slot", "sent_day")
        )


def append_new_files(
    spark: SparkSession, src: str, dest: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append bars from unprocessed files to a Parquet table. Reruns are idempotent.

    Use this for a plain folder of immutable files. For corrected files, use ``sync_bars``.
    """
    writer = stream_bars(spark, src).writeStream.format("parquet").option("path", dest)
    return start_query(writer, checkpoint, every)
