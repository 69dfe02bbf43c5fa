"""Base classes and shared helpers for the streaming jobs."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from minutebars.functions.clock import (
    Period,
    bar_time,
    seconds_to_interval,
    format_period,
    window_start,
)
from minutebars.functions.evaluation import with_columns_evaluated_once
from minutebars.functions.filters import all_not_null
from minutebars.session import FILE_LISTING_SETTINGS, clone_session
from minutebars.sources import files
from minutebars.sources.scratch import scratch_scope
from minutebars.sources.stored import StoredTable, repartition_for_write
from minutebars.sources.text import ALL_FILES_OPTIONS

# A message is on time if it is sent no more than this many seconds after its bar.
GRACE_PERIOD_SECONDS = 600

INVALID = "invalid"
EARLY = "early"
LATE = "late"
ON_TIME = "on_time"

# Minimum and default slot duration.
SLOT_MINUTES = 10
_MINUTES_PER_DAY = 24 * 60

# Caps the micro-batch size so that a large backlog is split across batches.
_MAX_BATCH_BYTES = 64 * 2**30


def with_status(feed: DataFrame) -> DataFrame:
    """Add each message's ``bar_time`` and its ``status``: invalid, early, late or on time."""
    sent_at = col("sent_at")
    event_time = col("bar_time")
    status = (
        when(~all_not_null("transid", "ticker", "bar_time"), INVALID)
        .when(sent_at < event_time, EARLY)
        .when(sent_at > event_time + seconds_to_interval(GRACE_PERIOD_SECONDS), LATE)
        .otherwise(ON_TIME)
    )
    return with_columns_evaluated_once(feed, bar_time=bar_time()).withColumn(
        "status", status
    )


def filter_on_time(feed: DataFrame) -> DataFrame:
    """Return the valid messages sent within the grace period, with their ``bar_time``."""
    return with_status(feed).filter(col("status") == ON_TIME).drop("status")


def stream_table(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the Parquet files under a folder as a stream."""
    options = {**ALL_FILES_OPTIONS, "maxBytesPerTrigger": _MAX_BATCH_BYTES}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def start_query(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval such as ``1 minute``, or ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _rebind_to_session(session: SparkSession, stream: DataFrame) -> DataFrame:
    view = f"minutebars_{uuid.uuid4().hex}"
    stream.createGlobalTempView(view)
    try:
        global_temp_db = session.conf.get("spark.sql.globalTempDatabase")
        return session.readStream.table(f"{global_temp_db}.{view}")
    finally:
        session.catalog.dropGlobalTempView(view)


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and tables in one folder.

    It runs in an isolated session so that its ``settings`` do not affect the caller's queries.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.own_session = clone_session(spark, self.settings())

    def settings(self) -> dict[str, str]:
        """Return the job's Spark configuration overrides."""
        # A small batch may still write many files, which a single task would write sequentially.
        return {
            **FILE_LISTING_SETTINGS,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        }

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch. Must be idempotent: Spark may retry it after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the job with a trigger interval such as ``1 minute``, or ``availableNow`` if unset."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.apply(batch, batch_id)

        prepared_df = self.prepare(
            *(_rebind_to_session(self.own_session, stream) for stream in streams)
        )
        writer = prepared_df.writeStream.outputMode(self.output_mode)
        return start_query(
            writer.foreachBatch(process_batch), f"{self.folder}/checkpoint", every
        )

    def run(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Start the job, wait for it to terminate, and return its result."""
        self.start(*streams, every=every).awaitTermination()
        return self.result()


def get_time_slot(timestamp: Column, minutes: int) -> Column:
    """Return the start of the slot containing ``timestamp``, formatted as ``yyyyMMddHHmm``."""
    return format_period(window_start(timestamp, minutes), Period.MINUTE)


def replace_slots(table: StoredTable, slots: Collection[str], rows: DataFrame) -> None:
    """Overwrite the given slot partitions with ``rows`` in a single write."""
    table.overwrite(repartition_for_write(rows, "slot"), slots)


class JournaledJob(StreamJob):
    """A job that journals its input by time slot and recomputes the result of each affected slot.

    Every table is partitioned by slot, so unaffected slots are neither read nor written. A batch
    retried after a restart is journaled twice, which is equivalent to a redelivery. Results depend
    only on the journal, so a partially overwritten slot is simply written again.

    ``slot_minutes`` should roughly match the time span of a batch: short for a live feed, longer
    for a replay. It is persisted in the job folder, and resuming with a different value fails.
    """

    # Subfolder name and DDL schema of the output table.
    output_name: str
    output_columns: str

    def __init__(
        self, spark: SparkSession, folder: str, slot_minutes: int = SLOT_MINUTES
    ):
        if (
            slot_minutes < 1
            or slot_minutes % SLOT_MINUTES
            or _MINUTES_PER_DAY % slot_minutes
        ):
            raise ValueError(
                f"slot_minutes must be a multiple of {SLOT_MINUTES} and divide a day"
            )
        super().__init__(spark, folder)
        self.slot_minutes = slot_minutes
        files.require_unchanged_setting(
            spark, f"{folder}/_LAYOUT", f"slots of {slot_minutes} minutes"
        )

    def table(self, name: str, schema: StructType | str) -> StoredTable:
        """Return a table in the job folder with the given schema and a ``slot`` partition column."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        fields = [field for field in schema if field.name != "slot"]
        table_schema = StructType(fields).add("slot", "string")
        return StoredTable(
            self.own_session, f"{self.folder}/{name}", table_schema, "slot"
        )

    def filed(self, rows: DataFrame, timestamp_column: str) -> DataFrame:
        """Add a ``slot`` column derived from ``timestamp_column``."""
        return with_columns_evaluated_once(
            rows, slot=get_time_slot(col(timestamp_column), self.slot_minutes)
        )

    @cached_property
    def output(self) -> StoredTable:
        """The output table, partitioned by slot."""
        return self.table(self.output_name, self.output_columns)

    @abstractmethod
    def update(self, journal: StoredTable, affected_slots: list[str]) -> None:
        """Update the output from the affected slots of the journal."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        journal = self.table("journal", batch.schema)
        observation = Observation()
        # Safe to collect: the number of slots is bounded by the date range.
        journal.append(
            repartition_for_write(batch, "slot").observe(
                observation, collect_set("slot").alias("slots")
            )
        )
        if affected_slots := observation.get["slots"]:
            self.update(journal, sorted(affected_slots))

    def result(self) -> DataFrame:
        return replace(self.output, spark=self.spark).read().drop("slot")
