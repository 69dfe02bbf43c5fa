"""Merge-on-read bars table that ingests feed batches."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from minutebars.functions.clock import (
    UNKNOWN_PERIOD,
    Period,
    derive_partition_period,
    format_period,
)
from minutebars.operators.corrections import upsert_feed, has_bar_key
from minutebars.schemas import BAR_COLUMNS, FEED_SCHEMA
from minutebars.session import run_concurrently
from minutebars.sources.stored import (
    StoredTable,
    repartition_for_write,
    empty_dataframe,
)

_SCHEMA = StructType([*FEED_SCHEMA, StructField("period", StringType())])


def _with_day_partition(df: DataFrame) -> DataFrame:
    return df.withColumn("period", derive_partition_period(Period.DAY))


class MergedBars:
    """Bars merged with feed changes, stored as three day-partitioned tables under one folder.

    Each batch only appends its new messages to ``changes``, or to ``quarantine`` if their key is
    incomplete. Reads apply the latest change per key on top of the base ``bars``. Write cost thus
    scales with batch size regardless of how old the corrected days are, and batches can be
    replayed, reordered or retried after a failure. Call ``fold`` to compact the changes into the
    base table when the rewrite is worth the cost.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._bars, self._changes, self._quarantine = (
            StoredTable(spark, f"{folder}/{name}", _SCHEMA, "period")
            for name in ("bars", "changes", "quarantine")
        )
        for period in self._bars.partitions():
            if period != UNKNOWN_PERIOD and not (
                period.isdigit() and len(period) == Period.DAY
            ):
                raise ValueError(
                    f"{self._bars.path} is not split by day: it holds {period}"
                )

    def bars(self) -> DataFrame:
        """Return the merged bars with each row's source ``message_id`` (null for original rows)."""
        return self._merged().select(*BAR_COLUMNS, "message_id")

    def bars_near(self, batch_df: DataFrame) -> DataFrame:
        """Return the merged bars for the days a batch affects, for incremental downstream jobs."""
        affected_partitions = self._bars.partitions_of(
            _with_day_partition(batch_df.filter(has_bar_key()))
        )
        return self._merged(affected_partitions).select(*BAR_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the deduplicated rejected messages."""
        return self._quarantine.read().drop("period")

    def start_from(self, bars: DataFrame) -> None:
        """Overwrite the base table with ``bars`` and clear the pending changes."""
        base_df = empty_dataframe(self._spark, FEED_SCHEMA).unionByName(
            bars, allowMissingColumns=True
        )
        self._bars.reset(repartition_for_write(_with_day_partition(base_df), "period"))
        self._changes.overwrite(empty_dataframe(self._spark, _SCHEMA))

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of feed messages."""

        def append_new_messages(messages: DataFrame, table: StoredTable) -> None:
            existing_ids = table.read(table.partitions_of(messages)).select(
                "message_id"
            )
            new_messages = messages.distinct().join(
                existing_ids, "message_id", "left_anti"
            )
            table.append(repartition_for_write(new_messages, "period"))

        accepted_df = _with_day_partition(batch_df.filter(has_bar_key()))
        rejected_df = batch_df.filter(~has_bar_key()).withColumn(
            "period", format_period(col("sent_at"), Period.DAY)
        )
        write_tasks = [
            partial(append_new_messages, accepted_df, self._changes),
            partial(append_new_messages, rejected_df, self._quarantine),
        ]
        run_concurrently(self._spark, write_tasks)

    def fold(self) -> None:
        """Compact pending changes into their day partitions so that reading them needs no join.

        Query results are unchanged, even if compaction is interrupted.
        """
        changes = self._changes.read()

        def apply_changes(base_df: DataFrame) -> DataFrame:
            return repartition_for_write(upsert_feed(base_df, changes), "period")

        self._bars.rewrite(apply_changes, self._changes.partitions())
        self._changes.overwrite(empty_dataframe(self._spark, _SCHEMA))

    def _merged(self, partitions: Collection[str] | None = None) -> DataFrame:
        return upsert_feed(self._bars.read(partitions), self._changes.read(partitions))
