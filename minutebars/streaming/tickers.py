"""Stateful streaming jobs that keep one row of state per ticker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from minutebars.functions.clock import bar_time
from minutebars.functions.filters import has_ticker_and_valid_datetime, all_positive
from minutebars.operators.summaries import ticker_summary
from minutebars.sources.scratch import materialize
from minutebars.sources.stored import StoredTable
from minutebars.streaming.base import StreamJob

_MAX_STATE_PARTITIONS = 64

_QUOTES_SCHEMA = "ticker string, message_id long, bar_time timestamp_ntz, closeprice double, volume double"
_LIQUIDITY_SCHEMA = "ticker string, bars long, avg_volume double, avg_close double, avg_liquidity double"


class _PerTickerJob(StreamJob):
    """Sizes shuffle partitions for a small state store rather than for full-table shuffles.

    Every state partition writes files on every batch, and Spark fixes the partition count from
    ``spark.sql.shuffle.partitions`` when a query first starts.
    """

    def settings(self) -> dict[str, str]:
        num_partitions = min(
            self.spark.sparkContext.defaultParallelism, _MAX_STATE_PARTITIONS
        )
        return {"spark.sql.shuffle.partitions": str(num_partitions)}


class LatestQuotes(_PerTickerJob):
    """Maintains the ``quotes`` table: each ticker's latest positive close on the feed.

    Selects the latest bar, breaking ties by the latest message. A max aggregation is unaffected by
    duplicate or late messages, so no other state is needed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._quotes = StoredTable(
            spark, f"{folder}/quotes", StructType.fromDDL(_QUOTES_SCHEMA)
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        quote = struct(
            "datetrans", "timetrans", "sent_at", "message_id", "closeprice", "volume"
        )
        return (
            feed.filter(has_ticker_and_valid_datetime() & all_positive("closeprice"))
            .groupBy("ticker")
            .agg(F.max(quote).alias("quote"))
            .select("ticker", "quote.*")
            .withColumn("bar_time", bar_time())
            .select(*self._quotes.schema.names)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # The upsert reads the batch twice, so materialize it to avoid updating the state twice.
        self._quotes.upsert(materialize(batch, "quotes"), ["ticker"])

    def result(self) -> DataFrame:
        return self._quotes.read()


class FileLiquidity(_PerTickerJob):
    """Maintains the ``liquidity`` table: each ticker's cumulative averages, from running sums."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._liquidity = StoredTable(
            spark, f"{folder}/liquidity", StructType.fromDDL(_LIQUIDITY_SCHEMA)
        )

    def prepare(self, bars: DataFrame) -> DataFrame:
        return ticker_summary(bars).select(*self._liquidity.schema.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._liquidity.overwrite(batch)

    def result(self) -> DataFrame:
        return self._liquidity.read()
