"""Jobs that keep a result per window of time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence, when

from minutebars.functions.clock import (
    Period,
    timestamp_at_minute,
    floor_to_multiple,
    minute_of_day,
    format_period,
    window_start,
)
from minutebars.functions.evaluation import with_columns_evaluated_once
from minutebars.functions.measures import traded_value
from minutebars.operators.corrections import get_earliest_messages
from minutebars.schemas import BAR_KEY
from minutebars.sources import files
from minutebars.sources.stored import StoredTable
from minutebars.streaming.base import (
    INVALID,
    LATE,
    SLOT_MINUTES,
    JournaledJob,
    filter_on_time,
    replace_slots,
    with_status,
)


class TenMinuteLiquidity(JournaledJob):
    """Keeps ``windows``: each ticker's volume and value per ten minutes of bar time.

    Only the first on-time message about a bar counts, so a window is final once everything sent
    within ten minutes of its end has been delivered.
    """

    output_name = "windows"
    output_columns = """ticker string, window_start timestamp_ntz, bars long, volume double,
        traded_value double"""

    def prepare(self, feed: DataFrame) -> DataFrame:
        start = window_start(col("bar_time"), 10).alias("window_start")
        columns = ["message_id", "sent_at", *BAR_KEY, "closeprice", "volume", start]
        return self.filed(filter_on_time(feed).select(*columns), "window_start")

    def update(self, journal: StoredTable, touched: list[str]) -> None:
        windows = (
            get_earliest_messages(journal.read(touched))
            .groupBy("ticker", "window_start", "slot")
            .agg(
                count("*").alias("bars"),
                F.sum("volume").alias("volume"),
                F.sum(traded_value()).alias("traded_value"),
            )
        )
        replace_slots(self.output, touched, windows)


class FeedAlarms(JournaledJob):
    """Keeps ``alarms``: the feed's health per five minutes of sending time.

    A window is ``degraded`` if more than a tenth of its messages are invalid or late. It is
    ``silent`` if it starts during a session and has none, although earlier and later windows do.
    """

    output_name = "alarms"
    output_columns = """window_start timestamp_ntz, messages long, invalid long, late long,
        alarm string"""
    minutes = 5

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        trading_days: DataFrame,
        slot_minutes: int = SLOT_MINUTES,
    ):
        super().__init__(spark, folder, slot_minutes)
        self._trading_days = trading_days
        # The first and the last window with messages so far.
        self._span_note = f"{folder}/_SPAN"

    def prepare(self, feed: DataFrame) -> DataFrame:
        start = window_start(col("sent_at"), self.minutes).alias("window_start")
        return self.filed(
            with_status(feed).select("message_id", "status", start), "window_start"
        )

    def update(self, journal: StoredTable, touched: list[str]) -> None:
        known = (files.read_marker(self.spark, self._span_note) or "").split()
        ends = (
            format_period(end("window_start"), Period.MINUTE) for end in (F.min, F.max)
        )
        reached = [*known, *journal.read([touched[0], touched[-1]]).agg(*ends).first()]
        span = min(reached), max(reached)
        expected = self._session_windows().filter(col("stamp").between(*span))
        newly_expected = (
            expected.filter(~col("stamp").between(*known)) if known else expected
        )
        slots = sorted({*touched, *self.output.partitions_of(newly_expected)})

        messages = col("messages")
        alarm = when(messages == 0, "silent").when(
            10 * (col("invalid") + col("late")) > messages, "degraded"
        )
        windows = (
            journal.read(slots)
            .distinct()
            .unionByName(
                expected.filter(col("slot").isin(slots)), allowMissingColumns=True
            )
            .groupBy("window_start", "slot")
            .agg(
                count("status").alias("messages"),
                count_if(col("status") == INVALID).alias("invalid"),
                count_if(col("status") == LATE).alias("late"),
            )
        )
        replace_slots(self.output, slots, windows.withColumn("alarm", alarm))
        files.write_marker(self.spark, self._span_note, " ".join(span))

    def _session_windows(self) -> DataFrame:
        opens = minute_of_day("first_minute")
        closes = minute_of_day("last_minute")
        starts = sequence(
            floor_to_multiple(opens, self.minutes), closes, lit(self.minutes)
        )
        minutes = self._trading_days.withColumn("minute", explode(starts))
        in_session = minutes.filter(col("minute") >= opens)
        windows = with_columns_evaluated_once(
            in_session, window_start=timestamp_at_minute(col("minute"))
        )
        stamped = with_columns_evaluated_once(
            windows, stamp=format_period(col("window_start"), Period.MINUTE)
        )
        return self.filed(stamped.select("window_start", "stamp"), "window_start")
