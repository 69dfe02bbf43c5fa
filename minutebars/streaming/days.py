"""Jobs that incrementally update results per ticker-day, with corrections replacing earlier values.

Neither job reprocesses the whole day for a new batch. Each slot persists the small amount of
intermediate state needed to compute the rest of its day.
"""

from functools import cached_property, partial
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lead,
    lit,
    split,
    substring,
    when,
)

from minutebars.functions.clock import (
    UNKNOWN_PERIOD,
    Period,
    timestamp_at_minute,
    is_valid_date,
    is_valid_time,
    minute_of_day,
)
from minutebars.functions.evaluation import with_columns_evaluated_once
from minutebars.functions.filters import all_not_null
from minutebars.functions.ordering import rank_top_n_per_group
from minutebars.operators.corrections import has_bar_key, get_latest_messages
from minutebars.operators.intraday import bars_with_moving_average
from minutebars.operators.summaries import day_summary, liquidity_over_days
from minutebars.schemas import BAR_KEY, TICKER_DAY_KEY
from minutebars.session import run_concurrently
from minutebars.sources.scratch import materialize
from minutebars.sources.stored import StoredTable
from minutebars.streaming.base import JournaledJob, filter_on_time, replace_slots


def _slot_to_day(slot: str) -> str:
    return slot[: Period.DAY]


class DailyRange(JournaledJob):
    """Maintains the ``days`` table: each ticker's daily range and liquidity.

    Each batch re-aggregates its slots into ``partials``, then rolls up the affected days.
    Corrections are applied no matter how late they arrive.
    """

    output_name = "days"
    output_columns = """ticker string, datetrans string, bars long, day_high double, day_low double,
        daily_atr double, avg_liquidity double"""

    @cached_property
    def _partials(self) -> StoredTable:
        columns = """ticker string, datetrans string, bars long, day_high double, day_low double,
            closeprice_sum double, volume_sum double, closeprice_count long, volume_count long"""
        return self.table("partials", columns)

    def prepare(self, feed: DataFrame) -> DataFrame:
        # Assign a bar with a malformed time to the first slot of its day.
        minute = when(is_valid_time(), minute_of_day()).otherwise(0)
        keyed_df = feed.drop("openprice").filter(has_bar_key())
        timestamped_df = with_columns_evaluated_once(
            keyed_df, moment=when(is_valid_date(), timestamp_at_minute(minute))
        )
        return (
            self.filed(timestamped_df, "moment")
            .drop("moment")
            .fillna({"slot": UNKNOWN_PERIOD})
        )

    def update(self, journal: StoredTable, affected_slots: list[str]) -> None:
        bars = get_latest_messages(journal.read(affected_slots))
        replace_slots(self._partials, affected_slots, day_summary(bars, "slot"))

        days = set(map(_slot_to_day, affected_slots))
        slots = [
            slot for slot in self._partials.partitions() if _slot_to_day(slot) in days
        ]
        daily_totals = (
            self._partials.read(slots)
            .groupBy(
                *TICKER_DAY_KEY, substring("slot", 1, Period.DAY.value).alias("slot")
            )
            .agg(
                F.sum("bars").alias("bars"),
                F.max("day_high").alias("day_high"),
                F.min("day_low").alias("day_low"),
                (F.max("day_high") - F.min("day_low")).alias("daily_atr"),
                liquidity_over_days().alias("avg_liquidity"),
            )
        )
        replace_slots(self.output, days, daily_totals)


class CrossoverAlerts(JournaledJob):
    """Maintains the ``alerts`` table: on-time bars whose price crosses its 10-bar moving average.

    An out-of-order bar changes the averages after it, so alerts are recomputed from each day's
    earliest affected slot onward. The calculation is seeded with the previous slot's ``tails``:
    each ticker's last nine bars of the day so far, with the forward-filled signal in ``standing``.
    """

    output_name = "alerts"
    output_columns = """message_id long, ticker string, datetrans string, timetrans string,
        closeprice double, ma double, signal string"""
    window = 10

    @cached_property
    def _tails(self) -> StoredTable:
        columns = """transid string, ticker string, datetrans string, timetrans string,
            closeprice double, standing string"""
        return self.table("tails", columns)

    def prepare(self, feed: DataFrame) -> DataFrame:
        slotted_df = self.filed(filter_on_time(feed), "bar_time")
        return slotted_df.select(
            "message_id", "sent_at", *BAR_KEY, "closeprice", "slot"
        )

    def update(self, journal: StoredTable, affected_slots: list[str]) -> None:
        earliest_slot_by_day = {
            _slot_to_day(slot): slot for slot in reversed(affected_slots)
        }
        stale_slots, seed_slots = [], []
        for day, slots in groupby(journal.partitions(), _slot_to_day):
            if day in earliest_slot_by_day:
                slots = list(slots)
                start_index = slots.index(earliest_slot_by_day[day])
                seed_slots += slots[:start_index][-1:]
                stale_slots += slots[start_index:]

        bars = get_latest_messages(journal.read(stale_slots)).filter(
            all_not_null("closeprice")
        )
        bars_with_lookback = bars.unionByName(
            self._tails.read(seed_slots), allowMissingColumns=True
        )
        is_new = all_not_null("message_id")
        signal = col("signal")
        signals = (
            bars_with_moving_average(
                bars_with_lookback, self.window, keep=["message_id", "slot", "standing"]
            )
            .with_columns(signal=when(is_new, signal).otherwise(col("standing")))
            .with_previous(previous=signal)
            .with_columns(standing=coalesce(signal, "previous"))
        )
        signals = materialize(signals.rows(), "signals")
        alerts = signals.filter(is_new & (signal != col("previous")))
        writes = [
            (self.output, alerts),
            (self._tails, self._tails_of(signals, stale_slots)),
        ]
        run_concurrently(
            self.spark,
            [partial(replace_slots, table, stale_slots, df) for table, df in writes],
        )

    def _tails_of(self, signals: DataFrame, slots: list[str]) -> DataFrame:
        """Build each slot's lookback rows, carrying a bar forward until nine newer bars follow it."""
        lookback = self.window - 1
        order_by = ["timetrans", "transid"]
        last_bars = rank_top_n_per_group(
            signals, ["ticker", "slot"], list(map(desc, order_by)), lookback
        )
        expiry_slot = lead("slot", lookback).over(
            Window.partitionBy(*TICKER_DAY_KEY).orderBy(*order_by)
        )
        target_slots = F.filter(
            split(lit(" ".join(slots)), " "),
            lambda slot: slot.startswith(col("datetrans"))
            & (slot >= col("slot"))
            & (col("until").isNull() | (slot < col("until"))),
        )
        return last_bars.withColumn("until", expiry_slot).withColumn(
            "slot", explode(target_slots)
        )
