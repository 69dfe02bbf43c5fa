"""As-of join of executed trades to the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode, struct, when

from minutebars.functions.clock import bar_time, seconds_to_interval
from minutebars.functions.evaluation import with_columns_evaluated_once
from minutebars.functions.filters import all_not_null
from minutebars.functions.measures import trade_sign
from minutebars.operators.ordered import OrderedGroups
from minutebars.sources.stored import StoredTable
from minutebars.streaming.base import (
    JournaledJob,
    filter_on_time,
    replace_slots,
    get_time_slot,
)

# A bar older than this many seconds is too stale to use as the market price.
MAX_QUOTE_AGE_SECONDS = 600


class FillSlippage(JournaledJob):
    """Maintains the ``fills`` table: each trade's slippage against the market price.

    The market price is the close of the latest on-time bar in the preceding ten minutes. Both
    streams share one journal, so arrival order does not matter. A bar near the end of a slot is
    also written to the next one, so each slot can be processed independently.
    """

    output_name = "fills"
    output_columns = """fill_id long, ticker string, message_id long, closeprice double,
        market_cost double"""

    def prepare(self, fills: DataFrame, feed: DataFrame) -> DataFrame:
        event_time = col("bar_time")
        expiry = event_time + seconds_to_interval(MAX_QUOTE_AGE_SECONDS)
        slots = array(
            get_time_slot(event_time, self.slot_minutes),
            get_time_slot(expiry, self.slot_minutes),
        )
        quotes = (
            filter_on_time(feed.filter(all_not_null("closeprice")))
            .select("ticker", event_time, "sent_at", "message_id", "closeprice")
            .withColumn("slot", explode(array_distinct(slots)))
        )
        trades = (
            with_columns_evaluated_once(fills, bar_time=bar_time())
            .filter(all_not_null("ticker", "bar_time"))
            .select(
                "ticker",
                event_time,
                "fill_id",
                trade_sign().alias("sign"),
                "actual_price",
            )
        )
        return self.filed(trades, "bar_time").unionByName(
            quotes, allowMissingColumns=True
        )

    def update(self, journal: StoredTable, affected_slots: list[str]) -> None:
        quote = when(
            all_not_null("message_id"), struct("bar_time", "message_id", "closeprice")
        )
        # A fill has a null sent_at, so it sorts after bars with the same timestamp.
        order_by = ["bar_time", "sent_at", "message_id"]
        events = OrderedGroups.of(
            journal.read(affected_slots), ["ticker", "slot"], order_by
        )
        slippage = (col("actual_price") - col("quote.closeprice")) * col("sign")
        matched_fills = (
            events.with_previous(quote=quote)
            .rows()
            .filter(all_not_null("fill_id"))
            .filter(
                col("bar_time")
                <= col("quote.bar_time") + seconds_to_interval(MAX_QUOTE_AGE_SECONDS)
            )
            .select(
                "fill_id",
                "ticker",
                "quote.message_id",
                "quote.closeprice",
                slippage.alias("market_cost"),
                "slot",
            )
        )
        replace_slots(self.output, affected_slots, matched_fills.distinct())
