"""Upserts of new, late-arriving and corrected bars from the feed into stored bars."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from minutebars.functions.filters import all_not_null
from minutebars.operators.skew import join_skewed
from minutebars.schemas import BAR_KEY, TICKER_DAY_KEY
from minutebars.sources.scratch import materialize

_MESSAGE_ORDER = ["sent_at", "message_id"]
_MAX_LISTED_DATES = 10_000


def has_bar_key() -> Column:
    """Return whether all of a message's bar key columns are non-null."""
    return all_not_null(*BAR_KEY)


def _select_message_per_bar(
    messages: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    payload_cols = [
        name for name in messages.columns if name not in [*BAR_KEY, *_MESSAGE_ORDER]
    ]
    selected = agg_func(struct(*_MESSAGE_ORDER, *payload_cols)).alias("picked")
    return messages.groupBy(*BAR_KEY).agg(selected).select(*BAR_KEY, "picked.*")


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message sent for each bar key."""
    return _select_message_per_bar(messages, F.max)


def get_earliest_messages(messages: DataFrame) -> DataFrame:
    """Return the earliest message sent for each bar key."""
    return _select_message_per_bar(messages, F.min)


def upsert_feed(
    bars: DataFrame, feed: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Upsert the latest message for each key into the bars, replacing all rows with that key.

    Rows carry their source message's ``message_id`` and ``sent_at``, or null if there is none. Bars
    that already have these are deduplicated with the feed, so an older message never overwrites a
    newer one. Messages with an incomplete key are ignored. ``days`` may be a smaller table covering
    every date in the bars, which avoids scanning the bars for their dates.
    """
    messages = feed.filter(has_bar_key())
    # Most messages are inserts for new dates. The remaining keys are usually few enough for Spark
    # to broadcast, which avoids shuffling the bars.
    existing_dates = (bars if days is None else days).select("datetrans").distinct()
    keys = (
        messages.select(*BAR_KEY)
        .distinct()
        .join(existing_dates, "datetrans", "left_semi")
    )
    keys = materialize(keys, "corrected-keys")
    if "message_id" in bars.columns:
        applied_messages = bars.filter(all_not_null("message_id")).join(
            keys, BAR_KEY, "left_semi"
        )
        messages = messages.unionByName(applied_messages.select(*messages.columns))
    unchanged_bars = bars.join(keys, BAR_KEY, "left_anti")
    return unchanged_bars.unionByName(
        get_latest_messages(messages), allowMissingColumns=True
    )


def get_affected_bars(bars: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the bars for the ticker-days present in the feed.

    If the feed has few enough dates, they are pushed down as a filter so the scan skips other days.
    """
    days = materialize(
        feed.filter(has_bar_key()).select(*TICKER_DAY_KEY).distinct(), "touched-days"
    )
    dates = days.select("datetrans").distinct().take(_MAX_LISTED_DATES + 1)
    if len(dates) <= _MAX_LISTED_DATES:
        bars = bars.filter(col("datetrans").isin([row.datetrans for row in dates]))
    return join_skewed(bars, days, TICKER_DAY_KEY, "left_semi")
