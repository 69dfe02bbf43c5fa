"""Gap detection against the exchange calendar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    lag,
    lead,
    struct,
    transform,
    when,
)

from minutebars.functions.clock import (
    floor_to_multiple,
    is_valid_date,
    is_valid_time,
    minute_of_day,
    format_minute_of_day,
)
from minutebars.functions.filters import Tickers, matches_tickers
from minutebars.operators.summaries import by_date
from minutebars.schemas import TICKER_DAY_KEY


def session_calendar(trading_days: DataFrame) -> DataFrame:
    """Filter the calendar to valid dates and mark it for a broadcast join.

    It is safe to broadcast: there is at most one row per valid date, so fewer than 402,000 rows.
    """
    return broadcast(trading_days.filter(is_valid_date()))


def session_gaps(
    bars: DataFrame,
    trading_days: DataFrame,
    tickers: Tickers = None,
    min_minutes: int = 10,
) -> DataFrame:
    """Find gaps of at least ``min_minutes`` session minutes on days the ticker traded.

    Bars are grouped into buckets of ``min_minutes``. A qualifying gap cannot fall between two bars
    in the same bucket, so only each bucket's first and last traded minute are shuffled.
    """
    sessions = trading_days.select(
        "datetrans",
        minute_of_day("first_minute").alias("opens"),
        minute_of_day("last_minute").alias("closes"),
    )
    minute = col("minute")
    session_open = col("opens")
    session_close = col("closes")
    buckets = (
        bars.filter(matches_tickers(tickers) & is_valid_time())
        .select(*TICKER_DAY_KEY, minute_of_day().alias("minute"))
        .join(session_calendar(sessions), "datetrans")
        .filter(minute.between(session_open, session_close))
        .groupBy(
            *TICKER_DAY_KEY,
            session_open,
            session_close,
            floor_to_multiple(minute, min_minutes).alias("block"),
        )
        .agg(F.min(minute).alias("first"), F.max(minute).alias("last"))
    )
    day_window = Window.partitionBy(*TICKER_DAY_KEY).orderBy("block")
    preceding_gap = struct(
        coalesce(lag("last").over(day_window) + 1, session_open).alias("start"),
        (col("first") - 1).alias("end"),
    )
    trailing_gap = when(
        lead("block").over(day_window).isNull(),
        struct((col("last") + 1).alias("start"), session_close.alias("end")),
    )
    gap_length = col("end") - col("start") + 1
    return (
        buckets.withColumn("runs", array(preceding_gap, trailing_gap))
        .select(*TICKER_DAY_KEY, inline("runs"))
        .filter(gap_length >= min_minutes)
        .select(
            *TICKER_DAY_KEY,
            format_minute_of_day(col("start")).alias("gap_start"),
            format_minute_of_day(col("end")).alias("gap_end"),
            gap_length.alias("missing_minutes"),
        )
    )


def _numbered_days(trading_days: DataFrame) -> DataFrame:
    """Return each trading day with its index (``number``) and the previous and next trading day."""
    calendar = col("calendar")
    entries = transform(
        calendar,
        lambda day, index: struct(
            day.alias("datetrans"),
            index.alias("number"),
            get(calendar, index - 1).alias("day_before"),
            get(calendar, index + 1).alias("day_after"),
        ),
    )
    return (
        trading_days.filter(is_valid_date())
        .agg(array_sort(collect_set("datetrans")).alias("calendar"))
        .select(inline(entries))
    )


def missing_trading_days(
    bars: DataFrame, trading_days: DataFrame, tickers: Tickers = None
) -> DataFrame:
    """Find ranges of trading days with no bars, between each ticker's first and last traded day."""
    traded_days = (
        bars.filter(matches_tickers(tickers))
        .select(*TICKER_DAY_KEY)
        .distinct()
        .join(session_calendar(_numbered_days(trading_days)), "datetrans")
    )
    return traded_days.select(
        "ticker",
        lag("day_after").over(by_date()).alias("first_missing"),
        col("day_before").alias("last_missing"),
        (col("number") - lag("number").over(by_date()) - 1).alias("missing_days"),
    ).filter(col("missing_days") > 0)
