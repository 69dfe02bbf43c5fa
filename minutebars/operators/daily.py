"""Daily moving averages and crossovers.

A day's price is the mean of its closes, and an n-day average is the mean of those daily prices.
Days are weighted equally, missing days are not filled, and the first days use a partial window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lag,
    last,
    lit,
    struct,
    when,
)

from minutebars.functions.filters import Tickers, all_not_null
from minutebars.functions.measures import (
    ENTRY,
    EXIT,
    is_above,
    price_change,
    moving_average_signal,
)
from minutebars.functions.ordering import sort_time_series
from minutebars.operators.summaries import (
    by_date,
    trailing_days_window,
    priced_days,
    stored_days,
)
from minutebars.schemas import TICKER_DAY_KEY

# One or more window lengths, in days.
Windows = int | Sequence[int]

DAY_WINDOWS = (10, 30)


def window_lengths(windows: Windows) -> list[int]:
    """Return the distinct window lengths, preserving their order."""
    return [windows] if isinstance(windows, int) else list(dict.fromkeys(windows))


def average_name(window: int) -> str:
    """Return the column name for the moving average over ``window`` days."""
    return f"ma_{window}day_close"


def moving_averages(
    daily_summary: DataFrame, windows: Windows = DAY_WINDOWS
) -> DataFrame:
    """Select the daily price and volume, and add one moving-average column per window."""
    return daily_summary.select(
        *TICKER_DAY_KEY,
        col("avg_close").alias("daily_avg_close"),
        col("avg_volume").alias("daily_avg_volume"),
        *[
            avg("avg_close")
            .over(trailing_days_window(window))
            .alias(average_name(window))
            for window in window_lengths(windows)
        ],
    )


def daily_moving_average(
    bars: DataFrame,
    tickers: Tickers = None,
    window: Windows = DAY_WINDOWS,
    limit: int | None = None,
) -> DataFrame:
    """Return daily prices, volumes and moving averages. ``limit`` keeps the earliest rows."""
    averages = moving_averages(stored_days(bars, tickers), window)
    return sort_time_series(averages, ["datetrans", "ticker"], tickers, limit)


def by_window_and_date() -> WindowSpec:
    """Return a date-ordered window spec per ticker and window length. It adds no extra shuffle."""
    return Window.partitionBy("ticker", "window_days").orderBy("datetrans")


def add_daily_crossovers(daily_summary: DataFrame, windows: Windows) -> DataFrame:
    """Return ``daily_avg_close``, its ``ma`` and signals per ticker, day and window length.

    ``signal`` indicates whether the price is above or below the average. ``crossover`` is the
    signal when it differs from the previous non-null signal, and null otherwise.
    """
    ma_structs = [
        struct(lit(window).alias("window_days"), col(average_name(window)).alias("ma"))
        for window in window_lengths(windows)
    ]
    preceding_frame = by_window_and_date().rowsBetween(Window.unboundedPreceding, -1)
    signal = col("signal")
    is_crossover = signal != last(signal, ignorenulls=True).over(preceding_frame)
    return (
        moving_averages(daily_summary, windows)
        .select(*TICKER_DAY_KEY, "daily_avg_close", inline(array(*ma_structs)))
        .withColumn("signal", moving_average_signal(col("daily_avg_close"), col("ma")))
        .withColumn("crossover", when(is_crossover, signal))
    )


def daily_crossovers(
    bars: DataFrame, tickers: Tickers = None, window: Windows = DAY_WINDOWS
) -> DataFrame:
    """Return the days on which the price crosses a moving average. Entries and exits alternate."""
    return (
        add_daily_crossovers(stored_days(bars, tickers), window)
        .filter(all_not_null("crossover"))
        .select("ticker", "window_days", "datetrans", "daily_avg_close", "ma", "signal")
    )


def compare_ma_windows(
    bars: DataFrame, tickers: Tickers = None, windows: Windows = DAY_WINDOWS
) -> DataFrame:
    """Compute crossover counts and moving-average volatility per ticker and window length.

    ``ma_volatility`` is the mean absolute change of the average from one day to the next.
    """
    ma_change = price_change(col("previous_ma"), col("ma"))
    return (
        add_daily_crossovers(stored_days(bars, tickers), windows)
        .withColumn("previous_ma", lag("ma").over(by_window_and_date()))
        .groupBy("ticker", "window_days")
        .agg(
            count_if(col("crossover") == ENTRY).alias("entries"),
            count_if(col("crossover") == EXIT).alias("exits"),
            count("crossover").alias("transactions"),
            avg(F.abs(ma_change)).alias("ma_volatility"),
        )
    )


def market_breadth(bars: DataFrame, windows: Windows = DAY_WINDOWS) -> DataFrame:
    """Count advancers, decliners and tickers above each moving average, per day."""
    price = col("daily_avg_close")
    previous_price = col("previous_price")
    return (
        moving_averages(priced_days(bars), windows)
        .withColumn("previous_price", lag(price).over(by_date()))
        .groupBy("datetrans")
        .agg(
            count("*").alias("tickers"),
            count_if(is_above(price, previous_price)).alias("advancers"),
            count_if(is_above(previous_price, price)).alias("decliners"),
            *[
                count_if(is_above(price, col(average_name(window)))).alias(
                    f"above_ma{window}"
                )
                for window in window_lengths(windows)
            ],
        )
    )
