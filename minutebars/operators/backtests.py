"""Backtests of the moving-average strategies, excluding transaction costs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    inline,
    lag,
    lead,
    lit,
    log,
    max_by,
    struct,
    when,
)

from minutebars.functions.clock import days_between
from minutebars.functions.filters import (
    Tickers,
    matches_tickers,
    has_ticker_and_valid_datetime,
    all_positive,
    all_not_null,
)
from minutebars.functions.measures import ENTRY, EXIT, is_above
from minutebars.operators.daily import (
    DAY_WINDOWS,
    Windows,
    average_name,
    by_window_and_date,
    add_daily_crossovers,
    moving_averages,
    window_lengths,
)
from minutebars.operators.intraday import bars_with_crossovers
from minutebars.operators.summaries import by_date, priced_days
from minutebars.schemas import TICKER_DAY_KEY

SWEEP_WINDOWS = tuple(range(5, 61, 5))


def daily_round_trips(
    bars: DataFrame, tickers: Tickers = None, windows: Windows = DAY_WINDOWS
) -> DataFrame:
    """Pair each daily entry crossover with the next exit, or nulls if the trade is still open."""
    crossovers = add_daily_crossovers(priced_days(bars, tickers), windows).filter(
        all_not_null("crossover")
    )
    # Crossovers alternate, so the one after an entry is its exit.
    round_trips = crossovers.select(
        "ticker",
        "window_days",
        "crossover",
        col("datetrans").alias("entry_date"),
        col("daily_avg_close").alias("entry_price"),
        lead("datetrans").over(by_window_and_date()).alias("exit_date"),
        lead("daily_avg_close").over(by_window_and_date()).alias("exit_price"),
    )
    return (
        round_trips.filter(col("crossover") == ENTRY)
        .drop("crossover")
        .withColumn("held_days", days_between("entry_date", "exit_date"))
        .withColumn("growth", col("exit_price") / col("entry_price"))
    )


def intraday_round_trips(
    bars: DataFrame, tickers: Tickers = None, window: int = 10
) -> DataFrame:
    """Backtest buying one share at each entry and selling at the next exit, per ticker and day.

    A position still open at the end of the day is sold at the last close.
    """
    close = col("closeprice")
    crossover = col("crossover")
    signals = (
        bars_with_crossovers(
            bars.filter(matches_tickers(tickers)),
            window,
            has_ticker_and_valid_datetime() & all_positive("closeprice"),
        )
        .with_previous(paid=when(crossover == ENTRY, close))
        .with_place("place")
        .rows()
    )
    is_buy = crossover == ENTRY
    is_sell = (crossover == EXIT) & all_not_null("paid")
    days = signals.groupBy(*TICKER_DAY_KEY).agg(
        count_if(is_buy).alias("trades"),
        count_if(is_sell).alias("closed"),
        count_if(is_sell & (close > col("paid"))).alias("winners"),
        F.sum(when(is_buy, close)).alias("bought"),
        F.sum(when(is_sell, close).otherwise(0.0)).alias("sold"),
        max_by(close, when(is_buy, col("place"))).alias("last_paid"),
        max_by(close, "place").alias("last_close"),
    )
    has_open_position = col("trades") > col("closed")
    last_close = col("last_close")
    is_winner_at_close = has_open_position & (last_close > col("last_paid"))
    return days.filter(all_positive("trades")).select(
        *TICKER_DAY_KEY,
        "trades",
        (col("winners") + is_winner_at_close.cast("long")).alias("winners"),
        "bought",
        (col("sold") + when(has_open_position, last_close).otherwise(0.0)).alias(
            "sold"
        ),
    )


def ma_window_sweep(
    bars: DataFrame, tickers: Tickers = None, windows: Windows = SWEEP_WINDOWS
) -> DataFrame:
    """Compare holding overnight while above the average to buy-and-hold, per ticker and window.

    The windows stay in wide format until the final step, so they share a single sort by date.
    """
    lengths = window_lengths(windows)
    price = col("daily_avg_close")
    log_return = col("log_growth")
    held_flags = {
        f"held{n}": is_above(price, col(average_name(n))) & log_return.isNotNull()
        for n in lengths
    }
    entry_flags = {
        f"bought{n}": col(f"held{n}") & ~lag(f"held{n}", default=False).over(by_date())
        for n in lengths
    }

    def compound_returns(is_held: Column) -> Column:
        return exp(F.sum(when(is_held, log_return).otherwise(0.0)))

    outcomes = [
        struct(
            lit(n).alias("window_days"),
            count_if(f"held{n}").alias("held_days"),
            count_if(f"bought{n}").alias("purchases"),
            compound_returns(col(f"held{n}")).alias("growth"),
            compound_returns(log_return.isNotNull()).alias("hold_growth"),
        )
        for n in lengths
    ]
    return (
        moving_averages(priced_days(bars, tickers), lengths)
        .withColumn("log_growth", log(lead(price).over(by_date()) / price))
        .withColumns(held_flags)
        .withColumns(entry_flags)
        .groupBy("ticker")
        .agg(array(*outcomes).alias("outcomes"))
        .select("ticker", inline("outcomes"))
    )
