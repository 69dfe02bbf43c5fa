"""Intraday moving averages and signals.

Window frames count bars, not minutes: gaps are not filled, nulls count toward the frame size, and
a day's first bars use a partial window. Windows reset daily. A *signal* is any bar above
(``entry``) or below (``exit``) its average; a *crossover* is a signal opposite to the previous one.

Averages and signals for selected tickers are sorted by time, and ``limit`` keeps the earliest rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, when

from minutebars.functions.filters import (
    Tickers,
    matches_tickers,
    has_ticker_and_valid_datetime,
    all_not_null,
)
from minutebars.functions.measures import (
    ENTRY,
    EXIT,
    ORDER_VALUE,
    has_sufficient_liquidity,
    moving_average_signal,
    traded_value,
)
from minutebars.functions.ordering import sort_time_series
from minutebars.operators.ordered import OrderedGroups
from minutebars.schemas import TICKER_DAY_KEY

# Many bars can share a time. Those that also tie on id and close are interchangeable in a price
# average.
_BAR_ORDER = ["timetrans", "transid", "closeprice"]

_BAR_KEY_COLUMNS = [*TICKER_DAY_KEY, "timetrans"]
_RESULT_ORDER = ["datetrans", "timetrans", "ticker", "transid", "closeprice", "ma"]


def bars_with_moving_average(
    bars: DataFrame,
    window: int,
    condition: Column | None = None,
    keep: Sequence[str] = (),
) -> OrderedGroups:
    """Add ``ma`` and ``signal`` to the bars matching ``condition``, ordered within each ticker-day.

    Besides the ticker, date, time, id and close, only the columns in ``keep`` are retained. They
    also act as tie-breakers. If they include ``volume``, its average is added as ``ma_volume``.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one bar, not {window}")
    source_columns = {"ma": "closeprice"} | (
        {"ma_volume": "volume"} if "volume" in keep else {}
    )

    def build_averages(day_window: WindowSpec) -> dict[str, Column]:
        frame = day_window.rowsBetween(1 - window, 0)
        return {
            name: avg(source).over(frame) for name, source in source_columns.items()
        }

    order = [*_BAR_ORDER, *keep]
    return (
        OrderedGroups.of(
            bars.select(*TICKER_DAY_KEY, *order), TICKER_DAY_KEY, order, condition
        )
        .with_trailing(window - 1, build_averages)
        .with_columns(signal=moving_average_signal(col("closeprice"), col("ma")))
    )


def bars_with_crossovers(
    bars: DataFrame,
    window: int,
    condition: Column | None = None,
    keep: Sequence[str] = (),
) -> OrderedGroups:
    """Extend ``bars_with_moving_average`` with ``crossover``, set to the signal on a reversal."""
    signal = col("signal")
    return (
        bars_with_moving_average(bars, window, condition, keep)
        .with_previous(previous_signal=signal)
        .with_columns(crossover=when(signal != col("previous_signal"), signal))
    )


def intraday_moving_average(
    bars: DataFrame, tickers: Tickers = None, window: int = 10, limit: int | None = None
) -> DataFrame:
    """Return each bar with its trailing moving averages of price and volume."""
    averages = bars_with_moving_average(
        bars.filter(matches_tickers(tickers)), window, keep=["volume"]
    ).rows()
    return sort_time_series(averages, _RESULT_ORDER, tickers, limit).select(
        *_BAR_KEY_COLUMNS,
        "closeprice",
        "volume",
        col("ma").alias(f"ma_{window}min_price"),
        col("ma_volume").alias(f"ma_{window}min_volume"),
    )


def _signal_columns(signal: str, average: Column, window: int) -> list[Column | str]:
    distance = F.abs(col("closeprice") - average)
    name = {ENTRY: "price_above_ma", EXIT: "ma_above_price"}[signal]
    return [
        *_BAR_KEY_COLUMNS,
        "closeprice",
        average.alias(f"ma_{window}min"),
        distance.alias(name),
    ]


def filter_signals(averages: DataFrame, signal: str, window: int = 10) -> DataFrame:
    """Filter a precomputed ``intraday_moving_average`` result to its entry or exit signals."""
    average = col(f"ma_{window}min_price")
    signal_bars = averages.filter(
        moving_average_signal(col("closeprice"), average) == signal
    )
    return signal_bars.select(*_signal_columns(signal, average, window))


def _compute_signals(
    bars: DataFrame, signal: str, tickers: Tickers, window: int, limit: int | None
) -> DataFrame:
    averages = bars_with_moving_average(
        bars.filter(matches_tickers(tickers)), window
    ).rows()
    signal_bars = averages.filter(col("signal") == signal)
    columns = _signal_columns(signal, col("ma"), window)
    return sort_time_series(signal_bars, _RESULT_ORDER, tickers, limit).select(*columns)


def entry_signals(
    bars: DataFrame, tickers: Tickers = None, window: int = 10, limit: int | None = None
) -> DataFrame:
    """Return buy signals: bars that close above their moving average."""
    return _compute_signals(bars, ENTRY, tickers, window, limit)


def exit_signals(
    bars: DataFrame, tickers: Tickers = None, window: int = 10, limit: int | None = None
) -> DataFrame:
    """Return sell signals: bars that close below their moving average."""
    return _compute_signals(bars, EXIT, tickers, window, limit)


def intraday_crossovers(
    bars: DataFrame, tickers: Tickers = None, window: int = 10
) -> DataFrame:
    """Return bars where the price crosses its moving average. Signals alternate within a day."""
    return (
        bars_with_crossovers(bars.filter(matches_tickers(tickers)), window)
        .rows()
        .filter(all_not_null("crossover"))
        .select(*_BAR_KEY_COLUMNS, "closeprice", "ma", "signal")
    )


def signal_liquidity(
    bars: DataFrame,
    tickers: Tickers = None,
    order_value: float = ORDER_VALUE,
    window: int = 10,
) -> DataFrame:
    """Return each signal with its bar's traded value and whether that would cover an order."""
    return (
        bars_with_moving_average(
            bars.filter(matches_tickers(tickers)), window, keep=["volume"]
        )
        .rows()
        .filter(all_not_null("signal"))
        .select(
            *_BAR_KEY_COLUMNS,
            "signal",
            traded_value().alias("liquidity"),
            has_sufficient_liquidity(traded_value(), order_value).alias("is_liquid"),
        )
    )


def volume_spikes(
    bars: DataFrame, tickers: Tickers = None, window: int = 10, min_ratio: float = 5.0
) -> DataFrame:
    """Find bars with at least ``min_ratio`` times the mean volume of the previous ``window`` bars.

    A day's first bars, which lack a full window, are never spikes.
    """
    order = ["timetrans", "transid", "volume"]
    selected_bars = bars.filter(matches_tickers(tickers)).select(
        *TICKER_DAY_KEY, *order
    )

    def sum_prior_volume(day_window: WindowSpec) -> dict[str, Column]:
        has_full_window = lag("volume", window).over(day_window).isNotNull()
        return {
            "total": when(
                has_full_window,
                F.sum("volume").over(day_window.rowsBetween(-window, -1)),
            )
        }

    volume = col("volume")
    prior_total = col("total")
    return (
        OrderedGroups.of(
            selected_bars,
            TICKER_DAY_KEY,
            order,
            has_ticker_and_valid_datetime() & all_not_null("volume"),
        )
        .with_trailing(window, sum_prior_volume)
        .rows()
        # Compare totals rather than means to avoid rounding errors exactly at the threshold.
        .filter((prior_total > 0) & (volume * window >= prior_total * min_ratio))
        .select(
            *_BAR_KEY_COLUMNS,
            volume,
            (prior_total / window).alias("prior_avg_volume"),
            (volume / (prior_total / window)).alias("ratio"),
        )
    )
