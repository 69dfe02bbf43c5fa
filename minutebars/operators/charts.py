"""Long-form tables for charting tools: one row per ticker, time and series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from minutebars.functions.clock import bar_time, parse_date
from minutebars.functions.evaluation import with_columns_evaluated_once
from minutebars.functions.filters import Tickers, matches_tickers, all_not_null
from minutebars.functions.measures import ENTRY, EXIT
from minutebars.operators.daily import (
    DAY_WINDOWS,
    Windows,
    average_name,
    daily_moving_average,
    window_lengths,
)
from minutebars.operators.intraday import bars_with_crossovers


def chart_series(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Unpivot a per-ticker result into ``ticker``, ``ts``, ``series`` and ``value``.

    ``ts`` is derived from ``datetrans`` and, if present, ``timetrans``. A result without dates has
    no ``ts`` and suits a bar chart. Rows with a null value or an invalid timestamp cannot be
    plotted and are dropped.
    """
    id_cols = ["ticker"]
    if "datetrans" in df.columns:
        timestamp = (
            bar_time()
            if "timetrans" in df.columns
            else parse_date().cast("timestamp_ntz")
        )
        df = with_columns_evaluated_once(df, ts=timestamp).filter(all_not_null("ts"))
        id_cols.append("ts")
    return df.unpivot(id_cols, list(value_cols), "series", "value").filter(
        all_not_null("value")
    )


def daily_chart_series(
    bars: DataFrame, tickers: Tickers = None, windows: Windows = DAY_WINDOWS
) -> DataFrame:
    """Return the daily chart series: the price and its moving averages."""
    value_cols = ["daily_avg_close", *map(average_name, window_lengths(windows))]
    return chart_series(daily_moving_average(bars, tickers, windows), value_cols)


def intraday_chart_series(
    bars: DataFrame, tickers: Tickers = None, window: int = 10
) -> DataFrame:
    """Return the intraday chart series: price, moving average and crossover markers."""
    series = {f"ma_{window}min": col("ma")} | {
        signal: when(col("crossover") == signal, col("closeprice"))
        for signal in (ENTRY, EXIT)
    }
    signals = bars_with_crossovers(bars.filter(matches_tickers(tickers)), window).rows()
    return chart_series(signals.withColumns(series), ["closeprice", *series])
