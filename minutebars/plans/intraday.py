"""Reports on intraday moving averages and their signals."""

from pyspark.sql import DataFrame, SparkSession

from minutebars.operators import backtests, intraday, smoothing
from minutebars.plans.sql_parts import HAS_TICKER_AND_TIME, bar_signals_cte
from minutebars.sources.tables import load_bars


def intraday_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 10-bar averages of price and volume, partitioned by ticker and day."""
    return intraday.intraday_moving_average(load_bars(spark, data_dir))


INTRADAY_MOVING_AVERAGE_SQL = f"""
WITH {bar_signals_cte()}
SELECT ticker, datetrans, timetrans, closeprice, volume,
    ma AS ma_10min_price, ma_volume AS ma_10min_volume
FROM signals
"""


def entry_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buy signals: bars that close above their 10-bar moving average."""
    return intraday.entry_signals(load_bars(spark, data_dir))


ENTRY_SIGNALS_SQL = f"""
WITH {bar_signals_cte()}
SELECT ticker, datetrans, timetrans, closeprice, ma AS ma_10min, closeprice - ma AS price_above_ma
FROM signals WHERE signal = 'entry'
"""


def exit_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sell signals: bars that close below their 10-bar moving average."""
    return intraday.exit_signals(load_bars(spark, data_dir))


EXIT_SIGNALS_SQL = f"""
WITH {bar_signals_cte()}
SELECT ticker, datetrans, timetrans, closeprice, ma AS ma_10min, ma - closeprice AS ma_above_price
FROM signals WHERE signal = 'exit'
"""


def intraday_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars at which the price crosses its 10-bar moving average."""
    return intraday.intraday_crossovers(load_bars(spark, data_dir))


INTRADAY_CROSSOVERS_SQL = f"""
WITH {bar_signals_cte()} SELECT ticker, datetrans, timetrans, closeprice, ma, signal FROM crossings
"""


def signal_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the traded value at each intraday signal would fill a typical order."""
    return intraday.signal_liquidity(load_bars(spark, data_dir))


SIGNAL_LIQUIDITY_SQL = f"""
WITH {bar_signals_cte()}
SELECT ticker, datetrans, timetrans, signal, closeprice * volume AS liquidity,
    coalesce(liquidity >= 100000, false) AS is_liquid
FROM signals WHERE signal IS NOT NULL
"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars whose volume is at least five times the mean of the preceding ten bars."""
    return intraday.volume_spikes(load_bars(spark, data_dir))


VOLUME_SPIKES_SQL = f"""
WITH history AS (
    SELECT *, sum(volume) OVER earlier AS total, count(*) OVER earlier AS earlier_bars
    FROM minute_bars WHERE {HAS_TICKER_AND_TIME} AND volume IS NOT NULL
    WINDOW earlier AS (PARTITION BY ticker, datetrans ORDER BY timetrans, transid, volume
        ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT ticker, datetrans, timetrans, volume, total / 10 AS prior_avg_volume,
    volume / prior_avg_volume AS ratio
FROM history WHERE earlier_bars = 10 AND total > 0 AND volume >= total / 2
"""


def intraday_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize round-trip trades, from each entry to the next exit, per ticker and day."""
    return backtests.intraday_round_trips(load_bars(spark, data_dir))


INTRADAY_ROUND_TRIPS_SQL = f"""
WITH {bar_signals_cte(f"{HAS_TICKER_AND_TIME} AND closeprice > 0")},
closes AS (
    SELECT ticker, datetrans, arg_max(closeprice, place) AS last_close FROM placed GROUP BY ALL),
trips AS (
    SELECT ticker, datetrans, signal, closeprice AS paid, coalesce(
        lead(closeprice) OVER (PARTITION BY ticker, datetrans ORDER BY place), last_close) AS got
    FROM crossings NATURAL JOIN closes)
SELECT ticker, datetrans, count(*) AS trades, count(*) FILTER (got > paid) AS winners,
    sum(paid) AS bought, sum(got) AS sold
FROM trips WHERE signal = 'entry' GROUP BY ALL
"""


def exponential_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average of price per traded minute, with no daily reset."""
    return smoothing.exponential_moving_average(load_bars(spark, data_dir))
