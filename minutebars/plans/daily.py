"""Reports on daily moving averages and their signals."""

from pyspark.sql import DataFrame, SparkSession

from minutebars.operators import backtests, daily
from minutebars.plans.sql_parts import (
    PRICED_DAYS_CTE,
    STORED_DAYS_CTE,
    daily_moving_average_expr,
    daily_signals_cte,
    move,
)
from minutebars.sources.tables import load_bars


def daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily mean price and volume with 10-day and 30-day moving averages."""
    return daily.daily_moving_average(load_bars(spark, data_dir))


DAILY_MOVING_AVERAGE_SQL = f"""
WITH {STORED_DAYS_CTE}
SELECT ticker, datetrans, price AS daily_avg_close, avg_volume AS daily_avg_volume,
    {daily_moving_average_expr(10)} AS ma_10day_close, {daily_moving_average_expr(30)} AS ma_30day_close
FROM days
"""


def daily_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which the price crosses its 10-day or 30-day moving average."""
    return daily.daily_crossovers(load_bars(spark, data_dir))


DAILY_CROSSOVERS_SQL = f"""
WITH {STORED_DAYS_CTE}, {daily_signals_cte()}
SELECT ticker, window_days, datetrans, price AS daily_avg_close, ma, signal FROM crossings
"""


def compare_ma_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ticker's 10-day and 30-day moving averages by volatility and trade count."""
    return daily.compare_ma_windows(load_bars(spark, data_dir))


COMPARE_MA_WINDOWS_SQL = f"""
WITH {STORED_DAYS_CTE}, {daily_signals_cte()},
steps AS (
    SELECT ticker, window_days, datetrans, ma,
        lag(ma) OVER (PARTITION BY ticker, window_days ORDER BY datetrans) AS previous_ma
    FROM signals)
SELECT ticker, window_days, count(*) FILTER (signal = 'entry') AS entries,
    count(*) FILTER (signal = 'exit') AS exits, count(signal) AS transactions,
    avg(abs({move("previous_ma", "steps.ma")})) AS ma_volatility
FROM steps LEFT JOIN crossings USING (ticker, window_days, datetrans) GROUP BY ALL
"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily advancers, decliners and tickers above their 10-day and 30-day averages."""
    return daily.market_breadth(load_bars(spark, data_dir))


MARKET_BREADTH_SQL = f"""
WITH {PRICED_DAYS_CTE},
levels AS (
    SELECT *, lag(price) OVER (PARTITION BY ticker ORDER BY datetrans) AS previous_price,
        {daily_moving_average_expr(10)} AS ma10, {daily_moving_average_expr(30)} AS ma30
    FROM days)
SELECT datetrans, count(*) AS tickers,
    count(*) FILTER (price - previous_price > 1e-6) AS advancers,
    count(*) FILTER (previous_price - price > 1e-6) AS decliners,
    count(*) FILTER (price - ma10 > 1e-6) AS above_ma10,
    count(*) FILTER (price - ma30 > 1e-6) AS above_ma30
FROM levels GROUP BY ALL
"""


def daily_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 10-day and 30-day strategies by pairing each entry with the next exit."""
    return backtests.daily_round_trips(load_bars(spark, data_dir))


DAILY_ROUND_TRIPS_SQL = f"""
WITH {PRICED_DAYS_CTE}, {daily_signals_cte()},
entries AS (SELECT * FROM crossings WHERE signal = 'entry'),
exits AS (SELECT * FROM crossings WHERE signal = 'exit')
SELECT e.ticker, e.window_days, e.datetrans AS entry_date, e.price AS entry_price,
    x.datetrans AS exit_date, x.price AS exit_price,
    date_diff('day', strptime(e.datetrans, '%Y%m%d'), strptime(x.datetrans, '%Y%m%d'))::INT
        AS held_days,
    x.price / e.price AS growth
FROM entries e
ASOF LEFT JOIN exits x
    ON x.ticker = e.ticker AND x.window_days = e.window_days AND e.datetrans < x.datetrans
"""


def ma_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 5- to 60-day windows per ticker by trade count and return versus buy-and-hold."""
    return backtests.ma_window_sweep(load_bars(spark, data_dir))


MA_WINDOW_SWEEP_SQL = f"""
WITH {PRICED_DAYS_CTE}, {daily_signals_cte(backtests.SWEEP_WINDOWS)},
nights AS (
    SELECT *, lead(price) OVER w / price AS factor, lag(signal) OVER w AS previous_signal
    FROM signals WINDOW w AS (PARTITION BY ticker, window_days ORDER BY datetrans)),
holdings AS (SELECT *, signal = 'entry' AND factor IS NOT NULL AS held FROM nights)
SELECT ticker, window_days, count(*) FILTER (held) AS held_days,
    count(*) FILTER (held AND previous_signal IS DISTINCT FROM 'entry') AS purchases,
    coalesce(product(factor) FILTER (held), 1) AS growth,
    arg_max(price, datetrans) / arg_min(price, datetrans) AS hold_growth
FROM holdings GROUP BY ALL
"""
