"""Reports that are written as delimited text and read back.

Each report writes under ``output_dir``, or to a new scratch directory if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from minutebars.jobs import exports
from minutebars.operators import charts, gains
from minutebars.plans.daily import DAILY_MOVING_AVERAGE_SQL
from minutebars.plans.gains import PRICE_CHANGE_SQL
from minutebars.plans.profiling import TICKER_LIQUIDITY_SQL
from minutebars.plans.ranges import TOP_RANGE_LIQUIDITY_SQL
from minutebars.plans.sql_parts import (
    BAR_TIME,
    DAY,
    STORED_DAYS_CTE,
    IS_VALID_DATE,
    bar_signals_cte,
    daily_signals_cte,
)
from minutebars.sources.delimited import save_result
from minutebars.sources.scratch import resolve_output_folder
from minutebars.sources.tables import load_bars


def export_top_ranges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ten widest-range days of the top three tickers by range, in overwrite mode."""
    path = f"{resolve_output_folder(spark, output_dir)}/top_ranges"
    return exports.export_top_ranges(load_bars(spark, data_dir), None, path)


EXPORT_TOP_RANGES_SQL = f"""
SELECT ticker, datetrans, daily_tr, avg_volume, avg_close FROM ({TOP_RANGE_LIQUIDITY_SQL})
"""


def export_liquidity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all tickers sorted by liquidity, without overwriting an existing export."""
    path = f"{resolve_output_folder(spark, output_dir)}/liquidity"
    return exports.export_liquidity(load_bars(spark, data_dir), path)


EXPORT_LIQUIDITY_SQL = TICKER_LIQUIDITY_SQL


def export_moving_average(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each ticker's daily series with its 10-day moving average, sorted by date."""
    path = exports.get_series_path(resolve_output_folder(spark, output_dir), 10)
    return exports.export_moving_average(
        load_bars(spark, data_dir), None, path, window=10
    )


EXPORT_MOVING_AVERAGE_SQL = (
    f"SELECT * EXCLUDE (ma_30day_close) FROM ({DAILY_MOVING_AVERAGE_SQL})"
)


def publish_moving_averages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the 10-day and 30-day series, then create and verify serving and backup copies."""
    root = resolve_output_folder(spark, output_dir)
    destinations = {name: f"{root}/{name}" for name in ("serving", "backup")}
    return exports.publish_moving_averages(
        load_bars(spark, data_dir), f"{root}/export", destinations
    )


PUBLISH_MOVING_AVERAGES_SQL = f"""
WITH {STORED_DAYS_CTE}, {daily_signals_cte()}
SELECT unnest(['serving', 'backup']) AS destination, window_days, ticker, datetrans,
    price AS daily_avg_close, avg_volume AS daily_avg_volume, ma AS ma_close
FROM signals
"""


def chart_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export daily chart data: price and its 10-day and 30-day moving averages."""
    series = charts.daily_chart_series(load_bars(spark, data_dir))
    return save_result(series, resolve_output_folder(spark, output_dir), "daily_chart")


CHART_SERIES_SQL = f"""
SELECT ticker, {DAY} AS ts, series, value
FROM ({DAILY_MOVING_AVERAGE_SQL})
UNPIVOT (value FOR series IN (daily_avg_close, ma_10day_close, ma_30day_close))
WHERE {IS_VALID_DATE}
"""


def price_change_chart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export bar chart data for each ticker's absolute and percentage price change."""
    changes = gains.price_change(load_bars(spark, data_dir))
    series = charts.chart_series(changes, ["absolute_increase", "pct_increase"])
    return save_result(
        series, resolve_output_folder(spark, output_dir), "price_change_chart"
    )


PRICE_CHANGE_CHART_SQL = f"""
SELECT ticker, series, value FROM ({PRICE_CHANGE_SQL})
UNPIVOT (value FOR series IN (absolute_increase, pct_increase))
"""


def intraday_chart_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export intraday chart data: price, its moving average and the crossover points."""
    series = charts.intraday_chart_series(load_bars(spark, data_dir))
    return save_result(
        series, resolve_output_folder(spark, output_dir), "intraday_chart"
    )


INTRADAY_CHART_SERIES_SQL = f"""
WITH {bar_signals_cte()},
points AS (
    SELECT ticker, datetrans, timetrans, 'closeprice' AS series, closeprice AS value FROM signals
    UNION ALL SELECT ticker, datetrans, timetrans, 'ma_10min', ma FROM signals
    UNION ALL SELECT ticker, datetrans, timetrans, signal, closeprice FROM crossings)
SELECT ticker, {BAR_TIME} AS ts, series, value
FROM points WHERE ts IS NOT NULL AND value IS NOT NULL
"""
