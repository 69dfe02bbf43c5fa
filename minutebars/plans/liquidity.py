"""Reports on liquidity and traded value."""

from pyspark.sql import DataFrame, SparkSession

from minutebars.operators import liquidity
from minutebars.plans.sql_parts import BAR_TIME, HAS_TICKER_AND_TIME, IS_VALID_DATE
from minutebars.sources.tables import load_bars


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to ten-minute, hourly and daily OHLCV bars with traded value, for charting."""
    return liquidity.resample_bars(load_bars(spark, data_dir))


RESAMPLE_BARS_SQL = " UNION ALL ".join(f"""
SELECT '{grain}' AS grain, ticker,
    time_bucket(INTERVAL {minutes} MINUTE, {BAR_TIME}) AS period_start,
    count(*) AS bars,
    first(b.openprice ORDER BY timetrans, transid, b.openprice)
        FILTER (b.openprice IS NOT NULL) AS openprice,
    max(b.highprice) AS highprice, min(b.lowprice) AS lowprice,
    last(b.closeprice ORDER BY timetrans, transid, b.closeprice)
        FILTER (b.closeprice IS NOT NULL) AS closeprice,
    sum(b.volume) AS volume, sum(b.closeprice * b.volume) AS traded_value
FROM minute_bars b WHERE {HAS_TICKER_AND_TIME} GROUP BY ALL
""" for grain, minutes in liquidity.GRAINS.items())


def intraday_liquidity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ticker's liquidity by time of day in 30-minute buckets."""
    return liquidity.intraday_liquidity_profile(load_bars(spark, data_dir))


INTRADAY_LIQUIDITY_PROFILE_SQL = f"""
SELECT ticker, strftime(time_bucket(INTERVAL 30 MINUTE, {BAR_TIME}), '%H:%M') AS slot,
    count(DISTINCT datetrans) AS days, count(*) AS bars, avg(volume) AS avg_volume,
    avg(closeprice) * avg(volume) AS avg_liquidity,
    sum(volume) / nullif(sum(sum(volume)) OVER (PARTITION BY ticker), 0) AS volume_share
FROM minute_bars WHERE {HAS_TICKER_AND_TIME} AND closeprice > 0 AND volume >= 0 GROUP BY ticker, slot
"""


def traded_value_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum traded value by ticker and month, with subtotals and market shares, for dashboards."""
    return liquidity.traded_value_totals(load_bars(spark, data_dir))


TRADED_VALUE_TOTALS_SQL = f"""
WITH totals AS (
    SELECT ticker, left(datetrans, 6) AS month, count(*) AS bars, sum(b.volume) AS volume,
        sum(closeprice * b.volume) AS traded_value
    FROM minute_bars b WHERE ticker IS NOT NULL AND {IS_VALID_DATE} AND closeprice > 0 AND b.volume > 0
    GROUP BY CUBE (ticker, month) HAVING count(*) > 0)
SELECT *,
    traded_value / max(traded_value) FILTER (ticker IS NULL) OVER (PARTITION BY month)
        AS market_share
FROM totals
"""


def time_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minutes needed to fill an order worth one million, per ticker and day."""
    return liquidity.time_to_fill(load_bars(spark, data_dir))


TIME_TO_FILL_SQL = f"""
WITH minutes AS (
    SELECT ticker, datetrans, date_trunc('minute', {BAR_TIME}) AS moment,
        sum(closeprice * volume)::DECIMAL(38, 9) AS amount
    FROM minute_bars WHERE {HAS_TICKER_AND_TIME} AND closeprice > 0 AND volume > 0 GROUP BY ALL),
running AS (
    SELECT *, sum(amount) OVER (PARTITION BY ticker, datetrans ORDER BY moment) AS total,
        total - amount + 999999.999 AS goal
    FROM minutes),
waits AS (
    SELECT s.ticker, s.datetrans, date_diff('minute', s.moment, e.moment)::INT AS wait
    FROM running s
    ASOF LEFT JOIN running e
        ON e.ticker = s.ticker AND e.datetrans = s.datetrans AND s.goal < e.total)
SELECT ticker, datetrans, count(*) AS traded_minutes, count(wait) AS covered_minutes,
    avg(wait) AS avg_wait_minutes, max(wait) AS max_wait_minutes
FROM waits GROUP BY ALL
"""


def approx_liquidity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-bar traded value quantiles by ticker, since a mean hides illiquid minutes."""
    return liquidity.approx_liquidity_quantiles(load_bars(spark, data_dir))
