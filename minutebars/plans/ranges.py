"""Trading-range reports."""

from pyspark.sql import DataFrame, SparkSession

from minutebars.operators import baskets, ranges
from minutebars.plans.sql_parts import ALL_DAYS_CTE, BASKET_CTE, STORED_DAYS_CTE
from minutebars.sources.tables import load_bars, load_table


def daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily high, low and trading range per ticker."""
    return ranges.daily_range(load_bars(spark, data_dir))


DAILY_RANGE_SQL = """
SELECT ticker, datetrans, max(highprice) AS day_high, min(lowprice) AS day_low,
    day_high - day_low AS daily_atr
FROM minute_bars WHERE ticker IS NOT NULL GROUP BY ticker, datetrans
"""


def monthly_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trading range and average close per ticker."""
    return ranges.monthly_range(load_bars(spark, data_dir))


MONTHLY_RANGE_SQL = """
SELECT ticker, left(datetrans, 6) AS month, max(highprice) - min(lowprice) AS monthly_atr,
    avg(closeprice) AS avg_close
FROM minute_bars WHERE ticker IS NOT NULL AND datetrans IS NOT NULL GROUP BY ALL
"""


def top_daily_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 ticker-days by trading range, with price, volume and liquidity."""
    return ranges.top_daily_ranges(load_bars(spark, data_dir))


TOP_DAILY_RANGES_SQL = f"""
WITH {ALL_DAYS_CTE}
SELECT ticker, datetrans, day_range AS daily_range, price AS avg_close, avg_volume,
    price * avg_volume AS avg_liquidity
FROM days ORDER BY day_range DESC, ticker, datetrans LIMIT 10
"""


def top_range_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 3 tickers by maximum daily range as the basket for downstream analyses."""
    return ranges.top_range_tickers(load_bars(spark, data_dir))


TOP_RANGE_TICKERS_SQL = f"WITH {ALL_DAYS_CTE}, {BASKET_CTE} SELECT * FROM basket"


def top_range_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 largest daily ranges among the top 3 tickers by range, with traded value."""
    return ranges.top_range_liquidity(load_bars(spark, data_dir))


TOP_RANGE_LIQUIDITY_SQL = f"""
WITH {ALL_DAYS_CTE}, {BASKET_CTE}
SELECT ticker, datetrans, day_range AS daily_tr, avg_volume, price AS avg_close,
    price * avg_volume AS avg_liquidity_per_min, price * avg_volume * 10 AS ten_min_liquidity
FROM days JOIN basket USING (ticker) ORDER BY day_range DESC, ticker, datetrans LIMIT 10
"""


def top_range_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 largest daily ranges relative to price among the top 3 tickers by range."""
    return ranges.top_range_pct(load_bars(spark, data_dir))


TOP_RANGE_PCT_SQL = f"""
WITH {ALL_DAYS_CTE}, {BASKET_CTE}
SELECT ticker, datetrans, day_range AS daily_tr, day_range / nullif(price, 0) * 100 AS daily_tr_pct
FROM days JOIN basket USING (ticker) ORDER BY daily_tr_pct DESC, ticker, datetrans LIMIT 10
"""


def basket_top_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client basket's 10 largest daily ranges, with traded value per 10 minutes."""
    client_baskets = load_table(spark, data_dir, "baskets")
    return baskets.basket_top_ranges(client_baskets, load_bars(spark, data_dir))


BASKET_TOP_RANGES_SQL = f"""
WITH {STORED_DAYS_CTE},
members AS (SELECT DISTINCT basket_id, unnest(tickers) AS ticker FROM baskets)
SELECT basket_id, row_number() OVER (
        PARTITION BY basket_id ORDER BY day_range DESC, ticker, datetrans)::INT AS position,
    ticker, datetrans, day_range AS daily_tr, price * avg_volume * 10 AS ten_min_liquidity
FROM members JOIN days USING (ticker) QUALIFY position <= 10
"""
