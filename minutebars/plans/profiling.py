"""Data profiling reports and ticker rankings."""

from pyspark.sql import DataFrame, SparkSession

from minutebars.operators import profiling, rankings
from minutebars.sources.tables import load_bars


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 bars for inspecting the table's columns and values."""
    return profiling.preview(load_bars(spark, data_dir))


def preview_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10 bars per ticker for spot checks."""
    return profiling.preview_ticker(load_bars(spark, data_dir))


PREVIEW_TICKER_SQL = """
SELECT * FROM minute_bars WHERE ticker IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker
    ORDER BY datetrans, timetrans, transid,
        openprice, highprice, lowprice, closeprice, volume) <= 10
"""


def bar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 tickers by bar count."""
    return profiling.bar_counts(load_bars(spark, data_dir))


BAR_COUNTS_SQL = """
SELECT ticker, count(*) AS cnt FROM minute_bars GROUP BY ALL ORDER BY cnt DESC, ticker LIMIT 10
"""


def trading_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last trading dates and the bar count per ticker."""
    return profiling.trading_date_range(load_bars(spark, data_dir))


TRADING_DATE_RANGE_SQL = """
SELECT ticker, min(datetrans) AS first_trade_date, max(datetrans) AS last_trade_date,
    count(*) AS total_records
FROM minute_bars WHERE ticker IS NOT NULL GROUP BY ALL
"""


def first_day_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bars from each ticker's first trading day."""
    return profiling.first_day_bars(load_bars(spark, data_dir))


FIRST_DAY_BARS_SQL = """
SELECT * EXCLUDE (transid) FROM minute_bars WHERE ticker IS NOT NULL
QUALIFY datetrans = min(datetrans) OVER (PARTITION BY ticker)
"""


def volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average, minimum and maximum bar volume per ticker."""
    return profiling.volume_stats(load_bars(spark, data_dir))


VOLUME_STATS_SQL = """
SELECT ticker, avg(volume) AS avg_volume_per_min,
    min(volume) AS min_volume, max(volume) AS max_volume
FROM minute_bars WHERE ticker IS NOT NULL GROUP BY ALL
"""


def average_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market-wide average bar volume as a baseline for individual tickers."""
    return profiling.average_volume(load_bars(spark, data_dir))


AVERAGE_VOLUME_SQL = """
SELECT NULL::VARCHAR AS ticker, avg(volume) AS avg_volume_per_min FROM minute_bars
"""


def sample_ticker_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bars for a deterministic 10% sample of ticker-days, for exploratory analysis."""
    return profiling.sample_ticker_days(load_bars(spark, data_dir))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tickers and bars per day, per month and overall to check completeness."""
    return profiling.approx_distinct_coverage(load_bars(spark, data_dir))


def _top_and_bottom_sql(metrics_sql: str, metric_col: str) -> str:
    ranking_queries = [
        f"""SELECT '{direction}' AS direction,
            row_number() OVER (ORDER BY {metric_col} {order} NULLS LAST, ticker)::INT AS position, *
        FROM figures QUALIFY position <= 10"""
        for direction, order in (("top", "DESC"), ("bottom", "ASC"))
    ]
    return f"WITH figures AS ({metrics_sql}) {' UNION ALL '.join(ranking_queries)}"


def rank_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom 10 tickers by maximum close price."""
    metrics = rankings.price_metrics(load_bars(spark, data_dir))
    return rankings.top_and_bottom(metrics, "max_close_price")


RANK_BY_PRICE_SQL = _top_and_bottom_sql(
    "SELECT ticker, max(closeprice) AS max_close_price FROM minute_bars GROUP BY ALL",
    "max_close_price",
)


def rank_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom 10 tickers by average bar volume."""
    metrics = rankings.volume_metrics(load_bars(spark, data_dir))
    return rankings.top_and_bottom(metrics, "avg_volume_per_min")


RANK_BY_VOLUME_SQL = _top_and_bottom_sql(
    "SELECT ticker, avg(volume) AS avg_volume_per_min FROM minute_bars GROUP BY ALL",
    "avg_volume_per_min",
)


def ticker_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average volume, average close and liquidity per ticker, most liquid first."""
    return rankings.ticker_liquidity(load_bars(spark, data_dir))


TICKER_LIQUIDITY_SQL = """
SELECT ticker, avg(volume) AS avg_volume, avg(closeprice) AS avg_close,
    avg_close * avg_volume AS avg_liquidity
FROM minute_bars GROUP BY ticker
"""


def rank_by_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom 10 tickers by liquidity (average close times average volume)."""
    metrics = rankings.liquidity_metrics(load_bars(spark, data_dir))
    return rankings.top_and_bottom(metrics, "avg_liquidity")


RANK_BY_LIQUIDITY_SQL = _top_and_bottom_sql(TICKER_LIQUIDITY_SQL, "avg_liquidity")
