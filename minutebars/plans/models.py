"""Reports based on machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from minutebars.models import (
    anomalies,
    minute_volume,
    next_day,
    recommendations,
    segments,
    slippage,
)
from minutebars.sources.tables import load_bars, load_fills, load_table


def predict_next_day_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that a ticker rises on its next trading day, with the outcome."""
    return next_day.predict_next_day_direction(load_bars(spark, data_dir))


def forecast_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ticker's next-day price range to identify volatile tickers in advance."""
    return next_day.forecast_daily_range(load_bars(spark, data_dir))


def forecast_minute_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the volume of each ticker's next traded minute to assess liquidity for an order."""
    return minute_volume.forecast_minute_volume(load_bars(spark, data_dir))


def predict_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict slippage from trade size and ticker liquidity, alongside the actual slippage."""
    return slippage.predict_slippage(
        load_fills(spark, data_dir), load_bars(spark, data_dir)
    )


def cluster_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into four groups by price, volume and activity, for client presentations."""
    return segments.cluster_tickers(load_bars(spark, data_dir))


def unusual_ticker_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each ticker's days by how anomalous their range, volume and price path are."""
    return anomalies.unusual_ticker_days(load_bars(spark, data_dir))


def client_trade_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend trades per client based on gains, signals, liquidity, slippage and holdings."""
    return recommendations.client_trade_recommendations(
        load_bars(spark, data_dir),
        load_fills(spark, data_dir),
        load_table(spark, data_dir, "baskets"),
    )
