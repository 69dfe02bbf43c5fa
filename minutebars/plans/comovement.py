"""Reports on return correlation and co-movement between tickers."""

from pyspark.sql import DataFrame, SparkSession

from minutebars.operators import correlation, factor
from minutebars.sources.tables import load_bars


def return_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five most correlated peers by daily return."""
    return correlation.return_peers(load_bars(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group strongly correlated tickers to help clients avoid overlapping risk exposure."""
    return correlation.comovement_groups(load_bars(spark, data_dir))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's exposure to the dominant common factor in daily returns."""
    return factor.market_factor(load_bars(spark, data_dir))
