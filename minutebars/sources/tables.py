"""Loaders for the market tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from minutebars import schemas

SCHEMAS = {
    "minute_bars": schemas.BARS_SCHEMA,
    "bar_feed": schemas.FEED_SCHEMA,
    "trade_fills": schemas.FILLS_SCHEMA,
    "baskets": schemas.BASKETS_SCHEMA,
    "trading_days": schemas.CALENDAR_SCHEMA,
    "corporate_actions": schemas.CORPORATE_ACTIONS_SCHEMA,
    "raw_lines": schemas.RAW_LINES_SCHEMA,
    "source_files": schemas.LISTING_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a market table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the minute bars."""
    return load_table(spark, data_dir, "minute_bars")


def load_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the executed trades."""
    return load_table(spark, data_dir, "trade_fills")
