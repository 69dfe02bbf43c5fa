"""Rank tickers by price, volume and liquidity directly from raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit

from minutebars.functions.filters import matches_tickers
from minutebars.functions.ordering import greatest_first
from minutebars.operators.rankings import ranking_lists
from minutebars.operators.summaries import ticker_summary
from minutebars.sources import files
from minutebars.sources.delimited import write_delimited
from minutebars.sources.scratch import materialize
from minutebars.sources.text import read_bars

_RANKING_METRICS = {
    "price": "max_close_price",
    "volume": "avg_volume",
    "liquidity": "avg_liquidity",
}


def run(
    spark: SparkSession,
    input_folder: str,
    chosen_ticker: str,
    output_folder: str,
    limit: int = 10,
) -> DataFrame:
    """Write the full liquidity ranking to a new folder, scanning the input files once.

    Returns the top and bottom rankings for each metric, plus the chosen ticker's average volume as
    the ``chosen_volume`` ranking.
    """
    if files.exists(spark, output_folder):
        raise FileExistsError(f"{output_folder} already exists")
    ticker_metrics = materialize(
        ticker_summary(read_bars(spark, input_folder)), "ticker-summary"
    )

    liquidity = ticker_metrics.select(
        "ticker", "avg_volume", "avg_close", "avg_liquidity"
    )
    write_delimited(
        liquidity.orderBy(*greatest_first("avg_liquidity", "ticker")), output_folder
    )

    rankings = ranking_lists(ticker_metrics, _RANKING_METRICS, limit).select(
        concat_ws("_", "measure", "direction").alias("ranking"),
        "position",
        "ticker",
        "value",
    )
    chosen_volume_df = ticker_metrics.filter(matches_tickers(chosen_ticker)).agg(
        lit("chosen_volume").alias("ranking"),
        lit(1).alias("position"),
        lit(chosen_ticker).alias("ticker"),
        F.max("avg_volume").alias("value"),
    )
    return rankings.unionByName(chosen_volume_df)
