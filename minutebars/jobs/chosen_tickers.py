"""Detailed analysis of user-selected tickers over a date range, for one or more baskets."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, when

from minutebars.functions.filters import prune_month_partitions
from minutebars.jobs.exports import export_series, get_series_path
from minutebars.operators.baskets import basket_members, widest_days_per_basket
from minutebars.operators.daily import DAY_WINDOWS, average_name, moving_averages
from minutebars.operators.gains import (
    PERIOD_END,
    PERIOD_START,
    best_gainers,
    change_over,
)
from minutebars.operators.skew import join_skewed
from minutebars.operators.summaries import stored_days
from minutebars.schemas import TICKER_DAY_KEY
from minutebars.session import run_concurrently
from minutebars.sources.catalog import open_table
from minutebars.sources.delimited import export_delimited, save_result
from minutebars.sources.scratch import materialize

_BASKET_TICKER_KEYS = ["basket_id", "ticker"]
_DATE_COLUMNS = ["first_trade_date", "last_trade_date"]
_PRICE_CHANGE_COLUMNS = [
    "start_price",
    "end_price",
    "absolute_increase",
    "pct_increase",
]
_MOVING_AVERAGE_COLUMNS = [average_name(window) for window in DAY_WINDOWS]


def create_single_basket(spark: SparkSession, tickers: Sequence[str]) -> DataFrame:
    """Create a one-row baskets DataFrame with the given tickers and a ``basket_id`` of 1."""
    return spark.range(1, 2).select(
        col("id").alias("basket_id"),
        lit(None).cast("long").alias("account_id"),
        lit(list(tickers)).cast("array<string>").alias("tickers"),
    )


def run(
    spark: SparkSession,
    table: str,
    baskets: DataFrame,
    output_folder: str,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
    charted: str | None = None,
) -> DataFrame:
    """Analyze each basket from ``start`` through ``end`` and return one row per basket and ticker.

    Saves each basket's ``date_ranges`` and ``price_changes``, plus ``market_top_gainers``. Exports
    each basket's top ten days by price range and the moving averages of the charted tickers. A
    basket charts the ticker with the largest daily range unless ``charted`` overrides it. The bars
    are scanned once, and each ticker's metrics are computed once and shared across baskets.
    """
    bars = prune_month_partitions(open_table(spark, table), start, end)
    daily_df = stored_days(bars.filter(col("datetrans").between(start, end)))
    metric_cols = [col("daily_range").alias("daily_tr"), "avg_volume", "avg_close"]
    daily_df = materialize(
        daily_df.select(*TICKER_DAY_KEY, *metric_cols), "day-summary"
    )
    averages = moving_averages(daily_df)
    latest_ma_cols = [
        max_by(name, "datetrans").alias(name) for name in _MOVING_AVERAGE_COLUMNS
    ]
    ticker_metrics = change_over(
        averages.withColumnRenamed("daily_avg_close", "avg_close"), *latest_ma_cols
    )

    top_ranges = widest_days_per_basket(baskets, daily_df).sortWithinPartitions(
        "basket_id", "position"
    )
    exported_df = export_delimited(top_ranges, f"{output_folder}/top_ranges")
    export_stats = exported_df.groupBy(*_BASKET_TICKER_KEYS).agg(
        count("*").alias("exported_days"), F.min("position").alias("best")
    )
    is_charted = (
        col("best").eqNullSafe(1) if charted is None else col("ticker") == charted
    )
    members = join_skewed(basket_members(baskets), ticker_metrics, ["ticker"], "left")
    members = members.join(export_stats, _BASKET_TICKER_KEYS, "left").withColumn(
        "charted", is_charted
    )
    members = materialize(members.fillna(0, "exported_days"), "choices")

    series = averages.join(
        members.filter("charted").select("ticker").distinct(), "ticker"
    )
    results = {
        "date_ranges": members.select(*_BASKET_TICKER_KEYS, *_DATE_COLUMNS),
        "price_changes": members.select(*_BASKET_TICKER_KEYS, *_PRICE_CHANGE_COLUMNS),
        "market_top_gainers": best_gainers(daily_df, start, end),
    }
    save_tasks = [
        partial(save_result, df, output_folder, name) for name, df in results.items()
    ]
    export_tasks = [
        partial(export_series, series, window, get_series_path(output_folder, window))
        for window in DAY_WINDOWS
    ]
    run_concurrently(spark, [*save_tasks, *export_tasks])
    charted_ma_cols = [
        when(col("charted"), col(name)).alias(name) for name in _MOVING_AVERAGE_COLUMNS
    ]
    return members.select(
        *_BASKET_TICKER_KEYS,
        *_DATE_COLUMNS,
        "pct_increase",
        "exported_days",
        "charted",
        *charted_ma_cols,
    )
