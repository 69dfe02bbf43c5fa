"""Analyze the top tickers by trading range in a catalog table and export detailed results."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by

from minutebars.functions.filters import matches_tickers, prune_month_partitions
from minutebars.functions.ordering import greatest_first, rank_top_n
from minutebars.jobs.exports import export_series, get_series_path
from minutebars.operators.daily import DAY_WINDOWS, average_name, moving_averages
from minutebars.operators.gains import best_gainers, change_over
from minutebars.operators.ranges import (
    BASKET_SIZE,
    top_days_by_range,
    top_tickers_by_range,
)
from minutebars.operators.summaries import stored_days
from minutebars.schemas import TICKER_DAY_KEY
from minutebars.session import run_concurrently
from minutebars.sources.catalog import open_table
from minutebars.sources.delimited import export_delimited, save_result
from minutebars.sources.scratch import materialize


def run(
    spark: SparkSession,
    table: str,
    output_dir: str,
    basket_size: int = BASKET_SIZE,
    tickers: Sequence[str] | None = None,
    period: Sequence[str] | None = None,
) -> DataFrame:
    """Save market reports, select a basket, and export its top days by range and moving averages.

    The bars are scanned once; all later steps use their daily summary. Returns one row per basket
    ticker, with its price change, number of exported days and latest moving averages.
    ``tickers`` overrides the basket selection, and ``period``, an inclusive start and end date,
    restricts the whole analysis to that date range.
    """
    bars = open_table(spark, table)
    if period:
        bars = prune_month_partitions(bars, *period).filter(
            col("datetrans").between(*period)
        )
    daily_summary = materialize(stored_days(bars), "day-summary")
    gainers = best_gainers(daily_summary, *period or ())
    basket = tickers or [
        row.ticker for row in top_tickers_by_range(daily_summary, basket_size).collect()
    ]
    basket_days = daily_summary.filter(matches_tickers(basket))
    averages = moving_averages(basket_days)
    top_range_days = top_days_by_range(basket_days).select(
        *TICKER_DAY_KEY, col("daily_range").alias("daily_tr"), "avg_volume", "avg_close"
    )

    exported_df, *_ = run_concurrently(
        spark,
        [
            partial(export_delimited, top_range_days, f"{output_dir}/top_ranges"),
            partial(
                save_result,
                top_days_by_range(daily_summary),
                output_dir,
                "market_top_ranges",
            ),
            partial(save_result, gainers, output_dir, "market_top_gainers"),
            *[
                partial(
                    export_series, averages, window, get_series_path(output_dir, window)
                )
                for window in DAY_WINDOWS
            ],
        ],
    )

    average_cols = [average_name(window) for window in DAY_WINDOWS]
    exported_days = exported_df.select(*TICKER_DAY_KEY, lit(True).alias("exported"))
    days_with_averages = basket_days.join(
        averages.select(*TICKER_DAY_KEY, *average_cols), TICKER_DAY_KEY
    )
    flagged_days = days_with_averages.join(exported_days, TICKER_DAY_KEY, "left")
    ticker_summary = change_over(
        flagged_days,
        F.max("daily_range").alias("max_daily_range"),
        count("exported").alias("exported_days"),
        *[max_by(name, "datetrans").alias(name) for name in average_cols],
    )
    return rank_top_n(
        ticker_summary, greatest_first("max_daily_range", "ticker"), len(basket)
    ).select(
        "ticker",
        "position",
        "max_daily_range",
        "first_trade_date",
        "last_trade_date",
        "start_price",
        "end_price",
        "absolute_increase",
        "pct_increase",
        "exported_days",
        *average_cols,
    )
