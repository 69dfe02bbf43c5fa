"""Run an exploratory analysis of some or all tickers in a catalog table and save the results."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from minutebars.functions.clock import extract_month
from minutebars.functions.filters import Tickers, matches_tickers, all_not_null
from minutebars.functions.measures import ENTRY, EXIT
from minutebars.operators.intraday import intraday_moving_average, filter_signals
from minutebars.operators.profiling import bars_on_first_days, date_ranges
from minutebars.operators.summaries import day_summary, mean_over_days
from minutebars.schemas import TICKER_DAY_KEY
from minutebars.session import run_concurrently
from minutebars.sources.catalog import open_table
from minutebars.sources.delimited import save_result
from minutebars.sources.scratch import materialize, scratch_scope

# Default month for the monthly price range in the overview.
FOCUS_MONTH = "201507"


def _build_summaries(bars: DataFrame) -> dict[str, DataFrame]:
    """Build the per-ticker, monthly and daily results from a single aggregation of the bars."""
    daily_df = materialize(day_summary(bars), "day-summary")
    volume_stats = daily_df.groupBy("ticker").agg(
        mean_over_days("volume").alias("avg_volume_per_min"),
        F.min("min_volume").alias("min_volume"),
        F.max("max_volume").alias("max_volume"),
    )
    monthly_ranges = (
        daily_df.filter(all_not_null("datetrans"))
        .groupBy("ticker", extract_month().alias("month"))
        .agg(
            (F.max("day_high") - F.min("day_low")).alias("monthly_atr"),
            mean_over_days("closeprice").alias("avg_close"),
        )
    )
    atr = col("daily_range").alias("daily_atr")
    return {
        "date_ranges": date_ranges(daily_df),
        "first_day_bars": bars_on_first_days(bars, date_ranges(daily_df)),
        "volume_stats": volume_stats,
        "daily_ranges": daily_df.select(*TICKER_DAY_KEY, "day_high", "day_low", atr),
        "monthly_ranges": monthly_ranges,
    }


def _build_signals(bars: DataFrame) -> dict[str, DataFrame]:
    """Build the per-bar moving averages and signals from a single shuffle and sort of the bars."""
    averages = materialize(intraday_moving_average(bars), "bar-averages")
    return {
        "moving_averages": averages,
        "entry_bars": filter_signals(averages, ENTRY),
        "exit_bars": filter_signals(averages, EXIT),
    }


def _build_overview(saved_results: Mapping[str, DataFrame], month: str) -> DataFrame:
    """Build one row per ticker by unioning the results and aggregating them in a single shuffle."""
    count_names = ["first_day_bars", "entry_bars", "exit_bars"]
    metric_dfs = [
        saved_results["date_ranges"],
        saved_results["volume_stats"].select("ticker", "avg_volume_per_min"),
        saved_results["daily_ranges"].select("ticker", "datetrans", "daily_atr"),
        saved_results["monthly_ranges"]
        .filter(col("month") == month)
        .select("ticker", "monthly_atr"),
        *[
            saved_results[name].groupBy("ticker").agg(count("*").alias(name))
            for name in count_names
        ],
    ]
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )

    def build_max_aggs(*col_names: str) -> list[Column]:
        return [F.max(name).alias(name) for name in col_names]

    return (
        unioned_df.groupBy("ticker")
        .agg(
            *build_max_aggs("first_trade_date", "last_trade_date", "total_records"),
            *build_max_aggs("first_day_bars", "avg_volume_per_min"),
            min_by("daily_atr", "datetrans").alias("first_day_atr"),
            *build_max_aggs("monthly_atr", "entry_bars", "exit_bars"),
        )
        .fillna(0, count_names)
    )


def run(
    spark: SparkSession,
    table: str,
    tickers: Tickers,
    results_folder: str,
    month: str = FOCUS_MONTH,
) -> DataFrame:
    """Save dates, first-day bars, volumes, ranges, moving averages and signals as separate outputs.

    Returns an overview with one row per ticker, built from the saved results.
    """
    bars = open_table(spark, table).filter(matches_tickers(tickers))
    with scratch_scope():
        summaries, signals = run_concurrently(
            spark, [lambda: _build_summaries(bars), lambda: _build_signals(bars)]
        )
        results = summaries | signals
        save_tasks = [
            partial(save_result, df, results_folder, name)
            for name, df in results.items()
        ]
        saved_results = dict(zip(results, run_concurrently(spark, save_tasks)))
    return _build_overview(saved_results, month)
