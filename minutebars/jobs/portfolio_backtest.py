"""Backtest holding each month's liquid top gainers for the next month against a profit target."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lead,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    substring,
    try_divide,
    when,
)

from minutebars.functions.clock import extract_month
from minutebars.functions.filters import all_positive
from minutebars.functions.measures import (
    ORDER_VALUE,
    PROFIT_TARGET_PCT,
    has_sufficient_liquidity,
    is_above,
)
from minutebars.functions.ordering import greatest_first, rank_top_n_per_group
from minutebars.operators.splits import with_split_factor
from minutebars.operators.summaries import (
    trailing_days_window,
    liquidity_over_days,
    priced_days,
)
from minutebars.session import run_concurrently
from minutebars.sources.catalog import open_table
from minutebars.sources.delimited import save_result
from minutebars.sources.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)

PORTFOLIO_SIZE = 20
_SIGNAL_WINDOW_DAYS = 10


def _compute_monthly_ticker_metrics(
    bars: DataFrame, corporate_actions: DataFrame
) -> DataFrame:
    """Compute ``gain``, ``qualifies`` and next-month ``growth`` for each ticker and month."""
    daily_df = with_split_factor(
        priced_days(bars.filter(all_positive("volume"))),
        corporate_actions,
        upcoming=True,
    )
    first_price = col("first")
    last_price = col("last")
    month = col("month").cast("int")
    next_month = (month + when(month % 100 == 12, 89).otherwise(1)).cast("string")
    ticker_window = Window.partitionBy("ticker").orderBy("month")
    next_last_price = when(
        lead("month").over(ticker_window) == next_month,
        lead(last_price).over(ticker_window),
    )
    is_rising = is_above(last_price, first_price) & is_above(last_price, col("average"))
    return (
        daily_df.withColumn("price", try_divide("avg_close", "factor"))
        .withColumn(
            "average", avg("price").over(trailing_days_window(_SIGNAL_WINDOW_DAYS))
        )
        .groupBy("ticker", extract_month().alias("month"))
        .agg(
            min_by("price", "datetrans").alias("first"),
            max_by("price", "datetrans").alias("last"),
            max_by("average", "datetrans").alias("average"),
            liquidity_over_days().alias("liquidity"),
        )
        .select(
            "ticker",
            "month",
            next_month.alias("next_month"),
            try_divide(last_price, first_price).alias("gain"),
            (is_rising & has_sufficient_liquidity(col("liquidity"), ORDER_VALUE)).alias(
                "qualifies"
            ),
            coalesce(try_divide(next_last_price, last_price), lit(1.0)).alias("growth"),
        )
    )


def compute_monthly_holdings(
    bars: DataFrame, corporate_actions: DataFrame, portfolio_size: int = PORTFOLIO_SIZE
) -> DataFrame:
    """Return one row per holding month and ticker, with position and portfolio growth.

    Prices are split-adjusted. A ticker qualifies if it rose during the month, ended it above its
    10-day moving average and is liquid enough to fill an order. The top qualifying gainers are held
    at equal weight through the next month. A holding with no price that month keeps its value.
    """
    monthly_metrics = materialize(
        _compute_monthly_ticker_metrics(bars, corporate_actions), "ticker-months"
    )
    sort_order = greatest_first("gain", "ticker")
    top_gainers = rank_top_n_per_group(
        monthly_metrics.filter("qualifies"), ["month"], sort_order, portfolio_size
    )
    holdings = top_gainers.select(
        col("next_month").alias("month"), "ticker", "growth"
    ).join(monthly_metrics.select("month").distinct(), "month", "left_semi")
    # At most ``portfolio_size`` rows per month remain, so a single-partition window is safe.
    month_window = Window.partitionBy("month")
    first_row_growth = when(
        row_number().over(month_window.orderBy("ticker")) == 1, col("month_growth")
    )
    return (
        holdings.withColumn("month_growth", avg("growth").over(month_window))
        .withColumn("total_growth", first_row_growth)
        .withColumn(
            "total_growth", product("total_growth").over(Window.orderBy("month"))
        )
    )


def yearly_profit(
    holdings: DataFrame, target_pct: float = PROFIT_TARGET_PCT
) -> DataFrame:
    """Return one row with the compound annual return over the full holding period, before costs."""
    month_index = substring("month", 1, 4).cast("int") * 12 + substring(
        "month", 5, 2
    ).cast("int")
    annualized_pct = 100 * (F.pow("total_growth", 12 / col("months")) - 1)
    return holdings.agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        (F.max(month_index) - F.min(month_index) + 1).alias("months"),
        max_by("total_growth", "month").alias("total_growth"),
    ).withColumns(
        {
            "yearly_pct": annualized_pct,
            "target_pct": lit(target_pct),
            "meets_target": annualized_pct > target_pct,
        }
    )


def run(
    spark: SparkSession, bars_table: str, actions_table: str, results_folder: str
) -> DataFrame:
    """Save ``holdings``, ``portfolio_growth`` and ``yearly_profit``. Return the saved holdings."""
    with scratch_scope():
        holdings = compute_monthly_holdings(
            open_table(spark, bars_table), open_table(spark, actions_table)
        )
        saved_holdings = save_result(
            holdings.orderBy("month", "ticker"), results_folder, "holdings"
        )
    growth_df = (
        saved_holdings.select("month", "month_growth", "total_growth")
        .distinct()
        .orderBy("month")
    )
    results = {
        "portfolio_growth": growth_df,
        "yearly_profit": yearly_profit(saved_holdings),
    }
    save_tasks = [
        partial(save_result, df, results_folder, name) for name, df in results.items()
    ]
    annualized_return = run_concurrently(spark, save_tasks)[-1].first()
    logger.info(
        "yearly profit: %s%%, target: %s%%",
        annualized_return.yearly_pct,
        annualized_return.target_pct,
    )
    return saved_holdings
