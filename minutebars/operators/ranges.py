"""Daily and monthly trading ranges.

The range, also called ATR here, is the maximum high minus the minimum low. Unlike standard ATR, it
ignores the previous close and is not averaged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, inline, struct, try_divide

from minutebars.functions.clock import extract_month
from minutebars.functions.filters import (
    Tickers,
    matches_tickers,
    all_not_null,
    prune_month_partitions,
)
from minutebars.functions.measures import trading_range
from minutebars.functions.ordering import (
    greatest_first,
    sort_time_series,
    rank_top_n_per_group,
    sort_and_limit,
)
from minutebars.operators.summaries import day_summary
from minutebars.schemas import TICKER_DAY_KEY

BASKET_SIZE = 3


def daily_range(
    bars: DataFrame, tickers: Tickers = None, limit: int | None = None
) -> DataFrame:
    """Return the high, low and range per ticker-day. ``limit`` keeps the earliest rows."""
    days = day_summary(bars.filter(matches_tickers(tickers))).select(
        *TICKER_DAY_KEY, "day_high", "day_low", col("daily_range").alias("daily_atr")
    )
    return sort_time_series(days, ["datetrans", "ticker"], tickers, limit)


def monthly_range(
    bars: DataFrame, tickers: Tickers = None, month: str | None = None
) -> DataFrame:
    """Return each ticker's monthly range and mean close, for one ``yyyyMM`` or for all months."""
    if month is not None:
        bars = prune_month_partitions(bars, month, month).filter(
            col("datetrans").startswith(month)
        )
    return (
        bars.filter(matches_tickers(tickers) & all_not_null("datetrans"))
        .groupBy("ticker", extract_month().alias("month"))
        .agg(trading_range().alias("monthly_atr"), avg("closeprice").alias("avg_close"))
    )


def top_days_by_range(days: DataFrame, limit: int | None = 10) -> DataFrame:
    """Return the top rows of a daily summary by range. All may belong to the same ticker."""
    metrics = days.select(
        *TICKER_DAY_KEY, "daily_range", "avg_close", "avg_volume", "avg_liquidity"
    )
    return sort_and_limit(
        metrics, greatest_first("daily_range", *TICKER_DAY_KEY), limit
    )


def top_daily_ranges(bars: DataFrame, limit: int | None = 10) -> DataFrame:
    """Return the market's top ticker-days by range, with their price, volume and liquidity."""
    return top_days_by_range(day_summary(bars), limit)


def top_tickers_by_range(days: DataFrame, limit: int | None = BASKET_SIZE) -> DataFrame:
    """Rank the tickers in a daily summary by their maximum daily range."""
    max_ranges = (
        days.filter(all_not_null("ticker", "daily_range"))
        .groupBy("ticker")
        .agg(F.max("daily_range").alias("max_daily_range"))
    )
    return sort_and_limit(
        max_ranges, greatest_first("max_daily_range", "ticker"), limit
    )


def top_range_tickers(bars: DataFrame, limit: int | None = BASKET_SIZE) -> DataFrame:
    """Return the top tickers by maximum daily range, the default basket for further analysis."""
    return top_tickers_by_range(day_summary(bars), limit)


def _top_basket_days(
    bars: DataFrame,
    tickers: Tickers,
    metric_cols: list[Column],
    sort_col: str,
    limit: int,
) -> DataFrame:
    """Return a basket's top days by ``sort_col``, defaulting to the top tickers by daily range."""
    days = day_summary(bars.filter(matches_tickers(tickers))).select(
        *TICKER_DAY_KEY, col("daily_range").alias("daily_tr"), *metric_cols
    )
    sort_order = greatest_first(sort_col, *TICKER_DAY_KEY)
    if tickers is not None:
        return sort_and_limit(days, sort_order, limit)

    # Collect each ticker's top days before selecting the basket to avoid a second scan.
    max_range = F.max("daily_tr").over(Window.partitionBy("ticker"))
    candidates = (
        rank_top_n_per_group(
            days.withColumn("widest", max_range), ["ticker"], sort_order, limit
        )
        .filter(all_not_null("widest"))
        .groupBy("ticker", "widest")
        .agg(collect_list(struct(*days.columns)).alias("days"))
    )
    basket = sort_and_limit(candidates, greatest_first("widest", "ticker"), BASKET_SIZE)
    return sort_and_limit(basket.select(inline("days")), sort_order, limit)


def top_range_liquidity(
    bars: DataFrame, tickers: Tickers = None, minutes: int = 10, limit: int = 10
) -> DataFrame:
    """Return a basket's top days by range, with the value traded per minute and per ``minutes``.

    The basket defaults to ``top_range_tickers``. ``limit`` applies to the whole basket.
    """
    metric_cols = [
        col("avg_volume"),
        col("avg_close"),
        col("avg_liquidity").alias("avg_liquidity_per_min"),
        (col("avg_liquidity") * minutes).alias("ten_min_liquidity"),
    ]
    return _top_basket_days(bars, tickers, metric_cols, "daily_tr", limit)


def top_range_pct(
    bars: DataFrame, tickers: Tickers = None, limit: int = 10
) -> DataFrame:
    """Return a basket's top days by range as a percentage of the day's mean close.

    The basket defaults to ``top_range_tickers``. ``limit`` applies to the whole basket.
    """
    range_pct = (try_divide("daily_range", "avg_close") * 100).alias("daily_tr_pct")
    return _top_basket_days(bars, tickers, [range_pct], "daily_tr_pct", limit)
