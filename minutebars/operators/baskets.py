"""Comparisons within client-defined ticker baskets.

Bars are aggregated per ticker before the join to baskets, so each ticker is summarised only once
regardless of how many baskets contain it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_compact, array_distinct, avg, col, explode

from minutebars.functions.ordering import greatest_first, rank_top_n_per_group
from minutebars.operators.gains import change_over
from minutebars.operators.skew import join_skewed
from minutebars.operators.summaries import stored_days
from minutebars.schemas import TICKER_DAY_KEY


def basket_members(baskets: DataFrame) -> DataFrame:
    """Explode each basket into one row per distinct, non-null ticker."""
    members = array_distinct(array_compact("tickers"))
    return baskets.select("basket_id", "account_id", explode(members).alias("ticker"))


def basket_price_change(baskets: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each member's price change from its first to its last day, with the basket mean."""
    changes = change_over(stored_days(bars))
    basket_window = Window.partitionBy("basket_id")
    return join_skewed(basket_members(baskets), changes, ["ticker"], "left").select(
        "basket_id",
        "account_id",
        "ticker",
        "start_price",
        "end_price",
        "absolute_increase",
        "pct_increase",
        avg("pct_increase").over(basket_window).alias("basket_pct_increase"),
    )


def widest_days_per_basket(
    baskets: DataFrame, days: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each basket's top ticker-days by ``daily_tr``, with their rank in ``position``.

    A basket's top days are a subset of its members' top days, so only those are joined.
    """
    order_by = greatest_first("daily_tr", *TICKER_DAY_KEY)
    candidates = rank_top_n_per_group(days, ["ticker"], order_by, limit).drop(
        "position"
    )
    basket_candidates = join_skewed(basket_members(baskets), candidates, ["ticker"])
    return rank_top_n_per_group(
        basket_candidates, ["basket_id"], order_by, limit
    ).select("basket_id", "position", *days.columns)


def basket_top_ranges(
    baskets: DataFrame, bars: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each basket's top days by trading range, with the value traded per ten minutes."""
    days = stored_days(bars).select(
        *TICKER_DAY_KEY,
        col("daily_range").alias("daily_tr"),
        (col("avg_liquidity") * 10).alias("ten_min_liquidity"),
    )
    return widest_days_per_basket(baskets, days, limit)
