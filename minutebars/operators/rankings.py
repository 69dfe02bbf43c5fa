"""Ticker rankings by price, volume and liquidity.

Null tickers form one group. Null metrics sort last in both directions, and ties are broken by
ticker.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from minutebars.functions import ordering
from minutebars.operators.summaries import ticker_summary


def _rank_tickers(
    metrics: DataFrame, measure: str, limit: int | None, ascending: bool
) -> DataFrame:
    order_fn = ordering.ascending if ascending else ordering.greatest_first
    return ordering.sort_and_limit(metrics, order_fn(measure, "ticker"), limit)


def price_metrics(bars: DataFrame) -> DataFrame:
    """Return each ticker's maximum close."""
    return ticker_summary(bars).select("ticker", "max_close_price")


def volume_metrics(bars: DataFrame) -> DataFrame:
    """Return each ticker's mean volume per bar."""
    return ticker_summary(bars).select(
        "ticker", col("avg_volume").alias("avg_volume_per_min")
    )


def liquidity_metrics(bars: DataFrame) -> DataFrame:
    """Return each ticker's mean volume, mean close and liquidity (the product of the two)."""
    return ticker_summary(bars).select(
        "ticker", "avg_volume", "avg_close", "avg_liquidity"
    )


def rank_by_price(
    bars: DataFrame, limit: int | None = 10, ascending: bool = False
) -> DataFrame:
    """Rank tickers by price, highest first by default. Both directions use the maximum close."""
    return _rank_tickers(price_metrics(bars), "max_close_price", limit, ascending)


def rank_by_volume(
    bars: DataFrame, limit: int | None = 10, ascending: bool = False
) -> DataFrame:
    """Rank tickers by mean volume per bar, highest first by default."""
    return _rank_tickers(volume_metrics(bars), "avg_volume_per_min", limit, ascending)


def rank_by_liquidity(
    bars: DataFrame, limit: int | None = 10, ascending: bool = False
) -> DataFrame:
    """Rank tickers by liquidity, highest first by default."""
    return _rank_tickers(liquidity_metrics(bars), "avg_liquidity", limit, ascending)


def ticker_liquidity(bars: DataFrame) -> DataFrame:
    """Return all tickers in descending order of liquidity."""
    return rank_by_liquidity(bars, limit=None)


def ranking_lists(
    metrics: DataFrame, measures: Mapping[str, str], limit: int = 10
) -> DataFrame:
    """Compute the top and bottom rankings for several per-ticker measures in a single pass.

    ``measures`` maps each ranking name to its column. The result has the input columns plus
    ``measure`` (the name), ``direction`` (``top`` or ``bottom``), ``value`` and ``position``.
    """
    entries = [
        struct(
            lit(name).alias("measure"),
            lit(direction).alias("direction"),
            col(column).alias("value"),
            (col(column) * sign).alias("sort_value"),
        )
        for name, column in measures.items()
        for direction, sign in (("top", -1), ("bottom", 1))
    ]
    candidates = metrics.select("*", inline(array(*entries)))
    sort_order = ordering.ascending("sort_value", "ticker")
    ranked = ordering.rank_top_n_per_group(
        candidates, ["measure", "direction"], sort_order, limit
    )
    return ranked.drop("sort_value")


def top_and_bottom(metrics: DataFrame, measure: str, limit: int = 10) -> DataFrame:
    """Return the top and bottom rows by ``measure``, adding ``direction`` and ``position``."""
    ranked = ranking_lists(metrics, {measure: measure}, limit)
    return ranked.select("direction", "position", *metrics.columns)
