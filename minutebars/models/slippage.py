"""Slippage prediction from trade size and ticker liquidity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, exp, lit, log, unix_date

from minutebars.functions.clock import parse_date
from minutebars.functions.filters import has_ticker_and_valid_date, all_positive
from minutebars.functions.measures import clamp
from minutebars.models.training import CUTOFF, fit_regression
from minutebars.operators.execution import fills_with_cost
from minutebars.operators.skew import join_skewed
from minutebars.schemas import TICKER_DAY_KEY
from minutebars.sources.scratch import materialize

_HISTORY_DAYS = 30

# Bar widths and costs beyond these limits, in basis points, are treated as errors and clamped.
_MAX_BAR_WIDTH = 200.0
_MAX_COST = 300.0

# Around this price and below, typical slippage is less than one tick and cannot be observed.
_PENNY_PRICE = 2.0


def _trailing_market_stats(fills: DataFrame, bars: DataFrame) -> DataFrame:
    """Average log volume and bar width over prior days, for each ticker-day with bars or fills."""
    width = 10_000 * (col("highprice") - col("lowprice")) / col("closeprice")
    days = (
        bars.filter(has_ticker_and_valid_date() & all_positive("closeprice", "volume"))
        .select(
            *TICKER_DAY_KEY,
            log("volume").alias("log_volume"),
            clamp(width, 0.0, _MAX_BAR_WIDTH).alias("width"),
        )
        .unionByName(fills.select(*TICKER_DAY_KEY), allowMissingColumns=True)
        .groupBy(*TICKER_DAY_KEY)
        .agg(avg("log_volume").alias("log_volume"), avg("width").alias("width"))
    )
    by_day = Window.partitionBy("ticker").orderBy(unix_date(parse_date()))
    lookback = by_day.rangeBetween(-_HISTORY_DAYS, -1)
    return days.withColumns(
        {name: avg(name).over(lookback) for name in ("log_volume", "width")}
    )


def _features() -> list[Column]:
    """Build square-root market impact features, with terms for volatility and tick size."""
    size = clamp(log("quantity") - col("log_volume"), -8.0, 4.0)
    impact, width = exp(size / 2), col("width")
    tick_damping = exp(-((_PENNY_PRICE / col("target_price")) ** 2))
    terms = [
        lit(1.0),
        size,
        impact,
        width,
        width * impact,
        size.isNull().cast("double"),
    ]
    return [tick_damping * coalesce(term, lit(0.0)) for term in terms]


def _build_fill_features(fills: DataFrame, market_stats: DataFrame) -> DataFrame:
    trades = join_skewed(fills_with_cost(fills), market_stats, TICKER_DAY_KEY, "left")
    inputs = ["quantity", "target_price", "log_volume", "width"]
    return materialize(
        trades.select("fill_id", "datetrans", "cost_bps", *inputs), "fill-features"
    )


def _fit_cost_regression(trades: DataFrame) -> Column:
    cost = clamp(col("cost_bps"), -_MAX_COST, _MAX_COST)
    return fit_regression(trades, _features(), cost, lit(0.0))


def fit_cost_model(fills: DataFrame, bars: DataFrame) -> tuple[DataFrame, Column]:
    """Fit on all fills and return trailing stats per ticker-day and order cost in basis points.

    The cost is an expression over those stats and an order's ``quantity`` and ``target_price``.
    """
    market_stats = materialize(
        _trailing_market_stats(fills.filter(has_ticker_and_valid_date()), bars),
        "recent-market",
    )
    return market_stats, _fit_cost_regression(_build_fill_features(fills, market_stats))


def predict_slippage(
    fills: DataFrame, bars: DataFrame, cutoff: str = CUTOFF
) -> DataFrame:
    """Return the actual and predicted cost of each measurable fill from the cutoff on.

    Predictions use the fill's order details and bars from earlier days, never the execution price.
    """
    trades = _build_fill_features(
        fills, _trailing_market_stats(fills.filter(has_ticker_and_valid_date()), bars)
    )
    is_training = col("datetrans") < cutoff
    predicted = _fit_cost_regression(trades.filter(is_training)).alias(
        "predicted_cost_bps"
    )
    return trades.filter(~is_training).select("fill_id", "cost_bps", predicted)
