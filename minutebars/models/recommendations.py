"""Per-client trade recommendations.

This screens historical prices to rank trade ideas for broker review. It does not guarantee profit.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    expm1,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    max_by,
    struct,
    try_divide,
    when,
)

from minutebars.functions.clock import days_between, parse_date
from minutebars.functions.filters import all_not_null
from minutebars.functions.measures import (
    ENTRY,
    EXIT,
    ORDER_VALUE,
    PROFIT_TARGET_PCT,
    has_sufficient_liquidity,
    moving_average_signal,
)
from minutebars.functions.ordering import (
    greatest_first,
    rank_top_n_per_group,
    sort_and_limit,
)
from minutebars.models.slippage import fit_cost_model
from minutebars.operators.accounts import POSITION_KEY, compute_positions
from minutebars.operators.baskets import basket_members
from minutebars.operators.skew import join_skewed
from minutebars.operators.summaries import by_date, trailing_days_window, priced_days
from minutebars.schemas import TICKER_DAY_KEY
from minutebars.sources.scratch import materialize


@dataclass(frozen=True)
class ScreeningPolicy:
    """Thresholds and limits for screening trades."""

    target_pct: float = PROFIT_TARGET_PCT
    order_value: float = ORDER_VALUE
    # Window length, in days, for the moving-average signal and average liquidity.
    window: int = 10
    # Daily returns of at least this magnitude are excluded from the gain as splits or bad data.
    jump: float = 0.2
    min_span_days: int = 30
    # Dates with at most this fraction of the peak daily ticker count are considered spurious.
    quorum: float = 1 / 3
    # A ticker whose last price is older than this cannot be traded.
    max_idle_days: int = 7
    # Maximum order size as a fraction of the value traded in ten minutes.
    participation: float = 0.1
    # Number of top-ranked tickers considered for every client, in addition to their own.
    house_picks: int = 10
    buys_per_client: int = 3


def _last_market_day(days: DataFrame, policy: ScreeningPolicy) -> str:
    """Return the last date above the ticker quorum. Collects only one row per calendar date."""
    ticker_counts = dict(days.groupBy("datetrans").count().collect())
    threshold = policy.quorum * max(ticker_counts.values(), default=0)
    return max(
        (day for day, count in ticker_counts.items() if count > threshold), default=""
    )


def _compute_trends(days: DataFrame, policy: ScreeningPolicy) -> DataFrame:
    """Return per-ticker annualized gain (excluding jumps) and latest price, signal and liquidity."""
    price = col("avg_close")
    window = trailing_days_window(policy.window)
    days = days.select(
        "ticker",
        "datetrans",
        (price / lag(price).over(by_date())).alias("growth"),
        struct(
            price.alias("price"),
            moving_average_signal(price, avg(price).over(window)).alias("signal"),
            avg("avg_liquidity").over(window).alias("avg_liquidity"),
        ).alias("latest"),
    )
    is_normal_move = F.abs(col("growth") - 1) < policy.jump
    span = days_between("first_day", "last_day")
    return (
        days.groupBy("ticker")
        .agg(
            F.min("datetrans").alias("first_day"),
            F.max("datetrans").alias("last_day"),
            expm1(F.sum(when(is_normal_move, log("growth")))).alias("gain"),
            max_by("latest", "datetrans").alias("latest"),
        )
        .select(
            "ticker",
            col("last_day").alias("datetrans"),
            "latest.*",
            when(
                span >= policy.min_span_days, try_divide(36_500 * col("gain"), span)
            ).alias("yearly_pct"),
        )
    )


def _evaluate_buy_candidates(
    bars: DataFrame, fills: DataFrame, policy: ScreeningPolicy, as_of: str | None
) -> tuple[DataFrame, Column]:
    """Return ticker trends with a buy flag, and a cost expression over an order's ``quantity``.

    ``net_yearly_pct`` is the annualized gain net of round-trip slippage on a standard order.
    """
    days = priced_days(bars).select(*TICKER_DAY_KEY, "avg_close", "avg_liquidity")
    days = materialize(days, "day-summary")
    as_of = as_of or _last_market_day(days, policy)
    as_of_filter = col("datetrans") <= as_of
    market_stats, fitted = fit_cost_model(fills, bars.filter(as_of_filter))
    cost = greatest(fitted, lit(0.0))

    net_yearly_pct = col("yearly_pct") - 2 * cost / 100
    meets_buy_criteria = (net_yearly_pct > policy.target_pct) & (col("signal") == ENTRY)
    is_liquid = has_sufficient_liquidity(col("avg_liquidity"), policy.order_value)
    standard_order = {
        "as_of": lit(as_of),
        "target_price": col("price"),
        "quantity": policy.order_value / col("price"),
    }
    is_active = days_between("datetrans", "as_of") <= policy.max_idle_days
    outlook = (
        _compute_trends(days.filter(as_of_filter), policy)
        .join(market_stats, TICKER_DAY_KEY, "left")
        .withColumns(standard_order)
        .withColumns(
            {
                "priced_on": parse_date(),
                "still_trades": is_active,
                "net_yearly_pct": net_yearly_pct,
                "worth_buying": coalesce(
                    is_active & meets_buy_criteria & is_liquid, lit(False)
                ),
            }
        )
        .drop("quantity")
    )
    return materialize(outlook, "ticker-outlook"), cost


def _get_client_tickers(
    fills: DataFrame, baskets: DataFrame, house_picks: list[str]
) -> DataFrame:
    """Return each client's tickers and shares held, flagging those from their fills or baskets."""
    clients = fills.select("account_id").union(baskets.select("account_id")).distinct()
    house_tickers = clients.withColumn(
        "ticker", explode(lit(house_picks).cast("array<string>"))
    )
    client_tickers = (
        compute_positions(fills)
        .select(*POSITION_KEY, "net_quantity")
        .unionByName(
            basket_members(baskets).select(*POSITION_KEY), allowMissingColumns=True
        )
    )
    return (
        client_tickers.withColumn("familiar", lit(True))
        .unionByName(
            house_tickers.withColumn("familiar", lit(False)), allowMissingColumns=True
        )
        .filter(all_not_null("account_id"))
        .groupBy(*POSITION_KEY)
        .agg(
            coalesce(F.sum("net_quantity"), lit(0)).alias("held_quantity"),
            bool_or("familiar").alias("familiar"),
        )
    )


def client_trade_recommendations(
    bars: DataFrame,
    fills: DataFrame,
    baskets: DataFrame,
    policy: ScreeningPolicy = ScreeningPolicy(),
    as_of: str | None = None,
) -> DataFrame:
    """Return a recommended ``action``, order size and supporting metrics per client and ticker.

    - ``buy``: the top liquid tickers that beat the target after slippage and are above their moving
      average. Tickers from the client's own trades and baskets rank ahead of the house picks.
    - ``sell``: every long position that is below its moving average and misses the target.
    - ``cover``: every short position whose ticker is above its moving average.
    - ``review``: every position, in full, that has no recent price or is too illiquid to close.

    Orders are capped at the policy's participation rate, so closing a large position takes several.
    ``expected_cost_bps`` is the slippage of the proposed quantity. Bars and fills after ``as_of``
    (yyyyMMdd) are ignored. If it is omitted, all fills are used, along with bars up to the last
    date above the ticker quorum, so that a mistyped date does not make the market data look stale.
    """
    if as_of:
        fills = fills.filter(~coalesce(col("datetrans") > as_of, lit(False)))
    outlook, cost = _evaluate_buy_candidates(bars, fills, policy, as_of)
    top_tickers = sort_and_limit(
        outlook.filter("worth_buying"),
        greatest_first("net_yearly_pct", "ticker"),
        policy.house_picks,
    )
    candidates = _get_client_tickers(
        fills, baskets, [row.ticker for row in top_tickers.collect()]
    )

    held = col("held_quantity")
    signal = col("signal")
    price = col("price")
    misses_target = ~coalesce(col("net_yearly_pct") > policy.target_pct, lit(False))
    should_cover = (held < 0) & (signal == ENTRY)
    should_sell = (held > 0) & (signal == EXIT) & misses_target
    max_qty = floor(
        policy.participation * 10 * coalesce("avg_liquidity", lit(0.0)) / price
    )
    action = (
        when((held != 0) & ~coalesce("still_trades", lit(False)), "review")
        .when((should_cover | should_sell) & (max_qty < 1), "review")
        .when(should_cover, "cover")
        .when(should_sell, "sell")
        .when(col("worth_buying") & (held * price < policy.order_value), "buy")
    )
    is_buy = col("action") == "buy"
    is_order = col("action") != "review"
    target_qty = when(is_buy, floor(policy.order_value / price) - held).otherwise(
        F.abs(held)
    )
    proposals = (
        join_skewed(candidates, outlook, ["ticker"], "left")
        .withColumn("action", action)
        .withColumn("quantity", least(target_qty, when(is_order, max_qty)))
        .filter(all_not_null("action") & (col("quantity") > 0))
        # Rank a client's buys together and every other action alone, so the limit only affects buys.
        .withColumn("contest", when(~is_buy, col("ticker")))
    )
    order_by = [desc("familiar"), *greatest_first("net_yearly_pct", "ticker")]
    return rank_top_n_per_group(
        proposals, ["account_id", "contest"], order_by, policy.buys_per_client
    ).select(
        *POSITION_KEY,
        "action",
        "quantity",
        "price",
        (col("quantity") * price).alias("order_value"),
        "held_quantity",
        "familiar",
        "signal",
        "yearly_pct",
        when(is_order, cost).alias("expected_cost_bps"),
        "net_yearly_pct",
        "avg_liquidity",
        "priced_on",
    )
