"""Client positions and profit and loss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, least, max_by, struct, when

from minutebars.functions.clock import parse_date
from minutebars.functions.filters import (
    has_ticker_and_valid_datetime,
    all_positive,
    all_not_null,
)
from minutebars.functions.measures import trade_sign, zero_within_tolerance
from minutebars.operators.execution import deduplicate_fills
from minutebars.operators.ordered import OrderedGroups
from minutebars.operators.skew import join_skewed
from minutebars.operators.summaries import priced_days

POSITION_KEY = ["account_id", "ticker"]


def _get_bookable_fills(fills: DataFrame) -> DataFrame:
    """Return the deduplicated fills that can be booked to a position, with their ``sign``."""
    is_valid = all_not_null(*POSITION_KEY, "sign") & all_positive(
        "quantity", "actual_price"
    )
    return deduplicate_fills(
        fills.withColumn("sign", trade_sign())
        .filter(is_valid)
        .select(
            "fill_id",
            *POSITION_KEY,
            "datetrans",
            "timetrans",
            "sign",
            "quantity",
            "actual_price",
        )
    )


def compute_positions(fills: DataFrame) -> DataFrame:
    """Return net quantity (negative if short) and value bought and sold per account and ticker."""

    def sum_notional(sign: int) -> Column:
        notional = col("quantity") * col("actual_price")
        return F.sum(when(col("sign") == sign, notional).otherwise(0.0))

    return (
        _get_bookable_fills(fills)
        .groupBy(*POSITION_KEY)
        .agg(
            F.sum(col("sign") * col("quantity")).alias("net_quantity"),
            sum_notional(1).alias("bought_value"),
            sum_notional(-1).alias("sold_value"),
        )
    )


def account_profit(fills: DataFrame, bars: DataFrame) -> DataFrame:
    """Mark each position to market at its ticker's latest daily price and compute its profit.

    Closed positions need no mark price. Profit is null for open positions without one.
    """
    marks = (
        priced_days(bars)
        .groupBy("ticker")
        .agg(max_by("avg_close", "datetrans").alias("mark_price"))
    )
    net_quantity = col("net_quantity")
    market_value = when(net_quantity == 0, 0.0).otherwise(
        net_quantity * col("mark_price")
    )
    profit = zero_within_tolerance(
        col("sold_value") - col("bought_value") + market_value
    )
    positions = compute_positions(fills)
    return join_skewed(positions, marks, ["ticker"], "left").select(
        *positions.columns, "mark_price", profit.alias("profit")
    )


def realized_profit(fills: DataFrame) -> DataFrame:
    """Match sells to buys in FIFO order and return the realized profit of each pair of fills.

    Within a position, each fill covers an interval of its side's cumulative quantity in time order,
    and a buy matches a sell where their intervals overlap. With both sides sorted by interval
    start, every overlap is between an interval and the latest preceding one on the opposite side.
    A single pass therefore finds all matches without joining buys to sells.
    """
    is_buy = col("sign") == 1
    quantity = col("quantity")
    lot = struct(
        "fill_id",
        "actual_price",
        parse_date().alias("day"),
        (col("start") + quantity).alias("end"),
    )
    valid_fills = _get_bookable_fills(fills.filter(has_ticker_and_valid_datetime()))
    lots = (
        OrderedGroups.of(
            valid_fills,
            POSITION_KEY,
            ["datetrans", "timetrans", "fill_id"],
            sized_like=fills,
        )
        .with_total_before(bought=when(is_buy, quantity), sold=when(~is_buy, quantity))
        .with_columns(start=when(is_buy, col("bought")).otherwise(col("sold")))
        .with_columns(lot=lot)
        .reordered(["start", "sign"])
        .with_previous(buy=when(is_buy, col("lot")), sell=when(~is_buy, col("lot")))
        .with_columns(
            buy=when(is_buy, col("lot")).otherwise(col("buy")),
            sell=when(~is_buy, col("lot")).otherwise(col("sell")),
        )
        .rows()
    )
    matched_qty = least("buy.end", "sell.end") - col("start")
    return lots.filter(all_not_null("buy", "sell") & (matched_qty > 0)).select(
        col("buy.fill_id").alias("buy_fill_id"),
        col("sell.fill_id").alias("sell_fill_id"),
        *POSITION_KEY,
        matched_qty.alias("quantity"),
        (matched_qty * (col("sell.actual_price") - col("buy.actual_price"))).alias(
            "profit"
        ),
        datediff("sell.day", "buy.day").alias("held_days"),
    )
