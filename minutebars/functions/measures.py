"""Shared definitions of market measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, trim, try_divide, when

# The floating-point mean of identical prices can differ from that price. Treat differences up to
# this size as rounding error, so that a flat price does not trigger spurious buy and sell signals.
PRICE_TOLERANCE = 0.000001

# Notional value of a typical client order, used as the liquidity threshold.
ORDER_VALUE = 100_000.0

# Annual return, in percent, that clients aim to beat.
PROFIT_TARGET_PCT = 20.0

ENTRY = "entry"
EXIT = "exit"


def trading_range() -> Column:
    """Aggregate bars to the highest high minus the lowest low, ignoring the previous close."""
    return F.max("highprice") - F.min("lowprice")


def mean_liquidity() -> Column:
    """Aggregate bars to mean close times mean volume. This is not the mean traded value per bar."""
    return avg("closeprice") * avg("volume")


def traded_value() -> Column:
    """Return a bar's traded value: close times volume."""
    return col("closeprice") * col("volume")


def has_sufficient_liquidity(liquidity: Column, order_value: float) -> Column:
    """Return whether liquidity is at least ``order_value``. False for null."""
    return coalesce(liquidity >= order_value, lit(False))


def zero_within_tolerance(amount: Column) -> Column:
    """Return ``amount``, or zero if its absolute value is at most ``PRICE_TOLERANCE``."""
    return when(F.abs(amount) <= PRICE_TOLERANCE, 0.0).otherwise(amount)


def price_change(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start``, treating differences within ``PRICE_TOLERANCE`` as zero."""
    return zero_within_tolerance(end - start)


def pct_change(start: Column, end: Column) -> Column:
    """Return the percentage change from ``start`` to ``end``, or null if ``start`` is zero."""
    return try_divide(price_change(start, end), start) * 100


def is_above(price: Column, threshold: Column) -> Column:
    """Return whether ``price`` exceeds ``threshold`` by more than ``PRICE_TOLERANCE``."""
    return price - threshold > PRICE_TOLERANCE


def moving_average_signal(price: Column, average: Column) -> Column:
    """Return ``entry`` if the price is above its moving average, ``exit`` if below, else null."""
    return when(is_above(price, average), ENTRY).when(is_above(average, price), EXIT)


def trade_sign() -> Column:
    """Return 1 for a buy, -1 for a sell or null for any other ``side``, ignoring case and padding."""
    side = F.lower(trim("side"))
    return when(side == "buy", 1).when(side == "sell", -1)


def cost_bps() -> Column:
    """Return a fill's slippage from its target price in basis points. Positive is unfavorable."""
    slippage = col("actual_price") - col("target_price")
    return try_divide(10_000 * slippage, col("target_price")) * trade_sign()


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to the range ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
