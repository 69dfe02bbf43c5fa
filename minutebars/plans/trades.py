"""Reports on the broker's executed trades."""

from pyspark.sql import DataFrame, SparkSession

from minutebars.operators import accounts, execution
from minutebars.plans.sql_parts import (
    BAR_TIME,
    DAY,
    PRICED_DAYS_CTE,
    HAS_TICKER_AND_TIME,
    TRADE_SIGN,
    IS_VALID_TIME,
    bar_signals_cte,
    move,
)
from minutebars.sources.tables import load_bars, load_fills

_FILLS_CTE = f"fills AS (SELECT DISTINCT *, {TRADE_SIGN} AS way FROM trade_fills)"
_IS_VALID_FILL = "way IS NOT NULL AND quantity > 0 AND actual_price > 0"


def slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fill's slippage as execution price minus target price."""
    return execution.slippage(load_fills(spark, data_dir))


SLIPPAGE_SQL = f"""
WITH {_FILLS_CTE}
SELECT * EXCLUDE (way), actual_price - target_price AS slippage, slippage * way AS slippage_cost
FROM fills
"""


def fills_with_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join fills to the latest bar and signal, flagging those that followed the signal."""
    return execution.fills_with_signals(
        load_fills(spark, data_dir), load_bars(spark, data_dir)
    )


FILLS_WITH_SIGNALS_SQL = f"""
WITH {_FILLS_CTE}, {bar_signals_cte(f"{HAS_TICKER_AND_TIME} AND closeprice IS NOT NULL")},
matches AS (
    SELECT fill_id, s.timetrans AS bar_time, closeprice AS bar_close, ma AS ma_10min, signal
    FROM (SELECT * FROM fills WHERE {IS_VALID_TIME}) f JOIN signals s USING (ticker, datetrans)
    WHERE s.timetrans <= f.timetrans
    QUALIFY row_number() OVER (PARTITION BY fill_id ORDER BY place DESC) = 1)
SELECT fill_id, bar_time, bar_close, ma_10min, signal,
    coalesce(way = 1 AND signal = 'entry' OR way = -1 AND signal = 'exit', false) AS followed
FROM fills LEFT JOIN matches USING (fill_id)
"""


def slippage_by_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate slippage by ticker and trade size relative to trailing 10-minute volume."""
    return execution.slippage_by_liquidity(
        load_fills(spark, data_dir), load_bars(spark, data_dir)
    )


SLIPPAGE_BY_LIQUIDITY_SQL = f"""
WITH {_FILLS_CTE},
costed AS (
    SELECT *, {BAR_TIME} AS moment,
        10000 * (actual_price - target_price) / target_price * way AS bps
    FROM fills WHERE {HAS_TICKER_AND_TIME} AND {_IS_VALID_FILL} AND target_price > 0),
traded AS (SELECT *, {BAR_TIME} AS moment FROM minute_bars WHERE volume > 0),
sized AS (
    SELECT fill_id, f.ticker, quantity AS shares, bps, sum(volume) AS market
    FROM costed f LEFT JOIN traded b ON b.ticker = f.ticker AND b.datetrans = f.datetrans
        AND date_diff('second', b.moment, f.moment) BETWEEN 0 AND 599
    GROUP BY ALL)
SELECT ticker,
    CASE WHEN market IS NULL THEN 'no_volume' WHEN 100 * shares < market THEN 'small'
        WHEN 10 * shares < market THEN 'medium' ELSE 'large' END AS size_band,
    count(*) AS fills, sum(shares)::BIGINT AS quantity,
    avg(bps) AS avg_cost_bps, max(bps) AS max_cost_bps
FROM sized GROUP BY ALL
"""


def account_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each account's positions to market to track the annual profit target."""
    return accounts.account_profit(
        load_fills(spark, data_dir), load_bars(spark, data_dir)
    )


ACCOUNT_PROFIT_SQL = f"""
WITH {_FILLS_CTE}, {PRICED_DAYS_CTE},
marks AS (SELECT ticker, arg_max(price, datetrans) AS mark_price FROM days GROUP BY ALL),
book AS (
    SELECT account_id, ticker, sum(way * quantity)::BIGINT AS net_quantity,
        coalesce(sum(quantity * actual_price) FILTER (way = 1), 0) AS bought_value,
        coalesce(sum(quantity * actual_price) FILTER (way = -1), 0) AS sold_value
    FROM fills WHERE account_id IS NOT NULL AND ticker IS NOT NULL AND {_IS_VALID_FILL} GROUP BY ALL),
valued AS (
    SELECT *, sold_value - bought_value + if(net_quantity = 0, 0, net_quantity * mark_price) AS gain
    FROM book LEFT JOIN marks USING (ticker))
SELECT * EXCLUDE (gain), {move("0", "gain")} AS profit FROM valued
"""


def realized_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each account's sells to its buys in FIFO order and compute realized profit per pair."""
    return accounts.realized_profit(load_fills(spark, data_dir))


REALIZED_PROFIT_SQL = f"""
WITH {_FILLS_CTE},
lots AS (
    SELECT *, {DAY} AS traded_on, sum(quantity) OVER (
        PARTITION BY account_id, ticker, way ORDER BY datetrans, timetrans, fill_id) AS upto
    FROM fills WHERE account_id IS NOT NULL AND {HAS_TICKER_AND_TIME} AND {_IS_VALID_FILL}),
pairs AS (
    SELECT b.fill_id AS buy_fill_id, s.fill_id AS sell_fill_id, account_id, ticker,
        (least(b.upto, s.upto) - greatest(b.upto - b.quantity, s.upto - s.quantity))::BIGINT
            AS shares,
        s.actual_price - b.actual_price AS margin,
        date_diff('day', b.traded_on, s.traded_on)::INT AS held_days
    FROM lots b JOIN lots s USING (account_id, ticker) WHERE b.way = 1 AND s.way = -1)
SELECT buy_fill_id, sell_fill_id, account_id, ticker, shares AS quantity,
    shares * margin AS profit, held_days
FROM pairs WHERE shares > 0
"""
