"""Execution quality: slippage and market conditions at the time of each fill."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from minutebars.functions.clock import is_valid_time, second_of_day
from minutebars.functions.filters import (
    has_ticker_and_valid_datetime,
    all_positive,
    all_not_null,
)
from minutebars.functions.measures import ENTRY, EXIT, cost_bps, trade_sign
from minutebars.operators.asof import asof_join
from minutebars.operators.intraday import bars_with_moving_average
from minutebars.operators.summaries import intraday_totals
from minutebars.schemas import TICKER_DAY_KEY


def deduplicate_fills(fills: DataFrame) -> DataFrame:
    """Drop re-reported fills, which are exact duplicates. No-op without a ``fill_id`` column."""
    return fills.distinct() if "fill_id" in fills.columns else fills


def fills_with_cost(fills: DataFrame) -> DataFrame:
    """Return valid, deduplicated fills with their execution cost as ``cost_bps``."""
    is_valid = (
        has_ticker_and_valid_datetime()
        & trade_sign().isNotNull()
        & all_positive("quantity", "target_price", "actual_price")
    )
    return deduplicate_fills(fills.filter(is_valid)).withColumn("cost_bps", cost_bps())


def slippage(fills: DataFrame) -> DataFrame:
    """Add per-share ``slippage`` to each fill: the actual price minus the target price.

    ``slippage_cost`` flips the sign for sells, so that positive always means worse than the
    target. It is null if the side is unknown.
    """
    price_diff = col("actual_price") - col("target_price")
    return deduplicate_fills(fills).withColumns(
        {"slippage": price_diff, "slippage_cost": price_diff * trade_sign()}
    )


def fills_with_signals(
    fills: DataFrame, bars: DataFrame, window: int = 10
) -> DataFrame:
    """As-of join each fill to the latest same-day bar and flag whether it followed the signal."""
    signals = (
        bars_with_moving_average(
            bars, window, has_ticker_and_valid_datetime() & all_not_null("closeprice")
        )
        .with_place("place")
        .last_rows_per("timetrans")
        .select(*TICKER_DAY_KEY, "timetrans", "place", "closeprice", "ma", "signal")
    )
    trades = fills.select(
        "fill_id",
        *TICKER_DAY_KEY,
        when(is_valid_time(), col("timetrans")).alias("timetrans"),
        when(trade_sign() == 1, ENTRY)
        .when(trade_sign() == -1, EXIT)
        .alias("called_for_by"),
    ).distinct()
    return asof_join(
        trades, signals, TICKER_DAY_KEY, "timetrans", "place", "bar"
    ).select(
        "fill_id",
        col("bar.timetrans").alias("bar_time"),
        col("bar.closeprice").alias("bar_close"),
        col("bar.ma").alias(f"ma_{window}min"),
        "bar.signal",
        coalesce(col("bar.signal") == col("called_for_by"), lit(False)).alias(
            "followed"
        ),
    )


def fills_with_volume(
    fills: DataFrame, bars: DataFrame, window_seconds: int = 600
) -> DataFrame:
    """Extend ``fills_with_cost`` with the ticker's ``market_volume`` in the last ``window_seconds``.

    Bars and fills are pre-aggregated to one row per ticker and second, which bounds the size of
    each ticker-day window partition. The volume is null if nothing traded.
    """
    event_keys = [*TICKER_DAY_KEY, "timetrans"]
    events = bars.select(*event_keys, "volume").unionByName(
        fills.select(*event_keys, lit(1).alias("fills")), allowMissingColumns=True
    )
    has_activity = all_positive("volume") | all_not_null("fills")
    trailing_frame = (
        Window.partitionBy(*TICKER_DAY_KEY)
        .orderBy("second")
        .rangeBetween(1 - window_seconds, 0)
    )
    volumes = (
        intraday_totals(
            events, has_activity, "second", volume=col("volume"), fills=col("fills")
        )
        .withColumn("market_volume", F.sum("volume").over(trailing_frame))
        .filter(all_not_null("fills"))
    )
    keyed_fills = fills_with_cost(fills).withColumn("second", second_of_day())
    return keyed_fills.join(
        volumes.drop("volume", "fills"), [*TICKER_DAY_KEY, "second"], "left"
    )


def slippage_by_liquidity(fills: DataFrame, bars: DataFrame) -> DataFrame:
    """Aggregate execution cost by ticker and by fill size relative to trailing 10-minute volume.

    A fill is ``small`` below 1% of that volume, ``medium`` below 10% and otherwise ``large``.
    """
    quantity = col("quantity").cast("double")
    market_volume = col("market_volume")
    size_band = (
        when(market_volume.isNull(), "no_volume")
        .when(100 * quantity < market_volume, "small")
        .when(10 * quantity < market_volume, "medium")
        .otherwise("large")
    )
    return (
        fills_with_volume(fills, bars)
        .groupBy("ticker", size_band.alias("size_band"))
        .agg(
            count("*").alias("fills"),
            F.sum("quantity").alias("quantity"),
            avg("cost_bps").alias("avg_cost_bps"),
            F.max("cost_bps").alias("max_cost_bps"),
        )
    )
