"""Liquidity metrics: traded value, intraday profiles and time to fill large orders."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    struct,
    substring,
    try_divide,
    when,
)

from minutebars.functions.clock import (
    timestamp_at_minute,
    floor_to_multiple,
    is_valid_time,
    minute_of_day,
    format_minute_of_day,
    extract_month,
)
from minutebars.functions.filters import (
    Tickers,
    matches_tickers,
    has_ticker_and_valid_date,
    has_ticker_and_valid_datetime,
    all_positive,
    all_not_null,
)
from minutebars.functions.measures import traded_value
from minutebars.operators.summaries import intraday_totals, filter_valid_dates
from minutebars.schemas import NUMERIC_COLUMNS, TICKER_DAY_KEY
from minutebars.sources.scratch import materialize

# The length of each resampling period in minutes.
GRAINS = {"10min": 10, "hour": 60, "day": 1440}

# An order counts as covered when the traded value falls short by less than this amount.
_VALUE_TOLERANCE = 0.001


def resample_bars(
    bars: DataFrame, tickers: Tickers = None, grains: Mapping[str, int] = GRAINS
) -> DataFrame:
    """Resample bars to longer periods aligned to midnight, summing the traded value in each.

    Bars are aggregated once to the finest grain, and every grain is rolled up from that.
    """
    finest_minutes = min(grains.values())
    if any(minutes % finest_minutes for minutes in grains.values()):
        raise ValueError("every grain must be a multiple of the finest")

    def select_boundary_price(
        agg_func: Callable[[Column], Column], price_col: str
    ) -> Column:
        sort_key = struct("timetrans", col("transid").isNull(), "transid", price_col)
        return agg_func(when(all_not_null(price_col), sort_key))[price_col].alias(
            price_col
        )

    def roll_up_boundary_price(
        agg_by_func: Callable[..., Column], price_col: str
    ) -> Column:
        return agg_by_func(
            price_col, when(all_not_null(price_col), col("minute"))
        ).alias(price_col)

    finest_bars = (
        bars.filter(matches_tickers(tickers) & is_valid_time())
        .groupBy(
            *TICKER_DAY_KEY,
            floor_to_multiple(minute_of_day(), finest_minutes).alias("minute"),
        )
        .agg(
            count("*").alias("bars"),
            select_boundary_price(F.min, "openprice"),
            F.max("highprice").alias("highprice"),
            F.min("lowprice").alias("lowprice"),
            select_boundary_price(F.max, "closeprice"),
            F.sum("volume").alias("volume"),
            F.sum(traded_value()).alias("traded_value"),
        )
    )
    periods = [
        struct(
            lit(grain).alias("grain"),
            floor_to_multiple(col("minute"), minutes).alias("start"),
        )
        for grain, minutes in grains.items()
    ]
    return (
        filter_valid_dates(finest_bars)
        .repartition(*TICKER_DAY_KEY)
        .select("*", inline(array(*periods)))
        .groupBy(*TICKER_DAY_KEY, "grain", "start")
        .agg(
            F.sum("bars").alias("bars"),
            roll_up_boundary_price(min_by, "openprice"),
            F.max("highprice").alias("highprice"),
            F.min("lowprice").alias("lowprice"),
            roll_up_boundary_price(max_by, "closeprice"),
            F.sum("volume").alias("volume"),
            F.sum("traded_value").alias("traded_value"),
        )
        .withColumn("period_start", timestamp_at_minute(col("start")))
        .select(
            "grain", "ticker", "period_start", "bars", *NUMERIC_COLUMNS, "traded_value"
        )
    )


def intraday_liquidity_profile(
    bars: DataFrame, tickers: Tickers = None, slot_minutes: int = 30
) -> DataFrame:
    """Aggregate each ticker's volume and liquidity by time of day, across all days."""
    is_valid = (
        has_ticker_and_valid_datetime(tickers)
        & all_positive("closeprice")
        & (col("volume") >= 0)
    )
    slots = (
        bars.filter(is_valid)
        .groupBy(
            "ticker", floor_to_multiple(minute_of_day(), slot_minutes).alias("minute")
        )
        .agg(
            count_distinct("datetrans").alias("days"),
            count("*").alias("bars"),
            F.sum("volume").alias("volume"),
            avg("closeprice").alias("avg_close"),
        )
    )
    mean_volume = col("volume") / col("bars")
    ticker_volume = F.sum("volume").over(Window.partitionBy("ticker"))
    return slots.select(
        "ticker",
        substring(format_minute_of_day(col("minute")), 1, 5).alias("slot"),
        "days",
        "bars",
        mean_volume.alias("avg_volume"),
        (col("avg_close") * mean_volume).alias("avg_liquidity"),
        try_divide("volume", ticker_volume).alias("volume_share"),
    )


def traded_value_totals(bars: DataFrame) -> DataFrame:
    """Aggregate traded value by ticker and month, with subtotals and each row's market share.

    A null ticker or month marks a subtotal over that dimension.
    """
    metrics = {"bars": lit(1), "volume": col("volume"), "traded_value": traded_value()}
    monthly_totals = (
        bars.filter(has_ticker_and_valid_date() & all_positive("closeprice", "volume"))
        .groupBy("ticker", extract_month().alias("month"))
        .agg(*[F.sum(value).alias(name) for name, value in metrics.items()])
    )
    totals = materialize(
        monthly_totals.cube("ticker", "month").agg(
            *[F.sum(name).alias(name) for name in metrics]
        ),
        "traded-value",
    )
    market_totals = totals.filter(col("ticker").isNull()).select(
        col("month").alias("market_month"), col("traded_value").alias("market_value")
    )
    return totals.join(
        market_totals, col("month").eqNullSafe(col("market_month"))
    ).select(
        *totals.columns,
        try_divide("traded_value", "market_value").alias("market_share"),
    )


def time_to_fill(
    bars: DataFrame, tickers: Tickers = None, order_value: float = 1_000_000.0
) -> DataFrame:
    """Summarize, per ticker-day, the time to trade ``order_value`` from each traded minute.

    Each minute's value is normalized by the order value and summed cumulatively over the day. An
    order completes in the last minute whose preceding total is within one order of the starting
    minute's, which a range frame finds in a single pass. Each window partition has at most 1440
    rows (one per minute), regardless of the bar count.
    """
    # A minute that covers a whole order completes every pending order, so capping it does not
    # affect the result. The cap keeps the running sum small enough to avoid precision loss.
    normalized_value = least(col("value") / (order_value - _VALUE_TOLERANCE), lit(2.0))
    day_window = Window.partitionBy(*TICKER_DAY_KEY)
    preceding_frame = day_window.orderBy("minute").rowsBetween(
        Window.unboundedPreceding, -1
    )
    fill_frame = day_window.orderBy("before").rangeBetween(Window.unboundedPreceding, 1)
    prior_total = col("before")
    is_covered = F.max(prior_total + col("orders")).over(fill_frame) > prior_total + 1
    selected_bars = bars.filter(matches_tickers(tickers))
    return (
        intraday_totals(
            selected_bars,
            all_positive("closeprice", "volume"),
            "minute",
            value=traded_value(),
        )
        .withColumn("orders", normalized_value)
        .withColumn("before", coalesce(F.sum("orders").over(preceding_frame), lit(0.0)))
        .withColumn(
            "wait", when(is_covered, F.max("minute").over(fill_frame) - col("minute"))
        )
        .groupBy(*TICKER_DAY_KEY)
        .agg(
            count("*").alias("traded_minutes"),
            count("wait").alias("covered_minutes"),
            avg("wait").alias("avg_wait_minutes"),
            F.max("wait").alias("max_wait_minutes"),
        )
    )


def approx_liquidity_quantiles(
    bars: DataFrame, tickers: Tickers = None, accuracy: int = 1000
) -> DataFrame:
    """Estimate each ticker's p10, p50 and p90 value per bar, within ``1 / accuracy`` rank error."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = percentile_approx(traded_value(), list(quantiles.values()), accuracy)
    return (
        bars.filter(matches_tickers(tickers) & all_not_null("closeprice", "volume"))
        .groupBy("ticker")
        .agg(
            count("*").alias("bars"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
