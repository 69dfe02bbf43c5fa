"""Exponential moving average (EMA) that carries over between trading days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    arrays_zip,
    col,
    collect_list,
    count,
    element_at,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    struct,
)

from minutebars.functions.clock import timestamp_at_minute
from minutebars.functions.filters import Tickers, matches_tickers, all_positive
from minutebars.operators.summaries import intraday_totals
from minutebars.schemas import TICKER_DAY_KEY

# Intraday weights grow by a factor of 1 / decay per minute. With at least this span, they stay well
# within the range of a double over 1440 minutes.
_MIN_SPAN = 5


def _opening_averages(daily_terms: DataFrame, decay: float) -> DataFrame:
    """Compute the opening EMA per ticker-day by accumulating daily contributions in date order."""
    history = array_sort(
        collect_list(struct("datetrans", "minutes", "added", "first_price"))
    )
    opening_emas = aggregate(
        "history",
        array(col("history")[0]["first_price"]),
        lambda acc, day: array_append(
            acc, element_at(acc, -1) * F.pow(decay, day["minutes"]) + day["added"]
        ),
    )
    return (
        daily_terms.groupBy("ticker")
        .agg(history.alias("history"))
        .select(
            "ticker",
            col("history.datetrans").alias("datetrans"),
            F.slice(opening_emas, 1, size("history")).alias("opening"),
        )
        .select("ticker", inline(arrays_zip("datetrans", "opening")))
    )


def exponential_moving_average(
    bars: DataFrame, tickers: Tickers = None, span: int = 10
) -> DataFrame:
    """Return each traded minute's mean close and its EMA, with smoothing factor ``2 / (span + 1)``.

    The recurrence is linear, so each day decays its opening EMA by a known factor and adds its own
    contribution. Days are therefore computed independently, and only one row per day has to be
    processed sequentially for each ticker.
    """
    if span < _MIN_SPAN:
        raise ValueError(f"the span must be at least {_MIN_SPAN} minutes, not {span}")
    alpha = 2 / (span + 1)
    decay = 1 - alpha

    day_window = Window.partitionBy(*TICKER_DAY_KEY).orderBy("minute")
    running_window = day_window.rowsBetween(Window.unboundedPreceding, 0)
    cum_decay = F.pow(decay, col("step"))
    filtered_bars = bars.filter(matches_tickers(tickers))
    measures = {"closes": col("closeprice"), "count": lit(1)}
    minute_terms = (
        intraday_totals(filtered_bars, all_positive("closeprice"), "minute", **measures)
        .withColumn("price", col("closes") / col("count"))
        .withColumn("step", row_number().over(day_window))
        .withColumn(
            "added",
            alpha * cum_decay * F.sum(col("price") / cum_decay).over(running_window),
        )
    )
    daily_terms = minute_terms.groupBy(*TICKER_DAY_KEY).agg(
        count("*").alias("minutes"),
        max_by("added", "step").alias("added"),
        min_by("price", "step").alias("first_price"),
    )
    return minute_terms.join(
        _opening_averages(daily_terms, decay), TICKER_DAY_KEY
    ).select(
        "ticker",
        timestamp_at_minute(col("minute")).alias("minute_start"),
        "price",
        (col("opening") * cum_decay + col("added")).alias("ema"),
    )
