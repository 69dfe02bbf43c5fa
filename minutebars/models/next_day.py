"""Next-trading-day forecasts for each ticker.

A day's features use only bars up to that day. A day is used for training only if its *next* day
is before the cutoff, which prevents label leakage from the test period.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lag,
    lead,
    lit,
    log,
    tanh,
    try_divide,
    when,
)

from minutebars.functions.clock import is_valid_time, minute_of_day
from minutebars.functions.filters import (
    has_ticker_and_valid_date,
    all_positive,
    all_not_null,
)
from minutebars.functions.measures import clamp, is_above, price_change, trading_range
from minutebars.models.training import CUTOFF, fit_probability, fit_regression
from minutebars.operators.summaries import by_date, trailing_days_window
from minutebars.schemas import TICKER_DAY_KEY
from minutebars.sources.scratch import materialize

# Relative price moves saturate well beyond this scale, limiting the effect of splits and bad ticks.
_TYPICAL_MOVE = 0.03

# Exponential decay constant, in minutes before the close, for bar weights in the closing price.
_CLOSING_MINUTES = 3
_NOON = 720

# Ranges (in percent) are modeled as log(range + offset). Ranges above the cap are bad ticks.
_RANGE_OFFSET = 0.25
_RANGE_CAP = 15.0


def _train_test_split(days: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    days = days.withColumn("next_day", lead("datetrans").over(by_date()))
    days = materialize(days.filter(all_not_null("next_day")), "day-features")
    return days.filter(col("next_day") < cutoff), days.filter(
        col("datetrans") >= cutoff
    )


def predict_next_day_direction(bars: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Return the probability of a next-day price rise and the actual outcome, from the cutoff on.

    The strongest feature is the close relative to the daily mean, since the next day opens there.
    """
    weight = when(is_valid_time(), exp((minute_of_day() - _NOON) / _CLOSING_MINUTES))
    weighted_close = try_divide(
        F.sum(col("weight") * col("closeprice")), F.sum("weight")
    )
    price = col("price")
    reference_prices = {
        "previous": lag(price).over(by_date()),
        "ma10": avg(price).over(trailing_days_window(10)),
        "ma30": avg(price).over(trailing_days_window(30)),
    }
    is_unchanged = (price_change(col("previous"), price) == 0).cast("double")
    days = (
        bars.filter(has_ticker_and_valid_date() & all_positive("closeprice"))
        .withColumn("weight", weight)
        .groupBy(*TICKER_DAY_KEY)
        .agg(
            avg("closeprice").alias("price"),
            weighted_close.alias("closing"),
        )
        .withColumns(
            {
                **reference_prices,
                "went_up": is_above(lead(price).over(by_date()), price),
            }
        )
        .withColumn("stillness", avg(is_unchanged).over(trailing_days_window(10)))
    )
    train_df, test_df = _train_test_split(days, cutoff)

    price_cols = ["closing", *reference_prices]
    scaled_moves = [tanh(log(col(name) / price) / _TYPICAL_MOVE) for name in price_cols]
    features = [
        coalesce(feature, lit(0.0)) for feature in [*scaled_moves, col("stillness")]
    ]
    probability = fit_probability(train_df, features, col("went_up"))
    return test_df.select(*TICKER_DAY_KEY, "went_up", probability.alias("prob_up"))


def _log_range(range_pct: Column) -> Column:
    return log(clamp(range_pct, 0.0, _RANGE_CAP) + _RANGE_OFFSET)


def forecast_daily_range(bars: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Return the current, next-day and forecast range in percent of price, from the cutoff on.

    The forecast combines the ticker's daily, weekly, monthly and all-time ranges. It is fitted in
    log space, so it estimates the typical range rather than the mean, which outliers inflate.
    """
    log_range = _log_range(col("range_pct"))
    log_bar_count = log("bars")
    rolling_features = {
        "week": avg(log_range).over(trailing_days_window(5)),
        "month": avg(log_range).over(trailing_days_window(20)),
        "ever": avg(log_range).over(
            by_date().rowsBetween(Window.unboundedPreceding, 0)
        ),
        "unusually_busy": log_bar_count
        - avg(log_bar_count).over(trailing_days_window(20)),
    }
    days = (
        bars.filter(
            has_ticker_and_valid_date()
            & all_positive("closeprice", "highprice", "lowprice")
        )
        .groupBy(*TICKER_DAY_KEY)
        .agg(
            (100 * trading_range() / avg("closeprice")).alias("range_pct"),
            count("*").alias("bars"),
        )
        .withColumns(
            {**rolling_features, "next_range_pct": lead("range_pct").over(by_date())}
        )
    )
    train_df, test_df = _train_test_split(days, cutoff)

    features = [log_range, *map(col, rolling_features)]
    fitted = fit_regression(
        train_df, features, _log_range(col("next_range_pct")), col("month")
    )
    predicted = greatest(exp(fitted) - _RANGE_OFFSET, lit(0.0))
    return test_df.select(
        *TICKER_DAY_KEY,
        "range_pct",
        "next_range_pct",
        predicted.alias("predicted_range_pct")
    )
