"""Forecast the volume of a ticker's next traded minute."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, exp, lag, log

from minutebars.functions.clock import timestamp_at_minute
from minutebars.functions.filters import all_positive, all_not_null
from minutebars.functions.measures import clamp
from minutebars.models.training import CUTOFF, fit_regression
from minutebars.operators.summaries import intraday_totals
from minutebars.schemas import TICKER_DAY_KEY
from minutebars.sources.scratch import materialize

# The regular trading session, 09:16 to 15:30, in minutes since midnight.
_OPEN, _CLOSE = 556, 930

# Keeps the forecast positive and finite for any input.
_MAX_LOG_VOLUME = 700.0


def forecast_minute_volume(bars: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Return actual and predicted volume per traded minute from ``cutoff`` on, except each day's first.

    Volume is noisy around its daily level and peaks at the open and close. The model is log-linear.
    Its features are the previous minute's volume, the day's running mean, the time of day, and
    running means of session progress, which capture how much the busy open inflates the day's mean.
    """
    day_window = Window.partitionBy(*TICKER_DAY_KEY).orderBy("minute")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    session_progress = clamp(
        2 * (col("minute") - _OPEN) / (_CLOSE - _OPEN) - 1, -1.0, 1.0
    )
    time_features = [session_progress**power for power in (1, 2, 3, 4)]
    running_features = {
        "level_so_far": avg(log("volume")).over(preceding_window),
        "progress_so_far": avg(time_features[0]).over(preceding_window),
        "edge_so_far": avg(time_features[3]).over(preceding_window),
    }
    minutes_df = (
        intraday_totals(bars, all_positive("volume"), "minute", volume=col("volume"))
        .withColumns(
            {**running_features, "previous_volume": lag("volume").over(day_window)}
        )
        .filter(all_not_null("previous_volume"))
    )
    minutes_df = materialize(minutes_df, "minute-features")

    is_training = col("datetrans") < cutoff
    features = [log("previous_volume"), *map(col, running_features), *time_features]
    train_df = minutes_df.filter(is_training)
    predicted_log_volume = fit_regression(
        train_df, features, log("volume"), col("level_so_far")
    )
    return minutes_df.filter(~is_training).select(
        "ticker",
        timestamp_at_minute(col("minute")).alias("minute_start"),
        "volume",
        "previous_volume",
        exp(clamp(predicted_log_volume, -_MAX_LOG_VOLUME, _MAX_LOG_VOLUME)).alias(
            "predicted_volume"
        ),
    )
