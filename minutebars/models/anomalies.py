"""Detect anomalous trading days relative to each ticker's own history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    median,
    row_number,
    sqrt,
    struct,
    when,
)

from minutebars.functions.filters import has_ticker_and_valid_datetime, all_positive
from minutebars.functions.measures import trading_range
from minutebars.functions.ordering import greatest_first
from minutebars.schemas import TICKER_DAY_KEY
from minutebars.sources.scratch import materialize

# Boundaries of the time buckets whose mean prices form the intraday price path.
_PATH_TIME_BOUNDARIES = [f"{hour:02}:00:00" for hour in (0, 10, 11, 12, 13, 14, 15, 24)]

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826

# Lower bound on each feature's spread, so that tiny moves in an otherwise flat ticker are not
# flagged. Features are logarithms, or percentages of the price.
_MIN_SPREAD = 0.1


def _day_features(bars: DataFrame, path_cols: list[str]) -> DataFrame:
    close = col("closeprice")
    time = col("timetrans")
    time_buckets = [
        (time >= start) & (time < end)
        for start, end in zip(_PATH_TIME_BOUNDARIES, _PATH_TIME_BOUNDARIES[1:])
    ]
    return (
        bars.filter(has_ticker_and_valid_datetime() & all_positive("closeprice"))
        .groupBy(*TICKER_DAY_KEY)
        .agg(
            count("*").alias("bars"),
            (100 * trading_range() / avg(close)).alias("range_pct"),
            F.sum(when(col("volume") >= 0, col("volume"))).alias("volume"),
            *[
                (100 * log(avg(when(in_bucket, close)) / avg(close))).alias(name)
                for name, in_bucket in zip(path_cols, time_buckets)
            ],
        )
        .withColumns(
            {"range_z": log1p(F.abs("range_pct")), "volume_z": log1p("volume")}
        )
    )


def unusual_ticker_days(
    bars: DataFrame, full_weight_days: int = 10, threshold: float = 3.5
) -> DataFrame:
    """Rank each ticker's days with valid prices by anomaly score.

    Features are standardized per ticker using the median and median absolute deviation, both of
    which are robust to outliers. ``range_z`` and ``volume_z`` are signed robust z-scores, and
    ``path_z`` is the root mean square of the z-scores of hourly prices relative to the daily mean.
    ``score`` combines the three, ``reason`` names the largest in magnitude, and ``position`` is 1
    for a ticker's most anomalous day.

    Spread estimates from short histories are unreliable. Below ``full_weight_days`` days, a ticker's
    spread is shrunk proportionally toward the market's. A ticker with only one day scores 0.
    """
    path_cols = [f"path{i}" for i in range(len(_PATH_TIME_BOUNDARIES) - 1)]
    features = ["range_z", "volume_z", *path_cols]
    ticker_window = Window.partitionBy("ticker")
    rank_window = ticker_window.orderBy(*greatest_first("score", "datetrans"))

    def ticker_spread(name: str) -> Column:
        return greatest(
            _MAD_TO_SIGMA * median(F.abs(name)).over(ticker_window), lit(_MIN_SPREAD)
        )

    centered_df = materialize(
        _day_features(bars, path_cols)
        .withColumn("days", count("*").over(ticker_window))
        .withColumns(
            {name: col(name) - median(name).over(ticker_window) for name in features}
        )
        .withColumns({f"{name}_spread": ticker_spread(name) for name in features}),
        "day-features",
    )
    market_spreads = centered_df.agg(
        *[exp(avg(log(f"{name}_spread"))).alias(name) for name in features]
    )
    market_spreads = market_spreads.first()

    def blended_spread(name: str) -> Column:
        weight = least(col("days") / full_weight_days, lit(1.0))
        return weight * col(f"{name}_spread") + (1 - weight) * (
            market_spreads[name] or _MIN_SPREAD
        )

    def root_mean_square(names: list[str]) -> Column:
        sum_of_squares = sum(coalesce(col(name) ** 2, lit(0.0)) for name in names)
        return sqrt(
            sum_of_squares / sum(col(name).isNotNull().cast("int") for name in names)
        )

    components = {"range": "range_z", "volume": "volume_z", "path": "path_z"}
    top_component = greatest(
        *[
            struct(F.abs(components[name]), lit(name).alias("name"))
            for name in components
        ]
    )
    return (
        centered_df.withColumns(
            {name: col(name) / blended_spread(name) for name in features}
        )
        .withColumn("path_z", root_mean_square(path_cols))
        .withColumn("score", root_mean_square(list(components.values())))
        .select(
            *TICKER_DAY_KEY,
            row_number().over(rank_window).alias("position"),
            "score",
            (col("score") >= threshold).alias("needs_review"),
            top_component["name"].alias("reason"),
            *components.values(),
            "days",
            "bars",
            "range_pct",
            "volume",
        )
    )
