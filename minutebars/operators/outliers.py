"""Sigma clipping: iteratively remove outlier close prices per ticker-day until convergence."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    size,
    sqrt,
    struct,
)

from minutebars.functions import kernels
from minutebars.functions.filters import Tickers, matches_tickers, all_not_null
from minutebars.functions.measures import trading_range
from minutebars.operators.skew import join_skewed, split_by_group_size
from minutebars.operators.summaries import filter_valid_dates
from minutebars.schemas import TICKER_DAY_KEY
from minutebars.sources.scratch import materialize

# Added to the clipping threshold so floating-point error cannot drop bars on a constant-price day.
_CLIP_TOLERANCE = 0.001

_PRICE_COLUMNS = ["closeprice", "highprice", "lowprice"]
_METRIC_COLUMNS = ["kept_bars", "removed_bars", "rounds", "avg_close", "daily_range"]


def _clip_ordinary_days(bars: DataFrame, sigmas: float) -> DataFrame:
    """Clip days that fit in one task by collecting each into an array, avoiding extra shuffles."""

    @arrow_udf("low double, high double, rounds int, avg_close double")
    def clip(closes):
        return kernels.sigma_clip_lists(closes, sigmas, _CLIP_TOLERANCE)

    inliers = F.filter(
        "bars", lambda bar: bar["closeprice"].between(col("clip.low"), col("clip.high"))
    )
    return (
        bars.groupBy(*TICKER_DAY_KEY)
        .agg(collect_list(struct(*_PRICE_COLUMNS)).alias("bars"))
        .withColumn("clip", clip("bars.closeprice"))
        .withColumn("kept", inliers)
        .select(
            *TICKER_DAY_KEY,
            size("kept").cast("long").alias("kept_bars"),
            (size("bars") - size("kept")).cast("long").alias("removed_bars"),
            "clip.rounds",
            "clip.avg_close",
            (array_max("kept.highprice") - array_min("kept.lowprice")).alias(
                "daily_range"
            ),
        )
    )


def _compute_day_stats(price_levels: DataFrame) -> DataFrame:
    """Compute statistics per ticker-day from the remaining price levels.

    Variance uses a two-pass algorithm because summing raw squares would lose precision.
    """
    bar_count = col("bars")
    close = col("closeprice")
    mean = (F.sum(bar_count * close) / F.sum(bar_count)).alias("mean")
    variance = F.sum(bar_count * (close - col("mean")) ** 2) / F.sum(bar_count)
    return (
        join_skewed(
            price_levels,
            price_levels.groupBy(*TICKER_DAY_KEY).agg(mean),
            TICKER_DAY_KEY,
        )
        .groupBy(*TICKER_DAY_KEY, "all_bars")
        .agg(
            F.sum(bar_count).alias("kept_bars"),
            F.max("mean").alias("avg_close"),
            sqrt(variance).alias("deviation"),
            F.min(close).alias("least"),
            F.max(close).alias("greatest"),
            trading_range().alias("daily_range"),
        )
    )


def _clip_oversized_days(bars: DataFrame, sigmas: float) -> DataFrame:
    """Clip days too large for one task, running each iteration as a distributed aggregation.

    Each iteration retains a price interval, so its bounds are the only state needed per day.
    """
    close = col("closeprice")
    mean = col("avg_close")
    price_levels = bars.groupBy(*TICKER_DAY_KEY, close).agg(
        count("*").alias("bars"),
        F.max("highprice").alias("highprice"),
        F.min("lowprice").alias("lowprice"),
    )
    price_levels = materialize(price_levels, "price-levels")
    pending_days = price_levels.groupBy(*TICKER_DAY_KEY).agg(
        F.sum("bars").alias("all_bars"),
        F.min(close).alias("low"),
        F.max(close).alias("high"),
    )
    threshold = sigmas * col("deviation") + _CLIP_TOLERANCE
    bounds = {
        "low": greatest("least", mean - threshold),
        "high": least("greatest", mean + threshold),
    }
    has_outliers = (col("low") > col("least")) | (col("high") < col("greatest"))
    removed_count = col("all_bars") - col("kept_bars")

    converged: list[DataFrame] = []
    while not converged or not pending_days.isEmpty():
        inliers = join_skewed(price_levels, pending_days, TICKER_DAY_KEY).filter(
            "closeprice BETWEEN low AND high"
        )
        day_stats = materialize(
            _compute_day_stats(inliers).withColumns(bounds), "clipped-days"
        )
        clip_metrics = {"removed_bars": removed_count, "rounds": lit(len(converged))}
        converged.append(day_stats.filter(~has_outliers).withColumns(clip_metrics))
        pending_days = day_stats.filter(has_outliers).select(*pending_days.columns)
    return reduce(DataFrame.unionByName, converged).select(
        *TICKER_DAY_KEY, *_METRIC_COLUMNS
    )


def clip_bad_ticks(
    bars: DataFrame, tickers: Tickers = None, sigmas: float = 4.0
) -> DataFrame:
    """Return the mean close and range per ticker-day, excluding bars with outlier closes.

    Each iteration removes bars whose close is more than ``sigmas`` population standard deviations
    from the mean of the remaining bars. ``rounds`` counts the iterations that removed any bars.
    """
    if sigmas < 1:
        raise ValueError(
            f"fewer than one standard deviation could remove every bar, got {sigmas}"
        )
    filtered_bars = bars.filter(
        matches_tickers(tickers) & all_not_null("datetrans")
    ).select(*TICKER_DAY_KEY, *_PRICE_COLUMNS)
    groups = split_by_group_size(
        filtered_bars, TICKER_DAY_KEY, all_not_null("closeprice"), in_memory=True
    )
    clipped = _clip_ordinary_days(groups.fitting, sigmas)
    if groups.oversized is not None:
        clipped = clipped.unionByName(_clip_oversized_days(groups.oversized, sigmas))
    return filter_valid_dates(clipped)
