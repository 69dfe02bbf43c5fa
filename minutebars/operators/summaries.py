"""Per-ticker and daily summaries used as the input to most analyses.

Each is a single aggregation with a partial aggregate before the shuffle, so it is unaffected by
ticker skew. Column pruning means Spark reads and computes only the metrics the caller uses. A
ticker's daily series has at most one row per date, so a window over it needs no skew handling.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, try_divide

from minutebars.functions.clock import is_valid_date, minute_of_day, second_of_day
from minutebars.functions.evaluation import filter_without_pushdown
from minutebars.functions.filters import (
    Tickers,
    matches_tickers,
    has_ticker_and_valid_datetime,
    all_positive,
    all_not_null,
)
from minutebars.functions.measures import mean_liquidity, price_change, trading_range
from minutebars.operators.skew import split_by_group_size
from minutebars.schemas import TICKER_DAY_KEY


def _activity_aggregates() -> list[Column]:
    return [
        count("*").alias("bars"),
        avg("volume").alias("avg_volume"),
        avg("closeprice").alias("avg_close"),
        mean_liquidity().alias("avg_liquidity"),
    ]


def ticker_summary(bars: DataFrame) -> DataFrame:
    """Return the bar count, means, liquidity and maximum close per ticker, including null."""
    return bars.groupBy("ticker").agg(
        *_activity_aggregates(), F.max("closeprice").alias("max_close_price")
    )


def day_summary(bars: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the bar count, means, liquidity and range per ticker-day.

    Keys are used as stored, including nulls. The result also has sums and counts of non-null closes
    and volumes, so means can be rolled up over any date range. ``extra_keys`` lists additional
    grouping columns.
    """
    return bars.groupBy(*TICKER_DAY_KEY, *extra_keys).agg(
        *_activity_aggregates(),
        F.max("highprice").alias("day_high"),
        F.min("lowprice").alias("day_low"),
        trading_range().alias("daily_range"),
        F.min("volume").alias("min_volume"),
        F.max("volume").alias("max_volume"),
        *[F.sum(name).alias(f"{name}_sum") for name in ("closeprice", "volume")],
        *[count(name).alias(f"{name}_count") for name in ("closeprice", "volume")],
    )


def stored_days(bars: DataFrame, tickers: Tickers = None) -> DataFrame:
    """Return the daily summary of bars with a non-null ticker and date, even if malformed."""
    return day_summary(
        bars.filter(matches_tickers(tickers) & all_not_null("datetrans"))
    )


def priced_days(bars: DataFrame, tickers: Tickers = None) -> DataFrame:
    """Return the daily summary of bars with a valid date and positive close, for price ratios."""
    return filter_valid_dates(
        day_summary(bars.filter(matches_tickers(tickers) & all_positive("closeprice")))
    )


def filter_valid_dates(days: DataFrame) -> DataFrame:
    """Filter a daily aggregate to valid dates, evaluating the check per day rather than per bar."""
    return filter_without_pushdown(days, is_valid_date())


def intraday_totals(
    bars: DataFrame, condition: Column, time_unit: str, **measures: Column
) -> DataFrame:
    """Sum ``measures`` per ticker, day and ``time_unit`` (``minute`` or ``second``).

    Only bars with a valid date and time that match ``condition`` are included. The time unit bounds
    the row count per ticker-day, so a window over each is safe and needs no further shuffle. Only
    oversized days are pre-aggregated before the shuffle; ordinary days have about one bar per time
    unit and would not benefit.
    """
    time_bucket = {"minute": minute_of_day, "second": second_of_day}[time_unit]()

    def select_measures(df: DataFrame) -> DataFrame:
        measure_cols = [measure.alias(name) for name, measure in measures.items()]
        return df.select(*TICKER_DAY_KEY, time_bucket.alias(time_unit), *measure_cols)

    def sum_measures(df: DataFrame) -> DataFrame:
        return df.groupBy(*TICKER_DAY_KEY, time_unit).agg(
            *[F.sum(name).alias(name) for name in measures]
        )

    groups = split_by_group_size(
        bars, TICKER_DAY_KEY, condition & has_ticker_and_valid_datetime()
    )
    rows = select_measures(groups.fitting)
    if groups.oversized is not None:
        rows = rows.unionByName(sum_measures(select_measures(groups.oversized)))
    return sum_measures(rows.repartition(*TICKER_DAY_KEY))


def mean_over_days(col_name: str) -> Column:
    """Return an aggregate over a daily summary for the per-bar mean ``closeprice`` or ``volume``."""
    return try_divide(F.sum(f"{col_name}_sum"), F.sum(f"{col_name}_count"))


def liquidity_over_days() -> Column:
    """Return an aggregate over a daily summary for the per-bar mean close times mean volume."""
    return mean_over_days("closeprice") * mean_over_days("volume")


def by_date() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("datetrans")


def trailing_days_window(num_days: int) -> WindowSpec:
    """Return a window over a ticker's current day and previous ``num_days - 1`` days with bars."""
    if num_days < 1:
        raise ValueError(f"a window needs at least one day, not {num_days}")
    return by_date().rowsBetween(1 - num_days, 0)


def daily_returns(days: DataFrame) -> DataFrame:
    """Compute ``daily_return`` per ticker-day from ``priced_days``; null on a ticker's first day."""
    prev_close = col("previous")
    return days.withColumn("previous", lag("avg_close").over(by_date())).select(
        *TICKER_DAY_KEY,
        (price_change(prev_close, col("avg_close")) / prev_close).alias("daily_return"),
    )
