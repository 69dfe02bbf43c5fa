"""Stock split adjustments, so that splits are not mistaken for price drops."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    first,
    lag,
    lit,
    product,
    struct,
    try_divide,
    when,
)

from minutebars.functions.clock import is_valid_date
from minutebars.functions.filters import Tickers, matches_tickers, all_positive
from minutebars.operators.daily import DAY_WINDOWS, average_name
from minutebars.operators.gains import is_jump
from minutebars.operators.summaries import by_date, trailing_days_window, priced_days
from minutebars.schemas import TICKER_DAY_KEY


def get_latest_splits(notices: DataFrame) -> DataFrame:
    """Return the ``split_ratio`` of the latest valid notice for each ``ticker`` and ``ex_date``."""
    valid_notices = notices.filter(
        matches_tickers() & is_valid_date("ex_date") & all_positive("split_ratio")
    )
    latest_ratio = F.max(struct("announced_at", "notice_id", "split_ratio"))[
        "split_ratio"
    ]
    return valid_notices.groupBy("ticker", "ex_date").agg(
        latest_ratio.alias("split_ratio")
    )


def with_split_factor(
    days: DataFrame, notices: DataFrame, upcoming: bool = False
) -> DataFrame:
    """Add ``factor``, the cumulative product of all later split ratios, to each ticker-day.

    Splits after a ticker's last day are included only if ``upcoming`` is set. Days and splits are
    unioned and scanned in reverse date order to avoid a range join.
    """
    is_split = col("split_ratio").isNotNull()
    date = col("datetrans")
    splits = get_latest_splits(notices).withColumnRenamed("ex_date", "datetrans")
    date_desc_window = Window.partitionBy("ticker").orderBy(date.desc(), is_split)
    running_window = date_desc_window.rowsBetween(Window.unboundedPreceding, 0)
    is_effective = lit(upcoming) | bool_or(~is_split).over(running_window)
    ratio = when(is_split & col("took_effect"), col("split_ratio")).otherwise(1.0)
    return (
        days.unionByName(splits, allowMissingColumns=True)
        .withColumn("took_effect", is_effective)
        .withColumn("factor", product(ratio).over(running_window))
        .filter(~is_split)
        .drop("split_ratio", "took_effect")
    )


def split_adjusted_prices(
    bars: DataFrame, notices: DataFrame, tickers: Tickers = None
) -> DataFrame:
    """Return split-adjusted daily prices and volumes, with moving averages and growth.

    Values are adjusted as of each ticker's last day. ``jump`` is ``unexplained`` if the adjusted
    price moves by 20% or more in a day, and ``split`` if only the unadjusted price does.
    """
    adjusted_price = col("adjusted_price")
    factor = col("factor")

    def has_jump(col_name: str) -> Column:
        return is_jump(try_divide(col_name, lag(col_name).over(by_date())))

    days = priced_days(bars, tickers).select(*TICKER_DAY_KEY, "avg_close", "avg_volume")
    prices = with_split_factor(days, notices).select(
        *TICKER_DAY_KEY,
        col("avg_close").alias("price"),
        factor,
        try_divide("avg_close", factor).alias("adjusted_price"),
        (col("avg_volume") * factor).alias("adjusted_volume"),
    )
    return prices.select(
        "*",
        *[
            avg(adjusted_price)
            .over(trailing_days_window(num_days))
            .alias(average_name(num_days))
            for num_days in DAY_WINDOWS
        ],
        try_divide(adjusted_price, first(adjusted_price).over(by_date())).alias(
            "growth"
        ),
        when(has_jump("adjusted_price"), "unexplained")
        .when(has_jump("price"), "split")
        .alias("jump"),
    )
