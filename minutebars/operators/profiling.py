"""Data profiling for bars: samples, counts, date ranges and volume statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from minutebars.functions.clock import extract_month
from minutebars.functions.filters import Tickers, matches_tickers, all_not_null
from minutebars.functions.ordering import (
    ascending,
    greatest_first,
    sort_time_series,
    rank_top_n_per_group,
    sort_and_limit,
)
from minutebars.operators.skew import join_skewed
from minutebars.operators.summaries import day_summary, filter_valid_dates
from minutebars.schemas import BAR_COLUMNS, NUMERIC_COLUMNS, TICKER_DAY_KEY
from minutebars.sources.scratch import materialize

# A HyperLogLog sketch of 2^14 registers takes 16 kB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def preview(bars: DataFrame, limit: int = 20) -> DataFrame:
    """Return up to ``limit`` arbitrary bars. The scan stops once the limit is reached."""
    return bars.select(*BAR_COLUMNS).limit(limit)


def preview_ticker(
    bars: DataFrame, tickers: Tickers = None, limit: int = 10
) -> DataFrame:
    """Return the earliest ``limit`` bars for each ticker."""
    sort_order = ascending("datetrans", "timetrans", "transid", *NUMERIC_COLUMNS)
    earliest_bars = rank_top_n_per_group(
        bars.filter(matches_tickers(tickers)), ["ticker"], sort_order, limit
    )
    return earliest_bars.select(*BAR_COLUMNS)


def bar_counts(bars: DataFrame, limit: int | None = 10) -> DataFrame:
    """Return the top tickers by bar count. Null tickers form one group."""
    counts = bars.groupBy("ticker").agg(count("*").alias("cnt"))
    return sort_and_limit(counts, greatest_first("cnt", "ticker"), limit)


def date_ranges(days: DataFrame) -> DataFrame:
    """Compute ``trading_date_range`` from a daily summary."""
    return days.groupBy("ticker").agg(
        F.min("datetrans").alias("first_trade_date"),
        F.max("datetrans").alias("last_trade_date"),
        F.sum("bars").alias("total_records"),
    )


def trading_date_range(bars: DataFrame, tickers: Tickers = None) -> DataFrame:
    """Return each ticker's first and last date, compared as strings, and its bar count."""
    # Spark uses a sort-based aggregate for the min of a string column, so pre-aggregate by day.
    return date_ranges(day_summary(bars.filter(matches_tickers(tickers))))


def bars_on_first_days(bars: DataFrame, ticker_date_ranges: DataFrame) -> DataFrame:
    """Return the bars on each ticker's first trade date, given the output of ``date_ranges``.

    The dates are materialized before the join so Spark knows their size and can broadcast them
    instead of shuffling the bars.
    """
    first_days = ticker_date_ranges.select(
        "ticker", col("first_trade_date").alias("datetrans")
    )
    matched_bars = join_skewed(
        bars, materialize(first_days, "first-days"), TICKER_DAY_KEY, "left_semi"
    )
    return matched_bars.select(*TICKER_DAY_KEY, "timetrans", *NUMERIC_COLUMNS)


def first_day_bars(bars: DataFrame, tickers: Tickers = None) -> DataFrame:
    """Return all bars from each ticker's first trade date."""
    matched_bars = bars_on_first_days(
        bars.filter(matches_tickers(tickers)), trading_date_range(bars, tickers)
    )
    return sort_time_series(matched_bars, ["datetrans", "timetrans", "ticker"], tickers)


def volume_stats(bars: DataFrame, tickers: Tickers = None) -> DataFrame:
    """Return each ticker's mean, minimum and maximum volume per bar."""
    return (
        bars.filter(matches_tickers(tickers))
        .groupBy("ticker")
        .agg(
            avg("volume").alias("avg_volume_per_min"),
            F.min("volume").alias("min_volume"),
            F.max("volume").alias("max_volume"),
        )
    )


def average_volume(bars: DataFrame, ticker: str | None = None) -> DataFrame:
    """Return the mean volume per bar for ``ticker``, or for the whole table if it is None.

    Always returns one row. The mean is null if the ticker has no bars.
    """
    filtered_bars = bars if ticker is None else bars.filter(matches_tickers(ticker))
    return filtered_bars.agg(
        lit(ticker).cast("string").alias("ticker"),
        avg("volume").alias("avg_volume_per_min"),
    )


def sample_ticker_days(
    bars: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample whole ticker-days, keeping all their bars to preserve intraday averages.

    Sampling is based on a hash of ticker and date. It needs no shuffle and does not depend on row
    order or on which other days exist.
    """
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), *TICKER_DAY_KEY), 11) / float(
        2**53
    )
    return bars.filter(
        all_not_null(*TICKER_DAY_KEY) & (uniform_hash < fraction)
    ).select(*BAR_COLUMNS)


def _distinct_estimate(sketch_col: str) -> Column:
    """Return an aggregate expression that estimates the distinct count from HLL sketches.

    An unmerged sketch gives an estimate that depends on input order. Merging it with itself makes
    the estimate depend only on its registers.
    """
    merged = hll_union_agg(sketch_col)
    return hll_sketch_estimate(hll_union(merged, merged))


def approx_distinct_coverage(bars: DataFrame) -> DataFrame:
    """Estimate distinct ticker and bar counts per day, per month and overall.

    A single scan builds daily sketches, which are merged for the monthly and overall counts.
    Duplicates and row order do not affect the estimates.
    """
    hashes = {
        "tickers": xxhash64("ticker"),
        "distinct_bars": xxhash64(*TICKER_DAY_KEY, "timetrans"),
    }
    daily_sketches = (
        bars.filter(all_not_null(*TICKER_DAY_KEY, "timetrans"))
        .groupBy("datetrans")
        .agg(
            count("*").alias("bars"),
            *[
                hll_sketch_agg(hashes[name], _SKETCH_BITS).alias(name)
                for name in hashes
            ],
        )
    )
    periods = create_map(
        lit("day"), "datetrans", lit("month"), extract_month(), lit("all"), lit("all")
    )
    return (
        filter_valid_dates(daily_sketches)
        .select(explode(periods).alias("grain", "period"), "bars", *hashes)
        .groupBy("grain", "period")
        .agg(
            F.sum("bars").alias("bars"),
            *[_distinct_estimate(name).alias(name) for name in hashes],
        )
    )
