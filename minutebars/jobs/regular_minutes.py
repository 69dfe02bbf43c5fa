"""Resample bars to exactly one row per ticker and session minute, so ten rows span ten minutes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)

from minutebars.errors import verify_row_count
from minutebars.functions.clock import (
    is_valid_time,
    minute_of_day,
    format_minute_of_day,
)
from minutebars.functions.filters import matches_tickers, all_positive
from minutebars.functions.measures import is_above
from minutebars.schemas import BAR_COLUMNS, TICKER_DAY_KEY
from minutebars.session import run_concurrently
from minutebars.sources.catalog import open_table
from minutebars.sources.stored import StoredTable

_MA_WINDOW_SIZE = 10


def _with_session_columns(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the ``minute`` of day, session bounds (``opens``, ``closes``) and a ``usable`` flag."""
    sessions = calendar.groupBy("datetrans").agg(
        F.min(minute_of_day("first_minute")).alias("opens"),
        F.max(minute_of_day("last_minute")).alias("closes"),
    )
    in_session = is_valid_time() & col("minute").between(col("opens"), col("closes"))
    is_usable = coalesce(
        matches_tickers() & all_positive("closeprice") & in_session, lit(False)
    )
    # Safe to broadcast: there is at most one session per calendar day.
    joined_df = bars.select(*BAR_COLUMNS).join(broadcast(sessions), "datetrans", "left")
    return joined_df.withColumn("minute", minute_of_day()).withColumn(
        "usable", is_usable
    )


def _aggregate_traded_minutes(usable_bars: DataFrame) -> DataFrame:
    """Deduplicate the bars and aggregate them to one row per ticker, day and minute.

    Both steps use partial aggregation before the shuffle, so a minute can have any number of bars.
    """
    return (
        usable_bars.groupBy(*BAR_COLUMNS, "minute", "closes")
        .count()
        .groupBy(*TICKER_DAY_KEY, "minute", "closes")
        .agg(
            avg("closeprice").alias("price"),
            F.sum(greatest("volume", lit(0.0))).alias("volume"),
            count("*").alias("bars"),
            F.sum(col("count") - 1).alias("repeats"),
        )
    )


def _fill_missing_minutes(traded_minutes: DataFrame) -> DataFrame:
    """Forward-fill prices from each traded minute until the next one or the session close."""
    day_window = Window.partitionBy(*TICKER_DAY_KEY).orderBy("minute")
    fill_end = coalesce(lead("minute").over(day_window) - 1, "closes")
    is_filled = col("since_trade") > 0

    def zero_if_filled(col_name: str) -> Column:
        return when(is_filled, 0).otherwise(col(col_name)).alias(col_name)

    exploded_minutes = posexplode(sequence("minute", "until")).alias(
        "since_trade", "minute"
    )
    return (
        traded_minutes.withColumn("until", fill_end)
        .select(*TICKER_DAY_KEY, "price", "volume", "bars", "repeats", exploded_minutes)
        .select(
            *TICKER_DAY_KEY,
            format_minute_of_day(col("minute")).alias("timetrans"),
            "price",
            zero_if_filled("volume"),
            avg("price")
            .over(day_window.rowsBetween(1 - _MA_WINDOW_SIZE, 0))
            .alias("average"),
            is_filled.alias("filled"),
            zero_if_filled("bars"),
            zero_if_filled("repeats"),
        )
    )


def _build_daily_overview(minutes_df: DataFrame) -> DataFrame:
    price, average = col("price"), col("average")
    return minutes_df.groupBy(*TICKER_DAY_KEY).agg(
        count("*").alias("minutes"),
        count_if("filled").alias("filled_minutes"),
        avg(price).alias("avg_price"),
        avg("volume").alias("avg_volume_per_min"),
        count_if(is_above(price, average)).alias("entry_minutes"),
        count_if(is_above(average, price)).alias("exit_minutes"),
    )


def run(
    spark: SparkSession, table: str, calendar: DataFrame, output_folder: str
) -> DataFrame:
    """Overwrite the ``minutes`` and ``quarantine`` tables and return one row per saved ticker-day.

    A bar is usable if it has a ticker, a positive close and a time within a trading session. Other
    bars are quarantined unchanged. Exact duplicates count once. Each day runs from the ticker's
    first traded minute to the session close, and minutes without trades get a forward-filled price
    and zero volume. The job fails unless the used, duplicate and quarantined bar counts add up to
    the input row count.
    """
    bars = open_table(spark, table)
    flagged_df = _with_session_columns(bars, calendar)

    def write_and_read_back(df: DataFrame, name: str) -> DataFrame:
        output_table = StoredTable(spark, f"{output_folder}/{name}", df.schema)
        output_table.overwrite(df)
        return output_table.read()

    minutes_df, rejected_count, input_count = run_concurrently(
        spark,
        [
            lambda: write_and_read_back(
                _fill_missing_minutes(
                    _aggregate_traded_minutes(flagged_df.filter("usable"))
                ),
                "minutes",
            ),
            lambda: write_and_read_back(
                flagged_df.filter("NOT usable").select(*BAR_COLUMNS), "quarantine"
            ).count(),
            bars.count,
        ],
    )
    accepted_count = minutes_df.agg(F.sum(col("bars") + col("repeats"))).first()[0] or 0
    verify_row_count(output_folder, input_count, accepted_count + rejected_count)
    return _build_daily_overview(minutes_df)
