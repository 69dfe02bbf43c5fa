"""Data quality checks and deduplication for raw lines and stored bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    expr,
    lead,
    least,
    length,
    lit,
    size,
    struct,
    when,
)

from minutebars.functions import lines as line_format
from minutebars.functions.clock import (
    UNKNOWN_PERIOD,
    Period,
    is_valid_date,
    is_valid_time,
    derive_partition_period,
)
from minutebars.functions.filters import any_of, all_not_null
from minutebars.operators.sessions import session_calendar
from minutebars.operators.skew import split_by_group_size
from minutebars.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    NUMERIC_COLUMNS,
    PRICE_COLUMNS,
    TICKER_DAY_KEY,
)

VALID_VERDICT = "ok"

_DEDUP_KEY = [*TICKER_DAY_KEY, "timetrans"]


def _outside_range() -> Column:
    low, high = col("lowprice"), col("highprice")
    return any_of(~col(name).between(low, high) for name in ("openprice", "closeprice"))


def validate_lines(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Add the nine bar columns and a ``verdict`` (first failed check or ``ok``) per ``line``."""
    verdict = (
        when(expr(line_format.is_blank("line")), "blank")
        .when(size("fields") < len(BAR_COLUMNS), "short")
        .when(~all_not_null("transid", "ticker"), "no_key")
        .when(~is_valid_date(), "bad_date")
        .when(~is_valid_time(), "bad_time")
        .when(~all_not_null(*NUMERIC_COLUMNS), "bad_number")
        .when((col("lowprice") <= 0) | _outside_range(), "bad_price")
        .when(col("volume") < 0, "bad_volume")
        .otherwise(VALID_VERDICT)
    )
    return (
        lines.withColumn("fields", expr(line_format.split_fields("line", sep)))
        .selectExpr("*", *line_format.parse_bar_array("fields"))
        .withColumn("verdict", verdict)
        .drop("fields")
    )


def profile_bar_quality(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Count the bars that fail each quality check, per month. A bar can fail several checks."""
    in_session = col("timetrans").between(col("first_minute"), col("last_minute"))
    has_valid_datetime = (col("month") != UNKNOWN_PERIOD) & is_valid_time()
    violations = {
        "null_text": ~all_not_null(*BAR_KEY),
        "null_numbers": ~all_not_null(*NUMERIC_COLUMNS),
        "bad_times": all_not_null("timetrans") & ~is_valid_time(),
        "nonpositive_prices": least(*PRICE_COLUMNS) <= 0,
        "outside_range": all_not_null(*PRICE_COLUMNS) & _outside_range(),
        "negative_volumes": col("volume") < 0,
        "off_session": has_valid_datetime & ~coalesce(in_session, lit(False)),
    }
    row_count = col("count")
    return (
        bars.groupBy(*BAR_COLUMNS)
        .count()
        .join(session_calendar(trading_days), "datetrans", "left")
        .withColumn("month", derive_partition_period(Period.MONTH))
        .groupBy("month")
        .agg(
            F.sum(row_count).alias("bars"),
            *[
                F.sum(when(violations[name], row_count).otherwise(0)).alias(name)
                for name in violations
            ],
            F.sum(row_count - 1).alias("extra_copies"),
        )
    )


def _dedup_priority() -> Column:
    """Return the sort key for duplicate bars. The bar with the highest value is kept."""
    tiebreakers = ["closeprice", "volume", "openprice", "highprice", "lowprice"]
    return struct(length("transid").alias("id_length"), "transid", *tiebreakers)


def _dedupe_with_window(bars: DataFrame) -> DataFrame:
    """Deduplicate with one shuffle and one sort. The last row per key holds the final counts."""
    key_window = Window.partitionBy(*_DEDUP_KEY).orderBy(*NUMERIC_COLUMNS)
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    running_stats = bars.repartition(*TICKER_DAY_KEY).select(
        *_DEDUP_KEY,
        F.max(_dedup_priority()).over(running_window).alias("kept"),
        count("*").over(running_window).alias("copies"),
        dense_rank().over(key_window).cast("long").alias("versions"),
        lead("timetrans").over(key_window).isNull().alias("is_last"),
    )
    return running_stats.filter("is_last").drop("is_last")


def _dedupe_with_aggregation(bars: DataFrame) -> DataFrame:
    """Deduplicate with two shuffles. Partial aggregation allows any number of bars per key."""
    versions = bars.groupBy(*_DEDUP_KEY, *NUMERIC_COLUMNS).agg(
        F.max(_dedup_priority()).alias("kept"), count("*").alias("copies")
    )
    return versions.groupBy(*_DEDUP_KEY).agg(
        F.max("kept").alias("kept"),
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
    )


def dedupe_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by ticker, date and time, adding ``copies`` and ``versions`` counts.

    Keeps the bar with the highest ID, comparing IDs as unpadded numbers. Ties are broken by the
    highest price and volume values.
    """
    groups = split_by_group_size(bars, TICKER_DAY_KEY, all_not_null(*_DEDUP_KEY))
    deduped = _dedupe_with_window(groups.fitting)
    if groups.oversized is not None:
        deduped = deduped.unionByName(_dedupe_with_aggregation(groups.oversized))
    numeric_cols = [f"kept.{name}" for name in NUMERIC_COLUMNS]
    return deduped.select(
        "kept.transid", *_DEDUP_KEY, *numeric_cols, "copies", "versions"
    )
