"""Data-quality reports."""

from pyspark.sql import DataFrame, SparkSession

from minutebars.operators import outliers, quality, sessions
from minutebars.plans.sql_parts import IS_VALID_DATE, IS_VALID_TIME
from minutebars.sources.tables import load_bars, load_table


def profile_bar_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data-quality issues by type and month to validate the bars used in rankings."""
    calendar = load_table(spark, data_dir, "trading_days")
    return quality.profile_bar_quality(load_bars(spark, data_dir), calendar)


PROFILE_BAR_QUALITY_SQL = f"""
SELECT CASE WHEN {IS_VALID_DATE} THEN left(datetrans, 6) ELSE 'unknown' END AS month, count(*) AS bars,
    count(*) FILTER (transid || ticker || datetrans || timetrans IS NULL) AS null_text,
    count(*) FILTER (
        openprice + highprice + lowprice + closeprice + volume IS NULL) AS null_numbers,
    count(*) FILTER (timetrans IS NOT NULL AND NOT {IS_VALID_TIME}) AS bad_times,
    count(*) FILTER (
        openprice <= 0 OR highprice <= 0 OR lowprice <= 0 OR closeprice <= 0) AS nonpositive_prices,
    count(*) FILTER (openprice + highprice + lowprice + closeprice IS NOT NULL AND (
        least(openprice, closeprice) < lowprice
        OR greatest(openprice, closeprice) > highprice)) AS outside_range,
    count(*) FILTER (volume < 0) AS negative_volumes,
    count(*) FILTER ({IS_VALID_DATE} AND {IS_VALID_TIME}
        AND (timetrans BETWEEN first_minute AND last_minute) IS NOT TRUE) AS off_session,
    count(*) - count(DISTINCT b) AS extra_copies
FROM minute_bars b LEFT JOIN trading_days USING (datetrans) GROUP BY month
"""


def dedupe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bars by ticker, date and time so copies and conflicts do not bias averages."""
    return quality.dedupe_bars(load_bars(spark, data_dir))


DEDUPE_BARS_SQL = """
SELECT *, count(*) OVER moment AS copies,
    count(DISTINCT (openprice, highprice, lowprice, closeprice, volume)) OVER moment AS versions
FROM minute_bars WHERE ticker IS NOT NULL AND datetrans IS NOT NULL AND timetrans IS NOT NULL
WINDOW moment AS (PARTITION BY ticker, datetrans, timetrans)
QUALIFY row_number() OVER (PARTITION BY ticker, datetrans, timetrans ORDER BY length(transid) DESC,
    transid DESC, closeprice DESC, volume DESC, openprice DESC, highprice DESC, lowprice DESC) = 1
"""


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-session gaps of 10+ minutes, where a 10-bar window spans well over 10 minutes."""
    calendar = load_table(spark, data_dir, "trading_days")
    return sessions.session_gaps(load_bars(spark, data_dir), calendar)


SESSION_GAPS_SQL = f"""
WITH covered AS (
    SELECT DISTINCT ticker, datetrans,
        try_strptime(datetrans || left(timetrans, 5), '%Y%m%d%H:%M') AS moment,
        strptime(datetrans || first_minute, '%Y%m%d%H:%M:%S') AS opens,
        strptime(datetrans || last_minute, '%Y%m%d%H:%M:%S') AS closes
    FROM minute_bars JOIN trading_days USING (datetrans)
    WHERE ticker IS NOT NULL AND {IS_VALID_TIME} AND moment BETWEEN opens AND closes),
posts AS (
    SELECT ticker, datetrans, moment FROM covered
    UNION SELECT ticker, datetrans, opens - INTERVAL 1 MINUTE FROM covered
    UNION SELECT ticker, datetrans, closes + INTERVAL 1 MINUTE FROM covered),
runs AS (
    SELECT *, lag(moment) OVER (PARTITION BY ticker, datetrans ORDER BY moment) AS earlier
    FROM posts)
SELECT ticker, datetrans, strftime(earlier + INTERVAL 1 MINUTE, '%H:%M:00') AS gap_start,
    strftime(moment - INTERVAL 1 MINUTE, '%H:%M:00') AS gap_end,
    (date_diff('minute', earlier, moment) - 1)::INT AS missing_minutes
FROM runs WHERE missing_minutes >= 10
"""


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's runs of trading days with no bars, indicating halts or missing data."""
    calendar = load_table(spark, data_dir, "trading_days")
    return sessions.missing_trading_days(load_bars(spark, data_dir), calendar)


MISSING_TRADING_DAYS_SQL = """
WITH traded AS (
    SELECT DISTINCT ticker, datetrans FROM minute_bars JOIN trading_days USING (datetrans)
    WHERE ticker IS NOT NULL),
spans AS (
    SELECT ticker, datetrans AS left_on,
        lead(datetrans) OVER (PARTITION BY ticker ORDER BY datetrans) AS back_on
    FROM traded)
SELECT ticker, min(datetrans) AS first_missing, max(datetrans) AS last_missing,
    count(*)::INT AS missing_days
FROM spans JOIN trading_days ON datetrans > left_on AND datetrans < back_on
GROUP BY ticker, left_on
"""


def clip_bad_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price and range per ticker-day after removing close price outliers."""
    return outliers.clip_bad_ticks(load_bars(spark, data_dir))
