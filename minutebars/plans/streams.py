"""Reports that replay the recorded feed, fills or files through a streaming job."""

from pyspark.sql import DataFrame, SparkSession

from minutebars.plans.loading import READ_BARS_SQL
from minutebars.plans.sql_parts import (
    BAR_TIME,
    RAW_BARS_CTE,
    TRADE_SIGN,
    bar_signals_cte,
)
from minutebars.schemas import BARS_SCHEMA
from minutebars.sources.scratch import create_scratch_folder
from minutebars.sources.tables import load_fills, load_table
from minutebars.streaming import ingest
from minutebars.streaming.base import StreamJob
from minutebars.streaming.days import CrossoverAlerts, DailyRange
from minutebars.streaming.fills import FillSlippage
from minutebars.streaming.replay import stage_feed, stage_files, stage_fills, replay
from minutebars.streaming.tickers import FileLiquidity, LatestQuotes
from minutebars.streaming.windows import FeedAlarms, TenMinuteLiquidity

# Each replay micro-batch spans several days, so shorter time slots would only add small files.
_SLOT_MINUTES = 240

_MESSAGES_CTE = f"""messages AS (
    SELECT DISTINCT *, {BAR_TIME} AS bar_time,
        CASE WHEN transid IS NULL OR ticker IS NULL OR bar_time IS NULL THEN 'invalid'
            WHEN sent_at < bar_time THEN 'early'
            WHEN sent_at > bar_time + INTERVAL 600 SECOND THEN 'late' ELSE 'on_time' END AS status
    FROM bar_feed)"""


def _deduplicate_bars_clause(sort_order: str) -> str:
    return f"""QUALIFY row_number() OVER (PARTITION BY transid, ticker, datetrans, timetrans
        ORDER BY sent_at {sort_order}, message_id {sort_order}) = 1"""


def _run_feed_job(job: StreamJob, data_dir: str) -> DataFrame:
    replay(job.start, stage_feed(load_table(job.spark, data_dir, "bar_feed")))
    return job.result()


def stream_ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed exactly once, flagging late bars and quarantining invalid messages."""
    return _run_feed_job(
        ingest.FeedIngest(spark, create_scratch_folder(spark, "ingest")), data_dir
    )


STREAM_INGEST_BARS_SQL = f"WITH {_MESSAGES_CTE} SELECT * FROM messages"


def stream_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append bars to a table as raw files arrive, processing each file exactly once."""
    recording = stage_files(load_table(spark, data_dir, "raw_lines"))
    scratch_dir = create_scratch_folder(spark, "new-files")
    table_path = f"{scratch_dir}/bars"
    checkpoint = f"{scratch_dir}/checkpoint"
    replay(
        lambda _: ingest.append_new_files(
            spark, recording.inbox, table_path, checkpoint
        ),
        recording,
    )
    return spark.read.schema(BARS_SCHEMA).parquet(table_path)


STREAM_NEW_FILES_SQL = READ_BARS_SQL


def stream_file_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update per-ticker liquidity as raw files arrive, reading each file once."""
    job = FileLiquidity(spark, create_scratch_folder(spark, "file-liquidity"))
    replay(job.start, stage_files(load_table(spark, data_dir, "raw_lines")))
    return job.result()


STREAM_FILE_LIQUIDITY_SQL = f"""
WITH {RAW_BARS_CTE}
SELECT ticker, count(*) AS bars, avg(volume) AS avg_volume, avg(closeprice) AS avg_close,
    avg_close * avg_volume AS avg_liquidity
FROM raw_bars GROUP BY ticker
"""


def stream_ten_minute_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum feed volume and traded value by ticker and 10-minute window, allowing delayed bars."""
    job = TenMinuteLiquidity(
        spark, create_scratch_folder(spark, "ten-minutes"), _SLOT_MINUTES
    )
    return _run_feed_job(job, data_dir)


STREAM_TEN_MINUTE_LIQUIDITY_SQL = f"""
WITH {_MESSAGES_CTE}, firsts AS (SELECT * FROM messages WHERE status = 'on_time' {_deduplicate_bars_clause("ASC")})
SELECT ticker, time_bucket(INTERVAL 10 MINUTE, bar_time) AS window_start, count(*) AS bars,
    sum(firsts.volume) AS volume, sum(closeprice * firsts.volume) AS traded_value
FROM firsts GROUP BY ALL
"""


def stream_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily range and liquidity from the feed, applying corrections."""
    return _run_feed_job(
        DailyRange(spark, create_scratch_folder(spark, "days"), _SLOT_MINUTES), data_dir
    )


STREAM_DAILY_RANGE_SQL = f"""
WITH newest AS (
    SELECT * FROM bar_feed WHERE transid || ticker || datetrans || timetrans IS NOT NULL
    {_deduplicate_bars_clause("DESC")})
SELECT ticker, datetrans, count(*) AS bars, max(highprice) AS day_high, min(lowprice) AS day_low,
    day_high - day_low AS daily_atr, avg(closeprice) * avg(volume) AS avg_liquidity
FROM newest GROUP BY ticker, datetrans
"""


def stream_intraday_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate entry and exit alerts from the feed, handling out-of-order bars."""
    job = CrossoverAlerts(spark, create_scratch_folder(spark, "alerts"), _SLOT_MINUTES)
    return _run_feed_job(job, data_dir)


STREAM_INTRADAY_CROSSOVERS_SQL = f"""
WITH {_MESSAGES_CTE},
newest AS (SELECT * FROM messages WHERE status = 'on_time' {_deduplicate_bars_clause("DESC")}),
{bar_signals_cte("closeprice IS NOT NULL", "newest")}
SELECT message_id, ticker, datetrans, timetrans, closeprice, ma, signal FROM crossings
"""


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price per ticker from the feed."""
    return _run_feed_job(
        LatestQuotes(spark, create_scratch_folder(spark, "quotes")), data_dir
    )


STREAM_LATEST_QUOTES_SQL = f"""
WITH {_MESSAGES_CTE}
SELECT ticker, message_id, bar_time, closeprice, volume FROM messages
WHERE ticker IS NOT NULL AND bar_time IS NOT NULL AND closeprice > 0
QUALIFY row_number() OVER (
    PARTITION BY ticker ORDER BY bar_time DESC, sent_at DESC, message_id DESC) = 1
"""


def stream_feed_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed health per 5-minute window, flagging outages and high invalid or late rates."""
    calendar = load_table(spark, data_dir, "trading_days")
    job = FeedAlarms(
        spark, create_scratch_folder(spark, "alarms"), calendar, _SLOT_MINUTES
    )
    return _run_feed_job(job, data_dir)


STREAM_FEED_ALARMS_SQL = f"""
WITH {_MESSAGES_CTE},
busy AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, sent_at) AS window_start, count(*) AS messages,
        count(*) FILTER (status = 'invalid') AS invalid, count(*) FILTER (status = 'late') AS late
    FROM messages GROUP BY ALL),
clock AS (
    SELECT *, strptime(datetrans, '%Y%m%d') + to_minutes(unnest(range(0, 1440, 5))) AS window_start
    FROM trading_days)
SELECT *, CASE WHEN 10 * (invalid + late) > messages THEN 'degraded' END AS alarm FROM busy
UNION ALL
SELECT window_start, 0, 0, 0, 'silent' FROM clock ANTI JOIN busy USING (window_start)
WHERE strftime(window_start, '%H:%M:%S') BETWEEN first_minute AND last_minute
    AND window_start BETWEEN (SELECT min(window_start) FROM busy)
        AND (SELECT max(window_start) FROM busy)
"""


def stream_fill_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fill's slippage against the latest feed price as of the fill time."""
    job = FillSlippage(spark, create_scratch_folder(spark, "fills"), _SLOT_MINUTES)
    fills = stage_fills(load_fills(spark, data_dir))
    replay(job.start, fills, stage_feed(load_table(spark, data_dir, "bar_feed")))
    return job.result()


STREAM_FILL_SLIPPAGE_SQL = f"""
WITH {_MESSAGES_CTE}, fills AS (SELECT DISTINCT *, {BAR_TIME} AS filled_at FROM trade_fills)
SELECT fill_id, ticker, message_id, closeprice,
    (actual_price - closeprice) * {TRADE_SIGN} AS market_cost
FROM fills JOIN messages USING (ticker)
WHERE status = 'on_time' AND closeprice IS NOT NULL
    AND bar_time BETWEEN filled_at - INTERVAL 600 SECOND AND filled_at
QUALIFY row_number() OVER (
    PARTITION BY fill_id ORDER BY bar_time DESC, sent_at DESC, message_id DESC) = 1
"""
