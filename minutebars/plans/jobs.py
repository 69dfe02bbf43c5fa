"""Reports that run a job end to end and return its result.

Each report writes under ``output_dir``, or to a new scratch directory if none is given.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from minutebars.jobs import (
    basket_analysis,
    chart_publishing,
    chosen_tickers,
    liquidity_ranking,
    portfolio_backtest,
    regular_minutes,
    ticker_analysis,
)
from minutebars.jobs.daily_summary import DailySummary
from minutebars.jobs.feed_merge import MergedBars
from minutebars.operators.corrections import upsert_feed, get_affected_bars
from minutebars.operators.gains import PERIOD_END, PERIOD_START
from minutebars.plans.sql_parts import (
    BASKET_CTE,
    LATEST_FILES_CTE,
    RAW_BARS_CTE,
    SPLITS_CTE,
    STORED_DAYS_CTE,
    IS_VALID_DATE,
    IS_VALID_TIME,
    bar_signals_cte,
    price_changes_cte,
    daily_moving_average_expr,
    signal_expr,
)
from minutebars.sources.archive import restore_files, restore_source
from minutebars.sources.catalog import register_external_table, temporary_database
from minutebars.sources.scratch import resolve_output_folder
from minutebars.sources.tables import SCHEMAS, load_bars, load_table, table_path

# Ticker whose volume is reported alongside the liquidity rankings.
WATCHED_TICKER = "ZUVQAR"

# The feed is merged in two batches; the second contains messages sent on or after this date.
SECOND_LOAD_FROM = "2015-10-15"


@contextmanager
def _temporary_catalog_table(
    spark: SparkSession, data_dir: str, name: str = "minute_bars"
) -> Iterator[str]:
    with temporary_database(spark) as database:
        table = f"{database}.{name}"
        register_external_table(spark, table, table_path(data_dir, name), SCHEMAS[name])
        yield table


def ticker_analysis_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run exploratory analysis on each ticker: dates, volumes, ranges, averages and signals."""
    with _temporary_catalog_table(spark, data_dir) as table:
        return ticker_analysis.run(
            spark, table, None, resolve_output_folder(spark, output_dir)
        )


TICKER_ANALYSIS_JOB_SQL = f"""
WITH {bar_signals_cte()},
marked AS (
    SELECT *, datetrans = min(datetrans) OVER (PARTITION BY ticker) AS on_first_day,
        datetrans LIKE '{ticker_analysis.FOCUS_MONTH}%' AS in_month
    FROM signals)
SELECT ticker, min(datetrans) AS first_trade_date, max(datetrans) AS last_trade_date,
    count(*) AS total_records, count(*) FILTER (on_first_day) AS first_day_bars,
    avg(volume) AS avg_volume_per_min,
    max(highprice) FILTER (on_first_day) - min(lowprice) FILTER (on_first_day) AS first_day_atr,
    max(highprice) FILTER (in_month) - min(lowprice) FILTER (in_month) AS monthly_atr,
    count(*) FILTER (signal = 'entry') AS entry_bars, count(*) FILTER (signal = 'exit') AS exit_bars
FROM marked GROUP BY ticker
"""


def liquidity_ranking_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the top and bottom tickers by price, volume and liquidity from raw files."""
    ranking_path = f"{resolve_output_folder(spark, output_dir)}/liquidity"
    source_dir = restore_files(load_table(spark, data_dir, "raw_lines"))
    return liquidity_ranking.run(spark, source_dir, WATCHED_TICKER, ranking_path)


LIQUIDITY_RANKING_JOB_SQL = f"""
WITH {RAW_BARS_CTE},
figures AS (
    SELECT ticker, max(closeprice) AS price, avg(raw_bars.volume) AS volume,
        avg(closeprice) * avg(raw_bars.volume) AS liquidity
    FROM raw_bars GROUP BY ticker)
SELECT 'chosen_volume' AS ranking, 1 AS position, '{WATCHED_TICKER}' AS ticker, max(volume) AS value
FROM figures WHERE figures.ticker = '{WATCHED_TICKER}'
""" + "".join(
    f"""
UNION ALL SELECT '{metric}_{suffix}',
    row_number() OVER (ORDER BY {metric} {order} NULLS LAST, ticker)::INT AS position,
    ticker, {metric}
FROM figures QUALIFY position <= 10"""
    for metric in ("price", "volume", "liquidity")
    for suffix, order in (("top", "DESC"), ("bottom", "ASC"))
)


def basket_analysis_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analyze the top three tickers by range: price change, widest-range days and averages."""
    with _temporary_catalog_table(spark, data_dir) as table:
        return basket_analysis.run(
            spark, table, resolve_output_folder(spark, output_dir)
        )


BASKET_ANALYSIS_JOB_SQL = f"""
WITH {STORED_DAYS_CTE}, {BASKET_CTE}, {price_changes_cte()},
exported AS (
    SELECT ticker FROM days JOIN basket USING (ticker)
    ORDER BY day_range DESC, ticker, datetrans LIMIT 10),
averages AS (
    SELECT ticker, datetrans AS last_day,
        {daily_moving_average_expr(10)} AS ma_10day_close, {daily_moving_average_expr(30)} AS ma_30day_close
    FROM days)
SELECT ticker, row_number() OVER (ORDER BY max_daily_range DESC, ticker)::INT AS position,
    max_daily_range, first_day AS first_trade_date, last_day AS last_trade_date,
    start_price, end_price, absolute_increase, pct_increase,
    (SELECT count(*) FROM exported WHERE exported.ticker = basket.ticker) AS exported_days,
    ma_10day_close, ma_30day_close
FROM basket JOIN changes USING (ticker) JOIN averages USING (ticker, last_day)
"""


def chosen_tickers_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a detailed analysis of each client's ticker basket over the default period."""
    baskets = load_table(spark, data_dir, "baskets")
    with _temporary_catalog_table(spark, data_dir) as table:
        return chosen_tickers.run(
            spark, table, baskets, resolve_output_folder(spark, output_dir)
        )


CHOSEN_TICKERS_JOB_SQL = f"""
WITH {STORED_DAYS_CTE},
period AS (SELECT * FROM days WHERE datetrans BETWEEN '{PERIOD_START}' AND '{PERIOD_END}'),
{price_changes_cte("period")},
members AS (SELECT basket_id, unnest(list_distinct(tickers)) AS ticker FROM baskets),
widest AS (
    SELECT basket_id, ticker, row_number() OVER (
        PARTITION BY basket_id ORDER BY day_range DESC, ticker, datetrans) AS place
    FROM members JOIN period USING (ticker) QUALIFY place <= 10),
shares AS (
    SELECT basket_id, ticker, count(place) AS exported_days,
        coalesce(min(place) = 1, false) AS charted
    FROM members LEFT JOIN widest USING (basket_id, ticker) GROUP BY ALL),
averages AS (
    SELECT ticker, datetrans AS last_day, {daily_moving_average_expr(10)} AS ma10, {daily_moving_average_expr(30)} AS ma30
    FROM period)
SELECT basket_id, ticker, first_day AS first_trade_date, last_day AS last_trade_date, pct_increase,
    exported_days, charted, CASE WHEN charted THEN ma10 END AS ma_10day_close,
    CASE WHEN charted THEN ma30 END AS ma_30day_close
FROM shares LEFT JOIN (changes JOIN averages USING (ticker, last_day)) USING (ticker)
"""


def portfolio_backtest_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest a portfolio of each month's liquid top gainers that have a buy signal."""
    with (
        _temporary_catalog_table(spark, data_dir) as bars_table,
        _temporary_catalog_table(spark, data_dir, "corporate_actions") as actions_table,
    ):
        return portfolio_backtest.run(
            spark, bars_table, actions_table, resolve_output_folder(spark, output_dir)
        )


PORTFOLIO_BACKTEST_JOB_SQL = f"""
WITH {SPLITS_CTE},
traded AS (
    SELECT *, left(datetrans, 6) AS month FROM minute_bars
    WHERE ticker IS NOT NULL AND {IS_VALID_DATE} AND closeprice > 0 AND volume > 0),
days AS (
    SELECT ticker, month, datetrans, raw / (
        SELECT coalesce(product(split_ratio), 1) FROM splits
        WHERE splits.ticker = own.ticker AND ex_date > datetrans) AS price
    FROM (SELECT ticker, month, datetrans, avg(closeprice) AS raw FROM traded GROUP BY ALL) AS own),
months AS (
    SELECT ticker, month, arg_min(price, datetrans) AS opening,
        arg_max(price, datetrans) AS closing, arg_max(ma, datetrans) AS ma
    FROM (SELECT *, {daily_moving_average_expr(10)} AS ma FROM days) GROUP BY ALL),
liquid AS (
    SELECT ticker, month FROM traded GROUP BY ALL HAVING avg(closeprice) * avg(volume) >= 100000),
picks AS (
    SELECT ticker, closing AS paid,
        strftime(try_strptime(month, '%Y%m') + INTERVAL 1 MONTH, '%Y%m') AS held
    FROM months JOIN liquid USING (ticker, month)
    WHERE closing - opening > 1e-6 AND closing - ma > 1e-6
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY closing / opening DESC, ticker) <= 20),
holdings AS (
    SELECT held AS month, picks.ticker, coalesce(closing / paid, 1) AS growth
    FROM picks LEFT JOIN months ON picks.ticker = months.ticker AND held = months.month
    WHERE held IN (SELECT month FROM months)),
portfolio AS (
    SELECT month, avg(growth) AS month_growth,
        product(avg(growth)) OVER (ORDER BY month) AS total_growth
    FROM holdings GROUP BY month)
SELECT * FROM holdings JOIN portfolio USING (month)
"""


def regular_minutes_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a gap-filled table with one row per session minute and summarize each ticker-day."""
    calendar = load_table(spark, data_dir, "trading_days")
    with _temporary_catalog_table(spark, data_dir) as table:
        return regular_minutes.run(
            spark, table, calendar, resolve_output_folder(spark, output_dir)
        )


REGULAR_MINUTES_JOB_SQL = f"""
WITH traded AS (
    SELECT ticker, datetrans, last_minute, left(timetrans, 5) || ':00' AS clock,
        avg(closeprice) AS own_price, sum(volume) FILTER (volume > 0) AS own_volume
    FROM (SELECT DISTINCT * FROM minute_bars) JOIN trading_days USING (datetrans)
    WHERE ticker IS NOT NULL AND closeprice > 0 AND {IS_VALID_TIME}
        AND clock BETWEEN first_minute AND last_minute
    GROUP BY ALL),
spans AS (
    SELECT ticker, datetrans, last_minute, min(clock) AS first_trade FROM traded GROUP BY ALL),
grid AS (
    SELECT ticker, datetrans, clock
    FROM spans
    JOIN (SELECT printf('%02d:%02d:00', range // 60, range % 60) AS clock FROM range(1440))
        ON clock BETWEEN first_trade AND last_minute),
filled AS (
    SELECT *, last_value(own_price IGNORE NULLS) OVER (
        PARTITION BY ticker, datetrans ORDER BY clock) AS price
    FROM grid LEFT JOIN traded USING (ticker, datetrans, clock)),
averaged AS (
    SELECT *, avg(price) OVER (PARTITION BY ticker, datetrans ORDER BY clock ROWS 9 PRECEDING) AS ma
    FROM filled)
SELECT ticker, datetrans, count(*) AS minutes, count(*) - count(own_price) AS filled_minutes,
    avg(price) AS avg_price, avg(coalesce(own_volume, 0)) AS avg_volume_per_min,
    count(*) FILTER (price - ma > 1e-6) AS entry_minutes,
    count(*) FILTER (ma - price > 1e-6) AS exit_minutes
FROM averaged GROUP BY ticker, datetrans
"""


def raw_files_to_charts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from raw files to published chart data."""
    manifest, lines = (
        load_table(spark, data_dir, name) for name in ("source_files", "raw_lines")
    )
    source_dir = restore_source(manifest, lines)
    root = resolve_output_folder(spark, output_dir)
    with temporary_database(spark) as database:
        table = f"{database}.minute_bars"
        return chart_publishing.run(
            spark, source_dir, f"{root}/work", f"{root}/published", table
        )


RAW_FILES_TO_CHARTS_SQL = f"""
WITH {RAW_BARS_CTE}, {LATEST_FILES_CTE},
minute_bars AS (SELECT * FROM raw_bars JOIN newest_files USING (file_id)),
{STORED_DAYS_CTE}, {BASKET_CTE}
SELECT ticker, datetrans, price AS daily_avg_close,
    {daily_moving_average_expr(10)} AS ma_10day_close, {daily_moving_average_expr(30)} AS ma_30day_close,
    {signal_expr("price", "ma_10day_close")} AS signal_10,
    {signal_expr("price", "ma_30day_close")} AS signal_30
FROM days JOIN basket USING (ticker)
"""


def merge_feed_into_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's new, late and corrected bars into a copy of the bars table."""
    bars = load_bars(spark, data_dir)
    feed = load_table(spark, data_dir, "bar_feed")
    table = MergedBars(spark, resolve_output_folder(spark, output_dir))
    table.start_from(bars)
    in_first_batch = col("sent_at") < lit(SECOND_LOAD_FROM).cast("timestamp_ntz")
    table.merge(feed.filter(in_first_batch))
    table.merge(feed.filter(~in_first_batch))
    return table.bars()


MERGE_FEED_INTO_BARS_SQL = """
WITH newest AS (
    SELECT * EXCLUDE (message_id, sent_at), message_id FROM bar_feed
    WHERE transid || ticker || datetrans || timetrans IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transid, ticker, datetrans, timetrans
        ORDER BY sent_at DESC, message_id DESC) = 1)
SELECT * FROM newest
UNION ALL
SELECT *, NULL FROM minute_bars ANTI JOIN newest USING (transid, ticker, datetrans, timetrans)
"""


def update_daily_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the daily summary table and incrementally update it from the feed."""
    bars = load_bars(spark, data_dir)
    feed = load_table(spark, data_dir, "bar_feed")
    summary = DailySummary(
        spark, f"{resolve_output_folder(spark, output_dir)}/daily_summary"
    )
    summary.build(bars)
    summary.update(
        upsert_feed(get_affected_bars(bars, feed), feed, summary.read()), feed
    )
    return summary.read()


UPDATE_DAILY_SUMMARY_SQL = f"""
WITH days AS (
    SELECT ticker, datetrans, count(*) AS bars, max(highprice) - min(lowprice) AS daily_range,
        avg(closeprice) AS price, avg(volume) AS avg_volume
    FROM ({MERGE_FEED_INTO_BARS_SQL})
    WHERE ticker IS NOT NULL AND datetrans IS NOT NULL GROUP BY ALL)
SELECT ticker, datetrans, bars, daily_range, price AS avg_close, avg_volume,
    {daily_moving_average_expr(10)} AS ma_10day_close
FROM days
"""
