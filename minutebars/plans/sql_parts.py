"""DuckDB SQL fragments shared by the report specifications."""

from minutebars.schemas import BAR_COLUMNS, BAR_KEY

DAY = "try_strptime(datetrans, '%Y%m%d')"
IS_VALID_DATE = f"""coalesce(
    regexp_full_match(datetrans, '(19|2[0-9])[0-9]{{6}}') AND {DAY} IS NOT NULL, false)"""
IS_VALID_TIME = "coalesce(regexp_full_match(timetrans, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}'), false)"
HAS_TICKER_AND_TIME = f"ticker IS NOT NULL AND {IS_VALID_DATE} AND {IS_VALID_TIME}"
BAR_TIME = f"""CASE WHEN {IS_VALID_DATE} AND {IS_VALID_TIME}
    THEN try_strptime(datetrans || timetrans, '%Y%m%d%H:%M:%S') END"""
TRADE_SIGN = "CASE lower(trim(side, ' ')) WHEN 'buy' THEN 1 WHEN 'sell' THEN -1 END"

_DAILY_AGGREGATES = """ticker, datetrans, avg(closeprice) AS price, avg(volume) AS avg_volume,
        max(highprice) - min(lowprice) AS day_range"""

ALL_DAYS_CTE = f"days AS (SELECT {_DAILY_AGGREGATES} FROM minute_bars GROUP BY ALL)"

STORED_DAYS_CTE = f"""days AS (
    SELECT {_DAILY_AGGREGATES} FROM minute_bars
    WHERE ticker IS NOT NULL AND datetrans IS NOT NULL GROUP BY ALL)"""

PRICED_DAYS_CTE = f"""priced AS (
    SELECT * FROM minute_bars WHERE ticker IS NOT NULL AND {IS_VALID_DATE} AND closeprice > 0),
days AS (SELECT {_DAILY_AGGREGATES} FROM priced GROUP BY ALL)"""

BASKET_CTE = """basket AS (
    SELECT ticker, max(day_range) AS max_daily_range FROM days
    WHERE ticker IS NOT NULL AND day_range IS NOT NULL
    GROUP BY ticker ORDER BY max_daily_range DESC, ticker LIMIT 3)"""

SPLITS_CTE = f"""splits AS (
    SELECT ticker, datetrans AS ex_date, split_ratio
    FROM (SELECT *, ex_date AS datetrans FROM corporate_actions)
    WHERE {IS_VALID_DATE} AND split_ratio > 0
    QUALIFY row_number() OVER (
        PARTITION BY ticker, datetrans ORDER BY announced_at DESC, notice_id DESC) = 1)"""


def move(start: str, end: str) -> str:
    """Build a price change expression that treats differences within 1e-6 as zero."""
    return f"(CASE WHEN abs({end} - {start}) <= 1e-6 THEN 0 ELSE {end} - {start} END)"


def signal_expr(price: str, average: str) -> str:
    """Build a signal expression: ``entry`` above the average, ``exit`` below, null within 1e-6."""
    diff = f"{price} - {average}"
    return f"CASE WHEN {diff} > 1e-6 THEN 'entry' WHEN {diff} < -1e-6 THEN 'exit' END"


def daily_moving_average_expr(window_days: int) -> str:
    """Build an expression for the per-ticker moving average of ``price`` over ``days``."""
    return f"avg(price) OVER (PARTITION BY ticker ORDER BY datetrans ROWS {window_days - 1} PRECEDING)"


def price_changes_cte(daily_table: str = "days", keys: str = "ticker") -> str:
    """Build the ``changes`` CTE, self-joining to compare each key's first and last daily price."""
    return f"""ends AS (
    SELECT {keys}, min(datetrans) AS first_day, max(datetrans) AS last_day
    FROM {daily_table} GROUP BY ALL),
changes AS (
    SELECT *, {move("start_price", "end_price")} AS absolute_increase,
        absolute_increase / nullif(start_price, 0) * 100 AS pct_increase
    FROM ends
    NATURAL JOIN (SELECT {keys}, datetrans AS first_day, price AS start_price FROM {daily_table})
    NATURAL JOIN (SELECT {keys}, datetrans AS last_day, price AS end_price FROM {daily_table}))"""


def crossovers_cte(partition_by: str, order_by: str) -> str:
    """Build the ``crossings`` CTE: ``signals`` rows that reverse the previous non-null signal."""
    return f"""crossings AS (
    SELECT * FROM signals WHERE signal IS NOT NULL
    QUALIFY signal <> lag(signal) OVER (PARTITION BY {partition_by} ORDER BY {order_by}))"""


def daily_signals_cte(window_sizes=(10, 30)) -> str:
    """Build the ``signals`` and ``crossings`` CTEs over ``days`` for each window size."""
    moving_averages_sql = " UNION ALL ".join(
        f"SELECT *, {window} AS window_days, {daily_moving_average_expr(window)} AS ma FROM days"
        for window in window_sizes
    )
    return f"""signals AS (SELECT *, {signal_expr("price", "ma")} AS signal FROM ({moving_averages_sql})),
{crossovers_cte("ticker, window_days", "datetrans")}"""


def bar_signals_cte(
    condition: str = "ticker IS NOT NULL", bars_table: str = "minute_bars"
) -> str:
    """Build the ``signals`` and ``crossings`` CTEs for bars matching ``condition``.

    The ``place`` column is the bar's row number within its ticker-day.
    """
    return f"""placed AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, datetrans ORDER BY timetrans, transid, closeprice, volume) AS place
    FROM {bars_table} WHERE {condition}),
averaged AS (
    SELECT *, avg(closeprice) OVER frame AS ma, avg(volume) OVER frame AS ma_volume FROM placed
    WINDOW frame AS (PARTITION BY ticker, datetrans ORDER BY place ROWS 9 PRECEDING)),
signals AS (SELECT *, {signal_expr("closeprice", "ma")} AS signal FROM averaged),
{crossovers_cte("ticker, datetrans", "place")}"""


def parse_double_expr(field: str) -> str:
    """Build an expression that parses a string field as a finite double, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    parsed = f"try_cast(trim({field}) AS DOUBLE)"
    is_valid = f"regexp_full_match({field}, '{pattern}') AND isfinite({parsed})"
    return f"CASE WHEN {is_valid} THEN {parsed} END"


SPLIT_LINES_CTE = """split_lines AS (
    SELECT *, string_split(line, ',') AS fields FROM raw_lines WHERE trim(line, ' ') <> '')"""

BAR_FIELDS = ", ".join(
    (
        f"nullif(fields[{index}], '') AS {name}"
        if name in BAR_KEY
        else f"{parse_double_expr(f'fields[{index}]')} AS {name}"
    )
    for index, name in enumerate(BAR_COLUMNS, start=1)
)

RAW_BARS_CTE = (
    f"{SPLIT_LINES_CTE}, raw_bars AS (SELECT file_id, {BAR_FIELDS} FROM split_lines)"
)

LATEST_FILES_CTE = """newest_files AS (
    SELECT file_name, file_id FROM source_files
    QUALIFY row_number() OVER (
        PARTITION BY file_name ORDER BY modified_at DESC, file_id DESC) = 1)"""
