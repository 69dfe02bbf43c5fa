"""Schemas for the market data tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BAR_KEY = ["transid", "ticker", "datetrans", "timetrans"]
PRICE_COLUMNS = ["openprice", "highprice", "lowprice", "closeprice"]
NUMERIC_COLUMNS = [*PRICE_COLUMNS, "volume"]
BAR_COLUMNS = [*BAR_KEY, *NUMERIC_COLUMNS]
TICKER_DAY_KEY = ["ticker", "datetrans"]


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


BARS_SCHEMA = StructType(
    _make_fields(StringType(), *BAR_KEY) + _make_fields(DoubleType(), *NUMERIC_COLUMNS)
)

FEED_SCHEMA = StructType(
    _make_fields(LongType(), "message_id")
    + _make_fields(TimestampNTZType(), "sent_at")
    + BARS_SCHEMA.fields
)

FILLS_SCHEMA = StructType(
    _make_fields(LongType(), "fill_id", "order_id", "account_id")
    + _make_fields(StringType(), "ticker", "datetrans", "timetrans", "side")
    + _make_fields(LongType(), "quantity")
    + _make_fields(DoubleType(), "target_price", "actual_price")
)

BASKETS_SCHEMA = StructType(
    _make_fields(LongType(), "basket_id", "account_id")
    + _make_fields(StringType(), "title")
    + _make_fields(ArrayType(StringType()), "tickers")
)

CALENDAR_SCHEMA = StructType(
    _make_fields(StringType(), "datetrans", "first_minute", "last_minute")
)

CORPORATE_ACTIONS_SCHEMA = StructType(
    _make_fields(LongType(), "notice_id")
    + _make_fields(TimestampNTZType(), "announced_at")
    + _make_fields(StringType(), "ticker", "ex_date")
    + _make_fields(DoubleType(), "split_ratio")
)

RAW_LINES_SCHEMA = StructType(
    _make_fields(LongType(), "line_id", "file_id") + _make_fields(StringType(), "line")
)

LISTING_SCHEMA = StructType(
    _make_fields(LongType(), "file_id")
    + _make_fields(StringType(), "file_name")
    + _make_fields(TimestampNTZType(), "modified_at")
)
