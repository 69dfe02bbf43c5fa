"""Filter predicates for selecting the bars used in an analysis."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from minutebars.functions.clock import UNKNOWN_PERIOD, is_valid_date, is_valid_time

# A single symbol, a sequence of symbols, or None for all tickers.
Tickers = str | Sequence[str] | None


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def matches_tickers(tickers: Tickers = None) -> Column:
    """Return whether a row's ticker is in ``tickers``. ``None`` matches any non-null ticker."""
    if tickers is None:
        return col("ticker").isNotNull()
    return col("ticker").isin([tickers] if isinstance(tickers, str) else list(tickers))


def all_not_null(*names: str) -> Column:
    """Return whether all the given columns are non-null."""
    return all_of(col(name).isNotNull() for name in names)


def all_positive(*names: str) -> Column:
    """Return whether all the given columns are greater than zero."""
    return all_of(col(name) > 0 for name in names)


def has_ticker_and_valid_date(tickers: Tickers = None) -> Column:
    """Return whether a row has a matching ticker and a valid date."""
    return matches_tickers(tickers) & is_valid_date()


def has_ticker_and_valid_datetime(tickers: Tickers = None) -> Column:
    """Return whether a row has a matching ticker, a valid date and a valid time."""
    return has_ticker_and_valid_date(tickers) & is_valid_time()


def prune_month_partitions(
    bars: DataFrame, start_date: str, end_date: str
) -> DataFrame:
    """Prune month partitions that do not overlap ``start_date`` through ``end_date``.

    Spark cannot infer this from a filter on ``datetrans``. Malformed dates may sort into any range,
    so their partition is always read. Bars without a ``month`` column are returned unchanged.
    """
    if "month" not in bars.columns:
        return bars
    month = col("month").cast("string")
    return bars.filter(
        month.between(start_date[:6], end_date[:6]) | (month == UNKNOWN_PERIOD)
    )
