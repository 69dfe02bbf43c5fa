"""Sort orders and top-k selection. Nulls sort last in either direction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from minutebars.functions.filters import Tickers


def ascending(*names: str) -> list[Column]:
    """Return an ascending sort expression for each column."""
    return [asc_nulls_last(name) for name in names]


def greatest_first(measure: str, *ties: str) -> list[Column]:
    """Return sort expressions for ``measure`` descending, with ``ties`` as ascending tiebreakers."""
    return [desc_nulls_last(measure), *ascending(*ties)]


def sort_and_limit(
    df: DataFrame, order_by: Sequence[Column], limit: int | None
) -> DataFrame:
    """Sort by ``order_by`` and apply an optional row limit."""
    sorted_df = df.orderBy(*order_by)
    return sorted_df if limit is None else sorted_df.limit(limit)


def sort_time_series(
    df: DataFrame, order_by: Sequence[str], tickers: Tickers, limit: int | None = None
) -> DataFrame:
    """Sort a time series by ``order_by`` and optionally keep only the earliest ``limit`` rows.

    With no ticker filter and no limit, the global sort is skipped because the result is intended
    for storage or downstream processing.
    """
    if tickers is None and limit is None:
        return df
    return sort_and_limit(df, ascending(*order_by), limit)


def rank_top_n(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their row number in ``position``.

    The limit is applied first, so the single-partition window only processes those rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return sort_and_limit(df, order_by, limit).withColumn("position", row_number)


def rank_top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group with their row number in ``position``.

    Spark also applies the limit before the shuffle, so even a large group shuffles few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("position", row_number).filter(col("position") <= limit)
