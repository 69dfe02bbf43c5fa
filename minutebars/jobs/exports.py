"""Export bars and results as delimited text. Each export reads back and returns its output."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from minutebars.errors import verify_row_count
from minutebars.functions.filters import Tickers
from minutebars.functions.ordering import ascending, sort_and_limit
from minutebars.operators.daily import (
    DAY_WINDOWS,
    Windows,
    average_name,
    daily_moving_average,
    window_lengths,
)
from minutebars.operators.ranges import top_range_liquidity
from minutebars.operators.rankings import ticker_liquidity
from minutebars.schemas import BAR_COLUMNS, TICKER_DAY_KEY
from minutebars.session import run_concurrently
from minutebars.sources.delimited import (
    export_delimited,
    publish_result,
    write_delimited,
)
from minutebars.sources.scratch import materialize


def export_bars(bars: DataFrame, path: str, sep: str = ",") -> DataFrame:
    """Overwrite ``path`` with a full copy of the bars and verify the row count."""
    exported_df = export_delimited(bars.select(*BAR_COLUMNS), path, sep)
    verify_row_count(
        path, *run_concurrently(bars.sparkSession, [bars.count, exported_df.count])
    )
    return exported_df


def export_top_ranges(
    bars: DataFrame, tickers: Tickers, path: str, limit: int = 10
) -> DataFrame:
    """Overwrite ``path`` with a basket's top days by price range, in descending order.

    If no tickers are given, the basket defaults to the result of ``top_range_tickers``.
    """
    top_ranges = top_range_liquidity(bars, tickers, limit=limit)
    return export_delimited(
        top_ranges.select(*TICKER_DAY_KEY, "daily_tr", "avg_volume", "avg_close"), path
    )


def export_liquidity(bars: DataFrame, path: str, sep: str = ",") -> DataFrame:
    """Write the full liquidity ranking to a new folder. Existing output is never overwritten."""
    return write_delimited(ticker_liquidity(bars), path, sep)


def export_series(
    averages: DataFrame, window: int, path: str, limit: int | None = None
) -> DataFrame:
    """Overwrite ``path`` with one window's series from ``daily_moving_average``, sorted by date."""
    metric_cols = ["daily_avg_close", "daily_avg_volume", average_name(window)]
    series = averages.select(*TICKER_DAY_KEY, *metric_cols)
    return export_delimited(
        sort_and_limit(series, ascending("datetrans", "ticker"), limit), path
    )


def export_moving_average(
    bars: DataFrame,
    tickers: Tickers,
    path: str,
    window: int = 10,
    limit: int | None = None,
) -> DataFrame:
    """Overwrite ``path`` with daily prices, volumes and one moving average, sorted by date."""
    return export_series(
        daily_moving_average(bars, tickers, window), window, path, limit
    )


def get_series_path(root: str, window: int) -> str:
    """Return the path under ``root`` for the given window's series."""
    return f"{root}/ma{window}day"


def publish_moving_averages(
    bars: DataFrame,
    export_root: str,
    destinations: Mapping[str, str],
    windows: Windows = DAY_WINDOWS,
) -> DataFrame:
    """Export every ticker's series, one folder per window, and copy them to each named destination.

    The bars are scanned once for all windows. The job fails if a copy differs from its export.
    """
    averages = materialize(daily_moving_average(bars, window=windows), "daily-averages")

    def publish_window(window: int) -> DataFrame:
        exported_df = export_series(
            averages, window, get_series_path(export_root, window)
        )
        destination_paths = {
            name: get_series_path(root, window) for name, root in destinations.items()
        }
        return publish_result(
            exported_df, destination_paths, ascending("datetrans", "ticker")
        ).select(
            "destination",
            lit(window).alias("window_days"),
            *exported_df.columns[:-1],
            col(average_name(window)).alias("ma_close"),
        )

    publish_tasks = [
        partial(publish_window, window) for window in window_lengths(windows)
    ]
    published_dfs = run_concurrently(bars.sparkSession, publish_tasks)
    return reduce(DataFrame.unionByName, published_dfs)
