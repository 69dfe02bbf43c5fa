"""Restartable pipeline that ingests source files and publishes chart data."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from minutebars.functions.filters import all_not_null
from minutebars.functions.measures import moving_average_signal
from minutebars.functions.ordering import ascending
from minutebars.operators.daily import DAY_WINDOWS, average_name, daily_moving_average
from minutebars.operators.ranges import top_range_tickers
from minutebars.schemas import TICKER_DAY_KEY
from minutebars.sources import files
from minutebars.sources.catalog import open_table
from minutebars.sources.delimited import (
    export_delimited,
    publish_result,
    read_delimited,
)
from minutebars.sources.imported import ImportedBars
from minutebars.sources.scratch import ScratchFolder
from minutebars.sources.sync import sync_bars

logger = logging.getLogger(__name__)

DEFAULT_TABLE = "market.minute_bars"

_CHART_SCHEMA = """ticker string, datetrans string, daily_avg_close double, ma_10day_close double,
    ma_30day_close double, signal_10 string, signal_30 string"""


def chart_rows(bars: DataFrame) -> DataFrame:
    """Return daily prices, moving averages and signals for the top tickers by trading range."""
    top_tickers = [
        row.ticker
        for row in top_range_tickers(bars.filter(all_not_null("datetrans"))).collect()
    ]
    signals = {
        f"signal_{window}": moving_average_signal(
            col("daily_avg_close"), col(average_name(window))
        )
        for window in DAY_WINDOWS
    }
    return (
        daily_moving_average(bars, top_tickers)
        .drop("daily_avg_volume")
        .withColumns(signals)
    )


def _read_chart(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, StructType.fromDDL(_CHART_SCHEMA))


def read_published_charts(spark: SparkSession, publish: str) -> DataFrame:
    """Read chart data from the latest complete release in the ``publish`` directory."""
    latest_version = files.read_marker(spark, f"{publish}/LATEST")
    if not latest_version:
        raise FileNotFoundError(f"nothing has been published in {publish}")
    return _read_chart(spark, f"{publish}/{latest_version}/charts")


def _publish_release(
    spark: SparkSession, results_path: str, publish: str, version: str
) -> None:
    """Write and verify the charts and backup in a hidden staging directory, then rename it."""
    if files.exists(spark, f"{publish}/{version}"):
        return
    staging_dir = ScratchFolder(spark, f"{publish}/.draft")
    try:
        output_paths = {
            name: f"{staging_dir.path}/{name}" for name in ("charts", "backup")
        }
        publish_result(
            _read_chart(spark, results_path), output_paths, ascending(*TICKER_DAY_KEY)
        )
    except Exception:
        staging_dir.remove()
        raise
    files.move(spark, staging_dir.path, f"{publish}/{version}")


def run(
    spark: SparkSession,
    source: str,
    work: str,
    publish: str,
    table: str = DEFAULT_TABLE,
) -> DataFrame:
    """Sync, import, register and analyze the bars, then publish and return the chart data.

    Each stage records the landing data version it processed in a marker file, so a restart skips
    it unless new files have arrived. Only new files are imported. A release appears in its own
    directory only after its charts and backup are verified, and ``LATEST`` is then updated to point
    to it. If a run fails, the previous release remains current.
    """
    landing = sync_bars(spark, source, f"{work}/landing")
    version = landing.version()
    imported_bars = ImportedBars(spark, f"{work}/imported")
    results_path = f"{work}/charts"

    def run_stage(name: str, marker_path: str, action: Callable[[], object]) -> None:
        if files.read_marker(spark, marker_path) == version:
            logger.info("skipping %s, which is up to date", name)
            return
        action()
        files.write_marker(spark, marker_path, version)

    def export_chart_data() -> None:
        export_delimited(chart_rows(open_table(spark, table)), results_path)

    run_stage("import", f"{work}/imported/_DONE", lambda: imported_bars.update(landing))
    imported_bars.register(table)
    run_stage("analysis", f"{work}/_ANALYZED", export_chart_data)
    run_stage(
        "publishing",
        f"{publish}/LATEST",
        lambda: _publish_release(spark, results_path, publish, version),
    )
    return read_published_charts(spark, publish)
