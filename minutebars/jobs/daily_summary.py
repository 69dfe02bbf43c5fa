"""Incrementally maintained daily summary table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, bool_or, lit
from pyspark.sql.types import StructType

from minutebars.functions.clock import Period, derive_partition_period
from minutebars.operators.corrections import has_bar_key
from minutebars.operators.skew import join_skewed
from minutebars.operators.summaries import trailing_days_window, stored_days
from minutebars.schemas import TICKER_DAY_KEY
from minutebars.sources.scratch import materialize
from minutebars.sources.stored import StoredTable, repartition_for_write

_MA_WINDOW_DAYS = 10
_METRIC_COLUMNS = ["bars", "daily_range", "avg_close", "avg_volume"]
_SCHEMA = """ticker string, datetrans string, bars long, daily_range double, avg_close double,
    avg_volume double, ma_10day_close double, month string"""


def _aggregate_daily(bars: DataFrame) -> DataFrame:
    return stored_days(bars).select(*TICKER_DAY_KEY, *_METRIC_COLUMNS)


def _build_derived_columns() -> dict[str, Column]:
    return {
        "ma_10day_close": avg("avg_close").over(trailing_days_window(_MA_WINDOW_DAYS)),
        "month": derive_partition_period(Period.MONTH),
    }


class DailySummary:
    """Bar count, range, means and 10-day moving average per ticker-day, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, StructType.fromDDL(_SCHEMA), "month")

    def read(self) -> DataFrame:
        """Read the summary without its partition column."""
        return self._table.read().drop("month")

    def build(self, bars: DataFrame) -> None:
        """Rebuild the summary from ``bars``, overwriting any existing data."""
        self._table.reset(
            repartition_for_write(
                _aggregate_daily(bars).withColumns(_build_derived_columns()), "month"
            )
        )

    def update(self, merged_bars: DataFrame, feed: DataFrame) -> DataFrame:
        """Update the summary for a feed batch that has already been applied to ``merged_bars``.

        Only the ticker-days affected by the batch are re-aggregated, so bars for other days can be
        omitted. Upserts and returns those rows, along with the later days whose moving average
        window includes them.
        """
        affected_keys = materialize(
            feed.filter(has_bar_key()).select(*TICKER_DAY_KEY).distinct(),
            "touched-days",
        )
        recomputed_df = _aggregate_daily(
            join_skewed(merged_bars, affected_keys, TICKER_DAY_KEY, "left_semi")
        )
        existing_df = (
            self._table.read()
            .select(*recomputed_df.columns)
            .join(affected_keys.select("ticker"), "ticker", "left_semi")
            .join(affected_keys, TICKER_DAY_KEY, "left_anti")
        )
        updates_df = (
            recomputed_df.withColumn("is_fresh", lit(True))
            .unionByName(existing_df.withColumn("is_fresh", lit(False)))
            .withColumns(
                {
                    **_build_derived_columns(),
                    "is_fresh": bool_or("is_fresh").over(
                        trailing_days_window(_MA_WINDOW_DAYS)
                    ),
                }
            )
            .filter("is_fresh")
            .drop("is_fresh")
        )
        updates_df = materialize(updates_df, "changed-days")
        self._table.upsert(
            updates_df, TICKER_DAY_KEY, self._table.partitions_of(updates_df)
        )
        return updates_df.drop("month")
