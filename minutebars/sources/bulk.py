"""Bulk-load bars into the Parquet working table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from minutebars.errors import verify_row_count
from minutebars.functions.clock import Period, derive_partition_period
from minutebars.schemas import BARS_SCHEMA, TICKER_DAY_KEY
from minutebars.session import run_concurrently
from minutebars.sources.catalog import register_external_table
from minutebars.sources.stored import StoredTable, repartition_for_write
from minutebars.sources.text import read_bars

_SCHEMA = StructType([StructField("month", StringType()), *BARS_SCHEMA])


def register_working_table(spark: SparkSession, table_name: str, path: str) -> None:
    """Register the working table at ``path`` as an external table in the catalog."""
    register_external_table(spark, table_name, path, _SCHEMA, partition="month")


def write_bars(bars: DataFrame, dest: str) -> DataFrame:
    """Overwrite the working table at ``dest``, verify the row count and return the stored bars.

    The table is partitioned by ``month`` and sorted by ticker and date to enable partition pruning
    and data skipping. Bars without a valid date go to the ``unknown`` partition.
    """
    table = StoredTable(bars.sparkSession, dest, _SCHEMA, "month")
    partitioned_bars = repartition_for_write(
        bars.withColumn("month", derive_partition_period(Period.MONTH)),
        "month",
        *TICKER_DAY_KEY
    )
    expected_count, _ = run_concurrently(
        table.spark, [bars.count, lambda: table.reset(partitioned_bars)]
    )
    stored_bars = table.read()
    verify_row_count(dest, expected_count, stored_bars.count())
    return stored_bars


def import_bars(spark: SparkSession, src: str, dest: str, sep: str = ",") -> DataFrame:
    """Load all raw files under ``src`` into the working table at ``dest``, keeping invalid rows."""
    return write_bars(read_bars(spark, src, sep), dest)
