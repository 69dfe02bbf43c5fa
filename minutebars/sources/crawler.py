"""Crawl a folder of headerless files into the catalog and refresh it as new files arrive."""

import logging
from collections.abc import Sequence
from datetime import date
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size, struct
from pyspark.sql.types import StructType

from minutebars.schemas import BAR_COLUMNS
from minutebars.sources import files
from minutebars.sources.catalog import (
    raw_column_names,
    register_bars,
    register_raw_table,
)
from minutebars.sources.stored import StoredTable
from minutebars.sources.text import read_lines, with_fields

logger = logging.getLogger(__name__)

# Maximum number of new files passed to Spark's reader per batch.
FILES_PER_STEP = 10_000

_CRAWL_LOG_SCHEMA = """crawl int, crawl_day date, new_files long, new_width int, table_columns int,
    added_columns int, vanished_columns int, table_rows long, last_column_filled long"""
_CRAWLED_FILES_SCHEMA = "name string, crawl string"


def crawl(spark: SparkSession, folder: str, only: Sequence[str] | None = None) -> int:
    """Return the maximum file width in a folder, optionally limited to the entries in ``only``.

    A file's width is the most common field count among its lines.
    """
    file_key = coalesce(col("file_id").cast("string"), "file_path").alias("file")
    lines_df = with_fields(read_lines(spark, folder, only))
    width_counts_df = lines_df.groupBy(file_key, size("fields").alias("width")).count()
    most_common_width = F.max(struct("count", "width"))["width"].alias("width")
    return (
        width_counts_df.groupBy("file")
        .agg(most_common_width)
        .agg(F.max("width"))
        .first()[0]
        or 0
    )


def crawl_and_register_bars(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Crawl a folder and register it as typed bars. Warn if it does not have nine columns."""
    raw_columns = raw_column_names(0, crawl(spark, folder))
    if len(raw_columns) < len(BAR_COLUMNS):
        logger.warning(
            "%s has no column for %s", folder, BAR_COLUMNS[len(raw_columns) :]
        )
    elif len(raw_columns) > len(BAR_COLUMNS):
        logger.warning(
            "leaving out the extra columns %s of %s",
            raw_columns[len(BAR_COLUMNS) :],
            folder,
        )
    return register_bars(spark, table, folder, found=raw_columns)


class Crawler:
    """Incremental crawler that evolves a table's schema to fit the widest file seen in a folder.

    All columns are strings, named ``col0`` onwards. Each folder entry (a file or a subfolder of
    part files) is crawled once. Under ``log_path``, ``files`` has one row per entry and ``crawls``
    has one row per crawl. Writing the ``crawls`` row commits the crawl.
    """

    def __init__(self, spark: SparkSession, table: str, folder: str, log_path: str):
        self._spark = spark
        self._table = table
        self._folder = folder
        self._crawls = StoredTable(
            spark, f"{log_path}/crawls", StructType.fromDDL(_CRAWL_LOG_SCHEMA)
        )
        self._files = StoredTable(
            spark,
            f"{log_path}/files",
            StructType.fromDDL(_CRAWLED_FILES_SCHEMA),
            "crawl",
        )

    def history(self) -> DataFrame:
        """Return one row per crawl that found new files."""
        return self._crawls.read().drop("crawl")

    def refresh(self, crawl_day: date) -> bool:
        """Add new files and columns to the table, and return whether any new files were found.

        Columns missing from the new files are logged and retained.
        """
        history_aggs = count("*"), coalesce(F.max("table_columns"), lit(0))
        crawl_id, previous_width = self._crawls.read().agg(*history_aggs).first()
        entry_names = pa.array(files.entries(self._spark, self._folder), pa.string())
        crawled_df = self._files.read(list(map(str, range(crawl_id))))
        new_files_df = self._spark.createDataFrame(
            pa.table({"name": entry_names})
        ).join(crawled_df, "name", "anti")

        new_file_count = new_width = 0
        for batch in batched(
            new_files_df.coalesce(1).toLocalIterator(), FILES_PER_STEP
        ):
            new_file_count += len(batch)
            new_width = max(
                new_width, crawl(self._spark, self._folder, [row.name for row in batch])
            )
        table_width = max(previous_width, new_width)
        if table_width:
            register_raw_table(self._spark, self._table, self._folder, table_width)
        if not new_file_count:
            return False

        if new_width < table_width:
            logger.warning(
                "new files of %s lack %s",
                self._table,
                raw_column_names(new_width, table_width),
            )
        self._files.overwrite(
            new_files_df.withColumn("crawl", lit(str(crawl_id))), [str(crawl_id)]
        )
        schema_changes = table_width - previous_width, table_width - new_width
        self._record(
            crawl_id,
            crawl_day,
            new_file_count,
            new_width,
            table_width,
            *schema_changes,
            *self._count(table_width),
        )
        return True

    def _count(self, columns: int) -> tuple[int, int]:
        """Return the table's row count and the non-null count of its last column."""
        if not columns:
            return 0, 0
        df = self._spark.table(self._table)
        return tuple(df.agg(count("*"), count(df.columns[-1])).first())

    def _record(self, *values) -> None:
        log_entry = pa.table(
            [[value] for value in values], names=self._crawls.schema.names
        )
        self._crawls.append(self._spark.createDataFrame(log_entry, self._crawls.schema))


def refresh_bars(
    spark: SparkSession, table: str, folder: str, log_path: str
) -> DataFrame:
    """Run an incremental crawl logged under today's date and return the crawl history."""
    crawler = Crawler(spark, table, folder, log_path)
    crawler.refresh(date.today())
    return crawler.history()
