"""Incrementally import new and changed files from a synced folder into a working table."""

import logging

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import sha2
from pyspark.sql.types import StringType, StructField, StructType

from minutebars.errors import verify_row_count
from minutebars.functions.clock import Period, derive_partition_period
from minutebars.schemas import BARS_SCHEMA, TICKER_DAY_KEY
from minutebars.session import run_concurrently
from minutebars.sources import files
from minutebars.sources.catalog import register_external_table
from minutebars.sources.mirror import Mirror
from minutebars.sources.stored import StoredTable
from minutebars.sources.sync import Landing, name_hash

logger = logging.getLogger(__name__)

# Files imported and committed per batch. Bounds the file name list and the work lost on failure.
FILES_PER_STEP = 10_000

_SCHEMA = StructType(
    [
        *(StructField(name, StringType()) for name in ("name_hash", "month")),
        *BARS_SCHEMA,
    ]
)
_LEDGER_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("file_name", "version")]
)


class ImportedBars:
    """A table of typed bars with one partition per file name, plus a ledger of imported versions.

    Rows are sorted by month, ticker and day, so filters on those columns can skip row groups. A
    file version is added to the ledger only after its rows are written and the row count is
    verified. If an update is interrupted before that, the next one overwrites the same partition.
    Only the file list is shuffled.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._bars = StoredTable(spark, f"{folder}/bars", _SCHEMA, "name_hash")
        self._ledger = StoredTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def update(self, source: Landing | Mirror) -> int:
        """Import new and changed files from ``source`` and return the number imported."""
        imported_count, has_more = 0, True
        while has_more:
            pending_df = source.file_versions().join(
                self._ledger.read(), _LEDGER_SCHEMA.names, "left_anti"
            )
            batch = pending_df.limit(FILES_PER_STEP).toArrow()
            if batch.num_rows:
                self._import(source, batch)
            imported_count += batch.num_rows
            has_more = batch.num_rows == FILES_PER_STEP
        logger.info("imported %d files into %s", imported_count, self._bars.path)
        return imported_count

    def register(self, table: str) -> None:
        """Register the bars as an external table in the catalog."""
        folder = files.make_folder(self._spark, self._bars.path)
        register_external_table(
            self._spark, table, folder, _SCHEMA, partition="name_hash"
        )

    def _import(self, source: Landing | Mirror, batch: pa.Table) -> None:
        file_names = batch["file_name"].to_pylist()
        bars_df = source.bars_of(file_names)
        partitions = list(map(name_hash, file_names))
        derived_cols = {
            "name_hash": sha2("file_name", 256),
            "month": derive_partition_period(Period.MONTH),
        }
        sorted_df = bars_df.withColumns(derived_cols).sortWithinPartitions(
            *derived_cols, *TICKER_DAY_KEY
        )
        actions = [bars_df.count, lambda: self._bars.overwrite(sorted_df, partitions)]
        expected_count, _ = run_concurrently(self._spark, actions)
        verify_row_count(
            self._bars.path, expected_count, self._bars.read(partitions).count()
        )
        self._ledger.append(
            self._spark.createDataFrame(batch, _LEDGER_SCHEMA).coalesce(1)
        )
