"""Incremental sync of a landing table from numbered deliveries or a plain folder."""

import hashlib
import logging
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, sha2, struct
from pyspark.sql.types import StringType, StructField, StructType

from minutebars.schemas import BARS_SCHEMA, LISTING_SCHEMA
from minutebars.sources import files
from minutebars.sources.mirror import Mirror
from minutebars.sources.stored import StoredTable
from minutebars.sources.text import delivery_folder_name, parse_bars, read_lines

logger = logging.getLogger(__name__)

# Maximum deliveries loaded and recorded per batch. Limits the size of the file name broadcast and
# the work lost if a sync is interrupted.
DELIVERIES_PER_STEP = 10_000

_SCHEMA = StructType(
    [
        StructField("name_hash", StringType()),
        LISTING_SCHEMA["file_name"],
        LISTING_SCHEMA["file_id"],
        *BARS_SCHEMA,
    ]
)


def name_hash(file_name: str) -> str:
    """Hash a file name into a partition value that is safe as a folder name."""
    return hashlib.sha256(file_name.encode()).hexdigest()


class Landing:
    """Stores the bars from the latest delivery of each file name and a ledger of synced deliveries.

    Each file name has its own partition, so a corrected file replaces only its own rows. A delivery
    is recorded in the ledger after its rows are written; if a sync is interrupted in between, the
    next one overwrites the same partition.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._bars = StoredTable(spark, f"{folder}/bars", _SCHEMA, "name_hash")
        self._ledger = StoredTable(spark, f"{folder}/ledger", LISTING_SCHEMA)
        self._marker = f"{folder}/_SYNCED"

    def bars(self) -> DataFrame:
        """Return the loaded bars with their source ``file_name`` and ``file_id``."""
        return self._bars.read().drop("name_hash")

    def bars_of(self, names: Sequence[str]) -> DataFrame:
        """Return the given files' bars with their ``file_name``, reading only those partitions."""
        return self._bars.read(list(map(name_hash, names))).drop("name_hash")

    def file_versions(self) -> DataFrame:
        """Return each loaded ``file_name`` with a ``version`` unique to its latest delivery."""
        latest_version = F.max(struct("modified_at", "file_id")).cast("string")
        return self.ledger().groupBy("file_name").agg(latest_version.alias("version"))

    def ledger(self) -> DataFrame:
        """Return the full history of synced deliveries."""
        return self._ledger.read()

    def version(self) -> str | None:
        """Return the completion token, which changes with the bars, or None until a sync finishes."""
        return files.read_marker(self._spark, self._marker) or None

    def sync(self, listing: DataFrame, source: str) -> int:
        """Load the listed deliveries newer than those already synced and return their count."""
        synced_count, has_more = 0, True
        while has_more:
            pending = self._due(listing).limit(DELIVERIES_PER_STEP).toArrow()
            if pending.num_rows:
                self._load(pending, source)
            synced_count += pending.num_rows
            has_more = pending.num_rows == DELIVERIES_PER_STEP
        if not self.version():
            files.write_marker(self._spark, self._marker, uuid.uuid4().hex)
        logger.info("synced %d deliveries from %s", synced_count, source)
        return synced_count

    def _due(self, listing: DataFrame) -> DataFrame:
        """Return the latest delivery of each file name, unless it is already synced."""
        deliveries = listing.select(
            *LISTING_SCHEMA.names, lit(False).alias("synced")
        ).unionByName(self.ledger().withColumn("synced", lit(True)))
        return (
            deliveries.groupBy("file_name")
            .agg(F.max(struct("modified_at", "file_id", "synced")).alias("newest"))
            .filter("NOT newest.synced")
            .select("newest.file_id", "file_name", "newest.modified_at")
            .withColumn("name_hash", sha2("file_name", 256))
        )

    def _load(self, pending: pa.Table, source: str) -> None:
        if self.version():
            files.write_marker(self._spark, self._marker, "")
        deliveries = self._spark.createDataFrame(
            pending, StructType([*LISTING_SCHEMA, _SCHEMA["name_hash"]])
        )
        folder_names = [
            delivery_folder_name(file_id) for file_id in pending["file_id"].to_pylist()
        ]
        bars = parse_bars(
            read_lines(self._spark, source, folder_names), keep=["file_id"]
        )
        bars_with_metadata = bars.join(broadcast(deliveries), "file_id")
        self._bars.overwrite(bars_with_metadata, pending["name_hash"].to_pylist())
        deliveries.drop("name_hash").coalesce(1).write.mode("append").parquet(
            self._ledger.path
        )


def sync_bars(spark: SparkSession, source: str, dest: str) -> Landing | Mirror:
    """Sync a plain folder, or one with a Parquet ``listing`` and the delivered ``files``."""
    if not files.exists(spark, f"{source}/listing"):
        mirror = Mirror(spark, dest)
        mirror.sync(source)
        return mirror
    landing = Landing(spark, dest)
    landing.sync(
        spark.read.schema(LISTING_SCHEMA).parquet(f"{source}/listing"),
        f"{source}/files",
    )
    return landing
