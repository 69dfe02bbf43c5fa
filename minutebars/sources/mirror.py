"""Mirror a plain folder whose files may be overwritten in place.

A sync copies new and changed files to a hidden staging folder in each target, diffs them against
the files they will replace, and logs the result. Only then are they renamed into place. A marker
file tracks progress, so an interrupted sync is resumed or rerun without being counted twice.
"""

import json
import logging
import shutil
import uuid
from collections.abc import Iterator, Sequence
from datetime import date

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, struct, when
from pyspark.sql.types import StructType

from minutebars.errors import VerificationError
from minutebars.functions import lines as line_format
from minutebars.sources import files
from minutebars.sources.catalog import register_bars
from minutebars.sources.scratch import materialize, scratch_scope
from minutebars.sources.stored import StoredTable
from minutebars.sources.text import parse_bars, read_bars, read_lines

logger = logging.getLogger(__name__)

_STAGING_DIR = "_sync/incoming"
_COPY_BUFFER_BYTES = 8 << 20
_SYNC_LOG_SCHEMA = """sync_day date, file_name string, action string, file_size long, bars long,
    added_bars long, removed_bars long, source_size long, source_time long, sync string"""


def _copy_files(
    file_names_df: DataFrame, file_count: int, source: str, targets: Sequence[str]
) -> DataFrame:
    """Stream each ``file_name`` byte for byte to all targets, and return its ``copy_size``."""
    spark = file_names_df.sparkSession
    folder_uris = [files.to_uri(spark, folder) for folder in (source, *targets)]

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_folder), *target_locations = map(
            FileSystem.from_uri, folder_uris
        )
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            for target_fs, target_folder in target_locations:
                # Use a unique temp file per attempt so a retry cannot conflict with a lost task.
                temp_path = f"{target_folder}/.{uuid.uuid4().hex}"
                target_path = f"{target_folder}/{name}"
                with (
                    source_fs.open_input_stream(
                        f"{source_folder}/{name}", None
                    ) as reader,
                    target_fs.open_output_stream(temp_path, None) as writer,
                ):
                    shutil.copyfileobj(reader, writer, _COPY_BUFFER_BYTES)
                target_fs.move(temp_path, target_path)
                size = target_fs.get_file_info(target_path).size
                yield pa.record_batch({"file_name": [name], "copy_size": [size]})

    num_partitions = min(file_count, 4 * spark.sparkContext.defaultParallelism)
    copied_df = file_names_df.repartition(num_partitions).mapInArrow(
        copy_partition, "file_name string, copy_size long"
    )
    return materialize(copied_df.distinct(), "copies")


def _count_line_changes(new_df: DataFrame, old_df: DataFrame | None) -> DataFrame:
    """Count each file's total (``new_bars``) and added (``gained``) bars, including duplicates."""
    tagged_df = new_df.withColumn("side", lit(1))
    if old_df is not None:
        tagged_df = tagged_df.unionByName(old_df.withColumn("side", lit(-1)))
    return (
        tagged_df.filter(f"NOT {line_format.is_blank('line')}")
        .groupBy("file_name", "line")
        .agg(count_if(col("side") == 1).alias("copies"), F.sum("side").alias("gain"))
        .groupBy("file_name")
        .agg(
            F.sum("copies").alias("new_bars"),
            F.sum(greatest("gain", lit(0))).alias("gained"),
        )
    )


class Mirror:
    """A folder replicated to one or more targets. The first also stores the log, under ``_sync``.

    Executors copy files with PyArrow, so it must be able to open the source and all targets.
    """

    def __init__(self, spark: SparkSession, *targets: str):
        self._spark, self._targets = spark, targets
        self._log = StoredTable(
            spark,
            f"{targets[0]}/_sync/log",
            StructType.fromDDL(_SYNC_LOG_SCHEMA),
            "sync",
        )
        self._progress_note = f"{targets[0]}/_sync/progress"
        self._marker = f"{targets[0]}/_SYNCED"

    def bars(self) -> DataFrame:
        """Read the bars from the first target."""
        return read_bars(self._spark, self._targets[0])

    def bars_of(self, file_names: Sequence[str]) -> DataFrame:
        """Read bars with their ``file_name``, opening only the given files."""
        return parse_bars(
            read_lines(self._spark, self._targets[0], file_names), keep=["file_name"]
        )

    def file_versions(self) -> DataFrame:
        """Return each copied ``file_name`` with a ``version`` unique to its latest revision."""
        copies_by_file = (
            self._logged().filter("action IN ('new', 'changed')").groupBy("file_name")
        )
        latest_version = F.max(
            struct(col("sync").cast("long"), "source_size", "source_time")
        )
        return copies_by_file.agg(latest_version.cast("string").alias("version"))

    def ledger(self) -> DataFrame:
        """Return the ``action``, size and total, added and removed bar counts per sync and file.

        The action is ``new``, ``changed`` (size or modification time differs), ``unchanged``, or
        ``missing`` (no longer in the source). Copies of missing files are retained.
        """
        return self._logged().drop("source_size", "source_time", "sync")

    def version(self) -> str | None:
        """Return the data version from the completion marker, or None until a sync completes."""
        return files.read_marker(self._spark, self._marker) or None

    def sync(
        self, source: str, table: str | None = None, sync_day: date | None = None
    ) -> int:
        """Copy new and changed files and return the number copied.

        The sync is logged under ``sync_day``, which defaults to today. If ``table`` is given, it
        is then re-registered over the first target.
        """
        listing_df = files.listing(self._spark, source)
        progress = self._place(self._progress())
        with scratch_scope():
            copied_count = self._stage(
                source, listing_df, progress["logged"], sync_day or date.today()
            )
        version = uuid.uuid4().hex if copied_count else progress["version"]
        progress = {
            "logged": progress["logged"] + 1,
            "placed": not copied_count,
            "version": version,
        }
        files.write_marker(self._spark, self._progress_note, json.dumps(progress))
        self._place(progress)
        if table:
            register_bars(self._spark, table, self._targets[0])
        files.write_marker(self._spark, self._marker, version)
        logger.info("copied %d files from %s", copied_count, source)
        return copied_count

    def _logged(self) -> DataFrame:
        return self._log.read(
            [str(sync_id) for sync_id in range(1, self._progress()["logged"] + 1)]
        )

    def _progress(self) -> dict:
        progress_json = files.read_marker(self._spark, self._progress_note)
        return (
            json.loads(progress_json)
            if progress_json
            else {"logged": 0, "placed": True, "version": "empty"}
        )

    def _stage(
        self, source: str, listing_df: DataFrame, last_sync_id: int, sync_day: date
    ) -> int:
        """Stage files added or changed since the last sync, and write this sync's log partition."""
        is_unchanged = (col("size") == col("source_size")) & (
            col("time") == col("source_time")
        )
        action = (
            when(col("size").isNull(), "missing")
            .when(col("source_size").isNull(), "new")
            .when(is_unchanged, "unchanged")
            .otherwise("changed")
        )
        files_df = listing_df.join(
            self._log.read([str(last_sync_id)]), "file_name", "full"
        )
        files_df = materialize(files_df.withColumn("action", action), "listing")
        needs_copy = col("action").isin("new", "changed")
        log_df = files_df.filter(~needs_copy).withColumns(
            {"added_bars": lit(0), "removed_bars": lit(0)}
        )
        pending_count = files_df.filter(needs_copy).count()
        if pending_count:
            files.write_marker(self._spark, self._marker, "")
            log_df = log_df.unionByName(
                self._copy(source, files_df.filter(needs_copy), pending_count)
            )
        metadata_cols = {
            "source_size": coalesce("size", "source_size"),
            "source_time": coalesce("time", "source_time"),
            "sync_day": lit(sync_day),
            "sync": lit(str(last_sync_id + 1)),
        }
        self._log.overwrite(
            log_df.withColumns(metadata_cols).to(self._log.schema),
            [str(last_sync_id + 1)],
        )
        return pending_count

    def _copy(self, source: str, pending_df: DataFrame, file_count: int) -> DataFrame:
        """Copy pending files to staging and return their rows with updated sizes and bar counts."""
        spark = self._spark
        primary_target = self._targets[0]
        staging_folders = [
            files.make_folder(spark, f"{target}/{_STAGING_DIR}")
            for target in self._targets
        ]
        sizes_df = _copy_files(
            pending_df.select("file_name"), file_count, source, staging_folders
        )
        copied_df = pending_df.join(sizes_df, "file_name")
        if size_mismatch := copied_df.filter(col("copy_size") != col("size")).first():
            raise VerificationError(
                f"{size_mismatch.file_name} changed while it was being copied"
            )

        changed_files = [
            row.file_name for row in pending_df.filter("action = 'changed'").collect()
        ]
        old_df = (
            read_lines(spark, primary_target, changed_files) if changed_files else None
        )
        changes_df = _count_line_changes(read_lines(spark, staging_folders[0]), old_df)
        metric_cols = {
            "file_size": col("copy_size"),
            "bars": col("new_bars"),
            "added_bars": col("gained"),
            "removed_bars": col("bars") + col("gained") - col("new_bars"),
        }
        stats_df = copied_df.join(changes_df, "file_name", "left")
        stats_df = stats_df.fillna(0, ["bars", "new_bars", "gained"])
        return stats_df.withColumns(metric_cols).select(*pending_df.columns)

    def _place(self, progress: dict) -> dict:
        """Rename the last logged sync's staged files into place, if not already done."""
        if not progress["placed"]:
            pending_df = self._log.read([str(progress["logged"])]).filter(
                "action IN ('new', 'changed')"
            )
            for (name,) in pending_df.select("file_name").toLocalIterator():
                for target in self._targets:
                    staged_path = f"{target}/{_STAGING_DIR}/{name}"
                    if files.exists(self._spark, staged_path):
                        files.replace_file(self._spark, staged_path, f"{target}/{name}")
            progress = progress | {"placed": True}
            files.write_marker(self._spark, self._progress_note, json.dumps(progress))
        return progress
