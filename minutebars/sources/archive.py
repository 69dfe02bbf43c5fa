"""Restore source files from archived raw lines for reingestion."""

from collections.abc import Iterator
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    timestamp_diff,
    url_decode,
    url_encode,
    when,
)

from minutebars.sources import files
from minutebars.sources.scratch import create_scratch_folder
from minutebars.sources.text import delivery_folder_name

_EMPTY_NAME_PLACEHOLDER = "~"


def restore_files(raw_lines: DataFrame) -> str:
    """Write lines as text partitioned by ``file_id`` to a new scratch folder and return its path.

    No shuffle is needed. A delivery spanning multiple input splits produces multiple part files,
    so no single task has to write an entire large delivery. This package's readers treat those
    parts as one logical file.
    """
    output_dir = create_scratch_folder(raw_lines.sparkSession, "files")
    sorted_lines = raw_lines.sortWithinPartitions("file_id", "line_id")
    sorted_lines.select("file_id", "line").write.mode("append").partitionBy(
        "file_id"
    ).text(output_dir)
    return output_dir


def deliver_by_day(
    listing: DataFrame, raw_lines: DataFrame, landing_dir: str
) -> Iterator[date]:
    """Replay listed deliveries into ``landing_dir`` by day, yielding each date once it is complete.

    A delivery with no lines produces an empty file. Lines from unlisted files are skipped.
    """
    spark = listing.sparkSession
    files.make_folder(spark, landing_dir)
    staging_dir = restore_files(raw_lines)
    schedule = listing.orderBy("modified_at").select(
        col("modified_at").cast("date"), "file_id"
    )
    for day, deliveries in groupby(
        schedule.toLocalIterator(), key=lambda delivery: delivery[0]
    ):
        for dir_name in (
            delivery_folder_name(delivery.file_id) for delivery in deliveries
        ):
            if files.exists(spark, f"{staging_dir}/{dir_name}"):
                files.move(
                    spark, f"{staging_dir}/{dir_name}", f"{landing_dir}/{dir_name}"
                )
            else:
                files.make_empty_file(spark, f"{landing_dir}/{dir_name}/part-00000.txt")
        yield day


def encode_file_name(name: Column) -> Column:
    """URL-encode a file name, including a leading ``.`` or ``_`` that would hide it from Spark."""
    encoded = regexp_replace(
        regexp_replace(url_encode(name), r"^\.", "%2E"), "^_", "%5F"
    )
    return when(name == "", _EMPTY_NAME_PLACEHOLDER).otherwise(encoded)


def decode_file_name(name: Column) -> Column:
    """Decode a file name produced by ``encode_file_name``."""
    return when(name == _EMPTY_NAME_PLACEHOLDER, "").otherwise(url_decode(name))


def overwrite_by_day(
    listing: DataFrame, raw_lines: DataFrame
) -> Iterator[tuple[date, str]]:
    """Replay deliveries into a new flat folder, yielding the date and folder path after each day.

    Each delivery overwrites any file with the same name and sets its modification time to
    ``modified_at``.
    """
    spark = listing.sparkSession
    landing_dir = create_scratch_folder(spark, "plain-source")
    staging_dir = restore_files(raw_lines.repartition("file_id"))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    schedule = listing.orderBy("modified_at", "file_id").select(
        col("modified_at").cast("date"),
        "file_id",
        encode_file_name(col("file_name")),
        timestamp_diff("MILLISECOND", epoch, "modified_at"),
    )
    for day, deliveries in groupby(
        schedule.toLocalIterator(), key=lambda delivery: delivery[0]
    ):
        for _, file_id, file_name, modified_at_ms in deliveries:
            partition_dir = f"{staging_dir}/{delivery_folder_name(file_id)}"
            if not files.exists(spark, partition_dir):
                files.make_empty_file(spark, f"{partition_dir}/part-00000.txt")
            (part_file,) = files.entries(spark, partition_dir)
            files.replace_file(
                spark, f"{partition_dir}/{part_file}", f"{landing_dir}/{file_name}"
            )
            files.set_modification_time(
                spark, f"{landing_dir}/{file_name}", modified_at_ms
            )
        yield day, landing_dir


def restore_source(listing: DataFrame, raw_lines: DataFrame) -> str:
    """Build a complete source folder for ``sync_bars`` in scratch space and return its path."""
    source_dir = create_scratch_folder(listing.sparkSession, "source")
    listing.write.parquet(f"{source_dir}/listing")
    for _ in deliver_by_day(listing, raw_lines, f"{source_dir}/files"):
        pass
    return source_dir
