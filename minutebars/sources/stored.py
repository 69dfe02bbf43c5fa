"""Plain Parquet tables whose partitions can be replaced safely."""

import json
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from minutebars.sources import files
from minutebars.sources.scratch import ScratchFolder

logger = logging.getLogger(__name__)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def repartition_for_write(
    df: DataFrame, partition_column: str, *sort_by: str
) -> DataFrame:
    """Rebalance and sort rows so that each partition is written as a few evenly sized files.

    A large partition is spread over many tasks. Sorting lets readers skip row groups.
    """
    return df.hint("rebalance", partition_column).sortWithinPartitions(
        partition_column, *sort_by
    )


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table that supports one writer at a time.

    ``partition`` may name a string column of ``schema`` whose values are safe as folder names.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str | None = None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without scanning the rest.

        Returns an empty DataFrame if the table was never written. While a rewrite is pending, the
        partitions it replaces are read from its staged data.
        """
        pending = self._pending()
        if pending is None:
            return self._stored(partitions)
        df = self._staged(pending)
        if pending["partitions"] is not None:
            df = df.unionByName(
                self._stored({*self.partitions()} - {*pending["partitions"]})
            )
        return (
            df
            if partitions is None
            else df.filter(col(self.partition).isin([*partitions]))
        )

    def partitions(self) -> list[str]:
        """Return the sorted values of all partitions ever written."""
        names = (
            files.entries(self.spark, self.path)
            if files.exists(self.spark, self.path)
            else []
        )
        return [name.removeprefix(f"{self.partition}=") for name in names]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return df.agg(collect_set(self.partition)).first()[0]

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing data."""
        writer = df.select(*self.schema.names).write.mode("append")
        writer.partitionBy(*self._partition_columns).parquet(self.path)

    def overwrite(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the table or the given partitions. ``df`` must not read from this table."""
        df = df.select(*self.schema.names)
        if partitions is None:
            self._save(df, self.path, self._partition_columns, "static")
            return

        observation = Observation()
        df = df.observe(observation, collect_set(self.partition).alias("partitions"))
        self._save(df, self.path, self._partition_columns, "dynamic")
        # Dynamic overwrite skips partitions that receive no rows, so clear those explicitly.
        for value in ({*partitions} - {*observation.get["partitions"]}) & {
            *self.partitions()
        }:
            empty_df = empty_dataframe(self.spark, self.schema).drop(self.partition)
            self._save(empty_df, self._folder(value), [], "static")

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
    ) -> None:
        """Rewrite the table or the given partitions by applying ``transform`` to the current rows.

        Overwriting is not atomic, and the new rows depend on the old ones, so the result is first
        staged next to the table and recorded in a pending marker. If the job is interrupted after
        that, ``recover`` completes the rewrite without relying on scratch storage.
        """
        self.recover()
        if partitions is not None and not partitions:
            return
        staging = ScratchFolder(self.spark, f"{self.path.rstrip('/')}.staged")
        try:
            transform(self.read(partitions)).write.mode("append").parquet(staging.path)
        except Exception:
            staging.remove()
            raise
        target_partitions = None if partitions is None else list(partitions)
        pending = {"rows": staging.path, "partitions": target_partitions}
        files.write_marker(self.spark, self._pending_note, json.dumps(pending))
        self._finish(pending)
        staging.remove()

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partitions: Collection[str] | None = None,
    ) -> None:
        """Insert or replace rows by ``keys``, rebalancing the output to avoid small files."""

        def merge(existing_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(df.select(*keys), list(keys), "left_anti")
            merged_df = unchanged_df.unionByName(df.select(*self.schema.names))
            return merged_df.hint("rebalance", *self._partition_columns)

        self.rewrite(merge, partitions)

    def recover(self) -> None:
        """Complete the pending rewrite, if there is one."""
        if pending := self._pending():
            self._finish(pending)
            logger.warning(
                "finished a stopped rewrite; %s can be deleted", pending["rows"]
            )

    def reset(self, df: DataFrame) -> None:
        """Discard any pending rewrite and overwrite the table with rows from another source."""
        if self._pending():
            files.write_marker(self.spark, self._pending_note, "")
        self.overwrite(df)

    def _stored(self, partitions: Collection[str] | None) -> DataFrame:
        if partitions is None:
            folders = [self.path] if files.exists(self.spark, self.path) else []
        else:
            folders = list(
                map(self._folder, sorted({*partitions} & {*self.partitions()}))
            )
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.schema.names)

    def _pending(self) -> dict | None:
        marker_json = files.read_marker(self.spark, self._pending_note)
        return json.loads(marker_json) if marker_json else None

    def _staged(self, pending: dict) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(pending["rows"])

    def _finish(self, pending: dict) -> None:
        self.overwrite(self._staged(pending), pending["partitions"])
        files.write_marker(self.spark, self._pending_note, "")

    @property
    def _pending_note(self) -> str:
        return f"{self.path.rstrip('/')}.pending"

    @property
    def _partition_columns(self) -> list[str]:
        return [self.partition] if self.partition else []

    def _folder(self, value: str) -> str:
        return f"{self.path}/{self.partition}={value}"

    @staticmethod
    def _save(
        df: DataFrame, path: str, partition_columns: list[str], overwrite_mode: str
    ) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*partition_columns).parquet(path)
