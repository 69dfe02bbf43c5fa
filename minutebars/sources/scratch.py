"""Working space in the shared folder named by ``spark.checkpoint.dir``.

A ``Scratch`` is the only kind of folder that the library ever removes, and each is removed by the
run that made it.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from minutebars.sources.files import resolve_hadoop_path


@cache
def _create_local_root() -> str:
    return tempfile.mkdtemp(prefix="minutebars-")


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _create_local_root()


class ScratchFolder:
    """A temporary folder whose path is ``path_prefix`` followed by a unique suffix."""

    def __init__(self, spark: SparkSession, path_prefix: str):
        self.path = f"{path_prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Remove the folder immediately."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Remove the folder when the application exits."""
        self._file_system.deleteOnExit(self._location)


_current_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch folders created inside the block on exit. Required for long-running jobs.

    DataFrames built inside the block may read from those folders, so do not use them afterwards.
    """
    scratch_folders: list[ScratchFolder] = []
    token = _current_scope.set(scratch_folders)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for folder in scratch_folders:
            folder.remove()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is removed when the ``scratch_scope`` or application exits."""
    folder = ScratchFolder(spark, f"{_get_shared_root(spark)}/minutebars-{label}")
    scope = _current_scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder.path


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return ``output_folder`` if provided, otherwise a new scratch folder."""
    return output_folder or create_scratch_folder(spark, "output")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch folder as Parquet and read it back.

    The result is computed once, survives executor loss, and has accurate size statistics, so
    Spark only broadcasts it in a join if it is actually small.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, label)
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
