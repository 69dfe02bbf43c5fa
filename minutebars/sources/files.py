"""Utilities for marker files and folder listings on any file system accessible to Spark."""

import posixpath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute URI that other libraries can open."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def _write(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, overwriting the target atomically where the file system supports it."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    target_path = resolve_hadoop_path(spark, target)[1]
    # A plain rename overwrites on local disks. Other file systems need the OVERWRITE option.
    if file_system.getUri().getScheme() != "file" or not file_system.rename(
        source_path, target_path
    ):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(source_path, target_path, options)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a one-line marker file. An interrupted write leaves the old text intact."""
    folder, name = posixpath.split(path)
    temp_path = posixpath.join(folder, f".{name}.draft")
    _write(spark, temp_path, f"{text}\n".encode())
    replace_file(spark, temp_path, path)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return a marker file's text, or None if it is missing or incomplete (no trailing newline)."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return content[:-1].decode() if content.endswith(b"\n") else None


def require_unchanged_setting(spark: SparkSession, path: str, value: str) -> None:
    """Store an immutable folder setting on first use, and fail if a later value differs."""
    stored_value = read_marker(spark, path)
    if stored_value is None:
        write_marker(spark, path, value)
    elif stored_value != value:
        raise ValueError(
            f"{path} says that this folder was made with {stored_value}, not with {value}"
        )


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, skipping hidden ones as Spark does."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    # Concatenate the paths in the JVM to avoid one Py4J call per path.
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def listing(spark: SparkSession, folder: str) -> DataFrame:
    """List a flat folder's files with ``file_name``, ``size`` and modification ``time`` (ms)."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    rows = []
    for status in file_system.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isDirectory():
            raise IsADirectoryError(
                f"{folder} must be flat, but holds the folder {name}"
            )
        size = status.getLen()
        mtime = status.getModificationTime()
        rows.append({"file_name": name, "size": size, "time": mtime})
    schema = pa.schema(
        {"file_name": pa.string(), "size": pa.int64(), "time": pa.int64()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def set_modification_time(spark: SparkSession, path: str, milliseconds: int) -> None:
    """Set a file's modification time, in milliseconds since the epoch."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.setTimes(hadoop_path, milliseconds, -1)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


def make_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fail if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. Fail if the target already exists."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    if exists(spark, target) or not file_system.rename(
        source_path, resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"could not move {source} to {target}")
