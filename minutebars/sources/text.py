"""Readers for folders of headerless delimited bar files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, replace, url_decode

from minutebars.functions import lines as line_format

_LINES_SCHEMA = "line string"

# By default a file stream ignores files more than a week older than the newest it has seen, which
# would skip backfilled files. With these options it tracks every file name instead.
ALL_FILES_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def delivery_folder_name(file_id: int) -> str:
    """Return the name of a delivery's subfolder, which holds one file or the parts of a large one."""
    return f"file_id={file_id}"


def _escape_glob(name: str) -> str:
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in name)


def read_lines(
    spark: SparkSession, folder: str, entries: Sequence[str] | None = None
) -> DataFrame:
    """Read every ``line`` under a folder, or only under its given ``entries``, with file metadata.

    The metadata is the source file's ``file_path``, ``file_name`` and ``file_size``, plus its
    delivery's ``file_id``, which is null unless subfolders are named by ``delivery_folder_name``.
    Large files are read in parallel.
    """
    paths = (
        [folder]
        if entries is None
        else [f"{folder}/{_escape_glob(name)}" for name in entries]
    )
    lines = spark.read.schema(_LINES_SCHEMA).option("basePath", folder).text(paths)
    file_id = col("file_id") if "file_id" in lines.columns else lit(None)
    # Spark returns URI-encoded names. Escape plus signs so they are not decoded as spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return lines.select(
        file_id.cast("long").alias("file_id"),
        "_metadata.file_path",
        file_name.alias("file_name"),
        "_metadata.file_size",
        "line",
    )


def with_fields(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Drop blank lines and split the rest into a ``fields`` array column."""
    return lines.filter(f"NOT {line_format.is_blank('line')}").withColumn(
        "fields", expr(line_format.split_fields("line", sep))
    )


def parse_bars(lines: DataFrame, sep: str = ",", keep: Sequence[str] = ()) -> DataFrame:
    """Parse each non-blank line into a bar, with the ``keep`` columns first. Supports streams."""
    return with_fields(lines, sep).selectExpr(
        *keep, *line_format.parse_bar_array("fields")
    )


def read_bars(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a file or folder as typed bars. Malformed lines are kept, with nulls for invalid fields.

    Spark's CSV reader is not used because it accepts ``NaN``, ``1f`` and ``1e999`` as numbers.
    """
    return parse_bars(
        spark.read.schema(_LINES_SCHEMA).text(path, recursiveFileLookup=True), sep
    )


def stream_bars(spark: SparkSession, folder: str, sep: str = ",") -> DataFrame:
    """Stream bars like ``read_bars``, reading each file once. Files must not change after landing."""
    return parse_bars(
        spark.readStream.schema(_LINES_SCHEMA)
        .options(**ALL_FILES_OPTIONS)
        .text(folder),
        sep,
    )


def apply_bar_schema(raw_df: DataFrame) -> DataFrame:
    """Rename and cast the first nine columns of an all-string DataFrame by position."""
    names = [f"col{position}" for position in range(len(raw_df.columns))]
    fields = [f"CAST({name} AS string)" for name in names]
    return raw_df.toDF(*names).selectExpr(*line_format.parse_bar_fields(fields))
