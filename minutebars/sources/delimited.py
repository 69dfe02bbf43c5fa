"""Read and write results as delimited text that round-trips losslessly.

Fields are quoted where needed, and embedded quotes are doubled. Null is written as an empty field
and the empty string as ``""``. Leading and trailing whitespace is preserved, and numbers are
written at full precision. Sort order is preserved when the files are read in file name order.
"""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from minutebars.errors import VerificationError
from minutebars.functions.filters import any_of
from minutebars.session import run_concurrently

_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quoted fields may contain newlines, so each file must be read by a single task. Cap its size.
_ROWS_PER_FILE = 2_000_000


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    header: bool = False,
) -> DataFrame:
    """Read delimited files written by this module."""
    # Spark reads empty strings as null unless nullValue is a sentinel that never occurs in the data.
    options = {
        **_CSV_OPTIONS,
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "mode": "FAILFAST",
    }
    return (
        spark.read.schema(schema).options(**options).csv(path, sep=sep, header=header)
    )


def _write(rows: DataFrame, path: str, mode: str, sep: str, header: bool) -> DataFrame:
    # The writer quotes a line's first value if it starts with the comment character. Setting that
    # to the byte order mark stops readers from stripping a BOM that is part of a file's first value.
    options = {
        **_CSV_OPTIONS,
        "comment": "\N{BYTE ORDER MARK}",
        "maxRecordsPerFile": _ROWS_PER_FILE,
    }
    rows.write.mode(mode).options(**options).csv(path, sep=sep, header=header)
    return read_delimited(rows.sparkSession, path, rows.schema, sep, header)


def export_delimited(rows: DataFrame, path: str, sep: str = ",") -> DataFrame:
    """Overwrite ``path`` with the rows, without a header, and read them back."""
    return _write(rows, path, "overwrite", sep, header=False)


def write_delimited(rows: DataFrame, path: str, sep: str = ",") -> DataFrame:
    """Write the rows without a header and read them back. Fail if ``path`` already exists."""
    return _write(rows, path, "errorifexists", sep, header=False)


def save_result(rows: DataFrame, results_root: str, name: str) -> DataFrame:
    """Save a named result as CSV with a header for charting tools, and read it back."""
    if not name.isidentifier():
        raise ValueError(
            f"a result name may hold only letters, digits and underscores: {name!r}"
        )
    return _write(rows, f"{results_root}/{name}", "overwrite", ",", header=True)


def verify_copies(original_df: DataFrame, copy_dfs: Sequence[DataFrame]) -> None:
    """Verify that every copy has exactly the same rows as the original, including duplicates."""
    all_dfs = [original_df, *copy_dfs]
    tagged_dfs = [
        df.withColumn("_copy", lit(index)) for index, df in enumerate(all_dfs)
    ]
    row_counts = [count_if(col("_copy") == index) for index in range(len(tagged_dfs))]
    mismatch_count = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(*original_df.columns)
        .agg(
            any_of(count != row_counts[0] for count in row_counts[1:]).alias("_differs")
        )
        .filter("_differs")
        .count()
    )
    if mismatch_count:
        raise VerificationError(
            f"the copies differ from the original in {mismatch_count} distinct rows"
        )


def publish_result(
    exported_df: DataFrame,
    destinations: Mapping[str, str],
    order: Sequence[Column] = (),
) -> DataFrame:
    """Overwrite each destination with a copy of an export, and verify the copies.

    ``exported_df`` is an export read back from storage, and ``destinations`` maps names to folders.
    Return the union of the written copies, with each one's name in a ``destination`` column.
    """
    output_df = exported_df.orderBy(*order) if order else exported_df
    write_actions = [
        partial(export_delimited, output_df, path) for path in destinations.values()
    ]
    copy_dfs = run_concurrently(exported_df.sparkSession, write_actions)
    verify_copies(exported_df, copy_dfs)
    tagged_dfs = [
        df.select(lit(name).alias("destination"), "*")
        for name, df in zip(destinations, copy_dfs)
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)
