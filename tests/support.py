"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path
from threading import Lock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from minutebars.schemas import BARS_SCHEMA
from minutebars.sources.tables import SCHEMAS, table_path

_SQL_TYPES = {
    "VARCHAR": "string",
    "DOUBLE": "double",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}
_STDOUT_LOCK = Lock()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, in the order Spark returns them."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float columns first, so rounding error does not misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    # Scale by an arbitrary factor to keep round prices away from rounding boundaries.
    return exact_values, [
        float(f"{value * 1.0137291:.9g}") for value in row if isinstance(value, float)
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates, within floating-point tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert_rows_in_order(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key))


def assert_rows_in_order(
    actual: DataFrame | list[tuple], expected: list[tuple]
) -> None:
    """Assert that rows match in order, within floating-point tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_duckdb_query(data_dir: str, sql: str):
    """Run a SQL query in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        parquet_glob = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{parquet_glob}')"
        )
    return connection.sql(sql)


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    expected = run_duckdb_query(data_dir, sql)
    spark_types = [_SQL_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
    assert actual.dtypes == list(zip(expected.columns, spark_types))
    assert_same_rows(actual, expected.fetchall())


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str = BARS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the given rows, using the bars schema by default."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def bar(
    close, ticker="AAA", day="20150701", time="09:16:00", volume=100.0, transid="1"
) -> tuple:
    """Build a bar with all four OHLC prices set to ``close``."""
    return transid, ticker, day, time, close, close, close, close, volume


def session_time(minute_offset: int) -> str:
    """Return the time ``minute_offset`` minutes after the session opens, as HH:MM:SS."""
    return f"{datetime(2015, 1, 1, 9, 16) + timedelta(minutes=minute_offset):%H:%M:%S}"


def day(day_offset: int) -> str:
    """Return the date ``day_offset`` days after 1 January 2015, as YYYYMMDD."""
    return f"{datetime(2015, 1, 1) + timedelta(days=day_offset):%Y%m%d}"


def make_minute_bars(closes: Iterable, **bar_kwargs) -> list[tuple]:
    """Build consecutive minute bars for a single day from the given close prices."""
    return [
        bar(close, time=session_time(i), **bar_kwargs) for i, close in enumerate(closes)
    ]


def make_daily_bars(closes: Iterable, **bar_kwargs) -> list[tuple]:
    """Build bars on consecutive days from the given close prices."""
    return [bar(close, day=day(i), **bar_kwargs) for i, close in enumerate(closes)]


def collect_column(df: DataFrame, column_name: str) -> list:
    """Collect a column's values, in the order Spark returns them."""
    return df.toArrow()[column_name].to_pylist()


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with _STDOUT_LOCK, redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def read_text_lines(folder: Path) -> list[str]:
    """Read all lines from the part files in ``folder``, in filename order."""
    part_files = sorted(folder.glob("part-*"))
    return [line for path in part_files for line in path.read_text().splitlines()]


def snapshot(folder: Path) -> dict[str, int]:
    """Map each file under ``folder`` to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in folder.rglob("*")
        if path.is_file()
    }


class Stop(Exception):
    """Raised to simulate a job being killed."""


def stop(*_args, **_kwargs):
    """Raise ``Stop``. Patch a job step with this stub to inject a failure there."""
    raise Stop
