"""Register folders as catalog tables so that they can be queried by name.

All tables created here are external: files stay in place and are not deleted when a table is
dropped.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when
from pyspark.sql.types import StructType

from minutebars.errors import VerificationError
from minutebars.functions import lines as line_format
from minutebars.functions.lines import to_sql_literal
from minutebars.schemas import BAR_COLUMNS
from minutebars.sources import files
from minutebars.sources.scratch import create_scratch_folder

_TABLE_NAME_PATTERN = re.compile(r"(?:(?P<database>\w+)\.)?(?P<table>\w+)", re.ASCII)


def parse_table_name(spark: SparkSession, table: str) -> tuple[str, str]:
    """Split ``[database.]table`` into its two parts, defaulting to the current database."""
    parts = _TABLE_NAME_PATTERN.fullmatch(table)
    if not parts:
        raise ValueError(f"not a table name: {table!r}")
    return parts["database"] or spark.catalog.currentDatabase(), parts["table"]


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """List the ``database`` and ``table`` name of each table and view in one or all databases."""
    databases = [row[0] for row in spark.sql("SHOW DATABASES").collect()]
    if database is not None:
        if database.lower() not in databases:
            raise VerificationError(
                f"{database} is not among the databases {databases}"
            )
        databases = [database.lower()]
    listing_dfs = [
        spark.sql("SHOW TABLES IN IDENTIFIER(:name)", {"name": name})
        for name in databases
    ]
    return (
        reduce(DataFrame.union, listing_dfs)
        .filter("NOT isTemporary")
        .select(col("namespace").alias("database"), col("tableName").alias("table"))
    )


def open_table(spark: SparkSession, table: str) -> DataFrame:
    """Load a table by name. If it does not exist, raise an error listing the available tables."""
    if not spark.catalog.tableExists(table):
        available_tables = sorted(".".join(row) for row in list_tables(spark).collect())
        raise VerificationError(
            f"{table} is not in the catalog, which has {available_tables}"
        )
    return spark.table(table)


def register_external_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    partition: str | None = None,
    **options: str,
) -> None:
    """Create or replace an external table over ``path``, creating the database if needed."""
    database, _ = parse_table_name(spark, table)
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if spark.catalog.tableExists(table):
        # Only drop external tables: dropping a managed table would also delete its data.
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not an external table")
        spark.sql(f"DROP TABLE {table}")

    table_options = {**options, "path": files.qualify_path(spark, path)}
    spark.sql(
        f"CREATE TABLE {table} ({schema.toDDL()}) USING {file_format}"
        f" OPTIONS ({', '.join(f'{key} {to_sql_literal(value)}' for key, value in table_options.items())})"
        + (f" PARTITIONED BY ({partition})" if partition else "")
    )
    if partition:
        spark.catalog.recoverPartitions(table)


def raw_column_names(start: int, stop: int) -> list[str]:
    """Return positional column names (``col<N>``) from ``start`` up to but excluding ``stop``."""
    return [f"col{position}" for position in range(start, stop)]


def _register_lines_table(spark: SparkSession, table: str, path: str) -> None:
    schema = StructType().add("line", "string")
    register_external_table(
        spark, f"{table}_lines", path, schema, "text", recursiveFileLookup="true"
    )


def _build_raw_query(table: str, columns: Sequence[str], sep: str = ",") -> str:
    field_exprs = (
        f"nullif(get(fields, {index}), '') AS {name}"
        for index, name in enumerate(columns)
    )
    return (
        f"SELECT {', '.join(field_exprs)}"
        f" FROM (SELECT {line_format.split_fields('line', sep)} AS fields FROM {table}_lines"
        f" WHERE NOT {line_format.is_blank('line')})"
    )


def register_raw_table(
    spark: SparkSession, table: str, path: str, num_columns: int
) -> None:
    """Create or update a view that exposes a folder as ``num_columns`` string columns.

    The folder is registered as the external table ``<table>_lines``, and ``table`` is a view that
    splits each line into fields. Spark's CSV tables are unsuitable because they skip tab-only
    lines and parse ``NaN`` as a number.
    """
    query = _build_raw_query(table, raw_column_names(0, num_columns))
    if spark.catalog.tableExists(table):
        spark.catalog.refreshTable(f"{table}_lines")
        spark.sql(f"ALTER VIEW {table} AS {query}")
    else:
        _register_lines_table(spark, table, path)
        spark.sql(f"CREATE VIEW {table} AS {query}")


def register_bars(
    spark: SparkSession,
    table: str,
    path: str,
    sep: str = ",",
    found: Sequence[str] = (),
) -> DataFrame:
    """Register a folder of raw bar files as a view with the same rows as ``read_bars``.

    Works like ``register_raw_table``, but names and casts the first nine columns. ``found`` lists
    the raw columns detected by a crawl; undetected columns are still read from any lines that
    contain them. Each column's comment holds the name of its raw source column.
    """
    raw_columns = [*found, *raw_column_names(len(found), len(BAR_COLUMNS))]
    column_defs = (
        f"{name} COMMENT {to_sql_literal(raw_name)}"
        for name, raw_name in zip(BAR_COLUMNS, raw_columns)
    )
    _register_lines_table(spark, table, path)
    spark.sql(
        f"CREATE OR REPLACE VIEW {table} ({', '.join(column_defs)}) AS"
        f" SELECT {', '.join(line_format.parse_bar_fields(raw_columns))} FROM ({_build_raw_query(table, raw_columns, sep)})"
    )
    database, name = parse_table_name(spark, table)
    if (database.lower(), name.lower()) not in list_tables(spark, database).collect():
        raise VerificationError(
            f"{table} is missing from the catalog after its registration"
        )
    return spark.table(table)


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """Profile each column of a table: catalog metadata plus row, non-null and distinct counts.

    ``raw_name`` is the column's comment. All columns are profiled in a single scan by unpivoting
    to (column, value) pairs, which are partially aggregated before the shuffle.
    """
    df = open_table(spark, table)
    value_cols_by_type = {
        dtype: f"value{index}" for index, dtype in enumerate(dict(df.dtypes).values())
    }
    value_structs = [
        struct(
            lit(position).alias("position"),
            *[
                (df[name] if value_type == dtype else lit(None).cast(value_type)).alias(
                    value_col
                )
                for value_type, value_col in value_cols_by_type.items()
            ],
            df[name].isNotNull().alias("filled"),
        )
        for position, (name, dtype) in enumerate(df.dtypes)
    ]
    counts_df = (
        df.select(inline(array(*value_structs)))
        .groupBy("position", "filled", *value_cols_by_type.values())
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("filled"), col("count"))).alias("filled_count"),
            count_if("filled").alias("distinct_count"),
        )
    )
    metadata_structs = [
        struct(*map(lit, (position, column.description, column.name, column.dataType)))
        for position, column in enumerate(spark.catalog.listColumns(table))
    ]
    metadata_df = spark.range(0, 1, 1, 1).select(
        inline(array(*metadata_structs)).alias("position", "raw_name", "name", "type")
    )
    return metadata_df.join(counts_df, "position", "left").fillna(0)


@contextmanager
def temporary_database(spark: SparkSession) -> Iterator[str]:
    """Create a per-run database and drop it on exit. DataFrames created from it remain usable."""
    name = f"minutebars_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {to_sql_literal(create_scratch_folder(spark, 'database'))}"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")
