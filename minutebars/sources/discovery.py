"""Infer schemas and build file inventories for a folder of headerless files before loading it.

``lines_df`` is the output of ``text.read_lines``. ``file_col`` is the column that identifies a
file: ``file_id`` for numbered deliveries, ``file_name`` or ``file_path`` for a plain folder.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from minutebars.functions import lines as line_format
from minutebars.functions.filters import all_not_null
from minutebars.sources.text import with_fields

# Minimum percentage of a column's non-empty values that must match a numeric type to infer it.
_TYPE_AGREEMENT_PCT = 90


def infer_schema(lines_df: DataFrame, file_col: str = "file_id") -> DataFrame:
    """Return each file's columns (``col0`` onwards) with inferred types and supporting counts.

    A single scan counts, for each position, the values of each type and the lines that end there.
    The position where most lines end is treated as the file's last column.
    """
    is_numeric = expr(line_format.is_number("field"))
    position = col("position")
    counts_df = (
        with_fields(lines_df)
        .select(file_col, size("fields").alias("width"), "fields")
        .select(file_col, "width", posexplode("fields").alias("position", "field"))
        .groupBy(file_col, position)
        .agg(
            count_if(position == col("width") - 1).alias("line_ends"),
            count_if(col("field") != "").alias("filled_count"),
            count_if(is_numeric).alias("numeric_count"),
            count_if(expr(line_format.is_integer("field")) & is_numeric).alias(
                "integer_count"
            ),
        )
    )

    def meets_threshold(count_col: str) -> Column:
        non_empty_count = col("filled_count")
        return (non_empty_count > 0) & (
            100 * col(count_col) >= _TYPE_AGREEMENT_PCT * non_empty_count
        )

    inferred_type = (
        when(meets_threshold("integer_count"), "bigint")
        .when(meets_threshold("numeric_count"), "double")
        .otherwise("string")
    )
    last_position = F.max(struct("line_ends", position)).over(
        Window.partitionBy(file_col)
    )["position"]
    return (
        counts_df.withColumn("last_position", last_position)
        .filter(position <= col("last_position"))
        .select(
            file_col,
            position,
            concat(lit("col"), position).alias("name"),
            inferred_type.alias("type"),
            "filled_count",
            "numeric_count",
            "integer_count",
        )
    )


def summarize_landed_files(lines_df: DataFrame, file_col: str = "file_id") -> DataFrame:
    """Return the size in bytes, line count and non-blank row count of each non-empty file."""
    part_stats_df = lines_df.groupBy(
        col(file_col).alias("file"), "file_path", "file_size"
    ).agg(
        count("*").alias("line_count"),
        count_if(~expr(line_format.is_blank("line"))).alias("row_count"),
    )
    metric_cols = ["file_size", "line_count", "row_count"]
    totals = [F.sum(name).alias(name) for name in metric_cols]
    return part_stats_df.groupBy(col("file").alias(file_col)).agg(*totals)


def get_latest_deliveries(listing_df: DataFrame) -> DataFrame:
    """Return the latest delivery for each file name, by ``modified_at`` and then ``file_id``."""
    latest_delivery = F.max(struct("modified_at", "file_id")).alias("newest")
    return (
        listing_df.groupBy("file_name")
        .agg(latest_delivery)
        .select("newest.file_id", "file_name", "newest.modified_at")
    )


def build_file_inventory(lines_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Reconcile the numbered deliveries that have landed against the source listing.

    A file's ``status`` is ``unlisted``, ``missing``, ``superseded`` or ``current``.
    """
    latest_df = get_latest_deliveries(listing_df).select(
        "file_id", lit(True).alias("is_newest")
    )
    status = (
        when(col("file_name").isNull(), "unlisted")
        .when(col("line_count") == 0, "missing")
        .when(col("is_newest"), "current")
        .otherwise("superseded")
    )
    metric_cols = ["file_size", "line_count", "row_count"]
    return (
        listing_df.join(latest_df, "file_id", "left")
        .join(
            summarize_landed_files(lines_df.filter(all_not_null("file_id"))),
            "file_id",
            "full",
        )
        .fillna(0, metric_cols)
        .select("file_id", "file_name", *metric_cols, status.alias("status"))
    )
