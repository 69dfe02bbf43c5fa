"""DataFrame helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, coalesce, col, lit, transform

from minutebars.sources.scratch import materialize

MAX_BROADCAST_BYTES_SETTING = "spark.minutebars.maxBroadcastBytes"

_MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 32


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` references it repeatedly or in a loop."""
    return transform(array(value), lambda x: func(x))[0]


def sum_as_int(df: DataFrame, expr: Column) -> int:
    """Sum an integer expression over all rows, returning 0 for an empty DataFrame."""
    return df.agg(F.sum(expr)).first()[0] or 0


def fits_broadcast(df: DataFrame, payload_bytes: Column | int = 0) -> bool:
    """Check if ``df`` fits the broadcast limit, given ``payload_bytes`` of variable-length data per row."""
    max_bytes = df.sparkSession.conf.get(
        MAX_BROADCAST_BYTES_SETTING, str(_MAX_BROADCAST_BYTES)
    )
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)) + payload_bytes
    return sum_as_int(df, row_bytes) <= int(max_bytes)


def materialize_join_side(
    df: DataFrame, label: str, payload_bytes: Column | int = 0
) -> DataFrame:
    """Materialize the small side of a join with texts, adding a broadcast hint if it fits the limit.

    Broadcasting avoids shuffling the texts. A larger side uses a shuffle join, with the same result.
    """
    materialized_df = materialize(df, label)
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df, payload_bytes)
        else materialized_df
    )


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` as long and ``text`` as string, replacing null text with an empty string."""
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def aggregate_binary_labels(labels_df: DataFrame) -> DataFrame:
    """Return the mean ``label`` per ``doc_id``, ignoring labels other than 0 and 1."""
    label = col("label").cast("double")
    valid_df = labels_df.filter(col("doc_id").isNotNull() & label.isin(0.0, 1.0))
    return valid_df.groupBy("doc_id").agg(avg(label).alias("label"))
