"""Optimizer barriers that avoid redundant evaluation of expensive expressions, such as date checks.

Spark pushes filters down as far as possible and inlines the expressions they reference. This helps
with cheap predicates, but expensive ones end up being evaluated repeatedly, or once per bar instead
of once per day. A filter cannot be pushed below the generator that produces its columns, so these
helpers use a generator to block predicate pushdown.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream."""
    columns_struct = struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", inline(array(columns_struct)))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter at this point in the plan, preventing pushdown below a row-reducing aggregation."""
    return (
        with_columns_evaluated_once(df, _keep=condition).filter("_keep").drop("_keep")
    )
