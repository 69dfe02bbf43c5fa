"""An as-of join that uses a union and a window to avoid a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, last, struct

from minutebars.functions.filters import all_not_null


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreaker: str,
    output_col: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its time.

    The match is returned as a struct in ``output_col``, or null if there is none. Right rows with
    equal times are ordered by ``tiebreaker``, which must not be null. Only the left side's distinct
    times are unioned with the right side, so any number of left rows may share a key, but the right
    rows for one key must fit in a single task.
    """
    join_keys = [*keys, time_col]
    left_keys = left.filter(all_not_null(*join_keys)).select(*join_keys).distinct()
    match = struct(*right.columns).alias(output_col)
    candidates = right.filter(all_not_null(*join_keys)).select(
        *join_keys, tiebreaker, match
    )
    window = Window.partitionBy(*keys).orderBy(time_col, asc_nulls_last(tiebreaker))
    latest = last(output_col, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        # This avoids reshuffling the right side if it is already partitioned by the keys.
        candidates.unionByName(left_keys.repartition(*keys), allowMissingColumns=True)
        .withColumn(output_col, latest)
        .filter(col(tiebreaker).isNull())
        .drop(tiebreaker)
    )
    return left.join(matches, join_keys, "left").select(*left.columns, output_col)
