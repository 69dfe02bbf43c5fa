"""Data skew handling for keys with too many rows for one task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64

from minutebars.functions.filters import all_of
from minutebars.sources.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.minutebars.maxGroupRows"

# Unless a threshold is configured, a group is oversized when it exceeds the average rows per core.
# Splitting is never worthwhile below the lower bound and always worthwhile above the upper bound.
_GROUP_ROW_BOUNDS = (100_000, 1_000_000)

# Expected sample size for a group at the threshold, giving a size estimate accurate to about 5%.
_SAMPLE_ROWS_AT_LIMIT = 400

# Maximum number of oversized groups to match with an IN filter. Above this, a join is used.
_MAX_LISTED_GROUPS = 10_000


class GroupSplit(NamedTuple):
    """Rows split by group size. ``oversized`` is None if no group exceeds the threshold."""

    fitting: DataFrame
    oversized: DataFrame | None = None
    # Estimated total rows in oversized groups, as a multiple of the group size threshold.
    excess: float = 0.0


def _get_group_row_bounds(spark: SparkSession, in_memory: bool) -> tuple[int, int]:
    override = spark.conf.get(MAX_GROUP_ROWS_SETTING, None)
    lower_bound, upper_bound = (
        (int(override), int(override)) if override else _GROUP_ROW_BOUNDS
    )
    return lower_bound, lower_bound if in_memory else upper_bound


def split_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
    in_memory: bool = False,
    sized_like: DataFrame | None = None,
) -> GroupSplit:
    """Split rows matching ``condition`` into groups that fit in one task and oversized groups.

    Triggers a small job that estimates group sizes from a sample of the key columns, before
    filtering. The estimate only affects how a group is processed: every matching row appears in
    exactly one output. Groups are identified by a null-safe hash of their keys.

    Set ``in_memory`` if a task will hold whole groups without being able to spill. If ``rows`` is
    expensive to compute, pass a cheaper DataFrame with similar groups as ``sized_like``.
    """
    spark = rows.sparkSession
    filtered_rows = rows if condition is None else rows.filter(condition)
    lower_bound, upper_bound = _get_group_row_bounds(spark, in_memory)
    fraction = min(_SAMPLE_ROWS_AT_LIMIT / lower_bound, 1.0)
    key_hash = xxhash64(*keys)
    group_size = col("_rows")
    size_estimates = (
        (rows if sized_like is None else sized_like)
        .sample(fraction=fraction, seed=0)
        .select(struct(key_hash.alias("_group"), *keys).alias("_key"))
        .rollup("_key")
        .agg((count("*") / fraction).alias("_rows"))
        .filter(group_size > lower_bound)
    )
    # The rollup's grand total sorts first, followed by the largest groups.
    top_sizes = size_estimates.orderBy(group_size.desc(), "_key").take(
        _MAX_LISTED_GROUPS + 2
    )
    rows_per_core = (
        top_sizes[0]["_rows"] / spark.sparkContext.defaultParallelism
        if top_sizes
        else 0
    )
    threshold = min(max(rows_per_core, lower_bound), upper_bound)
    oversized_groups = [row for row in top_sizes[1:] if row["_rows"] > threshold]
    if not oversized_groups:
        return GroupSplit(filtered_rows)

    if len(oversized_groups) > _MAX_LISTED_GROUPS:
        oversized_keys = materialize(
            size_estimates.dropna().filter(group_size > threshold), "large-groups"
        )
        is_oversized = key_hash == col("_key._group")
        parts = (
            filtered_rows.join(oversized_keys, is_oversized, how)
            for how in ("left_anti", "left_semi")
        )
        return GroupSplit(
            *parts, excess=oversized_keys.agg(F.sum(group_size)).first()[0] / threshold
        )

    def matches_oversized(name: str, column: Column) -> Column:
        values = {row["_key"][name] for row in oversized_groups}
        in_values = column.isin(list(values - {None}))
        return in_values | column.isNull() if None in values else in_values

    # The hash determines membership. Key predicates let the scan skip files with no oversized group.
    is_oversized, pushdown_filter = matches_oversized("_group", key_hash), all_of(
        matches_oversized(key, col(key)) for key in keys
    )
    return GroupSplit(
        fitting=filtered_rows.filter(~is_oversized),
        oversized=filtered_rows.filter(pushdown_filter & is_oversized),
        excess=sum(row["_rows"] for row in oversized_groups) / threshold,
    )


def join_skewed(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with few rows per key.

    Spark broadcasts the lookup if it is small, and otherwise splits skewed partitions across tasks.
    It skips that optimization if an aggregation before or after the join shares the join's
    partitioning. Adding a hash of the keys as an extra join key prevents this.
    """
    hashed_rows, lookup = (
        df.withColumn("_keys", xxhash64(*join_keys)) for df in (rows, lookup)
    )
    return hashed_rows.join(lookup, [*join_keys, "_keys"], how).drop("_keys")
