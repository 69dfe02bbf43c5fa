"""Skew-tolerant window functions over ordered groups of any size.

A standard window processes a whole group in one task, and a hot key such as a busy ticker-day or
house account can hold much of a table. ``OrderedGroups`` uses standard windows for groups that fit
in a task. It range-partitions oversized groups into segments, passes each segment the state it
needs from earlier ones, and runs the same window per segment. Both paths produce the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from minutebars.functions.filters import all_of
from minutebars.functions.ordering import ascending
from minutebars.operators.skew import split_by_group_size
from minutebars.sources.scratch import materialize

WindowColumns = Callable[[WindowSpec], dict[str, Column]]

_SEGMENT = "_segment"
_POSITION = "_position"
_MAX_SEGMENTS = 50_000


class _RunningAggregate(NamedTuple):
    """An aggregate over all preceding rows that can be merged from per-segment partial results."""

    over_rows: Callable[[str], Column]
    of_segment: Callable[[str], Column]
    continued: Callable[[Column, Column], Column]


_LATEST = _RunningAggregate(
    over_rows=lambda name: last(name, ignorenulls=True),
    of_segment=lambda name: max_by(name, when(col(name).isNotNull(), col(_POSITION))),
    continued=lambda initial, local: coalesce(local, initial),
)
_TOTAL = _RunningAggregate(
    over_rows=F.sum,
    of_segment=F.sum,
    continued=lambda initial, local: coalesce(initial + local, initial, local),
)


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class _Segments:
    """Rows of oversized groups, each tagged with its segment ID and global sort position."""

    rows: DataFrame
    keys: Sequence[str]
    count: int
    one_per_task: bool = False

    @classmethod
    def cut(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], num_segments: int
    ):
        """Range-partition the rows into ``num_segments`` sorted segments.

        The input partition ID is the last sort key, so even identical rows are distributed. Unlike
        a random salt, it is stable across task retries. Range boundaries are sampled and may differ
        between runs, so the result is materialized before it is reused.
        """
        sort_keys = ascending(*keys, *order, _SEGMENT)
        position_columns = {
            _SEGMENT: spark_partition_id(),
            _POSITION: monotonically_increasing_id(),
        }
        partitioned = (
            df.withColumn(_SEGMENT, spark_partition_id())
            .repartitionByRange(num_segments, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumns(position_columns)
        )
        return cls(materialize(partitioned, "segments"), keys, num_segments)

    @property
    def window(self) -> WindowSpec:
        """The window spec partitioned by segment and group keys, and ordered by position."""
        return Window.partitionBy(_SEGMENT, *self.keys).orderBy(_POSITION)

    def changed(
        self, transform: Callable[[DataFrame, WindowSpec], DataFrame]
    ) -> _Segments:
        """Apply ``transform`` with each segment in its own partition."""
        df = (
            self.rows
            if self.one_per_task
            else self.rows.repartitionById(self.count, _SEGMENT)
        )
        return replace(self, rows=transform(df, self.window), one_per_task=True)

    def with_trailing(self, lookback: int, columns: WindowColumns) -> _Segments:
        """Add trailing window columns, temporarily padding each segment with its preceding rows."""
        overlap = self._preceding_rows(lookback).withColumn("_lent", lit(True))
        padded = self.rows.unionByName(overlap, allowMissingColumns=True)
        return replace(self, rows=padded, one_per_task=False).changed(
            lambda df, window: df.withColumns(columns(window))
            .filter("_lent IS NULL")
            .drop("_lent")
        )

    def with_running(
        self, names: Sequence[str], aggregate: _RunningAggregate
    ) -> _Segments:
        """Compute running aggregates, seeding each segment with the state of earlier segments."""
        segment_keys = [_SEGMENT, *self.keys]
        preceding_frame = _earlier(Window.partitionBy(*self.keys).orderBy(_SEGMENT))
        initial_states = (
            self.rows.groupBy(*segment_keys)
            .agg(*[aggregate.of_segment(name).alias(name) for name in names])
            .withColumns(
                {
                    name: aggregate.over_rows(name).over(preceding_frame)
                    for name in names
                }
            )
            .select(struct("*").alias("_opening"))
        )
        # Below the cap, segments outnumber groups, so there are on average fewer than two state
        # rows per segment, which is small enough to broadcast.
        if self.count < _MAX_SEGMENTS:
            initial_states = broadcast(initial_states)
        initial = col("_opening")

        def merge_initial_state(df: DataFrame, window: WindowSpec) -> DataFrame:
            local_aggs = {
                name: aggregate.over_rows(name).over(_earlier(window)) for name in names
            }
            return (
                df.join(
                    initial_states,
                    all_of(col(key).eqNullSafe(initial[key]) for key in segment_keys),
                )
                .withColumns(
                    {
                        name: aggregate.continued(initial[name], local_aggs[name])
                        for name in names
                    }
                )
                .drop("_opening")
            )

        return self.changed(merge_initial_state)

    def _preceding_rows(self, lookback: int) -> DataFrame:
        """Copy the ``lookback`` rows preceding each segment, which may span several segments."""
        descending_window = Window.partitionBy(_SEGMENT, *self.keys).orderBy(
            desc(_POSITION)
        )
        lookahead_frame = (
            Window.partitionBy(*self.keys).orderBy(_POSITION).rowsBetween(0, lookback)
        )
        target_segments = array_remove(
            collect_set(_SEGMENT).over(lookahead_frame), col(_SEGMENT)
        )
        return (
            self.rows.withColumn("_from_end", row_number().over(descending_window))
            .filter(col("_from_end") <= lookback)
            .withColumn("_borrowers", target_segments)
            .withColumn(_SEGMENT, explode("_borrowers"))
            .drop("_from_end", "_borrowers")
        )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys``, and sorted by ``order`` with nulls last within each group."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    segments: _Segments | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        condition: Column | None = None,
        sized_like: DataFrame | None = None,
    ) -> OrderedGroups:
        """Group the rows matching ``condition``.

        Oversized groups are materialized, so select only the required columns first.
        """
        split = split_by_group_size(df, keys, condition, sized_like=sized_like)
        if split.oversized is None:
            return cls(keys, order, split.fitting)
        # Target half the size limit to leave headroom for uneven range boundaries.
        num_segments = min(math.ceil(2 * split.excess), _MAX_SEGMENTS)
        return cls(
            keys,
            order,
            split.fitting,
            _Segments.cut(split.oversized, keys, order, num_segments),
        )

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        if self.segments is None:
            return self.whole
        return self.whole.unionByName(self.segments.rows.drop(_SEGMENT, _POSITION))

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add columns that depend only on the current row."""
        return self._changed(
            self.whole.withColumns(columns),
            lambda segments: replace(segments, rows=segments.rows.withColumns(columns)),
        )

    def with_trailing(self, lookback: int, columns: WindowColumns) -> OrderedGroups:
        """Add window columns over the current row and at most ``lookback`` preceding rows."""
        return self._changed(
            self.whole.withColumns(columns(self._window)),
            lambda segments: segments.with_trailing(lookback, columns),
        )

    def with_previous(self, **columns: Column) -> OrderedGroups:
        """Add each named expression's last non-null value over the preceding rows."""
        return self.with_columns(**columns)._with_running(list(columns), _LATEST)

    def with_total_before(self, **columns: Column) -> OrderedGroups:
        """Add each named expression's running sum over the preceding rows, defaulting to zero."""
        running_totals = self.with_columns(**columns)._with_running(
            list(columns), _TOTAL
        )
        return running_totals.with_columns(
            **{name: coalesce(name, lit(0)) for name in columns}
        )

    def with_place(self, name: str) -> OrderedGroups:
        """Add a sequence number that increases within each group but may not be consecutive."""
        position = col(_POSITION)
        return self._changed(
            self.whole.withColumn(name, row_number().over(self._window).cast("long")),
            lambda segments: replace(
                segments, rows=segments.rows.withColumn(name, position)
            ),
        )

    def reordered(self, order: Sequence[str]) -> OrderedGroups:
        """Return the same groups with a new sort order."""
        return replace(self, order=order)._changed(
            self.whole,
            lambda segments: _Segments.cut(
                segments.rows, self.keys, order, segments.count
            ),
        )

    def last_rows_per(self, name: str) -> DataFrame:
        """Keep the last row of each run of equal column values, plus the last row of each segment.

        The column must have low cardinality and no nulls. The result is partitioned by the keys.
        """

        def deduplicate_runs(df: DataFrame, window: WindowSpec) -> DataFrame:
            equals_next = lead(name).over(window).eqNullSafe(col(name))
            return (
                df.withColumn("_repeats", equals_next)
                .filter("NOT _repeats")
                .drop("_repeats")
            )

        def deduplicate_and_repartition(segments: _Segments) -> _Segments:
            return replace(
                segments,
                rows=segments.changed(deduplicate_runs).rows.repartition(*self.keys),
            )

        return self._changed(
            deduplicate_runs(self.whole, self._window), deduplicate_and_repartition
        ).rows()

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*ascending(*self.order))

    def _with_running(
        self, names: Sequence[str], aggregate: _RunningAggregate
    ) -> OrderedGroups:
        columns = {
            name: aggregate.over_rows(name).over(_earlier(self._window))
            for name in names
        }
        return self._changed(
            self.whole.withColumns(columns),
            lambda segments: segments.with_running(names, aggregate),
        )

    def _changed(
        self, unsegmented: DataFrame, transform: Callable[[_Segments], _Segments]
    ) -> OrderedGroups:
        return replace(
            self, whole=unsegmented, segments=self.segments and transform(self.segments)
        )
