"""Ticker co-movement, measured by the correlation of daily returns.

All ticker pairs are compared without materializing them as rows. Tickers are hashed into blocks,
and each tile (a pair of blocks) is correlated by matrix multiplication. A tile emits only each
ticker's top peers, or at most one edge per ticker. A correlation uses the days on which both
tickers have a return, and is undefined if there are too few or if either series is constant.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
)

from minutebars.functions import kernels
from minutebars.functions.filters import all_not_null
from minutebars.functions.ordering import greatest_first, rank_top_n_per_group
from minutebars.operators.components import connected_components
from minutebars.operators.skew import join_skewed
from minutebars.operators.summaries import daily_returns, priced_days
from minutebars.sources.scratch import materialize

MIN_COMMON_DAYS = 30

# Tickers per block. A task holds about a dozen square matrices of this dimension, at 32 MB each.
BLOCK_SIZE = 2000

_MAX_TILE_TASKS = 100_000

# Takes a tile's sorted tickers, the indices of its left and right blocks within them, and the
# left-by-right matrices of correlations and common-day counts.
TileReducer = Callable[
    [pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray], pa.Table
]


def return_series(bars: DataFrame) -> DataFrame:
    """Materialize one row per priced ticker, with parallel ``days`` and ``returns`` arrays."""
    observation = struct(col("datetrans").cast("int").alias("day"), "daily_return")
    series = (
        daily_returns(priced_days(bars))
        .groupBy("ticker")
        .agg(
            collect_list(when(all_not_null("daily_return"), observation)).alias(
                "series"
            )
        )
        .selectExpr("ticker", "series.day AS days", "series.daily_return AS returns")
    )
    return materialize(series, "return-series")


def _reduce_tiles(
    series: DataFrame,
    reducer: TileReducer,
    schema: str,
    min_common_days: int,
    block_size: int,
) -> DataFrame:
    """Correlate each block with itself and every later block, applying ``reducer`` to each tile."""
    has_variance = array_min("returns") < array_max("returns")
    candidates = series.filter((size("days") >= min_common_days) & has_variance)
    num_blocks = max(math.ceil(candidates.count() / block_size), 1)

    def reduce_tile(key: tuple, tile: pa.Table) -> pa.Table:
        sorted_tile = tile.sort_by("ticker")
        tickers, block_ids, days, returns = (
            sorted_tile[name].combine_chunks()
            for name in ("ticker", "block", "days", "returns")
        )
        left, right = (
            np.flatnonzero(block_ids.to_numpy() == block_id.as_py()) for block_id in key
        )
        matrix = kernels.to_dense_matrix(
            days, returns, np.unique(days.flatten().to_numpy())
        )
        correlation, common_days = kernels.correlate_rows(
            matrix[left], matrix[right], min_common_days
        )
        if key[0] == key[1]:
            correlation = (correlation + correlation.T) / 2
            np.fill_diagonal(correlation, np.nan)
        return reducer(tickers, left, right, correlation, common_days)

    tile_keys = {
        "left": least("block", "partner"),
        "right": greatest("block", "partner"),
    }
    return (
        candidates.withColumn("block", pmod(F.hash("ticker"), lit(num_blocks)))
        .withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(tile_keys)
        # Tiles are small but compute-heavy, so Spark must not size these partitions by input bytes.
        .repartition(
            min(num_blocks * (num_blocks + 1) // 2, _MAX_TILE_TASKS), *tile_keys
        )
        .groupBy(*tile_keys)
        .applyInArrow(reduce_tile, schema)
    )


def return_peers(
    bars: DataFrame,
    num_peers: int = 5,
    min_common_days: int = MIN_COMMON_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each ticker's top ``num_peers`` peers by correlation of daily returns."""

    def select_top_peers(tickers, left, right, correlation, common_days) -> pa.Table:
        directions = [(left, right, correlation, common_days)]
        if not np.array_equal(left, right):
            directions.append((right, left, correlation.T, common_days.T))
        tables = []
        for ticker_indices, peer_indices, corr_matrix, day_counts in directions:
            row, column = kernels.top_k_per_row(corr_matrix, num_peers)
            top_peers = {
                "ticker": tickers.take(ticker_indices[row]),
                "peer": tickers.take(peer_indices[column]),
                "common_days": day_counts[row, column],
                "correlation": corr_matrix[row, column],
            }
            tables.append(pa.table(top_peers))
        return pa.concat_tables(tables)

    schema = "ticker string, peer string, common_days long, correlation double"
    series = return_series(bars)
    candidates = _reduce_tiles(
        series, select_top_peers, schema, min_common_days, block_size
    )
    return rank_top_n_per_group(
        candidates, ["ticker"], greatest_first("correlation", "peer"), num_peers
    ).select("ticker", "position", "peer", "common_days", "correlation")


def comovement_groups(
    bars: DataFrame,
    min_correlation: float = 0.6,
    min_common_days: int = MIN_COMMON_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Assign each priced ticker to its connected component in the correlation graph.

    Tickers share an edge if their correlation is at least ``min_correlation``. Each group is
    labeled with its lexicographically smallest ticker. An isolated ticker forms its own group.
    """

    def build_tile_edges(tickers, left, right, correlation, _common_days) -> pa.Table:
        row, column = np.nonzero(correlation >= min_correlation)
        roots = kernels.label_connected_components(
            len(tickers), left[row], right[column]
        )
        non_roots = np.flatnonzero(roots != np.arange(len(tickers)))
        return pa.table(
            {
                "ticker": tickers.take(non_roots),
                "linked_to": tickers.take(roots[non_roots]),
            }
        )

    series = return_series(bars)
    schema = "ticker string, linked_to string"
    edges = _reduce_tiles(series, build_tile_edges, schema, min_common_days, block_size)
    non_root_members = connected_components(edges).toDF("ticker", "group_ticker")
    non_root_counts = non_root_members.groupBy("group_ticker").count()
    members = series.join(non_root_members, "ticker", "left").select(
        "ticker", coalesce("group_ticker", "ticker").alias("group_ticker")
    )
    return join_skewed(members, non_root_counts, ["group_ticker"], "left").select(
        "ticker", "group_ticker", (coalesce("count", lit(0)) + 1).alias("group_size")
    )
