"""Tests for correlations, comovement groups and the market factor against brute-force references."""

import random
from collections import Counter
from functools import cache
from itertools import permutations

import numpy as np
import pytest

from minutebars.functions import kernels
from minutebars.operators import correlation, factor
from minutebars.operators.components import connected_components
from minutebars.plans.sql_parts import PRICED_DAYS_CTE, move
from minutebars.sources.tables import load_bars
from tests.support import (
    assert_same_rows,
    collect_column,
    make_df,
    make_daily_bars,
    run_duckdb_query,
    collect_rows,
)


@cache
def returns_of(market: str) -> dict[str, dict[str, float]]:
    rows = run_duckdb_query(
        market,
        f"""WITH {PRICED_DAYS_CTE},
        steps AS (
            SELECT *, lag(price) OVER (PARTITION BY ticker ORDER BY datetrans) AS was FROM days)
        SELECT ticker, datetrans, {move("was", "price")} / was FROM steps""",
    ).fetchall()
    returns = {ticker: {} for ticker, _, _ in rows}
    for ticker, day, daily_return in rows:
        if daily_return is not None:
            returns[ticker][day] = daily_return
    return returns


@cache
def correlations_of(market: str) -> list[tuple]:
    returns, correlations = returns_of(market), []
    for ticker, peer in permutations(returns, 2):
        common_days = sorted(returns[ticker].keys() & returns[peer].keys())
        x, y = (
            [returns[symbol][day] for day in common_days] for symbol in (ticker, peer)
        )
        if len(common_days) >= 30 and len(set(x)) > 1 and len(set(y)) > 1:
            correlations.append(
                (ticker, peer, len(common_days), float(np.corrcoef(x, y)[0, 1]))
            )
    return correlations


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        min_label, max_label = sorted([labels[src], labels[dst]])
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    return labels


LAYOUTS = [("medium_market", 2000), ("medium_market", 6), ("messy_market", 1)]


@pytest.mark.parametrize(("market", "block_size"), LAYOUTS)
def test_peers_are_top_five_by_pairwise_correlation(spark, request, market, block_size):
    market = request.getfixturevalue(market)
    expected, peer_counts = [], Counter()
    ranked_pairs = sorted(correlations_of(market), key=lambda pair: (-pair[3], pair[1]))
    for ticker, peer, num_days, corr in ranked_pairs:
        peer_counts[ticker] += 1
        if peer_counts[ticker] <= 5:
            expected.append((ticker, peer_counts[ticker], peer, num_days, corr))
    assert expected
    peers_df = correlation.return_peers(load_bars(spark, market), block_size=block_size)
    assert_same_rows(peers_df, expected)


@pytest.mark.parametrize(("market", "block_size"), LAYOUTS)
def test_groups_are_connected_components_of_correlation_graph(
    spark, request, market, block_size
):
    market = request.getfixturevalue(market)
    edges = [pair[:2] for pair in correlations_of(market) if pair[3] >= 0.6]
    labels = reference_connected_components(returns_of(market), edges)
    component_sizes = Counter(labels.values())
    assert_same_rows(
        correlation.comovement_groups(load_bars(spark, market), block_size=block_size),
        [(ticker, label, component_sizes[label]) for ticker, label in labels.items()],
    )


def test_correlation_is_nan_when_series_is_constant_on_common_days():
    series = np.array([[0.1] * 5 + [0.7]])
    peer_series = np.array([[1, 2, 3, 4, 6, np.nan], [1, 1, 1, 1, 1, 2]], dtype=float)
    correlations, overlap_counts = kernels.correlate_rows(series, peer_series, 3)
    assert overlap_counts.tolist() == [[5, 6]]
    assert np.isnan(correlations[0, 0]) and correlations[0, 1] == pytest.approx(1)


def test_connected_components_handles_long_path_star_and_self_loops(spark):
    path_nodes = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
        (7, 7),
    ]
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        connected_components(make_df(spark, edges, "one int, other int")),
        [(node, label) for node, label in labels.items() if node != label],
    )


@pytest.mark.parametrize(
    ("market", "width"),
    [("medium_market", 256), ("medium_market", 8), ("messy_market", 256)],
)
def test_factor_loadings_are_leading_singular_vector(spark, request, market, width):
    market = request.getfixturevalue(market)
    returns = {
        ticker: series for ticker, series in returns_of(market).items() if series
    }
    result = collect_rows(factor.market_factor(load_bars(spark, market), width=width))
    assert {row[0]: row[1] for row in result} == {
        ticker: len(series) for ticker, series in returns.items()
    }

    days = sorted({day for series in returns.values() for day in series})
    returns_matrix = np.clip(
        [[returns[row[0]].get(day, 0) for row in result] for day in days], -0.1, 0.1
    )
    loadings = np.array([row[2] for row in result])
    assert loadings @ loadings == pytest.approx(1, abs=1e-9)
    assert loadings.sum() >= 0
    assert np.linalg.norm(returns_matrix @ loadings) == pytest.approx(
        np.linalg.norm(returns_matrix, 2), rel=1e-8
    )


def test_constant_prices_produce_equal_loadings(spark):
    bars = [
        row for ticker in "ABCD" for row in make_daily_bars([5, 5, 5], ticker=ticker)
    ]
    assert (
        collect_column(factor.market_factor(make_df(spark, bars)), "loading")
        == [0.5] * 4
    )
