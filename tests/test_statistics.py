"""Tests that compare statistics not expressible in SQL with brute-force reference results."""

import math
import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest

from minutebars.operators import liquidity, outliers, profiling, smoothing
from minutebars.plans.sql_parts import BAR_TIME, HAS_TICKER_AND_TIME, IS_VALID_DATE
from minutebars.sources.tables import load_bars
from tests.support import (
    assert_same_rows,
    bar,
    collect_column,
    day,
    make_df,
    session_time,
    run_duckdb_query,
    collect_rows,
)


@pytest.fixture(params=["messy_market", "medium_market"])
def market(request):
    return request.getfixturevalue(request.param)


def reference_ema(prices, alpha):
    ema = prices[0]
    for price in prices:
        ema = alpha * price + (1 - alpha) * ema
        yield ema


def test_ema_matches_reference(spark, market):
    minute_rows = run_duckdb_query(
        market,
        f"""SELECT ticker, date_trunc('minute', {BAR_TIME}), avg(closeprice) FROM minute_bars
        WHERE {HAS_TICKER_AND_TIME} AND closeprice > 0 GROUP BY ALL ORDER BY ALL""",
    ).fetchall()
    expected = []
    for _, group in groupby(minute_rows, key=lambda row: row[0]):
        ticker_rows = list(group)
        ema_values = reference_ema([row[2] for row in ticker_rows], 2 / 11)
        expected += [(*row, ema) for row, ema in zip(ticker_rows, ema_values)]
    assert_same_rows(
        smoothing.exponential_moving_average(load_bars(spark, market)), expected
    )


def test_ema_is_numerically_stable_over_1440_minute_days(spark):
    rng = random.Random(0)
    prices = [10 ** rng.uniform(-2, 6) for _ in range(2 * 1440)]
    timestamps = [
        (day(day_index), session_time(minute))
        for day_index in range(2)
        for minute in range(-556, 884)
    ]
    bars = [
        bar(price, day=date, time=time)
        for price, (date, time) in zip(prices, timestamps)
    ]
    result = smoothing.exponential_moving_average(make_df(spark, bars), span=5).sort(
        "minute_start"
    )
    assert collect_column(result, "ema") == pytest.approx(
        list(reference_ema(prices, 1 / 3)), rel=1e-11
    )


def reference_sigma_clip(bars):
    rows_by_ticker_day = defaultdict(list)
    for _, ticker, datetrans, _, _, high, low, close, _ in bars:
        rows_by_ticker_day[ticker, datetrans].append((close, high, low))
    for key, day_rows in rows_by_ticker_day.items():
        retained, passes = day_rows, 0
        while True:
            closes = np.array([close for close, _, _ in retained])
            inliers = [
                row
                for row in retained
                if abs(row[0] - closes.mean()) <= 4 * closes.std() + 0.001
            ]
            if len(inliers) == len(retained):
                break
            retained, passes = inliers, passes + 1
        highs, lows = (
            [row[n] for row in retained if row[n] is not None] for n in (1, 2)
        )
        price_range = max(highs) - min(lows) if highs and lows else None
        yield *key, len(retained), len(day_rows) - len(retained), passes, float(
            closes.mean()
        ), price_range


@pytest.mark.parametrize("limit", [20, 1_000_000])
def test_sigma_clipping_matches_reference(spark, messy_market, max_group_rows, limit):
    max_group_rows(limit)
    is_valid_bar = f"ticker IS NOT NULL AND {IS_VALID_DATE} AND closeprice IS NOT NULL"
    # Each synthetic outlier masks the next smaller one, so only one is removed per pass.
    ticks = [101.5, 1e3, 1e5, 1e7, 1e14] + [100 + n / 100 for n in range(60)]
    synthetic_bars = [bar(close, "NESTED") for close in ticks]
    bars = (
        run_duckdb_query(
            messy_market, f"SELECT * FROM minute_bars WHERE {is_valid_bar}"
        ).fetchall()
        + synthetic_bars
    )
    expected = list(reference_sigma_clip(bars))
    assert max(row[4] for row in expected) >= 3
    result = outliers.clip_bad_ticks(
        load_bars(spark, messy_market).union(make_df(spark, synthetic_bars))
    )
    assert_same_rows(result, expected)


def test_approx_quantile_rank_error_is_within_one_percent(spark, market):
    liquidity_by_ticker = dict(
        run_duckdb_query(
            market,
            """SELECT ticker, list_sort(list(closeprice * volume)) FROM minute_bars
            WHERE ticker IS NOT NULL AND closeprice * volume IS NOT NULL GROUP BY ALL""",
        ).fetchall()
    )
    result = collect_rows(
        liquidity.approx_liquidity_quantiles(load_bars(spark, market))
    )
    assert {row[0]: row[1] for row in result} == {
        ticker: len(v) for ticker, v in liquidity_by_ticker.items()
    }
    for ticker, count, *estimates in result:
        for percentile, estimate in zip((10, 50, 90), estimates):
            low_index, high_index = (
                math.ceil(count * (percentile + offset) / 100) - 1 for offset in (-1, 1)
            )
            assert (
                liquidity_by_ticker[ticker][low_index]
                <= estimate
                <= liquidity_by_ticker[ticker][high_index]
            )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, market
):
    exact = run_duckdb_query(
        market,
        f"""SELECT period, count(*), count(DISTINCT ticker),
            count(DISTINCT (ticker, datetrans, timetrans))
        FROM (SELECT *, unnest([datetrans, left(datetrans, 6), 'all']) AS period FROM minute_bars)
        WHERE ticker IS NOT NULL AND timetrans IS NOT NULL AND {IS_VALID_DATE} GROUP BY ALL""",
    ).fetchall()
    bars = load_bars(spark, market)
    estimated = {
        row[1]: row[2:]
        for row in collect_rows(profiling.approx_distinct_coverage(bars))
    }
    assert len(estimated) == len(exact)
    for period, row_count, *distinct_counts in exact:
        assert estimated[period][0] == row_count
        assert estimated[period][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)

    counts_with_duplicates = collect_rows(
        profiling.approx_distinct_coverage(bars.union(bars).repartition(5))
    )
    assert {
        row[1]: (row[2] // 2, *row[3:]) for row in counts_with_duplicates
    } == estimated


def test_approx_distinct_counts_are_order_independent_at_high_cardinality(spark):
    bars = spark.range(0, 90_000, 1, 1).selectExpr(
        "string(id % 30000) AS ticker",
        "'20150701' AS datetrans",
        "string(id) AS timetrans",
    )
    expected = collect_rows(profiling.approx_distinct_coverage(bars))
    assert expected[0][2:] == pytest.approx((90_000, 30_000, 90_000), rel=0.03)
    for repartitioned_df in (bars.repartition(70), bars.repartition(3)):
        assert_same_rows(profiling.approx_distinct_coverage(repartitioned_df), expected)


def test_samples_ten_percent_of_whole_ticker_days_deterministically(spark, market):
    bars = load_bars(spark, market)
    eligible_rows = [row for row in collect_rows(bars) if None not in row[1:3]]
    sampled_rows = collect_rows(profiling.sample_ticker_days(bars))
    all_keys = {row[1:3] for row in eligible_rows}
    sampled_keys = {row[1:3] for row in sampled_rows}
    assert abs(len(sampled_keys) - len(all_keys) / 10) <= 1 + 1.2 * math.sqrt(
        len(all_keys)
    )
    assert Counter(sampled_rows) == Counter(
        row for row in eligible_rows if row[1:3] in sampled_keys
    )

    july_sample_df = profiling.sample_ticker_days(
        bars.filter("datetrans LIKE '201507%'").repartition(3)
    )
    expected_july_keys = {key for key in sampled_keys if key[1].startswith("201507")}
    assert {row[1:3] for row in collect_rows(july_sample_df)} == expected_july_keys
