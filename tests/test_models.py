"""Tests for model accuracy on held-out days and absence of look-ahead bias."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, concat, when

from minutebars.models import (
    anomalies,
    minute_volume,
    next_day,
    recommendations,
    segments,
    slippage,
)
from minutebars.plans.sql_parts import (
    BAR_TIME,
    PRICED_DAYS_CTE,
    HAS_TICKER_AND_TIME,
    TRADE_SIGN,
    IS_VALID_DATE,
)
from minutebars.schemas import BASKETS_SCHEMA, FILLS_SCHEMA
from minutebars.sources.tables import load_bars, load_fills, load_table
from tests.support import (
    assert_same_rows,
    bar,
    day,
    make_df,
    make_daily_bars,
    run_duckdb_query,
    collect_rows,
)

TICKER_WINDOW = "OVER (PARTITION BY ticker ORDER BY datetrans)"


@pytest.fixture(scope="module")
def bars(spark, medium_market):
    return load_bars(spark, medium_market)


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def mean_absolute_error(actual, predicted) -> float:
    return float(np.mean(np.abs(np.asarray(actual) - np.asarray(predicted))))


def test_direction_model_auc_beats_random_baseline(bars, medium_market):
    result = next_day.predict_next_day_direction(bars)
    labels_sql = f"""WITH {PRICED_DAYS_CTE}
        SELECT ticker, datetrans, lead(price) {TICKER_WINDOW} - price > 1e-6 AS up
        FROM days QUALIFY up IS NOT NULL AND datetrans >= '20150801'"""
    assert_same_rows(
        result.drop("prob_up"), run_duckdb_query(medium_market, labels_sql).fetchall()
    )

    scored = table(result)
    assert scored.prob_up.between(0, 1).all()
    pos_scores = scored.prob_up[scored.went_up].values
    neg_scores = scored.prob_up[~scored.went_up].values
    assert (pos_scores[:, None] > neg_scores[None, :]).mean() >= 0.65


def test_range_forecast_beats_previous_day_and_median_baselines(bars, medium_market):
    result = next_day.forecast_daily_range(bars)
    daily_ranges = f"""WITH days AS (
        SELECT ticker, datetrans, 100 * (max(highprice) - min(lowprice)) / avg(closeprice) AS pct
        FROM minute_bars WHERE ticker IS NOT NULL AND {IS_VALID_DATE}
            AND closeprice > 0 AND highprice > 0 AND lowprice > 0 GROUP BY ALL)
        SELECT *, lead(pct) {TICKER_WINDOW}, lead(datetrans) {TICKER_WINDOW} AS next
        FROM days QUALIFY next IS NOT NULL"""
    daily_ranges = run_duckdb_query(medium_market, daily_ranges).fetchall()
    holdout_rows = [row[:4] for row in daily_ranges if row[1] >= "20150801"]
    assert_same_rows(result.drop("predicted_range_pct"), holdout_rows)

    scored = table(result)
    train_median = np.median([row[3] for row in daily_ranges if row[4] < "20150801"])
    baseline_mae = min(
        mean_absolute_error(scored.next_range_pct, baseline)
        for baseline in (scored.range_pct, train_median)
    )
    assert (
        mean_absolute_error(scored.next_range_pct, scored.predicted_range_pct)
        < 0.95 * baseline_mae
    )


def test_volume_forecast_beats_previous_minute_baseline(bars, medium_market):
    result = minute_volume.forecast_minute_volume(bars)
    volumes_sql = f"""WITH minutes AS (
        SELECT ticker, date_trunc('minute', {BAR_TIME}) AS moment, sum(volume) AS total
        FROM minute_bars WHERE {HAS_TICKER_AND_TIME} AND volume > 0 AND datetrans >= '20150801' GROUP BY ALL)
        SELECT *, lag(total) OVER (PARTITION BY ticker, moment::DATE ORDER BY moment) AS previous
        FROM minutes QUALIFY previous IS NOT NULL"""
    assert_same_rows(
        result.drop("predicted_volume"),
        run_duckdb_query(medium_market, volumes_sql).fetchall(),
    )

    log_volumes = np.log(table(result.drop("ticker", "minute_start")))
    baseline_mae = mean_absolute_error(log_volumes.volume, log_volumes.previous_volume)
    assert (
        mean_absolute_error(log_volumes.volume, log_volumes.predicted_volume)
        < 0.8 * baseline_mae
    )


def test_slippage_model_beats_median_baseline(spark, bars, medium_market):
    result = slippage.predict_slippage(load_fills(spark, medium_market), bars)
    costs = f"""SELECT DISTINCT fill_id,
        10000 * (actual_price - target_price) / target_price * {TRADE_SIGN} AS cost, datetrans
        FROM trade_fills WHERE {HAS_TICKER_AND_TIME} AND quantity > 0 AND target_price > 0 AND actual_price > 0
            AND cost IS NOT NULL"""
    costs = run_duckdb_query(medium_market, costs).fetchall()
    holdout_rows = [row[:2] for row in costs if row[2] >= "20150801"]
    assert_same_rows(result.drop("predicted_cost_bps"), holdout_rows)

    scored = table(result)
    train_median = np.median([row[1] for row in costs if row[2] < "20150801"])
    assert mean_absolute_error(
        scored.cost_bps, scored.predicted_cost_bps
    ) < 0.75 * mean_absolute_error(scored.cost_bps, train_median)


@pytest.mark.parametrize(
    ("model", "is_earlier"),
    [
        (next_day.predict_next_day_direction, "datetrans <= '20150804'"),
        (next_day.forecast_daily_range, "datetrans <= '20150804'"),
        (
            minute_volume.forecast_minute_volume,
            "string(minute_start) <= '2015-08-05 12:00:00'",
        ),
    ],
)
def test_predictions_have_no_lookahead_bias(bars, model, is_earlier):
    scale = when(concat("datetrans", "timetrans") >= "2015080512:00:00", 3.0).otherwise(
        1.0
    )
    columns_to_scale = ["highprice", "closeprice", "volume"]
    perturbed_df = bars.withColumns(
        {name: col(name) * scale for name in columns_to_scale}
    )
    before, after = (
        [(*row[:2], row[-1]) for row in collect_rows(model(df).where(is_earlier))]
        for df in (bars, perturbed_df)
    )
    assert before
    assert_same_rows(after, before)


def test_slippage_model_has_no_target_leakage_or_lookahead_bias(
    spark, bars, medium_market
):
    fills = load_fills(spark, medium_market).where("datetrans <= '20150810'")
    inflated_price = when(col("datetrans") >= "20150801", 2).otherwise(1) * col(
        "actual_price"
    )
    baseline_df = slippage.predict_slippage(fills, bars)
    perturbed_df = slippage.predict_slippage(
        fills.withColumn("actual_price", inflated_price),
        bars.where("datetrans < '20150810'"),
    )
    assert_same_rows(
        perturbed_df.drop("cost_bps"), collect_rows(baseline_df.drop("cost_bps"))
    )


@pytest.mark.parametrize("cutoff", ["20150101", "20150603", "20150801"])
def test_predictions_are_finite_with_messy_or_empty_training_data(
    spark, messy_market, cutoff
):
    messy_bars = load_bars(spark, messy_market)
    for result in (
        next_day.predict_next_day_direction(messy_bars, cutoff),
        next_day.forecast_daily_range(messy_bars, cutoff),
        minute_volume.forecast_minute_volume(messy_bars, cutoff),
        slippage.predict_slippage(load_fills(spark, messy_market), messy_bars, cutoff),
    ):
        predictions = [row[-1] for row in collect_rows(result)]
        assert predictions and np.isfinite(predictions).all()


def test_next_day_models_handle_constant_price_history(spark):
    constant_bars = make_df(spark, make_daily_bars([5] * 20))
    assert {
        row[-1]
        for row in collect_rows(
            next_day.predict_next_day_direction(constant_bars, day(10))
        )
    } == {0}
    forecasts = [
        row[-1]
        for row in collect_rows(next_day.forecast_daily_range(constant_bars, day(10)))
    ]
    assert forecasts == pytest.approx([0] * 9)


def test_clusters_are_compact_and_deterministic(bars):
    tickers = table(segments.cluster_tickers(bars)).set_index("ticker").sort_index()
    log_features = np.log(tickers.drop(columns="segment"))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(tickers.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.avg_close.is_monotonic_increasing
    squared_distances = (
        (scaled_features.values[:, None] - centroids.values[None]) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == tickers.segment).all()
    assert (
        squared_distances.min(axis=1).sum() <= 0.55 * (scaled_features.values**2).sum()
    )

    reclustered = (
        table(segments.cluster_tickers(bars.repartition(7)))
        .set_index("ticker")
        .sort_index()
    )
    assert reclustered.segment.equals(tickers.segment)


def test_tickers_with_identical_features_share_cluster(spark):
    result = segments.cluster_tickers(
        make_df(spark, [bar(5, "A"), bar(5, "B"), bar(0, "C")])
    )
    assert_same_rows(result, [("A", 5.0, 100.0, 1.0, 0), ("B", 5.0, 100.0, 1.0, 0)])
    result = segments.cluster_tickers(
        make_df(spark, [bar(5, "A"), bar(5, "B"), bar(1, "C")])
    )
    assert_same_rows(result.select("ticker", "segment"), [("A", 1), ("B", 1), ("C", 0)])


def test_injected_anomalies_rank_first_with_correct_reason(spark):
    rng = random.Random(0)
    rows = []
    for day_index in range(40):
        for hour in range(10, 16):
            close = (
                100
                + rng.gauss(0, 0.05)
                + (0.7 * (hour - 12.5) if day_index == 30 else 0)
            )
            half_range = 30 if day_index == 20 else 3 + rng.random() / 10
            volume = rng.uniform(900, 1100) * (40 if day_index == 10 else 1)
            prices = close, 100 + half_range, 100 - half_range, close
            rows.append(("1", "AAA", day(day_index), f"{hour}:00:00", *prices, volume))
    rows += make_daily_bars([1, 50, 2], ticker="NEW") + [bar(5, "ONCE")]
    result = anomalies.unusual_ticker_days(make_df(spark, rows))
    assert result.where(col("score").isNotNull()).count() == 44
    assert collect_rows(result.where("ticker = 'ONCE'").select("days", "score")) == [
        (1, 0)
    ]
    assert_same_rows(
        result.where("needs_review").select(
            "datetrans", "reason", col("position") <= 3
        ),
        [(day(10), "volume", True), (day(20), "range", True), (day(30), "path", True)],
    )


def test_anomaly_scores_are_finite_on_messy_data(spark, messy_market):
    scores = table(anomalies.unusual_ticker_days(load_bars(spark, messy_market)))
    assert len(scores) and np.isfinite(scores.score).all()
    assert not scores.duplicated(["ticker", "position"]).any()


def test_recommendations_follow_trend_liquidity_and_holdings(spark):
    rising_prices = [100 + n for n in range(60)]
    falling_prices = [200 - n for n in range(60)]
    bars = [
        *make_daily_bars(rising_prices, ticker="UP", volume=1e5),
        *make_daily_bars(rising_prices, ticker="THIN", volume=1),
        *make_daily_bars(rising_prices[:40], ticker="GONE", volume=1e5),
        *make_daily_bars([10] * 58 + [100, 100], ticker="SPLIT", volume=1e5),
        *make_daily_bars(falling_prices, ticker="DOWN", volume=1e5),
    ]
    trades = [(1, "DOWN", "buy", 50), (2, "UP", "sell", 30), (3, "UP", "buy", 5000)]
    fills = [
        (
            fill_id,
            fill_id,
            account_id,
            ticker,
            day(1),
            "10:00:00",
            side,
            quantity,
            100,
            100,
        )
        for fill_id, (account_id, ticker, side, quantity) in enumerate(trades)
    ]
    baskets = [
        (1, 4, "watch list", ["THIN", "GONE", "SPLIT"]),
        (2, None, "no owner", ["UP"]),
    ]
    result = recommendations.client_trade_recommendations(
        make_df(spark, bars),
        make_df(spark, fills, FILLS_SCHEMA),
        make_df(spark, baskets, BASKETS_SCHEMA),
    )
    assert_same_rows(
        result.select("account_id", "ticker", "action", "quantity"),
        [
            (1, "DOWN", "sell", 50),
            (1, "UP", "buy", 628),
            (2, "UP", "cover", 30),
            (4, "UP", "buy", 628),
        ],
    )


def test_recommendations_ignore_outlier_date_and_flag_stale_holdings(spark):
    falling_prices = [200 - n for n in range(60)]
    bars = [
        row
        for ticker in "ABCD"
        for row in make_daily_bars(falling_prices, ticker=ticker, volume=1e5)
    ]
    bars += make_daily_bars(falling_prices[:20], ticker="GONE", volume=1e5)
    trades = [
        (1, "GONE", 5),
        (1, "UNPRICED", 7),
        *((n, "A", n**4) for n in range(2, 15)),
    ]
    fills = [
        (
            fill_id,
            fill_id,
            account_id,
            ticker,
            day(9),
            "10:00:00",
            "buy",
            quantity,
            100,
            100 + quantity**0.5 / 999,
        )
        for fill_id, (account_id, ticker, quantity) in enumerate(trades)
    ]

    def run_recommendations(bar_rows, **options):
        inputs = (
            make_df(spark, bar_rows),
            make_df(spark, fills, FILLS_SCHEMA),
            make_df(spark, [], BASKETS_SCHEMA),
        )
        return recommendations.client_trade_recommendations(*inputs, **options)

    baseline_rows = run_recommendations(bars).collect()
    assert_same_rows(
        run_recommendations([*bars, bar(9, "B", day(200))]), map(tuple, baseline_rows)
    )
    flagged_holdings = {
        (row.ticker, row.quantity) for row in baseline_rows if row.action == "review"
    }
    assert flagged_holdings == {("GONE", 5), ("UNPRICED", 7)}
    costs = [
        row.expected_cost_bps for row in sorted(baseline_rows) if row.action == "sell"
    ]
    assert len(costs) == 13 and costs[-1] > 2 * costs[6] > 4 * costs[2]
    as_of_df = run_recommendations(bars, as_of=day(19)).where("ticker = 'GONE'")
    assert collect_rows(as_of_df.select("action", "price")) == [("sell", 181)]


@pytest.mark.parametrize("market", ["medium_market", "messy_market"])
def test_recommendations_respect_policy_limits(spark, request, market):
    market = request.getfixturevalue(market)
    inputs = [
        load_table(spark, market, name)
        for name in ("minute_bars", "trade_fills", "baskets")
    ]
    result = table(recommendations.client_trade_recommendations(*inputs))
    buys = result[result.action == "buy"]
    non_buys = result[result.action != "buy"]
    assert len(result) and not result.duplicated(["account_id", "ticker"]).any()
    assert (buys.net_yearly_pct > 20).all() and (buys.order_value <= 100_000).all()
    assert (buys.groupby("account_id").size() <= 3).all()
    assert (non_buys.quantity <= non_buys.held_quantity.abs()).all()
