"""Tests for the core analytics against hand-computed results, including row order."""

import pytest

from minutebars.operators import daily, intraday, profiling, ranges, rankings
from tests.support import (
    assert_rows_in_order,
    assert_same_rows,
    bar,
    collect_column,
    make_df,
    make_daily_bars,
    make_minute_bars,
    collect_rows,
)


def test_previews(nine_bars):
    assert_same_rows(profiling.preview(nine_bars), collect_rows(nine_bars))
    assert profiling.preview(nine_bars, 4).count() == 4
    assert collect_column(profiling.preview_ticker(nine_bars, "AAA", 2), "transid") == [
        "1",
        "2",
    ]


def test_profiles(nine_bars):
    assert_rows_in_order(
        profiling.bar_counts(nine_bars), [("AAA", 5), ("BBB", 2), ("ZZZ", 2)]
    )
    date_range_df = profiling.trading_date_range(nine_bars, "AAA")
    assert_same_rows(date_range_df, [("AAA", "20150630", "20150701", 5)])
    assert collect_column(profiling.first_day_bars(nine_bars, "BBB"), "closeprice") == [
        100
    ]
    assert collect_column(profiling.first_day_bars(nine_bars, "AAA"), "closeprice") == [
        10,
        12,
        8,
    ]
    assert_same_rows(profiling.volume_stats(nine_bars, "AAA"), [("AAA", 200, 100, 300)])


def test_average_volume_returns_row_even_for_unknown_ticker(nine_bars):
    assert collect_rows(profiling.average_volume(nine_bars, "AAA")) == [("AAA", 200)]
    assert collect_rows(profiling.average_volume(nine_bars, "NONE")) == [("NONE", None)]


@pytest.mark.parametrize(
    ("rank", "expected"),
    [
        (rankings.rank_by_price, [("BBB", 100), ("AAA", 16), ("ZZZ", 5)]),
        (rankings.rank_by_volume, [("AAA", 200), ("ZZZ", 25), ("BBB", 20)]),
        (
            rankings.rank_by_liquidity,
            [("AAA", 200, 12, 2400), ("BBB", 20, 95, 1900), ("ZZZ", 25, 2.5, 62.5)],
        ),
    ],
)
def test_rankings_sort_descending_and_ascending(nine_bars, rank, expected):
    assert_rows_in_order(rank(nine_bars), expected)
    assert_rows_in_order(rank(nine_bars, limit=2, ascending=True), expected[:0:-1])


def test_rankings_break_ties_by_ticker_and_always_sort_nulls_last(spark):
    bars = make_df(spark, [bar(None, "A"), bar(5, None), bar(5, "C"), bar(5, "B")])
    for ascending in (False, True):
        ranked_df = rankings.rank_by_price(bars, ascending=ascending)
        assert collect_column(ranked_df, "ticker") == ["B", "C", None, "A"]


def test_ranges(nine_bars):
    assert collect_column(ranges.daily_range(nine_bars, "AAA"), "daily_atr") == [6, 5]
    assert_same_rows(
        ranges.monthly_range(nine_bars, "BBB", "201507"), [("BBB", "201507", 11, 95)]
    )
    assert_rows_in_order(
        ranges.top_daily_ranges(nine_bars, 3).select(
            "ticker", "datetrans", "daily_range"
        ),
        [("AAA", "20150630", 6), ("AAA", "20150701", 5), ("BBB", "20150702", 3)],
    )
    assert_rows_in_order(
        ranges.top_range_tickers(nine_bars, 2), [("AAA", 6), ("BBB", 3)]
    )


def test_liquidity_is_mean_volume_times_mean_price(nine_bars):
    top_range_df = ranges.top_range_liquidity(nine_bars, ["AAA", "ZZZ"], limit=1)
    assert_same_rows(top_range_df, [("AAA", "20150630", 6, 200, 10, 2000, 20_000)])


def test_range_pct_is_null_for_zero_price(nine_bars):
    rows = collect_rows(ranges.top_range_pct(nine_bars, ["AAA", "ZZZ"]))
    assert (rows[0], rows[-1]) == (
        ("AAA", "20150630", 6, 60),
        ("ZZZ", "20150630", 0, None),
    )


def test_intraday_moving_average_resets_each_day(nine_bars):
    averages_df = intraday.intraday_moving_average(nine_bars, "AAA")
    assert collect_column(averages_df, "ma_10min_price") == [10, 11, 10, 14, 15]
    assert collect_column(averages_df, "ma_10min_volume") == [100, 200, 200, 100, 200]


def test_signals_and_crossovers(nine_bars):
    assert_rows_in_order(
        intraday.entry_signals(nine_bars, "AAA", limit=50),
        [
            ("AAA", "20150630", "09:17:00", 12, 11, 1),
            ("AAA", "20150701", "09:17:00", 16, 15, 1),
        ],
    )
    exit_row = ("AAA", "20150630", "09:30:00", 8, 10)
    assert_same_rows(intraday.exit_signals(nine_bars, "AAA"), [(*exit_row, 2)])
    assert_same_rows(intraday.intraday_crossovers(nine_bars), [(*exit_row, "exit")])
    assert_same_rows(
        intraday.signal_liquidity(nine_bars, "AAA", 2000).select(
            "liquidity", "is_liquid"
        ),
        [(3600.0, True), (1600.0, False), (4800.0, True)],
    )


def test_constant_price_produces_no_signals(spark):
    assert (
        intraday.signal_liquidity(
            make_df(spark, make_minute_bars([100.05] * 20))
        ).count()
        == 0
    )


def test_null_rows_count_toward_sliding_window_size(spark):
    bars = make_df(spark, make_minute_bars([1, 2, None, 6, None, None]))
    averages_df = intraday.intraday_moving_average(bars, window=2, limit=6)
    assert collect_column(averages_df, "ma_2min_price") == [1, 1.5, 2, 6, 6, None]


def test_daily_moving_average_weights_days_equally(nine_bars):
    averages_df = daily.daily_moving_average(nine_bars, "AAA", window=10, limit=2000)
    assert averages_df.columns[-1] == "ma_10day_close"
    assert collect_column(averages_df, "ma_10day_close") == [10, 12.5]


def test_daily_moving_average_uses_sliding_windows(spark):
    averages_df = daily.daily_moving_average(
        make_df(spark, make_daily_bars(range(1, 32))), limit=31
    )
    assert collect_rows(averages_df)[-1][-2:] == (26.5, 16.5)


def test_rejects_zero_window_size(nine_bars):
    with pytest.raises(ValueError):
        daily.daily_moving_average(nine_bars, window=0)
    with pytest.raises(ValueError):
        intraday.entry_signals(nine_bars, window=0)
