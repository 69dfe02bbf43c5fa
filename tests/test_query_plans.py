"""Physical plan regression tests for column pruning, shuffle counts and pushdown."""

import re

import pytest

from minutebars.operators import intraday
from minutebars.plans.index import all_reports
from minutebars.sources.tables import load_bars
from tests.support import physical_plan

REPORTS = all_reports()


def get_scanned_columns(plan: str) -> list[set[str]]:
    """Return the set of columns read by each scan in the physical plan."""
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [
        {field.partition(":")[0] for field in schema.split(",")} for schema in schemas
    ]


@pytest.mark.parametrize(
    ("name", "shuffles", "columns"),
    [
        ("bar_counts", 1, "ticker"),
        ("volume_stats", 1, "ticker volume"),
        ("daily_range", 1, "ticker datetrans highprice lowprice"),
        ("top_range_pct", 2, "ticker datetrans highprice lowprice closeprice"),
        ("ma_window_sweep", 2, "ticker datetrans closeprice"),
        ("time_to_fill", 1, "ticker datetrans timetrans closeprice volume"),
        ("entry_signals", 1, "ticker datetrans timetrans transid closeprice"),
        ("intraday_round_trips", 1, "ticker datetrans timetrans transid closeprice"),
    ],
)
def test_plan_has_single_column_pruned_scan_and_expected_shuffles(
    spark, small_market, name, shuffles, columns
):
    plan = physical_plan(REPORTS[name].run(spark, small_market))
    assert get_scanned_columns(plan) == [set(columns.split())]
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles


@pytest.mark.parametrize(
    "name", ["preview_ticker", "rank_by_price", "basket_top_ranges"]
)
def test_top_n_applies_partial_limit_before_shuffle(spark, small_market, name):
    plan = physical_plan(REPORTS[name].run(spark, small_market))
    assert "row_number(), 10, Partial" in plan


def test_ticker_filter_is_pushed_down(spark, small_market):
    plan = physical_plan(
        intraday.entry_signals(load_bars(spark, small_market), ["A", "B"])
    )
    assert "In(ticker, [A,B])" in plan
