"""Tests that compare each report with its SQL specification."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from minutebars.plans.index import all_reports
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_rows,
)

REPORTS = all_reports()
REPORTS_WITH_SQL = [name for name, report in REPORTS.items() if report.sql]


@pytest.fixture(scope="module")
def outcomes() -> dict[str, Future]:
    return {}


@pytest.fixture
def side_by_side(request, outcomes):
    """Return a function that runs a per-report check concurrently for a test's selected cases.

    The first case runs all the checks, since running reports sequentially would leave most cores
    idle. Each case still passes or fails independently.
    """

    def run_concurrently(check_report):
        current_item = request.node
        if current_item.nodeid not in outcomes:
            with ThreadPoolExecutor(max_workers=6) as pool:
                for item in request.session.items:
                    if item.function is current_item.function:
                        report_name = item.callspec.params["name"]
                        outcomes[item.nodeid] = pool.submit(check_report, report_name)
        outcomes[current_item.nodeid].result()

    return run_concurrently


def assert_report_matches_sql(spark, report_name, data_dir):
    result = REPORTS[report_name].run(spark, data_dir)
    plan = physical_plan(result)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    assert_matches_sql(result, data_dir, REPORTS[report_name].sql)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_messy_data(spark, messy_market, side_by_side, name):
    side_by_side(
        lambda report_name: assert_report_matches_sql(spark, report_name, messy_market)
    )


@pytest.mark.parametrize(
    "name", [name for name in REPORTS_WITH_SQL if not name.startswith("stream_")]
)
def test_report_matches_sql_on_typical_data(spark, small_market, side_by_side, name):
    side_by_side(
        lambda report_name: assert_report_matches_sql(spark, report_name, small_market)
    )


@pytest.mark.parametrize(
    "name", ["exponential_moving_average", "forecast_minute_volume"]
)
def test_splitting_oversized_days_preserves_results(
    spark, messy_market, max_group_rows, name
):
    expected = collect_rows(REPORTS[name].run(spark, messy_market))
    max_group_rows(20)
    assert_same_rows(REPORTS[name].run(spark, messy_market), expected)


@pytest.mark.parametrize("name", ["intraday_crossovers", "comovement_groups"])
def test_result_is_recoverable_after_executor_loss(
    spark, messy_market, max_group_rows, name
):
    max_group_rows(38)
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    existing_rdd_ids = set(get_persistent_rdds())
    result = REPORTS[name].run(spark, messy_market)
    expected = result.collect()
    assert set(get_persistent_rdds()) <= existing_rdd_ids
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("name", REPORTS)
def test_report_handles_empty_tables(spark, empty_market, side_by_side, name):
    def check_empty_input(report_name):
        if REPORTS[report_name].sql:
            assert_report_matches_sql(spark, report_name, empty_market)
        else:
            assert REPORTS[report_name].run(spark, empty_market).collect() == []

    side_by_side(check_empty_input)
