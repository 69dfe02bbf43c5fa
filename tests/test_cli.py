"""End-to-end tests that run jobs through the CLI."""

from datetime import datetime

import pytest

from minutebars.cli import main
from minutebars.jobs.feed_merge import MergedBars
from minutebars.schemas import FEED_SCHEMA
from tests.markets import write_market
from tests.support import bar, make_df, make_daily_bars, collect_rows, read_text_lines


@pytest.fixture
def run(spark, capsys):
    def invoke(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return invoke


def test_reports_are_listed_and_saved(run, small_market, tmp_path):
    assert "top_daily_rangesThetenwidest" in run("reports")
    run("report", "bar_counts", small_market, "--save", tmp_path)
    saved_lines = read_text_lines(tmp_path / "bar_counts")
    assert saved_lines[0] == "ticker,cnt" and len(saved_lines) == 11
    run("report", "export_top_ranges", small_market, "--save", tmp_path)
    assert (
        len(read_text_lines(tmp_path / "export_top_ranges_files" / "top_ranges")) == 10
    )


def test_raw_files_are_inspected_and_validated(run, raw_folder, tmp_path):
    assert "two.csv" in run("inventory", raw_folder)
    assert "|8|col8|double|" in run("discover", raw_folder)
    assert "|bad_price|1|" in run("validate", raw_folder, tmp_path / "checked")


def test_ticker_analysis_saves_each_result_with_a_header(run, raw_folder, tmp_path):
    output_dir = tmp_path / "results"
    overview = run(
        "ticker-analysis",
        "cli.raw",
        output_dir,
        "--raw",
        raw_folder,
        "--tickers",
        "AAA",
    )
    assert (
        "|AAA|20150630|20150701|5|3|200.0|6.0|5.0|2|1|" in overview
        and "BBB" not in overview
    )
    assert {path.name for path in output_dir.iterdir()} == {
        *[
            "date_ranges",
            "first_day_bars",
            "volume_stats",
            "daily_ranges",
            "monthly_ranges",
        ],
        *["moving_averages", "entry_bars", "exit_bars"],
    }
    assert read_text_lines(output_dir / "exit_bars") == [
        "ticker,datetrans,timetrans,closeprice,ma_10min,ma_above_price",
        "AAA,20150630,09:30:00,8.0,10.0,2.0",
    ]


def test_basket_analysis_exports_from_an_imported_table(run, raw_folder, tmp_path):
    assert "|201506|4|" in run("import", raw_folder, tmp_path / "table")
    output_dir = tmp_path / "output"
    overview = run(
        "basket-analysis", "cli.bars", output_dir, "--imported", tmp_path / "table"
    )
    assert "|AAA|1|6.0|" in overview
    assert (
        read_text_lines(output_dir / "top_ranges")[0] == "AAA,20150630,6.0,200.0,10.0"
    )
    assert read_text_lines(output_dir / "market_top_gainers")[1] == "AAA,10.0,15.0,50.0"
    assert len(read_text_lines(output_dir / "market_top_ranges")) == 7
    assert (
        len(read_text_lines(output_dir / "ma10day"))
        == len(read_text_lines(output_dir / "ma30day"))
        == 6
    )


def test_liquidity_ranking_raises_if_output_dir_exists(run, raw_folder, tmp_path):
    output_dir = tmp_path / "ranking"
    assert "|chosen_volume|1|NONE|NULL|" in run(
        "liquidity-ranking", raw_folder, "NONE", output_dir
    )
    assert read_text_lines(output_dir) == [
        "AAA,200.0,12.0,2400.0",
        "BBB,20.0,95.0,1900.0",
        "ZZZ,25.0,2.5,62.5",
    ]
    with pytest.raises(FileExistsError):
        run("liquidity-ranking", raw_folder, "AAA", output_dir)


def test_merge_feed_applies_correction_to_summary(spark, run, raw_folder, tmp_path):
    run("import", raw_folder, tmp_path / "table")
    correction = (1, datetime(2015, 10, 7), *bar(50, "BBB", transid="6"))
    make_df(spark, [correction], FEED_SCHEMA).write.parquet(str(tmp_path / "load"))
    summary_changes = run(
        "merge-feed",
        tmp_path / "load",
        tmp_path / "work",
        "--start-from",
        tmp_path / "table",
    )
    assert (
        "|BBB|20150702|1|3.0|90.0|30.0|70.0|" in summary_changes
        and "AAA" not in summary_changes
    )


def test_stream_processes_available_files_and_terminates(run, raw_folder, tmp_path):
    assert "|AAA|5|200.0|12.0|2400.0|" in run(
        "stream-files", raw_folder, tmp_path / "work"
    )


def test_merge_feed_upserts_correction_into_saved_report_output(spark, run, tmp_path):
    data_dir = write_market(tmp_path, minute_bars=[bar(1), bar(1)])
    run("report", "merge_feed_into_bars", data_dir, "--save", tmp_path / "saved")
    make_df(spark, [(1, datetime(2015, 10, 7), *bar(50))], FEED_SCHEMA).write.parquet(
        str(tmp_path / "load")
    )
    work_dir = tmp_path / "saved" / "merge_feed_into_bars_files"
    run("merge-feed", tmp_path / "load", work_dir, "--fold")
    assert collect_rows(MergedBars(spark, str(work_dir)).bars()) == [(*bar(50), 1)]


def test_jobs_filter_by_tickers_and_date_range(run, raw_folder, tmp_path):
    common_args = (
        "--raw",
        raw_folder,
        "--tickers",
        "BBB",
        "AAA",
        "--period",
        "20150701",
        "20150702",
    )
    overview = run("basket-analysis", "cli.raw", tmp_path / "basket", *common_args)
    assert "|AAA|1|5.0|20150701|20150701|" in overview and "ZZZ" not in overview

    output_dir = tmp_path / "chosen"
    overview = run(
        "chosen-tickers", "cli.raw", output_dir, *common_args, "--charted", "BBB"
    )
    assert "|1|BBB|20150701|20150702|-10.0|2|true|95.0|95.0|" in overview
    assert (
        read_text_lines(output_dir / "top_ranges")[0]
        == "1,1,AAA,20150701,5.0,200.0,15.0"
    )
    assert [line[:3] for line in read_text_lines(output_dir / "ma30day")] == ["BBB"] * 2
    assert "1,BBB,100.0,90.0,-10.0,-10.0" in read_text_lines(
        output_dir / "price_changes"
    )


def test_local_directory_is_synced_mirrored_and_charted(run, raw_folder, tmp_path):
    assert "|one.csv|new|" in run("sync", raw_folder, tmp_path / "landing")
    assert "|two.csv|new|" in run(
        "mirror", raw_folder, tmp_path / "copy", tmp_path / "backup"
    )
    chart_args = raw_folder, tmp_path / "work", tmp_path / "published"
    assert "|BBB|20150702|90.0|95.0|" in run("charts", *chart_args)
    (raw_folder / "two.csv").write_text("6,BBB,20150701,09:16:00,7,8,6,7,10\n")
    charts = run("charts", *chart_args)
    assert "|BBB|20150701|7.0|7.0|" in charts and "20150702" not in charts


def test_regular_minutes_fills_gaps_and_overwrites_previous_output(
    spark, run, raw_folder, tmp_path
):
    write_market(tmp_path, trading_days=[("20150630", "09:16:00", "09:20:00")])
    calendar_path = tmp_path / "trading_days.parquet"
    output_dir = tmp_path / "regular"
    for _ in range(2):
        daily_summary = run(
            "regular-minutes", "cli.raw", calendar_path, output_dir, "--raw", raw_folder
        )
    assert "|AAA|20150630|5|3|11.6|80.0|4|0|" in daily_summary
    assert spark.read.parquet(str(output_dir / "quarantine")).count() == 7


def test_backtest_adjusts_for_stock_split(run, tmp_path):
    prices = [100 * 1.001**i / (2 if i >= 45 else 1) for i in range(90)]
    lines = [",".join(map(str, row)) for row in make_daily_bars(prices, volume=1e4)]
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "bars.csv").write_text("\n".join(lines))
    write_market(
        tmp_path, corporate_actions=[(1, datetime(2015, 1, 1), "AAA", "20150215", 2.0)]
    )
    source_args = (
        "--raw",
        tmp_path / "raw",
        "--notices",
        tmp_path / "corporate_actions.parquet",
    )
    report = run(
        "portfolio-backtest",
        "cli.raw",
        "cli.actions",
        tmp_path / "results",
        *source_args
    )
    assert "|201502|201503|2|1.0607" in report and "|20.0|true|" in report
    assert read_text_lines(tmp_path / "results" / "holdings")[0].startswith(
        "month,ticker,growth"
    )
