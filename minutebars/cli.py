"""The command line: ``python -m minutebars <command>``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from minutebars.jobs import (
    basket_analysis,
    chart_publishing,
    chosen_tickers,
    liquidity_ranking,
    portfolio_backtest,
    regular_minutes,
    ticker_analysis,
    validation,
)
from minutebars.jobs.daily_summary import DailySummary
from minutebars.jobs.feed_merge import MergedBars
from minutebars.operators.gains import PERIOD_END, PERIOD_START
from minutebars.plans.index import all_reports
from minutebars.schemas import (
    BAR_COLUMNS,
    BASKETS_SCHEMA,
    CALENDAR_SCHEMA,
    CORPORATE_ACTIONS_SCHEMA,
    FEED_SCHEMA,
    FILLS_SCHEMA,
)
from minutebars.session import build_session
from minutebars.sources import bulk, catalog, crawler, discovery, sync, text
from minutebars.sources.delimited import save_result
from minutebars.sources.mirror import Mirror
from minutebars.streaming.base import stream_table
from minutebars.streaming.days import CrossoverAlerts, DailyRange
from minutebars.streaming.fills import FillSlippage
from minutebars.streaming.ingest import FeedIngest
from minutebars.streaming.tickers import FileLiquidity, LatestQuotes
from minutebars.streaming.windows import FeedAlarms, TenMinuteLiquidity

Arguments = argparse.Namespace

_STREAMING_JOBS = {
    "ingest": FeedIngest,
    "latest-quotes": LatestQuotes,
    "daily-range": DailyRange,
    "crossovers": CrossoverAlerts,
    "ten-minute-liquidity": TenMinuteLiquidity,
}

_POSITIONAL_ARG_HELP = {
    "raw": "folder of headerless comma-delimited bar files",
    "source": "folder of raw files, or one with a Parquet 'listing' and the delivered 'files'",
    "copy": "folder for the first copy and the log",
    "backup": "folder for the second copy",
    "actions": "catalog name of the table of split notices",
    "data": "folder with the market tables",
    "table": "catalog name of the bars table",
    "ticker": "ticker whose mean volume is reported",
    "output": "folder for the results",
    "work": "folder for the job's own tables and progress; reuse it to resume",
    "publish": "folder for the published releases",
    "load": "Parquet file or folder of feed messages",
    "feed": "folder in which Parquet files of feed messages land",
    "fills": "folder in which Parquet files of executed trades land",
    "calendar": "Parquet table of trading days",
}


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the ready-made reports."""
    report = all_reports()[args.name]
    keeps_files = args.save and report.writes_files
    options = {"output_dir": f"{args.save}/{args.name}_files"} if keeps_files else {}
    result = report.run(spark, args.data, **options)
    return save_result(result, args.save, args.name) if args.save else result


def _inventory(spark: SparkSession, args: Arguments) -> DataFrame:
    """List each raw file's size, lines and rows."""
    lines = text.read_lines(spark, args.raw)
    return discovery.summarize_landed_files(lines, "file_path").orderBy("file_path")


def _discover(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find each raw file's columns and their likely types."""
    columns = discovery.infer_schema(text.read_lines(spark, args.raw), "file_path")
    return columns.orderBy("file_path", "position")


def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the sound lines of raw files as bars and quarantine the rest."""
    lines = text.read_lines(spark, args.raw).select("file_path", "line")
    accepted = f"{args.output}/accepted"
    quarantine = f"{args.output}/quarantine"
    verdicts = validation.validate_bars(lines, accepted, quarantine)
    return verdicts.groupBy("verdict").count()


def _import(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bulk-load raw files into a Parquet table split by month."""
    return (
        bulk.import_bars(spark, args.raw, args.output)
        .groupBy("month")
        .count()
        .orderBy("month")
    )


def _sync(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bring a landing folder in step with a source, taking only what is new or changed."""
    return sync.sync_bars(spark, args.source, args.work).ledger()


def _mirror(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy a plain folder's new and changed files to two targets, and log the bars they changed."""
    mirror = Mirror(spark, args.copy, args.backup)
    mirror.sync(args.raw, args.table)
    return mirror.ledger().orderBy("sync_day", "file_name")


def _crawl(spark: SparkSession, args: Arguments) -> DataFrame:
    """Make a growing folder's new files and columns visible in an all-text catalog table."""
    return crawler.refresh_bars(spark, args.table, args.raw, args.work)


def _resolve_bars_table(spark: SparkSession, args: Arguments) -> str:
    if args.raw:
        crawler.crawl_and_register_bars(spark, args.table, args.raw)
    elif args.imported:
        bulk.register_working_table(spark, args.table, args.imported)
    return args.table


def _ticker_analysis(spark: SparkSession, args: Arguments) -> DataFrame:
    """Save the first-look analysis of some or all tickers."""
    table = _resolve_bars_table(spark, args)
    return ticker_analysis.run(spark, table, args.tickers, args.output, args.month)


def _basket_analysis(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export the deep analysis of some tickers, by default the three widest-ranging."""
    table = _resolve_bars_table(spark, args)
    return basket_analysis.run(
        spark, table, args.output, tickers=args.tickers, period=args.period
    )


def _chosen_tickers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export the deep analysis of one list of tickers, or of a whole table of lists."""
    if args.lists:
        baskets = spark.read.schema(BASKETS_SCHEMA).parquet(args.lists)
    else:
        baskets = chosen_tickers.create_single_basket(spark, args.tickers)
    table = _resolve_bars_table(spark, args)
    return chosen_tickers.run(
        spark, table, baskets, args.output, *args.period, args.charted
    )


def _portfolio_backtest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Test holding each month's liquid top gainers against the yearly profit target."""
    if args.notices:
        catalog.register_external_table(
            spark, args.actions, args.notices, CORPORATE_ACTIONS_SCHEMA
        )
    holdings = portfolio_backtest.run(
        spark, _resolve_bars_table(spark, args), args.actions, args.output
    )
    return portfolio_backtest.yearly_profit(holdings)


def _regular_minutes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store exactly one row per ticker and session minute, and quarantine unusable bars."""
    calendar = spark.read.schema(CALENDAR_SCHEMA).parquet(args.calendar)
    return regular_minutes.run(
        spark, _resolve_bars_table(spark, args), calendar, args.output
    )


def _liquidity_ranking(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank the tickers of raw files by price, volume and liquidity."""
    lists = liquidity_ranking.run(spark, args.raw, args.ticker, args.output)
    return lists.orderBy("ranking", "position")


def _charts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Take delivered files all the way to published chart data."""
    return chart_publishing.run(spark, args.source, args.work, args.publish)


def _merge_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert a load of feed messages into stored bars, and update their daily summary."""
    table = MergedBars(spark, args.work)
    summary = DailySummary(spark, f"{args.work}/summary")
    if args.start_from:
        table.start_from(spark.read.parquet(args.start_from).select(*BAR_COLUMNS))
        summary.build(table.bars())
    load = spark.read.schema(FEED_SCHEMA).parquet(args.load)
    table.merge(load)
    if args.fold:
        table.fold()
    return summary.update(table.bars_near(load), load)


def _tables(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the catalog's tables."""
    return catalog.list_tables(spark)


def _stream_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep a table current from the live feed."""
    job = _STREAMING_JOBS[args.job](spark, args.work)
    return job.run(stream_table(spark, args.feed, FEED_SCHEMA), every=args.every)


def _stream_alarms(spark: SparkSession, args: Arguments) -> DataFrame:
    """Watch the live feed for silence and for faulty messages."""
    job = FeedAlarms(
        spark, args.work, spark.read.schema(CALENDAR_SCHEMA).parquet(args.calendar)
    )
    return job.run(stream_table(spark, args.feed, FEED_SCHEMA), every=args.every)


def _stream_fills(spark: SparkSession, args: Arguments) -> DataFrame:
    """Match executed trades with the live feed."""
    streams = stream_table(spark, args.fills, FILLS_SCHEMA), stream_table(
        spark, args.feed, FEED_SCHEMA
    )
    return FillSlippage(spark, args.work).run(*streams, every=args.every)


def _stream_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update every ticker's liquidity whenever a raw file lands."""
    return FileLiquidity(spark, args.work).run(
        text.stream_bars(spark, args.raw), every=args.every
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "minutebars", description="Analytics for minute bars."
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    parser.add_argument(
        "--rows", type=int, default=70, help="how many result rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("reports", help="List the ready-made reports.").set_defaults(
        action=None
    )

    def command(
        action: Callable, *positionals: str, **choices
    ) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=action.__doc__, description=action.__doc__)
        sub.set_defaults(action=action)
        for argument, allowed in choices.items():
            sub.add_argument(
                argument, choices=allowed, metavar=argument, help=", ".join(allowed)
            )
        for argument in positionals:
            sub.add_argument(argument, help=_POSITIONAL_ARG_HELP[argument])
        return sub

    report = command(_report, "data", name=list(all_reports()))
    report.add_argument(
        "--save", metavar="FOLDER", help="keep all rows and any exports here"
    )
    command(_inventory, "raw")
    command(_discover, "raw")
    command(_validate, "raw", "output")
    command(_import, "raw", "output")
    command(_sync, "source", "work")
    mirror = command(_mirror, "raw", "copy", "backup")
    mirror.add_argument(
        "--table", default="market.raw_bars", help="catalog name of the copy"
    )
    command(_crawl, "raw", "table", "work")
    command(_tables)
    command(_liquidity_ranking, "raw", "ticker", "output")

    first_look = command(_ticker_analysis, "table", "output")
    first_look.add_argument("--tickers", nargs="+", help="default: all")
    first_look.add_argument(
        "--month", default=ticker_analysis.FOCUS_MONTH, help="as yyyyMM"
    )
    period = {
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "only these days, as yyyyMMdd",
    }
    basket = command(_basket_analysis, "table", "output")
    basket.add_argument(
        "--tickers", nargs="+", help="default: the three widest-ranging"
    )
    basket.add_argument("--period", **period)
    chosen = command(_chosen_tickers, "table", "output")
    choice = chosen.add_mutually_exclusive_group(required=True)
    choice.add_argument("--tickers", nargs="+", help="one list of tickers")
    choice.add_argument("--lists", metavar="FOLDER", help="Parquet table of baskets")
    chosen.add_argument("--period", default=(PERIOD_START, PERIOD_END), **period)
    chosen.add_argument(
        "--charted", metavar="TICKER", help="default: that with the widest day"
    )
    backtest = command(_portfolio_backtest, "table", "actions", "output")
    backtest.add_argument(
        "--notices", metavar="FOLDER", help="first register this Parquet table"
    )
    regular = command(_regular_minutes, "table", "calendar", "output")
    for sub in (first_look, basket, chosen, backtest, regular):
        origin = sub.add_mutually_exclusive_group()
        origin.add_argument(
            "--raw", metavar="FOLDER", help="first register these raw files"
        )
        origin.add_argument(
            "--imported", metavar="FOLDER", help="first register this import"
        )
    command(_charts, "source", "work", "publish")
    merge = command(_merge_feed, "load", "work")
    merge.add_argument(
        "--start-from", metavar="FOLDER", help="first reset to these Parquet bars"
    )
    merge.add_argument(
        "--fold", action="store_true", help="then rewrite the changed days"
    )

    for sub in (
        command(_stream_feed, "feed", "work", job=list(_STREAMING_JOBS)),
        command(_stream_alarms, "feed", "calendar", "work"),
        command(_stream_fills, "fills", "feed", "work"),
        command(_stream_files, "raw", "work"),
    ):
        sub.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, report in all_reports().items():
            print(f"{name:30}{report.purpose}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("minutebars").setLevel(logging.INFO)
    args.action(build_session(args.master), args).show(args.rows, truncate=False)
