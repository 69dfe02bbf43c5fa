from datetime import date, datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from minutebars.functions import clock, lines
from minutebars.functions.clock import Period
from tests.markets import EDGE_CASE_DATES, EDGE_CASE_TIMES
from tests.support import collect_column, make_df, collect_rows


def test_is_valid_date_matches_calendar_from_1900_to_2999(spark):
    candidates_df = spark.range(18_990_000, 30_010_000).filter(
        "id % 10000 < 1400 AND id % 100 < 33"
    )
    valid_df = candidates_df.selectExpr("string(id) AS datetrans").filter(
        clock.is_valid_date()
    )
    start, end = date(1900, 1, 1), date(2999, 12, 31)
    parsed = clock.parse_date()
    stats = valid_df.agg(
        count("*"), count_distinct(parsed), F.min(parsed), F.max(parsed)
    ).first()
    assert tuple(stats) == ((end - start).days + 1, (end - start).days + 1, start, end)


def test_malformed_dates_and_times_are_rejected_without_raising(spark):
    dates_df = make_df(
        spark,
        [(text,) for text in [*EDGE_CASE_DATES, "20150701\n"]],
        "datetrans string",
    )
    assert collect_column(
        dates_df.filter(clock.parse_date().isNotNull()), "datetrans"
    ) == ["20150704"]
    times_df = make_df(
        spark,
        [(text,) for text in [*EDGE_CASE_TIMES, "09:16:00\n"]],
        "timetrans string",
    )
    assert collect_column(times_df.filter(clock.is_valid_time()), "timetrans") == [
        "00:00:00",
        "23:59:59",
    ]


def test_timestamps_ignore_daylight_saving(spark):
    dst_gap_df = make_df(
        spark, [("20151018", "00:17:30")], "datetrans string, timetrans string"
    )
    timestamp = clock.bar_time()
    result = dst_gap_df.select(
        timestamp,
        clock.window_start(timestamp, 5),
        clock.format_period(timestamp, Period.HOUR),
    )
    assert collect_rows(result) == [
        (datetime(2015, 10, 18, 0, 17, 30), datetime(2015, 10, 18, 0, 15), "2015101800")
    ]


def test_parses_only_finite_decimal_numbers(spark):
    # Synthetic field values, most of them intentionally malformed.
    valid_values = {
        "7": 7,
        " -7.5 ": -7.5,
        "+.5": 0.5,
        "7.": 7,
        "1e2": 100,
        "1E-2": 0.01,
        "1e-999": 0,
    }
    invalid_values = [
        "",
        " ",
        "9" * 400,
        "\t7",
        "1 2",
        *". 1.2.3 NaN Infinity 1e999 1f 0x10 ٧".split(),
    ]
    fields_df = make_df(
        spark, [(text,) for text in [*valid_values, *invalid_values]], "field string"
    )
    parsed = dict(
        collect_rows(
            fields_df.selectExpr("field", lines.parse_bar_fields(["field"] * 9)[-1])
        )
    )
    assert parsed == valid_values | dict.fromkeys(invalid_values)
