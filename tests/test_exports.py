import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from minutebars.errors import VerificationError
from minutebars.jobs import exports
from minutebars.sources import delimited
from minutebars.sources.tables import load_bars
from tests.support import (
    assert_same_rows,
    bar,
    make_df,
    collect_rows,
    snapshot,
    read_text_lines,
)

SPECIAL_CHARS = st.sampled_from(',"\\ \t\r\n#\0é\N{BYTE ORDER MARK}')
TEXT_VALUES = st.none() | st.lists(SPECIAL_CHARS | st.characters(codec="utf-8")).map(
    "".join
)
NUMERIC_VALUES = st.none() | st.floats(allow_nan=False, allow_infinity=False)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(st.tuples(TEXT_VALUES, TEXT_VALUES, NUMERIC_VALUES), min_size=20))
@example(
    rows=[("\N{BYTE ORDER MARK}1", "", None), (None, None, None), ("", " ", 0.1 + 0.2)]
)
@example(rows=[('"\0', "\r\n", -0.0)])
def test_delimited_export_round_trips_strings_and_numbers(
    spark, tmp_path_factory, rows
):
    source_df = make_df(spark, rows, "one string, other string, number double")
    exported_df = delimited.export_delimited(
        source_df, str(tmp_path_factory.mktemp("export"))
    )
    assert sorted(map(repr, collect_rows(exported_df))) == sorted(map(repr, rows))


def test_export_bars_overwrites_previous_export(
    spark, tmp_path, messy_market, nine_bars
):
    exports.export_bars(nine_bars, str(tmp_path))
    bars = load_bars(spark, messy_market)
    assert_same_rows(exports.export_bars(bars, str(tmp_path)), collect_rows(bars))


def test_export_layouts(tmp_path, nine_bars):
    exports.export_top_ranges(nine_bars, ["AAA", "BBB"], str(tmp_path), limit=2)
    assert read_text_lines(tmp_path) == [
        "AAA,20150630,6.0,200.0,10.0",
        "AAA,20150701,5.0,200.0,15.0",
    ]
    exports.export_moving_average(nine_bars, "AAA", str(tmp_path), window=30)
    assert read_text_lines(tmp_path) == [
        "AAA,20150630,10.0,200.0,10.0",
        "AAA,20150701,15.0,200.0,12.5",
    ]


def test_liquidity_export_is_globally_sorted_and_never_overwritten(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(delimited, "_ROWS_PER_FILE", 7)
    output_dir = tmp_path / "ranking"
    bars = make_df(spark, [bar(i * 37 % 101, f"T{i}") for i in range(100)])
    exports.export_liquidity(bars, str(output_dir), sep="\t")
    values = [float(line.split("\t")[-1]) for line in read_text_lines(output_dir)]
    assert len(values) == 100 and values == sorted(values, reverse=True)

    before = snapshot(output_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        exports.export_liquidity(bars, str(output_dir))
    assert snapshot(output_dir) == before


def test_save_result_writes_header_and_rejects_unsafe_names(tmp_path, nine_bars):
    delimited.save_result(
        nine_bars.select("ticker", "volume").limit(1), str(tmp_path), "first"
    )
    assert read_text_lines(tmp_path / "first") == ["ticker,volume", "AAA,100.0"]
    for name in ("", "..", "a/b"):
        with pytest.raises(ValueError):
            delimited.save_result(nine_bars, str(tmp_path), name)


def test_republishing_removes_stale_rows(tmp_path, nine_bars):
    destinations = {name: str(tmp_path / name) for name in ("serving", "backup")}
    for bars in (nine_bars, nine_bars.filter("ticker = 'BBB'")):
        exports.publish_moving_averages(bars, str(tmp_path / "export"), destinations)
    for output_dir in ("export/ma10day", "serving/ma30day", "backup/ma10day"):
        assert read_text_lines(tmp_path / output_dir) == [
            "BBB,20150701,100.0,10.0,100.0",
            "BBB,20150702,90.0,30.0,95.0",
        ]


def test_verify_copies_fails_when_duplicate_counts_differ(spark):
    source_df = make_df(spark, map(bar, [1, 1, 2]))
    copy_df = make_df(spark, map(bar, [1, 2, 2]))
    delimited.verify_copies(source_df, [source_df])
    with pytest.raises(VerificationError):
        delimited.verify_copies(source_df, [source_df, copy_df])
