"""Syncing deliveries and the restartable run built on it. All file contents are made up."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from minutebars.jobs import chart_publishing
from minutebars.schemas import LISTING_SCHEMA
from minutebars.sources import delimited, files, imported, sync
from minutebars.sources.mirror import Mirror
from minutebars.sources.stored import StoredTable
from tests.support import (
    Stop,
    assert_same_rows,
    collect_column,
    make_df,
    collect_rows,
    snapshot,
    stop,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Call to add a file with one bar per close to the source folder, and to list it."""

    def add(file_id, name, hour, closes):
        if closes is not None:
            folder = tmp_path / "source" / "files" / f"file_id={file_id}"
            folder.mkdir(parents=True)
            lines = [
                f"1,AAA,2015070{day},09:16:00,1,99,1,{close},1\n"
                for day, close in enumerate(closes, start=1)
            ]
            (folder / "bars.csv").write_text("".join(lines))
        listed = make_df(
            spark, [(file_id, name, datetime(2015, 10, 7, hour))], LISTING_SCHEMA
        )
        listed.write.mode("append").parquet(str(tmp_path / "source" / "listing"))

    return add


@pytest.fixture
def run_sync(spark, tmp_path):
    return lambda: sync.sync_bars(
        spark, str(tmp_path / "source"), str(tmp_path / "landing")
    )


def collect_landed_bars(landing):
    return sorted(
        collect_rows(landing.bars().select("file_name", "file_id", "closeprice"))
    )


def test_newer_deliveries_replace_older_ones(deliver, run_sync, monkeypatch):
    monkeypatch.setattr(sync, "DELIVERIES_PER_STEP", 2)
    for file_id, name in enumerate("abc"):
        deliver(file_id, name, 5, [1, 1])
    run_sync()
    deliver(3, "a", 6, [2])
    deliver(4, "b", 6, [])
    deliver(5, "c", 4, [3])
    assert collect_landed_bars(run_sync()) == [("a", 3, 2), ("c", 2, 1), ("c", 2, 1)]


def test_a_sync_with_nothing_new_reads_and_changes_nothing(deliver, run_sync, tmp_path):
    deliver(1, "a", 5, [1])
    run_sync()
    before = snapshot(tmp_path / "landing")
    (tmp_path / "source" / "files" / "file_id=1" / "bars.csv").write_text(
        "not read again"
    )
    assert collect_landed_bars(run_sync()) == [("a", 1, 1)]
    assert snapshot(tmp_path / "landing") == before


def test_a_stopped_sync_is_not_marked_complete_and_resumes(
    spark, deliver, run_sync, tmp_path, monkeypatch
):
    deliver(1, "a", 5, [1])
    first = run_sync().version()
    deliver(2, "b", 5, [2])
    overwrite = StoredTable.overwrite
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(StoredTable, "overwrite", lambda *args: stop(overwrite(*args)))
        run_sync()
    assert sync.Landing(spark, str(tmp_path / "landing")).version() is None

    landing = run_sync()
    assert collect_landed_bars(landing) == [("a", 1, 1), ("b", 2, 2)]
    assert landing.version() not in (None, first)
    assert sorted(collect_column(landing.ledger(), "file_id")) == [1, 2]


def test_a_listed_file_that_has_not_arrived_fails_the_sync(deliver, run_sync, tmp_path):
    deliver(1, "a", 5, None)
    with pytest.raises(AnalysisException):
        run_sync()
    assert not (tmp_path / "landing" / "_SYNCED").exists()


def test_a_failed_chart_run_publishes_nothing_and_a_restart_skips_finished_stages(
    spark, deliver, tmp_path, monkeypatch
):
    source, work, publish = (
        str(tmp_path / name) for name in ("source", "work", "publish")
    )

    def run_without(*steps):
        with monkeypatch.context() as patch:
            for step in steps:
                patch.setattr(f"{chart_publishing.__name__}.{step}", stop)
            return chart_publishing.run(spark, source, work, publish)

    deliver(1, "a", 5, [10, 20])
    with pytest.raises(Stop):
        run_without("chart_rows")
    assert not (tmp_path / "publish").exists()

    release = [
        ("AAA", "20150701", 10.0, 10.0, 10.0, None, None),
        ("AAA", "20150702", 20.0, 15.0, 15.0, "entry", "entry"),
    ]
    assert_same_rows(run_without("ImportedBars.update"), release)
    assert_same_rows(
        run_without("ImportedBars.update", "chart_rows", "publish_result"), release
    )

    deliver(2, "a", 6, [7])
    before = snapshot(tmp_path / "publish")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(delimited, "verify_copies", stop)
        run_without()
    assert snapshot(tmp_path / "publish") == before
    assert_same_rows(chart_publishing.read_published_charts(spark, publish), release)
    assert collect_column(run_without(), "daily_avg_close") == [7]


def test_an_import_leaves_unchanged_files_alone_and_resumes_after_a_stop(
    spark, deliver, run_sync, tmp_path, monkeypatch
):
    monkeypatch.setattr(imported, "FILES_PER_STEP", 2)
    table = imported.ImportedBars(spark, str(tmp_path / "work"))
    overwrite = StoredTable.overwrite
    for file_id, name in enumerate("abc"):
        deliver(file_id, name, 5, [file_id])
    assert table.update(run_sync()) == 3
    unchanged = tmp_path / "work" / "bars" / f"name_hash={sync.name_hash('c')}"
    before = snapshot(unchanged)

    deliver(3, "a", 6, [7, 8])
    deliver(4, "b", 6, [])
    landing = run_sync()
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(StoredTable, "overwrite", lambda *args: stop(overwrite(*args)))
        table.update(landing)
    assert (table.update(landing), table.update(landing)) == (2, 0)
    table.register("imported.bars")
    assert sorted(collect_column(spark.table("imported.bars"), "closeprice")) == [
        2,
        7,
        8,
    ]
    assert before and snapshot(unchanged) == before


@pytest.fixture
def mirrored(spark, tmp_path):
    """A plain source folder after its first sync, and its mirror."""
    source = tmp_path / "plain source"
    source.mkdir()
    (source / "a [1]+%é.csv").write_bytes(b"1,A\r\n1,A\r\n2,A")
    (source / "b.csv").write_bytes(b"3,B\n \n")
    mirror = Mirror(spark, str(tmp_path / "copy"), str(tmp_path / "backup"))
    assert mirror.sync(str(source), "mirrored.bars") == 2
    return source, mirror


def read_csv_contents(folder):
    return {path.name: path.read_bytes() for path in folder.glob("*.csv")}


def test_a_mirror_copies_bytes_and_nothing_twice(spark, mirrored, tmp_path):
    source, mirror = mirrored
    assert (
        read_csv_contents(source)
        == read_csv_contents(tmp_path / "copy")
        == read_csv_contents(tmp_path / "backup")
    )
    version = mirror.version()
    before = snapshot(tmp_path / "backup")
    (source / "b.csv").unlink()
    assert mirror.sync(str(source)) == 0
    assert (mirror.version(), snapshot(tmp_path / "backup")) == (version, before)
    assert sorted(collect_column(mirror.ledger(), "action")) == [
        "missing",
        "new",
        "new",
        "unchanged",
    ]
    assert spark.table("mirrored.bars").count() == 4


def test_only_the_changed_files_of_a_mirror_are_imported(spark, mirrored, tmp_path):
    source, mirror = mirrored
    table = imported.ImportedBars(spark, str(tmp_path / "work"))
    assert table.update(mirror) == 2
    (source / "b.csv").write_text("4,C\n5,C\n6,C\n")
    mirror.sync(str(source))
    assert table.update(mirror) == 1
    table.register("imported.bars")
    assert sorted(collect_column(spark.table("imported.bars"), "ticker")) == list(
        "AAACCC"
    )


@pytest.mark.parametrize("step", ["logging", "placing"])
def test_a_stopped_mirror_resumes_and_counts_each_change_once(
    spark, mirrored, tmp_path, monkeypatch, step
):
    source, mirror = mirrored
    (source / "a [1]+%é.csv").write_text("1,A\n2,A\n2,A\n2,A\n4,A\n")
    overwrite = StoredTable.overwrite
    replace_file = files.replace_file

    def stop_at_the_backup(session, staged, target):
        (stop if "backup" in target else replace_file)(session, staged, target)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        if step == "logging":
            patch.setattr(
                StoredTable, "overwrite", lambda *args: stop(overwrite(*args))
            )
        patch.setattr(files, "replace_file", stop_at_the_backup)
        mirror.sync(str(source))
    assert mirror.version() is None

    mirror.sync(str(source), "mirrored.bars")
    assert (
        read_csv_contents(source)
        == read_csv_contents(tmp_path / "copy")
        == read_csv_contents(tmp_path / "backup")
    )
    changes = mirror.ledger().filter("action = 'changed'")
    assert collect_rows(changes.select("bars", "added_bars", "removed_bars")) == [
        (5, 3, 1)
    ]
    assert mirror.version() and spark.table("mirrored.bars").count() == 6
