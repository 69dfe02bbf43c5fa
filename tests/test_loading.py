"""Tests for reading, inspecting, importing and cataloguing raw files, using synthetic data."""

from datetime import date

import pytest

from minutebars.errors import VerificationError
from minutebars.jobs.validation import validate_bars
from minutebars.schemas import BARS_SCHEMA
from minutebars.sources import bulk, catalog, crawler, discovery, text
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
def database(spark):
    with catalog.temporary_database(spark) as name:
        yield name


def test_read_bars_keeps_malformed_lines(spark, tmp_path):
    (tmp_path / "bars.txt").write_text('1|A\n\n  \n2|"B|x| 9:41|NA| 2 |3e0||5|extra\n')
    bars = text.read_bars(spark, str(tmp_path), sep="|")
    assert bars.dtypes == [
        (field.name, field.dataType.simpleString()) for field in BARS_SCHEMA
    ]
    assert collect_rows(bars) == [
        ("1", "A", *[None] * 7),
        ("2", '"B', "x", " 9:41", None, 2, 3, None, 5),
    ]


def test_apply_bar_schema_renames_and_casts_by_position(spark):
    raw_df = spark.sql("SELECT '007', 'A', '20150701', '', '1.5'")
    assert collect_rows(text.apply_bar_schema(raw_df)) == [
        ("007", "A", "20150701", None, 1.5, *[None] * 4)
    ]


def test_discovery_groups_unpartitioned_directory_by_file_name(spark, raw_folder):
    lines_df = text.read_lines(spark, str(raw_folder))
    file_sizes = {path.name: path.stat().st_size for path in raw_folder.iterdir()}
    assert_same_rows(
        discovery.summarize_landed_files(lines_df, "file_name"),
        [
            ("one.csv", file_sizes["one.csv"], 5, 5),
            ("two.csv", file_sizes["two.csv"], 5, 4),
        ],
    )
    columns_df = discovery.infer_schema(lines_df, "file_name").filter(
        "file_name = 'two.csv'"
    )
    assert (
        collect_column(columns_df.orderBy("position"), "type")
        == ["bigint", "string"] * 2 + ["double"] * 5
    )


def test_import_overwrites_existing_table(spark, raw_folder, tmp_path, nine_bars):
    table_path = str(tmp_path / "table")
    bulk.write_bars(nine_bars.replace("20150630", "20140101"), table_path)
    imported_df = bulk.import_bars(spark, str(raw_folder), table_path)
    assert_same_rows(imported_df.drop("month"), collect_rows(nine_bars))
    assert spark.read.parquet(f"{table_path}/month=201506").count() == 4


def test_import_fails_on_row_count_mismatch(spark, raw_folder, tmp_path, monkeypatch):
    original_overwrite = StoredTable.overwrite
    monkeypatch.setattr(
        StoredTable, "overwrite", lambda self, df: original_overwrite(self, df.limit(8))
    )
    with pytest.raises(VerificationError, match="8 rows, expected 9"):
        bulk.import_bars(spark, str(raw_folder), str(tmp_path / "table"))


def test_validation_overwrites_accepted_and_quarantine_outputs(spark, tmp_path):
    valid_line = "1,A,20150701,09:16:00,2,3,1,2,0"
    paths = str(tmp_path / "accepted"), str(tmp_path / "quarantine")
    validate_bars(
        make_df(spark, [(0, valid_line), (1, "old")], "id int, line string"), *paths
    )
    validate_bars(
        make_df(spark, [(2, valid_line), (3, " 1,A"), (4, "")], "id int, line string"),
        *paths,
    )
    accepted_df, quarantine_df = map(spark.read.parquet, paths)
    assert collect_rows(accepted_df) == [
        ("1", "A", "20150701", "09:16:00", 2, 3, 1, 2, 0)
    ]
    assert_same_rows(quarantine_df, [(3, " 1,A", "short"), (4, "", "blank")])


def test_crawl_and_register_is_idempotent(spark, raw_folder, nine_bars):
    before = snapshot(raw_folder)
    for _ in range(2):
        crawler.crawl_and_register_bars(spark, "brand_new.bars", str(raw_folder))
    tables = collect_column(catalog.list_tables(spark, "brand_new"), "table")
    assert sorted(tables) == ["bars", "bars_lines"]
    assert_same_rows(spark.sql("SELECT * FROM brand_new.bars"), collect_rows(nine_bars))
    assert snapshot(raw_folder) == before


def test_catalog_raises_on_missing_path_invalid_name_or_unknown_table(
    spark, raw_folder, database, nine_bars
):
    with pytest.raises(FileNotFoundError):
        catalog.register_bars(spark, f"{database}.bars", str(raw_folder / "missing"))
    with pytest.raises(ValueError, match="not a table name"):
        catalog.register_bars(spark, "two words", str(raw_folder))
    with pytest.raises(VerificationError, match="not in the catalog"):
        catalog.open_table(spark, f"{database}.bars")


def test_registration_does_not_replace_managed_table(
    spark, raw_folder, database, nine_bars
):
    nine_bars.write.saveAsTable(f"{database}.kept")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_external_table(
            spark, f"{database}.kept", str(raw_folder), BARS_SCHEMA
        )
    assert spark.table(f"{database}.kept").count() == 9


def test_crawler_schema_evolution_is_additive(spark, tmp_path, database, caplog):
    input_dir = tmp_path / "files"
    log_dir = tmp_path / "log"
    table_name = f"{database}.raw"
    input_dir.mkdir()
    incoming_files = {
        "empty.csv": "",
        "a[1].csv": "1,2\n\t\n3,4\n",
        "b.csv": '5,"6,7"\n',
        "c.csv": "8\n",
    }
    for crawl_day, (file_name, content) in enumerate(incoming_files.items(), start=1):
        (input_dir / file_name).write_text(content)
        assert crawler.Crawler(spark, table_name, str(input_dir), str(log_dir)).refresh(
            date(2015, 10, crawl_day)
        )
    assert "lack ['col1', 'col2']" in caplog.text

    before = snapshot(log_dir)
    spark.sql(f"DROP VIEW {table_name}")
    history_df = crawler.refresh_bars(spark, table_name, str(input_dir), str(log_dir))
    assert snapshot(log_dir) == before
    assert collect_rows(
        history_df.orderBy("crawl_day").drop("crawl_day", "new_files")
    ) == [
        (0, 0, 0, 0, 0, 0),
        (2, 2, 2, 0, 3, 2),
        (3, 3, 1, 0, 4, 1),
        (1, 3, 0, 2, 5, 1),
    ]
    single_field_rows = [("\t", None, None), ("8", None, None)]
    multi_field_rows = [("1", "2", None), ("3", "4", None), ("5", '"6', '7"')]
    assert_same_rows(spark.table(table_name), single_field_rows + multi_field_rows)


def test_interrupted_crawl_is_reprocessed_in_batches(
    spark, raw_folder, tmp_path, database, monkeypatch
):
    monkeypatch.setattr(crawler, "FILES_PER_STEP", 1)
    args = spark, f"{database}.raw", str(raw_folder), str(tmp_path / "log")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(crawler.Crawler, "_record", stop)
        crawler.refresh_bars(*args)
    assert collect_rows(
        crawler.refresh_bars(*args).select("new_files", "table_rows")
    ) == [(2, 9)]


def test_catalog_stores_raw_name_for_each_typed_column(spark, raw_folder, database):
    catalog.register_bars(
        spark, f"{database}.bars", str(raw_folder), found=["first", "second"]
    )
    columns_df = catalog.describe_columns(spark, f"{database}.bars").orderBy("position")
    assert collect_column(columns_df, "raw_name")[:3] == ["first", "second", "col2"]
