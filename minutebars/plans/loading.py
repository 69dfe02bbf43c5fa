"""Reports that restore archived source files to disk and run the ingestion steps on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from minutebars.jobs import validation
from minutebars.plans.sql_parts import (
    BAR_FIELDS,
    LATEST_FILES_CTE,
    RAW_BARS_CTE,
    SPLIT_LINES_CTE,
    IS_VALID_DATE,
    IS_VALID_TIME,
    parse_double_expr,
)
from minutebars.schemas import BARS_SCHEMA
from minutebars.sources import bulk, crawler, discovery, text
from minutebars.sources.archive import (
    deliver_by_day,
    decode_file_name,
    overwrite_by_day,
    restore_files,
)
from minutebars.sources.catalog import describe_columns, temporary_database
from minutebars.sources.mirror import Mirror
from minutebars.sources.scratch import create_scratch_folder
from minutebars.sources.sync import Landing
from minutebars.sources.tables import load_table


def _write_raw_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived lines to a new directory, one file per delivery, and return its path."""
    return restore_files(load_table(spark, data_dir, "raw_lines"))


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw files into typed bars, keeping malformed lines instead of failing."""
    return text.read_bars(spark, _write_raw_files(spark, data_dir))


READ_BARS_SQL = f"WITH {RAW_BARS_CTE} SELECT * EXCLUDE (file_id) FROM raw_bars"


def discover_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's columns and types to detect schema drift before loading."""
    return discovery.infer_schema(
        text.read_lines(spark, _write_raw_files(spark, data_dir))
    )


DISCOVER_SCHEMA_SQL = f"""
WITH {SPLIT_LINES_CTE},
widths AS (
    SELECT file_id, len(fields) AS width FROM split_lines GROUP BY file_id, width
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY count(*) DESC, width DESC) = 1),
cells AS (
    SELECT file_id, position::INT AS position, nullif(fields[position + 1], '') AS field,
        {parse_double_expr("field")} AS number
    FROM (SELECT *, unnest(range(width)) AS position FROM split_lines JOIN widths USING (file_id))),
counts AS (
    SELECT file_id, position, count(field) AS filled_count, count(number) AS numeric_count,
        count(number) FILTER (NOT regexp_matches(field, '[.eE]')) AS integer_count
    FROM cells GROUP BY ALL)
SELECT file_id, position, 'col' || position AS name,
    CASE WHEN filled_count = 0 THEN 'string' WHEN integer_count >= 0.9 * filled_count THEN 'bigint'
        WHEN numeric_count >= 0.9 * filled_count THEN 'double' ELSE 'string' END AS type,
    filled_count, numeric_count, integer_count
FROM counts
"""


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file's size and row count, flagging missing, unlisted and superseded files."""
    lines = text.read_lines(spark, _write_raw_files(spark, data_dir))
    return discovery.build_file_inventory(
        lines, load_table(spark, data_dir, "source_files")
    )


FILE_INVENTORY_SQL = f"""
WITH {LATEST_FILES_CTE}
SELECT file_id, file_name, coalesce(sum(strlen(line) + 1), 0)::BIGINT AS file_size,
    count(line) AS line_count, count(*) FILTER (trim(line, ' ') <> '') AS row_count,
    CASE WHEN file_name IS NULL THEN 'unlisted' WHEN count(line) = 0 THEN 'missing'
        WHEN file_id IN (SELECT file_id FROM newest_files) THEN 'current'
        ELSE 'superseded' END AS status
FROM (SELECT * FROM source_files FULL JOIN raw_lines USING (file_id)) GROUP BY file_id, file_name
"""


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid bars, quarantine the rest and return each raw line's validation result."""
    output_dir = create_scratch_folder(spark, "validated")
    lines = load_table(spark, data_dir, "raw_lines")
    return validation.validate_bars(
        lines, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    )


VALIDATE_BARS_SQL = f"""
WITH typed AS (SELECT *, string_split(line, ',') AS fields, {BAR_FIELDS} FROM raw_lines)
SELECT line_id, file_id, CASE
    WHEN trim(line, ' ') = '' THEN 'blank'
    WHEN len(fields) < 9 THEN 'short'
    WHEN transid IS NULL OR ticker IS NULL THEN 'no_key'
    WHEN NOT {IS_VALID_DATE} THEN 'bad_date'
    WHEN NOT {IS_VALID_TIME} THEN 'bad_time'
    WHEN list_count([openprice, highprice, lowprice, closeprice, volume]) < 5 THEN 'bad_number'
    WHEN lowprice <= 0 OR least(openprice, closeprice) < lowprice
        OR greatest(openprice, closeprice) > highprice THEN 'bad_price'
    WHEN volume < 0 THEN 'bad_volume'
    ELSE 'ok' END AS verdict
FROM typed
"""


def import_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the raw files into a typed table partitioned by month and read it back."""
    table_dir = create_scratch_folder(spark, "import")
    return bulk.import_bars(spark, _write_raw_files(spark, data_dir), table_dir)


IMPORT_BARS_SQL = f"""
SELECT CASE WHEN {IS_VALID_DATE} THEN left(datetrans, 6) ELSE 'unknown' END AS month, *
FROM ({READ_BARS_SQL})
"""


def sync_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing table after one sync per delivery date and a final no-op sync."""
    manifest = load_table(spark, data_dir, "source_files")
    work_dir = create_scratch_folder(spark, "sync")
    source_dir = f"{work_dir}/source"
    landing_zone = Landing(spark, f"{work_dir}/landing")
    for day in deliver_by_day(
        manifest, load_table(spark, data_dir, "raw_lines"), source_dir
    ):
        landing_zone.sync(
            manifest.filter(col("modified_at").cast("date") <= day), source_dir
        )
    landing_zone.sync(manifest, source_dir)
    return landing_zone.bars()


SYNC_BARS_SQL = f"""
WITH {RAW_BARS_CTE}, {LATEST_FILES_CTE} SELECT * FROM newest_files JOIN raw_bars USING (file_id)
"""


def sync_plain_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a plain directory daily and report the files copied and the bars added and removed."""
    manifest, lines = (
        load_table(spark, data_dir, name) for name in ("source_files", "raw_lines")
    )
    work_dir = create_scratch_folder(spark, "mirror")
    mirror = Mirror(spark, f"{work_dir}/copy", f"{work_dir}/backup")
    with temporary_database(spark) as database:
        for day, source_dir in overwrite_by_day(manifest, lines):
            mirror.sync(source_dir, f"{database}.minute_bars", day)
    return mirror.ledger().withColumn("file_name", decode_file_name(col("file_name")))


SYNC_PLAIN_FOLDER_SQL = """
WITH sizes AS (SELECT file_id, sum(strlen(line) + 1)::BIGINT AS size FROM raw_lines GROUP BY ALL),
present AS (
    SELECT sync_day, file_name, file_id, modified_at, coalesce(size, 0) AS file_size
    FROM (SELECT DISTINCT modified_at::DATE AS sync_day FROM source_files)
    JOIN source_files ON modified_at::DATE <= sync_day LEFT JOIN sizes USING (file_id)
    QUALIFY row_number() OVER (
        PARTITION BY sync_day, file_name ORDER BY modified_at DESC, file_id DESC) = 1),
compared AS (
    SELECT sync_day, file_name, file_size, file_id AS own,
        lag(file_id) OVER (PARTITION BY file_name ORDER BY sync_day) AS earlier
    FROM present),
copies AS (
    SELECT sync_day, file_name, line, count(*) FILTER (file_id = own) AS now,
        count(*) FILTER (file_id = earlier) AS before
    FROM compared LEFT JOIN raw_lines ON file_id IN (own, earlier) AND trim(line, ' ') <> ''
    GROUP BY ALL)
SELECT sync_day, file_name,
    CASE WHEN earlier IS NULL THEN 'new' WHEN earlier = own THEN 'unchanged' ELSE 'changed' END
        AS action,
    file_size, sum(now)::BIGINT AS bars, sum(greatest(now - before, 0))::BIGINT AS added_bars,
    sum(greatest(before - now, 0))::BIGINT AS removed_bars
FROM compared JOIN copies USING (sync_day, file_name) GROUP BY ALL
"""


def catalog_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the raw files, register them as a catalog table and describe its columns."""
    with temporary_database(spark) as database:
        table = f"{database}.minute_bars"
        crawler.crawl_and_register_bars(spark, table, _write_raw_files(spark, data_dir))
        return describe_columns(spark, table)


CATALOG_BARS_SQL = f"WITH {RAW_BARS_CTE} " + " UNION ALL ".join(f"""
SELECT {position} AS position, 'col{position}' AS raw_name, '{field.name}' AS name,
    '{field.dataType.simpleString()}' AS type, count(*) AS row_count,
    count({field.name}) AS filled_count, count(DISTINCT {field.name}) AS distinct_count
FROM raw_bars""" for position, field in enumerate(BARS_SCHEMA))


def refresh_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-crawl the source directory daily and report new files and added or missing columns."""
    manifest, lines = (
        load_table(spark, data_dir, name) for name in ("source_files", "raw_lines")
    )
    work_dir = create_scratch_folder(spark, "crawl")
    with temporary_database(spark) as database:
        bars_crawler = crawler.Crawler(
            spark, f"{database}.raw_bars", f"{work_dir}/files", f"{work_dir}/log"
        )
        for day in deliver_by_day(manifest, lines, f"{work_dir}/files"):
            bars_crawler.refresh(day)
    return bars_crawler.history()


REFRESH_BARS_SQL = f"""
WITH {SPLIT_LINES_CTE},
landed AS (
    SELECT *, modified_at::DATE AS landed_on
    FROM source_files LEFT JOIN split_lines USING (file_id)),
widths AS (
    SELECT landed_on, file_id, coalesce(len(fields), 0)::INT AS width FROM landed
    GROUP BY landed_on, file_id, width
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY count(*) DESC, width DESC) = 1),
crawls AS (
    SELECT landed_on AS crawl_day, count(*) AS new_files, max(width) AS new_width,
        max(max(width)) OVER (ORDER BY landed_on) AS table_columns
    FROM widths GROUP BY landed_on)
SELECT *, table_columns - lag(table_columns, 1, 0) OVER (ORDER BY crawl_day) AS added_columns,
    table_columns - new_width AS vanished_columns,
    (SELECT count(line) FROM landed WHERE landed_on <= crawl_day) AS table_rows,
    (SELECT count(*) FROM landed
        WHERE landed_on <= crawl_day AND fields[table_columns] <> '') AS last_column_filled
FROM crawls
"""
