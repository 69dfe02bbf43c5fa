"""Validate raw lines before ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from minutebars.errors import verify_row_count
from minutebars.operators.quality import VALID_VERDICT, validate_lines
from minutebars.schemas import BAR_COLUMNS
from minutebars.session import run_concurrently
from minutebars.sources.scratch import materialize
from minutebars.sources.stored import StoredTable


def validate_bars(
    lines: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid lines as typed bars and quarantine invalid ones, overwriting both outputs.

    ``lines`` must have a ``line`` column; all other columns are source metadata. Quarantined rows
    keep that metadata, the raw line and its ``verdict``. The job fails unless the output row counts
    add up to the input row count. Returns the source metadata and verdict for every line.
    """
    spark = lines.sparkSession
    metadata_cols = [name for name in lines.columns if name != "line"]
    is_valid = col("verdict") == VALID_VERDICT
    validated_df = validate_lines(lines).withColumn(
        "line", when(~is_valid, col("line"))
    )
    validated_df = materialize(validated_df, "judged-lines")

    def write_and_count(df: DataFrame, path: str) -> int:
        table = StoredTable(spark, path, df.schema)
        table.overwrite(df)
        return table.read().count()

    input_count, accepted_count, rejected_count = run_concurrently(
        spark,
        [
            lines.count,
            lambda: write_and_count(
                validated_df.filter(is_valid).select(*BAR_COLUMNS), accepted_path
            ),
            lambda: write_and_count(
                validated_df.filter(~is_valid).drop(*BAR_COLUMNS), quarantine_path
            ),
        ],
    )
    verify_row_count(
        f"{accepted_path} with {quarantine_path}",
        input_count,
        accepted_count + rejected_count,
    )
    return validated_df.select(*metadata_cols, "verdict")
