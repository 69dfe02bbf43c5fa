"""Convert raw documents into packed training sequences in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. Every stage except the last preserves the columns of
``docs``. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from minutebars.llm.jaccard_join import drop_near_duplicates
from minutebars.llm.packing import pack_documents
from minutebars.llm.quality_classifier import filter_by_quality_score
from minutebars.llm.quality_rules import filter_by_quality_rules
from minutebars.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_VOCABULARY,
    load,
    train_quality_model,
)
from minutebars.llm.substring_dedup import apply_substring_dedup
from minutebars.llm.tokenizer import vocabulary_path
from minutebars.session import build_session
from minutebars.sources.scratch import resolve_output_folder, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, short, repetitive or non-linguistic text. Duplicates are kept."""
    return filter_by_quality_rules(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold.

    Null text is scored as an empty string, and duplicates are kept. The model is trained on the
    labelled documents in ``sf_dir`` because few negative examples pass the quality rules.
    """
    return filter_by_quality_score(docs, train_quality_model(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID.

    Rows with no ID or no words are never matched to other rows.
    """
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen passages, drop documents left empty, and update ``n_chars``."""
    deduplicated_df = apply_substring_dedup(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 2,048 tokens. Return the chunks with their IDs."""
    return pack_documents(docs, vocabulary_path(PACKING_VOCABULARY), END_OF_DOCUMENT_ID)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet under the stage name in ``output_dir`` and read back
    as input to the next stage. ``output_dir`` defaults to a new directory in the shared scratch
    space. Existing output is never overwritten.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = load(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
