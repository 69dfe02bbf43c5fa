"""Predefined queries that run each operator on a full table with default settings.

Each query takes ``(spark, data_dir)``. The directory contains ``<name>.parquet`` for ``documents``
(doc_id, text), ``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding, label).
Queries return hashes instead of texts and token ids, so that runs are easy to compare. Where a
result can be expressed in plain SQL, a ``*_SQL`` constant provides a DuckDB reference query that
the tests validate it against.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from minutebars.llm.chunked_bpe import encode_documents
from minutebars.llm.embedding_dedup import find_near_duplicate_vectors
from minutebars.llm.jaccard_join import cluster_by_jaccard
from minutebars.llm.licenses import scan_licenses
from minutebars.llm.packing import pack_documents
from minutebars.llm.quality_classifier import (
    KEEP_THRESHOLD,
    QualityModel,
    fit_quality_model,
)
from minutebars.llm.quality_rules import assess_quality
from minutebars.llm.substring_dedup import remove_duplicate_substrings
from minutebars.llm.tokenizer import vocabulary_path
from minutebars.llm.toxicity import TOXIC_THRESHOLD, fit_toxicity_model, score_toxicity
from minutebars.llm.words import SPACE_PATTERN, WORD_PATTERN
from minutebars.sources.tables import table_path

PACKING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
ENCODING_VOCABULARY = "word_bpe_49k.json"

_CONNECTED_COMPONENTS_CTE = """reached AS (
    SELECT one, other FROM links
    UNION SELECT reached.one, links.other FROM reached JOIN links ON reached.other = links.one),
components AS (SELECT one, min(other) AS component FROM reached GROUP BY one)"""


def load(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _is_in_fold(fold: int, num_folds: int) -> Column:
    fold_id = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return fold_id.eqNullSafe(fold)


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels_df = load(spark, data_dir, "labels").filter(~held_out)
    return labels_df.select("doc_id", col(label_col).alias("label"))


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float, *extra_cols: Column
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, holding out one of five folds."""
    labels_df = _load_training_labels(spark, data_dir, "quality", _is_in_fold(0, 5))
    return fit_quality_model(load(spark, data_dir), labels_df)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    score = train_quality_model(spark, data_dir).score().alias("score")
    scored_df = load(spark, data_dir).select("doc_id", score)
    return _select_predictions(scored_df, _is_in_fold(0, 5), KEEP_THRESHOLD)


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances to the nearest language and ``kept`` flag."""
    return assess_quality(load(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens and return each piece's position."""
    vocab_path = vocabulary_path(PACKING_VOCABULARY)
    pieces_df = pack_documents(load(spark, data_dir), vocab_path, END_OF_DOCUMENT_ID)
    position_cols = ["sequence_id", "offset", "context_size", "step_id", "rank"]
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with Jaccard similarity >= 0.8 on five-word shingles."""
    return cluster_by_jaccard(load(spark, data_dir))


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS own
    FROM texts WHERE len(words) > 0),
shingles AS (SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
{_CONNECTED_COMPONENTS_CTE}
SELECT doc_id, coalesce(len(own), 0) AS n_shingles, coalesce(component, doc_id) AS component_id
FROM documents LEFT JOIN sets USING (doc_id) LEFT JOIN components ON one = doc_id
"""


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    vocab_path = vocabulary_path(ENCODING_VOCABULARY)
    return encode_documents(load(spark, data_dir), vocab_path, decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it was held out."""
    docs_df = load(spark, data_dir)
    held_out = _is_in_fold(2, 4)
    model = fit_toxicity_model(
        docs_df, _load_training_labels(spark, data_dir, "toxic", held_out)
    )
    n_passages = size("passages").alias("n_passages")
    return _select_predictions(
        score_toxicity(docs_df, model), held_out, TOXIC_THRESHOLD, n_passages
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and cluster.

    Two vectors are linked if they share a label and have cosine similarity >= 0.98.
    """
    return find_near_duplicate_vectors(load(spark, data_dir, "embeddings"))


NEAR_DUPLICATE_EMBEDDINGS_SQL = f"""
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM vectors AS a JOIN vectors AS b USING (label)
    WHERE CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END),
{_CONNECTED_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.one = vec_id AND other <> vec_id) AS n_links,
    coalesce(component, vec_id) AS component_id, component_id = vec_id AS kept
FROM embeddings LEFT JOIN components ON one = vec_id
"""


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses and notices in each document."""
    return scan_licenses(load(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word windows and hash the remaining text."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), SPACE_PATTERN, " ")
    )
    deduplicated_df = remove_duplicate_substrings(load(spark, data_dir))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '{WORD_PATTERN}') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS is_whole
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
repeats AS (
    SELECT *, row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS came_before
    FROM windows),
covered AS (
    SELECT *, bool_or(is_whole AND came_before) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
