"""Integration tests for the built-in reports and the corpus pipeline on generated data."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from minutebars.llm import queries
from minutebars.sources.tables import table_path
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df
from tests.llm.test_tokens import reference_token_ids, library, needs_vocabularies
from tests.support import assert_same_rows, collect_column, collect_rows

pytestmark = needs_vocabularies


@pytest.fixture(scope="module")
def texts(spark, small_market) -> dict:
    return dict(
        sorted(collect_rows(queries.load(spark, small_market).select("doc_id", "text")))
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.near_duplicate_embeddings, queries.NEAR_DUPLICATE_EMBEDDINGS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["groups", "embeddings", "passages"],
)
def test_reports_match_reference_sql(spark, medium_market, report, sql):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.register(name, pq.read_table(table_path(medium_market, name)))
    expected = connection.sql(sql)
    actual = report(spark, medium_market)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())


def test_token_digests_match_reference_tokenizer(spark, small_market, texts):
    vocab_name = queries.ENCODING_VOCABULARY
    expected = []
    for doc_id, text in texts.items():
        token_ids = reference_token_ids(vocab_name, text)
        decoded = library(vocab_name).decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(decoded),
            )
        )
    assert_same_rows(queries.token_round_trips(spark, small_market), expected)


def test_packed_chunk_checksums_match_reference_tokenizer(spark, small_market, texts):
    for chunk in queries.packed_pieces(spark, small_market).collect():
        token_ids = [
            *reference_token_ids(queries.PACKING_VOCABULARY, texts[chunk.doc_id]),
            1,
        ]
        chunk_token_ids = np.array(
            token_ids[chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert chunk.ids_crc32 == zlib.crc32(chunk_token_ids.tobytes())


@pytest.mark.parametrize(
    ("report", "label", "fold", "folds"),
    [
        (queries.quality_scores, "quality", 0, 5),
        (queries.toxicity_scores, "toxic", 2, 4),
    ],
)
def test_held_out_accuracy_without_label_leakage(
    spark, medium_market, tmp_path, report, label, fold, folds
):
    labels = pq.read_table(table_path(medium_market, "labels")).to_pandas()
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold
    )
    true_labels = dict(zip(labels.doc_id[held_out], labels[label][held_out]))
    labels.loc[held_out, label] = 1 - labels[label][held_out]
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(table_path(medium_market, "documents"))

    scored = report(spark, medium_market).collect()
    assert_same_rows(report(spark, str(tmp_path)), map(tuple, scored))
    eval_rows = [row for row in scored if row.doc_id in true_labels]
    assert all(row.held_out for row in eval_rows)
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in eval_rows]) >= 0.93
    )


def test_pipeline_applies_every_stage(spark, medium_market, tmp_path):
    chunks = corpus_pipeline.run(spark, medium_market, str(tmp_path))
    source = queries.load(spark, medium_market)
    outputs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == source.dtypes for df in outputs)
    rule_filtered, score_filtered, deduplicated, trimmed = (
        sorted(collect_rows(df["doc_id", "text"])) for df in outputs
    )

    assert 0.7 * source.count() < len(rule_filtered) < source.count()
    assert not any(brute_force.base_counts(text)[-1] for _, text in rule_filtered)
    assert set(score_filtered) <= set(rule_filtered) and len(
        score_filtered
    ) > 0.95 * len(rule_filtered)
    canonical_ids = [
        doc_id
        for doc_id, _, group in brute_force.jaccard_groups(score_filtered)
        if doc_id == group
    ]
    assert [doc_id for doc_id, _ in deduplicated] == canonical_ids
    expected_words = {
        doc_id: words
        for doc_id, words in brute_force.deduplicate_substrings(deduplicated).items()
        if words
    }
    assert {
        doc_id: brute_force.split(text) for doc_id, text in trimmed
    } == expected_words
    assert outputs[-1].where("n_chars != length(text)").isEmpty()
    token_counts = Counter()
    for doc_id, length in collect_rows(chunks.select("doc_id", "length")):
        token_counts[doc_id] += length
    assert token_counts == {
        i: len(reference_token_ids(queries.PACKING_VOCABULARY, text)) + 1
        for i, text in trimmed
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, small_market, texts, name, stage
):
    good_text = max(texts.values(), key=lambda text: len(set(text.split())))
    docs = make_documents_df(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (50, good_text), (50, good_text), (None, None)],
    )
    result = stage(spark, docs, small_market)
    assert 50 in collect_column(result, "doc_id")
    assert name == "packing" or result.dtypes == docs.dtypes
    assert stage(spark, make_documents_df(spark, []), small_market).collect() == []
