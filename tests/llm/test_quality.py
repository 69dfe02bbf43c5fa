"""Tests for the quality rules and the quality classifier."""

import random
from math import log2, sqrt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from minutebars.llm import quality_classifier
from minutebars.llm.calibration import fit_isotonic
from minutebars.llm.languages import fit_language_profiles
from minutebars.llm.quality_classifier import fit_quality_model, filter_by_quality_score
from minutebars.llm.quality_rules import (
    QualityRules,
    assess_quality,
    jensen_shannon_distance,
    filter_by_quality_rules,
)
from minutebars.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.brute_force import base_counts
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, junk, prose
from tests.support import (
    assert_same_rows,
    collect_column,
    make_df,
    physical_plan,
    collect_rows,
)

LABELS_SCHEMA = "doc_id long, label int"


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, prose(rng, 100_000), *(junk(rng, 60) for _ in range(8))]
    texts += ["".join(rng.choices("aab \n", k=rng.randrange(300))) for _ in range(60)]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    assessed = assess_quality(make_documents_df(spark, rows))
    expected = [(doc_id, *base_counts(text)) for doc_id, text in rows]
    assert_same_rows(assessed.select(assessed.columns[:7]), expected)


def test_rules_filter_low_quality_text_without_udfs_or_shuffle(spark):
    rng = random.Random(2)
    good_texts = [prose(rng, rng.choice([50, 90, 600])) for _ in range(30)]
    no_stop_words = " ".join(word for word in prose(rng, 900).split() if len(word) > 5)
    bad_texts = [*(junk(rng, 120) for _ in range(20)), no_stop_words, *EDGE_CASE_TEXTS]
    docs = make_documents_df(spark, enumerate(good_texts + bad_texts))
    filtered = filter_by_quality_rules(docs)
    assert filtered.columns == docs.columns
    assert sorted(collect_column(filtered, "doc_id")) == list(range(len(good_texts)))

    empty_result = assess_quality(
        spark.range(0, 1).selectExpr("id doc_id", "'' text").filter("id > 0")
    )
    assert not any(
        name in physical_plan(empty_result) for name in ("Exchange", "Python", "Arrow")
    )
    assert empty_result.collect() == []


def test_jensen_shannon_distance_matches_definition(spark):
    def entropy(probabilities):
        return -sum(p * log2(p) for p in probabilities if p)

    observed = [0.5, 0, 0.5]
    reference = [0.2, 0.3, 0.5]
    mixture = [(p + q) / 2 for p, q in zip(observed, reference)]
    expected_distance = sqrt(
        entropy(mixture) - (entropy(observed) + entropy(reference)) / 2
    )
    cases = [([5, 0], [200, 300]), ([2, 3], [200, 300]), ([10, 0], [0, 1000])]
    distances = [
        jensen_shannon_distance(lit(counts), lit(10), rates) for counts, rates in cases
    ]
    assert spark.range(1).select(*distances).first() == pytest.approx(
        (expected_distance, 0, 1), abs=1e-7
    )


def test_fitted_profile_accepts_new_language(spark):
    rng = random.Random(3)
    latin_to_cyrillic = str.maketrans(
        "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшщэ"
    )
    texts = [prose(rng, 500).lower().translate(latin_to_cyrillic) for _ in range(12)]
    rows = [("xx", text) for text in [*texts[2:], None]]
    reference_docs = make_df(spark, rows, "lang string, text string")
    rules = QualityRules(
        languages=fit_language_profiles(reference_docs, ["xx", "absent"])
    )
    docs = make_documents_df(spark, enumerate(texts[:2]))
    assert filter_by_quality_rules(docs).count() == 0
    assert (
        collect_rows(assess_quality(docs, rules).select("kept", "language"))
        == [(True, "xx")] * 2
    )


def test_text_statistics_are_correct_and_independent_of_adjacent_rows():
    text = "A a a\nA a a\n#1"
    stats = compute_text_statistics(pa.array([None, text, "", "#1 #1", text]))
    assert not stats[[0, 2]].any() and (stats[1] == stats[4]).all()
    actual = dict(zip(STATISTICS, stats[1]))
    assert actual["upper_case_share"] == 2 / 15 and actual["symbol_share"] == 1 / 15
    assert (
        actual["doubled_word_share"] == 2 / 7 and actual["repeated_word_share"] == 4 / 7
    )
    assert (
        actual["repeated_triple_share"] == 1 / 5
        and actual["repeated_line_share"] == 1 / 3
    )


def test_classifier_is_robust_to_label_noise(spark, monkeypatch, request):
    rng = random.Random(4)
    true_labels = [int(rng.random() < 0.7) for _ in range(600)]
    texts = [
        (prose if label else junk)(rng, rng.randrange(30, 300)) for label in true_labels
    ]
    noisy_labels = [
        (doc_id, label ^ (rng.random() < 0.04))
        for doc_id, label in enumerate(true_labels[:450])
    ]
    labels = make_df(
        spark,
        [*noisy_labels, noisy_labels[0], (None, 1), (1, None), (2, 7), (9999, 0)],
        LABELS_SCHEMA,
    )
    docs = make_documents_df(
        spark, enumerate([*texts, *EDGE_CASE_TEXTS, prose(rng, 100_000)])
    )
    model = fit_quality_model(docs, labels)

    scores = dict(collect_rows(docs.select("doc_id", model.score())))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[600] == scores[601]
    assert (
        np.mean(
            [
                (scores[doc_id] >= 0.3) == true_labels[doc_id]
                for doc_id in range(450, 600)
            ]
        )
        >= 0.95
    )
    filtered = filter_by_quality_score(docs, model)
    assert filtered.columns == docs.columns
    assert set(collect_column(filtered, "doc_id")) == {
        doc_id for doc_id in scores if scores[doc_id] >= 0.3
    }

    request.getfixturevalue("as_if_huge")
    monkeypatch.setattr(quality_classifier, "_ROWS_PER_PARTITION", 200)
    assert fit_quality_model(docs, labels).weights == pytest.approx(
        model.weights, abs=1e-6
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    frequencies = rng.normal(size=(3, 20_000))
    phases = rng.uniform(0, 2 * np.pi, 20_000)
    feature_map = quality_classifier.RandomFourierFeatures(
        np.zeros(3), np.ones(3), frequencies, phases
    )
    points = rng.normal(size=(5, 3))
    transformed = feature_map.apply(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert transformed @ transformed.T == pytest.approx(kernel, abs=0.03)


def test_score_is_one_half_without_training_data(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_rows(
        make_documents_df(spark, [(None, "text")]).select(model.score())
    ) == [(0.5,)]
    assert filter_by_quality_score(make_documents_df(spark, []), model).count() == 0


def test_isotonic_calibration_pools_adjacent_violators(spark):
    scored = make_df(
        spark, [(0.1, 0), (0.3, 1), (0.5, 0), (0.9, 1)], "raw double, label double"
    )
    curve = fit_isotonic(scored, 0.0, 1.0)
    assert curve.apply(np.array([-5, 0.1, 0.4, 0.65, 5])) == pytest.approx(
        [0, 0, 0.5, 0.75, 1]
    )
