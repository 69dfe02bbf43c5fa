"""Tests for toxic passage detection. The insults are nonsense words made up for the tests."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from minutebars.llm.segments import find_maximal_segments
from minutebars.llm.toxicity import TOXIC_THRESHOLD, fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_words,
)
from tests.support import make_df, collect_rows

LABELS_SCHEMA = "doc_id long, label int"
INSULTS = ["Blorgface!", "snarp,", "GRUNK", "zzyrk"]


def best_first(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find maximal segments by taking the shortest maximum-sum span and recursing on both sides."""
    spans = [(start, stop) for stop in range(len(scores) + 1) for start in range(stop)]
    if not spans or max(scores) <= 0:
        return []
    start, stop = max(
        spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1])
    )
    best_segment = (offset + start, offset + stop, sum(scores[start:stop]))
    return [
        *best_first(scores[:start], offset),
        best_segment,
        *best_first(scores[stop:], offset + stop),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 5]), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    positions = [i for i, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(
        positions, [scores[i] for i in positions], -2
    ) == best_first(scores)


def insert_insults(rng: random.Random, words: list[str], start: int) -> list[str]:
    for offset in (0, 4, 9):
        words[start + offset] = rng.choice(INSULTS)
    return words


def test_flags_held_out_toxic_passages_but_not_clean_text(spark, as_if_huge):
    rng = random.Random(11)
    true_labels = [int(rng.random() < 0.2) for _ in range(500)]
    texts = [random_words(rng, rng.randrange(40, 300)) for _ in true_labels]
    texts = [
        insert_insults(rng, text, 20) if is_toxic else text
        for text, is_toxic in zip(texts, true_labels)
    ]
    clean_text = random_words(rng, 100)
    toxic_template = insert_insults(rng, list(clean_text), 5)
    two_passage_text = insert_insults(
        rng, insert_insults(rng, random_words(rng, 50_000), 100), 40_000
    )
    unseen_inflections = ["so", "blorgfaces", "and", "blorgfacing", "blorgfaced"]
    rows = [
        *enumerate(
            map(" ".join, [*texts, clean_text, two_passage_text, unseen_inflections])
        ),
        *(
            (1000 + i, " ".join(apply_random_edits(rng, toxic_template, 1)))
            for i in range(200)
        ),
        *enumerate(EDGE_CASE_TEXTS, 2000),
        (None, None),
        (2001, ""),
    ]
    train_labels = [*enumerate(true_labels[:380]), *((1000 + i, 1) for i in range(200))]
    labels_df = make_df(
        spark,
        [*train_labels, (2000, 0), (2001, 0), (None, 1), (3, None)],
        LABELS_SCHEMA,
    )
    docs_df = make_documents_df(spark, rows)
    scored_rows = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, labels_df)
    ).collect()

    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    flagged_ids = {row.doc_id for row in scored_rows if row.score >= TOXIC_THRESHOLD}
    assert (
        np.mean(
            [
                (doc_id in flagged_ids) == true_labels[doc_id]
                for doc_id in range(380, 500)
            ]
        )
        >= 0.97
    )
    assert {501, 502} <= flagged_ids and not flagged_ids & {
        500,
        None,
        *range(2000, 2020),
    }
    (long_doc,) = (row for row in scored_rows if row.doc_id == 501)
    assert [(passage.start, passage.stop) for passage in long_doc.passages] == [
        (100, 110),
        (40_000, 40_010),
    ]


def test_score_defaults_to_half_without_training_data(spark):
    model = fit_toxicity_model(
        make_documents_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_rows(
        score_toxicity(make_documents_df(spark, [(1, "text")]), model)
    ) == [(1, 0.5, [])]
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
