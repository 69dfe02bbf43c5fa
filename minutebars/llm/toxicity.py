"""Detect toxic passages as maximal-scoring segments of token log-odds.

A token's score is the log-odds of it occurring in toxic rather than clean text, under a Dirichlet
prior. Tokens without strong evidence share one slightly negative score, so toxic scores accumulate
across intervening neutral words. In clean text of n tokens, the number of segments that reach a
score s by chance is about K * n * exp(-s) (Karlin and Altschul, PNAS 1990), which gives each
passage a length-adjusted p-value. A document's evidence is the total surprisal (-log p) of its
passages. K and the calibration curve from evidence to probability are fitted on out-of-fold scores.
"""

import string
from collections.abc import Iterator
from itertools import batched, pairwise
from math import exp, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit, pmod, size, when

from minutebars.llm.arrays import (
    to_list_array,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    find_run_offsets,
    iter_bounded_batches,
    sort_within_groups,
)
from minutebars.llm.calibration import CalibrationCurve, fit_isotonic
from minutebars.llm.frames import aggregate_binary_labels, select_id_and_text
from minutebars.llm.segments import find_maximal_segments
from minutebars.llm.shingles import build_shingle_sets
from minutebars.llm.text_joins import join_texts, split_by_bloom_filter
from minutebars.llm.words import Words, hash_bytes, scan_words
from minutebars.operators.skew import join_skewed
from minutebars.sources.scratch import materialize

TOXIC_THRESHOLD = 0.3

_FOLDS = 4
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# A token's prefix is also counted as its stem, so that unseen forms of a toxic word are recognized.
_STEM_BYTES = 6
_MIN_HASHES = 3
_SHINGLE_WORDS = 5
# Sentinel term that holds the total term count for each class.
_ALL_TERMS = 0
_MIN_DRIFT = 0.005
_MAX_EVIDENCE = 20.0


class Lexicon(NamedTuple):
    """Sorted hashes of toxic ``terms``, their ``log_odds``, and the default for all other tokens."""

    terms: np.ndarray
    log_odds: np.ndarray
    other_log_odds: float


class Passages(NamedTuple):
    """Scored token ranges in a batch of texts, and the token count of each text."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    log_odds: np.ndarray
    n_tokens: np.ndarray


class ToxicityModel(NamedTuple):
    """A fitted detector. ``chance_rate`` is K; ``significance`` is the passage p-value threshold."""

    lexicon: Lexicon
    chance_rate: float
    significance: float
    calibration: CalibrationCurve


def _tokenize_and_hash(texts: pa.Array) -> tuple[Words, tuple[np.ndarray, np.ndarray]]:
    """Return lowercase tokens without punctuation, along with their token and stem hashes."""
    tokens = scan_words(pc.utf8_lower(texts), _PUNCTUATION_TO_SPACES)
    stem_hashes = tokens.hashes.copy()
    long_tokens = np.flatnonzero(tokens.stops - tokens.starts > _STEM_BYTES)
    stem_hashes[long_tokens] = hash_bytes(
        tokens.data,
        tokens.starts[long_tokens],
        tokens.starts[long_tokens] + _STEM_BYTES,
    )
    return tokens, (tokens.hashes.view(np.int64), ~stem_hashes.view(np.int64))


def find_passages(texts: pa.Array, lexicon: Lexicon) -> Passages:
    """Find all maximal segments in each text, using the higher of each token's own and stem scores."""
    tokens, term_hashes = _tokenize_and_hash(texts)
    scores = np.zeros(len(tokens.hashes))
    for hashes in term_hashes:
        match_indices = np.flatnonzero(pc.is_in(hashes, pa.array(lexicon.terms)))
        match_scores = lexicon.log_odds[
            np.searchsorted(lexicon.terms, hashes[match_indices])
        ]
        scores[match_indices] = np.maximum(scores[match_indices], match_scores)
    toxic_indices = np.flatnonzero(scores)
    rows = np.searchsorted(tokens.offsets, toxic_indices, "right") - 1
    positions = (toxic_indices - tokens.offsets[rows]).tolist()
    toxic_scores = scores[toxic_indices].tolist()
    segments = [
        (rows[low], *segment)
        for low, high in pairwise(find_run_offsets(rows).tolist())
        for segment in find_maximal_segments(
            positions[low:high], toxic_scores[low:high], lexicon.other_log_odds
        )
    ]
    *index_columns, log_odds = np.array(segments).reshape(-1, 4).T
    return Passages(
        *(column.astype(np.int64) for column in index_columns), log_odds, tokens.counts
    )


def _compute_significance(
    rows: np.ndarray,
    log_odds: np.ndarray,
    n_tokens: np.ndarray,
    chance_rate: float,
    significance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's p-value and each text's evidence.

    Evidence is the total surprisal of significant passages, or the highest if none is significant.
    """
    p_values = -np.expm1(-chance_rate * n_tokens[rows] * np.exp(-log_odds))
    surprisal = -np.log(np.maximum(p_values, np.finfo(float).tiny))
    significant_surprisal = surprisal * (p_values <= significance)
    evidence = np.bincount(rows, significant_surprisal, len(n_tokens)).astype(float)
    np.maximum.at(evidence, rows, surprisal)
    return p_values, evidence


def _weighted_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each labelled text a ``weight`` and a ``fold``, shared by duplicates and near-duplicates.

    Otherwise every word of a heavily duplicated toxic text would look toxic. Near-duplicates are
    detected by a match on any of a few MinHash values.
    """

    def compute_minhashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            hashes, sizes = build_shingle_sets(batch["text"], _SHINGLE_WORDS)
            for _ in range(_MIN_HASHES):
                hashes = mix64(hashes)
                minhashes = np.zeros(len(batch), np.uint64)
                minhashes[sizes > 0] = np.minimum.reduceat(
                    hashes, counts_to_offsets(sizes)[:-1][sizes > 0]
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "least": minhashes.view(np.int64)}
                )

    texts_df = select_id_and_text(docs)
    labels = materialize(aggregate_binary_labels(labels), "labels")
    candidates_df = split_by_bloom_filter(texts_df, labels, ["doc_id"]).likely
    minhashes_df = candidates_df.mapInArrow(
        compute_minhashes, "doc_id long, least long"
    ).join(labels, "doc_id")
    minhashes_df = materialize(minhashes_df, "sketches")
    bucket_sizes_df = join_skewed(
        minhashes_df, minhashes_df.groupBy("least").count(), ["least"]
    )
    weights_df = bucket_sizes_df.groupBy("doc_id", "label").agg(
        (1 / F.max("count")).alias("weight"),
        pmod(F.min("least"), lit(_FOLDS)).alias("fold"),
    )
    return materialize(
        join_texts(texts_df, materialize(weights_df, "weights"), ["doc_id"]), "examples"
    )


def _extract_term_rows(batch: pa.RecordBatch) -> pa.Table:
    """Return a weighted row per distinct term in each text, plus one for its distinct token count."""
    tokens, term_hashes = _tokenize_and_hash(batch["text"])
    fold, label, weight = (
        np.asarray(batch[name]) for name in ("fold", "label", "weight")
    )
    token_rows = counts_to_group_ids(tokens.counts)
    parts = []
    for hashes in term_hashes:
        sorted_hashes = sort_within_groups(hashes, tokens.offsets)
        run_starts = find_run_offsets(sorted_hashes, token_rows)[:-1]
        parts.append(
            (
                sorted_hashes[run_starts],
                token_rows[run_starts],
                weight[token_rows[run_starts]],
            )
        )
    distinct_counts = np.bincount(parts[0][1], minlength=len(batch))
    parts.append(
        (
            np.full(len(batch), _ALL_TERMS),
            np.arange(len(batch)),
            distinct_counts * weight,
        )
    )
    terms, rows, weighted_counts = map(np.concatenate, zip(*parts))
    toxic_counts = weighted_counts * label[rows]
    return pa.table(
        {
            "term": terms,
            "fold": fold[rows],
            "toxic": toxic_counts,
            "clean": weighted_counts - toxic_counts,
        }
    )


def _term_counts(examples_df: DataFrame) -> DataFrame:
    """Compute weighted ``toxic`` and ``clean`` document frequencies per ``term``.

    Each is an array with one entry excluding each fold, followed by the total over all folds.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tables in batched(
            map(_extract_term_rows, iter_bounded_batches(batches)), 8
        ):
            grouped = pa.concat_tables(tables).group_by(
                ["term", "fold"], use_threads=False
            )
            yield from grouped.aggregate(
                [("toxic", "sum"), ("clean", "sum")]
            ).to_batches()

    def sum_out_of_fold(name: str) -> Column:
        counts = (
            when(col("fold") != fold, col(f"{name}_sum")).otherwise(0.0)
            for fold in range(_FOLDS + 1)
        )
        return array(*map(F.sum, counts)).alias(name)

    partial_df = examples_df.mapInArrow(
        pre_aggregate, "term long, fold long, toxic_sum double, clean_sum double"
    )
    return materialize(
        partial_df.groupBy("term").agg(
            sum_out_of_fold("toxic"), sum_out_of_fold("clean")
        ),
        "terms",
    )


def _build_lexicons(
    counts_df: DataFrame,
    prior: float,
    min_log_odds: float,
    min_g_statistic: float,
    max_terms: int,
) -> list[Lexicon]:
    """Build one lexicon per held-out fold, followed by one trained on all folds."""
    totals = counts_df.filter(col("term") == _ALL_TERMS).first()

    def build_lexicon(fold: int) -> Lexicon:
        if not totals or not (totals.toxic[fold] and totals.clean[fold]):
            return Lexicon(np.zeros(0, np.int64), np.zeros(0), -_MIN_DRIFT)
        toxic_ratio = totals.toxic[fold] / (totals.toxic[fold] + totals.clean[fold])
        toxic = col("toxic")[fold]
        clean = col("clean")[fold]
        log_odds = F.log(
            (toxic / toxic_ratio + prior) / (clean / (1 - toxic_ratio) + prior)
        )
        g_statistic = sum(
            when(
                observed > 0,
                2 * observed * F.log(observed / (toxic + clean) / expected),
            ).otherwise(0.0)
            for observed, expected in ((toxic, toxic_ratio), (clean, 1 - toxic_ratio))
        )
        gain = toxic / totals.toxic[fold] - clean / totals.clean[fold]
        significant_df = counts_df.filter(
            (log_odds >= min_log_odds) & (g_statistic >= min_g_statistic)
        )
        top_terms_df = significant_df.orderBy(g_statistic.desc(), "term").limit(
            max_terms
        )
        table = top_terms_df.select(
            "term", log_odds.alias("log_odds"), gain.alias("gain")
        ).toArrow()
        terms, term_log_odds, gains = (
            column.to_numpy() for column in table.sort_by("term").columns
        )
        return Lexicon(
            terms, term_log_odds, log(1 - np.clip(gains.sum(), _MIN_DRIFT, 0.5))
        )

    return [build_lexicon(fold) for fold in range(_FOLDS + 1)]


def _out_of_fold_passages(examples_df: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    """Return each example's ``label``, ``n_tokens`` and out-of-fold passage ``log_odds``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            for fold in pc.unique(batch["fold"]).to_pylist():
                held_out = batch.filter(pc.equal(batch["fold"], fold))
                passages = find_passages(held_out["text"], lexicons[fold])
                offsets = np.searchsorted(passages.row, np.arange(len(held_out) + 1))
                columns = [
                    held_out["label"],
                    passages.n_tokens,
                    to_list_array(passages.log_odds, offsets),
                ]
                yield pa.record_batch(columns, names=["label", "n_tokens", "log_odds"])

    schema = "label double, n_tokens long, log_odds array<double>"
    return materialize(examples_df.mapInArrow(score_batches, schema), "unseen-passages")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    prior: float = 1.0,
    min_log_odds: float = 2.5,
    min_g_statistic: float = 16.0,
    significance: float = 0.05,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Fit the detector to all ``docs`` (doc_id, text) that have ``labels`` (doc_id, label).

    Label 1 is toxic and 0 is clean; other labels and null ids are ignored, and multiple labels for
    one document are averaged. With no training examples, every score is 0.5.

    The Dirichlet prior gives each term a pseudocount of ``prior``, split in proportion to class
    size. A term is toxic if it reaches ``min_log_odds`` and its likelihood-ratio statistic reaches
    ``min_g_statistic``. The model keeps the top ``max_terms`` of these by that statistic.
    """
    examples_df = _weighted_examples(docs, labels)
    lexicons = _build_lexicons(
        _term_counts(examples_df), prior, min_log_odds, min_g_statistic, max_terms
    )
    out_of_fold_df = _out_of_fold_passages(examples_df, lexicons)
    clean_totals_df = out_of_fold_df.filter("label = 0").agg(
        F.sum(size("log_odds")), F.sum("n_tokens")
    )
    total_passages, total_tokens = clean_totals_df.first()
    chance_rate = ((total_passages or 0) + 1) / (
        (total_tokens or 0) * exp(-min_log_odds) + 1 / _MIN_DRIFT
    )

    @arrow_udf("double")
    def compute_evidence(log_odds: pa.Array, n_tokens: pa.Array) -> pa.Array:
        rows = np.asarray(log_odds.value_parent_indices())
        values = np.asarray(log_odds.flatten())
        return pa.array(
            _compute_significance(
                rows, values, np.asarray(n_tokens), chance_rate, significance
            )[1]
        )

    scored_df = out_of_fold_df.select(
        compute_evidence("log_odds", "n_tokens").alias("raw"), "label"
    )
    calibration = fit_isotonic(scored_df, 0.0, _MAX_EVIDENCE)
    return ToxicityModel(lexicons[-1], chance_rate, significance, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text), including duplicates and null ids.

    ``score`` is the probability that the text is toxic. ``passages`` lists each significant passage
    with its ``start`` and ``stop`` token positions, ``log_odds`` and ``p_value``. A null or empty
    text has no passages and scores the same as any text without toxic terms. Requires no shuffle.
    """
    fields = ["start", "stop", "log_odds", "p_value"]
    lexicon, chance_rate, significance, calibration = model

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            rows, start, stop, log_odds, n_tokens = find_passages(
                batch["text"], lexicon
            )
            p_values, evidence = _compute_significance(
                rows, log_odds, n_tokens, chance_rate, significance
            )
            is_significant = p_values <= significance
            passages = [
                column[is_significant] for column in (start, stop, log_odds, p_values)
            ]
            offsets = np.searchsorted(rows[is_significant], np.arange(len(batch) + 1))
            passage_lists = to_list_array(
                pa.StructArray.from_arrays(passages, fields), offsets
            )
            columns = [batch["doc_id"], calibration.apply(evidence), passage_lists]
            yield pa.record_batch(columns, names=["doc_id", "score", "passages"])

    passage_type = "struct<start: long, stop: long, log_odds: double, p_value: double>"
    schema = f"doc_id long, score double, passages array<{passage_type}>"
    return select_id_and_text(docs).mapInArrow(score_batches, schema)
