"""Brute-force reference implementations used as test oracles."""

import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(words: list[str], width: int) -> list[tuple]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def base_counts(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = windows(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def shingles(text: str | None, width: int = 5) -> set:
    words = split((text or "").translate(_ASCII_LOWERCASE_TABLE))
    return set(windows(words, min(width, len(words)))) if words else set()


def connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        if low != high:
            component_ids = {
                node: low if label == high else label
                for node, label in component_ids.items()
            }
    return component_ids


def jaccard_groups(rows, threshold=Fraction(4, 5), width=5) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    sets_with_id = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if doc_id is not None
    ]
    numerator, denominator = threshold.as_integer_ratio()
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(sets_with_id, 2)
        if (overlap := len(left & right))
        and overlap * denominator >= numerator * (len(left) + len(right) - overlap)
    ]
    component_ids = connected_components([doc_id for doc_id, _ in sets_with_id], edges)
    return [
        (doc_id, len(shingle_set), component_ids.get(doc_id))
        for doc_id, shingle_set in shingle_sets
    ]


def deduplicate_substrings(rows, width=20) -> dict:
    """Return each document's words without repeated n-grams. Expects distinct, sorted ``rows``."""
    seen, words_by_doc = set(), {}
    for doc_id, text in rows:
        words, removed_positions = split(text), set()
        for i, ngram in enumerate(windows(words, width)):
            if ngram in seen:
                removed_positions.update(range(i, i + width))
            seen.add(ngram)
        words_by_doc[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return words_by_doc
