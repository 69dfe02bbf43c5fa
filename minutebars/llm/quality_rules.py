"""Rule-based quality filtering by distance from the nearest language profile.

A text is first checked against two base rules, for length and repetition. Its character-class and
common-word histograms are then compared with each language profile by Jensen-Shannon distance. The
whole assessment is one expression of built-in functions, with no Python UDFs and no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    map_from_arrays,
    nvl,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from minutebars.llm.frames import bind_once
from minutebars.llm.languages import (
    CHARACTER_CLASSES,
    LANGUAGE_PROFILES,
    LanguageProfile,
    count_character_classes,
    plain_form,
    split_words,
    get_surface_forms,
)
from minutebars.llm.words import WORD_PATTERN

_SYMBOLS = "#*$%&|<>"
_SPACE_CLASS_INDEX = CHARACTER_CLASSES.index("space")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet. Distances range from 0 (identical) to 1 (disjoint)."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.19
    max_word_distance: float = 0.26
    # Shorter texts skip the word distance check because the sample is too small to be reliable.
    min_words_for_word_distance: int = 80
    # Relax the distance thresholds by this multiple of the divergence expected from sampling noise.
    noise_allowance: float = 2.0
    languages: Sequence[LanguageProfile] = LANGUAGE_PROFILES


def _index_sequence(count: Column) -> Column:
    empty_array = array().cast("array<int>")
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(empty_array)


def _filter_duplicate_keys(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose key occurs more than once."""

    def select_duplicates(items: Column) -> Column:
        pair_starts = F.filter(
            _index_sequence(size(items) - 1),
            lambda i: key(get(items, i)) == key(get(items, i + 1)),
        )
        duplicate_idx = array_distinct(
            flatten(transform(pair_starts, lambda i: array(i, i + 1)))
        )
        return transform(duplicate_idx, lambda i: get(items, i))

    return bind_once(sorted_items, select_duplicates)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting packed longs (trigram hash in the high bits, position in the low bits) yields a small
    set of candidates, and only those are compared as strings.
    """

    def get_trigram(position: Column) -> list[Column]:
        return [
            get(words, position),
            get(words, position + 1),
            get(words, position + 2),
        ]

    def pack_trigram(position: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(position)).cast("long"), 32).bitwiseOR(
            position
        )

    def unpack_trigram(packed: Column) -> Column:
        position = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(position)).alias("words"), position.alias("at")
        )

    sorted_by_hash = sort_array(
        transform(_index_sequence(size(words) - 2), pack_trigram)
    )
    candidates = _filter_duplicate_keys(
        sorted_by_hash, lambda packed: shiftright(packed, 32)
    )
    sorted_by_words = sort_array(transform(candidates, unpack_trigram))
    duplicates = _filter_duplicate_keys(sorted_by_words, lambda item: item["words"])
    covered_positions = transform(
        duplicates, lambda item: array(item["at"], item["at"] + 1, item["at"] + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _build_histogram(items: Column) -> Column:
    """Build a map from each distinct element of a sorted array to its count."""
    run_ends = F.filter(
        _index_sequence(size(items)),
        lambda i: ~get(items, i).eqNullSafe(get(items, i + 1)),
    )
    counts = bind_once(
        run_ends,
        lambda ends: transform(
            ends, lambda end, i: end - nvl(get(ends, i - 1), lit(-1))
        ),
    )
    return map_from_arrays(array_distinct(items), counts)


def _compute_text_stats(text: Column, languages: Sequence[LanguageProfile]) -> Column:
    vocabulary = {word for language in languages for word in language.common_words}
    surface_forms = sorted(
        {form for word in vocabulary for form in get_surface_forms(word)}
    )

    def build_stats(words: Column) -> Column:
        common_words = transform(
            F.filter(words, lambda word: word.isin(surface_forms)), plain_form
        )
        return struct(
            size(words).alias("words"),
            _count_repeated_trigram_words(words).alias("repeated"),
            bind_once(sort_array(common_words), _build_histogram).alias("common"),
            count_character_classes(text, words).alias("classes"),
            length(text).alias("length"),
            length(regexp_replace(text, f"[^{_SYMBOLS}]+", "")).alias("symbols"),
            _count_duplicate_lines(text).alias("duplicate_lines"),
        )

    return bind_once(split_words(text), build_stats)


def jensen_shannon_distance(
    counts: Column, total: Column, rates_per_thousand: Sequence[float]
) -> Column:
    """Return the base-2 Jensen-Shannon distance between ``counts / total`` and reference rates.

    The remaining probability mass on each side goes into one extra bin.
    """

    def compute_bin_divergence(count: Column, expected: Column) -> Column:
        observed = count / greatest(total, lit(1))
        observed_term, expected_term = (
            when(prob > 0, prob * log2(2 * prob / (observed + expected))).otherwise(0.0)
            for prob in (observed, expected)
        )
        return (observed_term + expected_term) / 2

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    probs = [rate / 1000 for rate in rates_per_thousand]
    reference = lit([*probs, max(1.0 - sum(probs), 0.0)])
    all_counts = bind_once(
        counts,
        lambda bin_counts: concat(bin_counts, array(total - sum_array(bin_counts))),
    )
    return sqrt(
        greatest(
            sum_array(zip_with(all_counts, reference, compute_bin_divergence)), lit(0.0)
        )
    )


def _compare_to_language(
    stats: Column, language: LanguageProfile, rules: QualityRules
) -> Column:
    """Return a struct of ``too_far`` and distances to a language. The best match sorts first."""

    def adjust_threshold(
        max_distance: float, num_bins: int, sample_size: Column
    ) -> Column:
        sampling_noise = num_bins / (8 * log(2)) / greatest(sample_size, lit(1))
        return sqrt(max_distance**2 + rules.noise_allowance * sampling_noise)

    n_chars = stats["length"]
    n_words = stats["words"]
    word_rates = language.common_words
    word_counts = transform(
        lit(list(word_rates)).cast("array<string>"),
        lambda word: nvl(try_element_at(stats["common"], word), lit(0)),
    )
    character_threshold = adjust_threshold(
        rules.max_character_distance, len(language.characters) - 1, n_chars
    )
    word_threshold = adjust_threshold(rules.max_word_distance, len(word_rates), n_words)
    has_enough_words = n_words >= rules.min_words_for_word_distance

    def check_thresholds(distances: Column) -> Column:
        exceeds_threshold = (distances[0] > character_threshold) | (
            has_enough_words & (distances[1] > word_threshold)
        )
        return struct(
            exceeds_threshold.alias("too_far"),
            distances[1].alias("word_distance"),
            distances[0].alias("character_distance"),
            lit(language.name).alias("language"),
        )

    character_distance = jensen_shannon_distance(
        stats["classes"], n_chars, language.characters
    )
    word_distance = jensen_shannon_distance(
        word_counts, n_words, list(word_rates.values())
    )
    return bind_once(array(character_distance, word_distance), check_thresholds)


def _build_quality_result(
    stats: Column, best_match: Column, rules: QualityRules
) -> Column:
    n_words = stats["words"].cast("long")
    n_repeat_words = stats["repeated"].cast("long")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return struct(
        n_words.alias("n_words"),
        (stats["length"] - stats["classes"][_SPACE_CLASS_INDEX])
        .cast("long")
        .alias("word_chars"),
        stats["symbols"].cast("long").alias("n_symbols"),
        stats["duplicate_lines"].cast("long").alias("n_dup_lines"),
        n_repeat_words.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & ~best_match["too_far"]).alias("kept"),
        *(
            when(n_words > 0, best_match[name]).alias(name)
            for name in ("language", "character_distance", "word_distance")
        ),
    )


def assess_text(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct of a text's metrics and pass/fail flags, as listed in ``assess_quality``."""

    def apply_rules(stats: Column) -> Column:
        comparisons = array(
            *(
                _compare_to_language(stats, language, rules)
                for language in rules.languages
            )
        )
        return bind_once(
            array_min(comparisons),
            lambda best_match: _build_quality_result(stats, best_match, rules),
        )

    return bind_once(
        _compute_text_stats(coalesce(text.cast("string"), lit("")), rules.languages),
        apply_rules,
    )


def assess_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return metrics for each row of ``docs_df`` (doc_id, text), including duplicates and null ids.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``)
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a trigram that occurs more than once
    - ``base_failed``: too short or too repetitive; includes null and empty texts
    - ``kept``: passes the base rules and meets both distance thresholds for at least one language
    - ``language``, ``character_distance``, ``word_distance``: for the nearest language by word
      distance, preferring those within the thresholds (ties broken by name); null if the text has
      no words
    """
    assessed_df = docs_df.select(
        "doc_id", assess_text(col("text"), rules).alias("assessed")
    )
    return assessed_df.select("doc_id", "assessed.*")


def filter_by_quality_rules(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter to rows whose ``text`` passes the quality rules."""
    return docs_df.filter(assess_text(col("text"), rules)["kept"])
