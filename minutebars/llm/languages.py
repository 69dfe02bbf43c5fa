"""Language profiles: character class and common word frequencies in typical prose."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    lit,
    lower,
    posexplode,
    regexp_replace,
    row_number,
    rtrim,
    split,
    transform,
)

from minutebars.llm.frames import bind_once

CHARACTER_CLASSES = (
    "small letter",
    "space",
    "capital",
    "digit",
    "sentence mark",
    "symbol",
)

# Caseless letters count as lowercase, and characters that match no pattern count as symbols.
_LOWERCASE_OR_SPACE_PATTERN = r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_OTHER_CLASS_PATTERNS = (
    r"[\p{Lu}\p{Lt}]+",
    r"\p{N}+",
    r"""[.,;:!?¡¿'"()\p{Pd}\p{Pi}\p{Pf}。、，]+""",
)


class LanguageProfile(NamedTuple):
    """A language's reference histograms, in occurrences per thousand characters or words."""

    name: str
    characters: Sequence[float]
    common_words: Mapping[str, float]


def _parse_word_frequencies(text: str) -> dict[str, float]:
    return {
        word: float(frequency) for word, frequency in map(str.split, text.split(","))
    }


# Rounded frequencies in general written prose: character classes, then the most common words.
LANGUAGE_PROFILES = (
    LanguageProfile(
        "de",
        (775, 140, 50, 7, 27, 1),
        _parse_word_frequencies(
            "der 32, die 31, und 25, in 17, den 11, das 10, von 10, zu 10, mit 9, ist 8, sich 8,"
            "auf 7, des 7, ein 7, für 7, im 7, nicht 7, dem 6, eine 6, als 5"
        ),
    ),
    LanguageProfile(
        "en",
        (770, 168, 27, 7, 27, 1),
        _parse_word_frequencies(
            "the 60, of 30, and 28, to 26, a 22, in 19, that 11, is 10, it 10, for 9, was 9,"
            "as 7, on 7, with 7, be 6, are 5, at 5, by 5, this 5, from 4"
        ),
    ),
    LanguageProfile(
        "es",
        (780, 165, 23, 7, 24, 1),
        _parse_word_frequencies(
            "de 65, la 40, que 30, el 29, en 27, y 27, a 21, los 17, se 13, del 12, las 11,"
            "por 10, un 10, con 9, no 9, una 8, es 7, para 7, su 7, al 6"
        ),
    ),
    LanguageProfile(
        "fr",
        (775, 160, 22, 7, 35, 1),
        _parse_word_frequencies(
            "de 48, la 25, et 20, le 20, à 17, les 17, des 15, en 12, du 10, un 10, est 9,"
            "que 9, une 9, dans 7, pour 7, qui 7, par 6, au 5, pas 5, sur 5"
        ),
    ),
)


def split_words(text: Column) -> Column:
    """Split text into words. Splitting on one literal character is much faster than on a regex."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _count_chars_by_pattern(text: Column, patterns: Sequence[str]) -> Column:
    """Count the characters removed by each pattern in order, then those that remain."""
    if not patterns:
        return array(F.length(text))
    return bind_once(
        regexp_replace(text, patterns[0], ""),
        lambda rest: concat(
            array(F.length(text) - F.length(rest)),
            _count_chars_by_pattern(rest, patterns[1:]),
        ),
    )


def count_character_classes(text: Column, words: Column) -> Column:
    """Count the characters of ``text`` in each of ``CHARACTER_CLASSES``, given its ``words``."""

    def build_counts(other_chars: Column, n_word_chars: Column) -> Column:
        lowercase_and_space_counts = array(
            n_word_chars - F.length(other_chars), F.length(text) - n_word_chars
        )
        return concat(
            lowercase_and_space_counts,
            _count_chars_by_pattern(other_chars, _OTHER_CLASS_PATTERNS),
        )

    return bind_once(
        regexp_replace(text, _LOWERCASE_OR_SPACE_PATTERN, ""),
        lambda other_chars: bind_once(
            F.length(concat_ws("", words)),
            lambda length: build_counts(other_chars, length),
        ),
    )


def plain_form(word: Column) -> Column:
    """Lowercase a word and strip trailing periods and commas."""
    return lower(rtrim(word, lit(".,")))


def get_surface_forms(word: str) -> list[str]:
    """Return a word's variants with and without capitalization and a trailing period or comma."""
    return [
        form + suffix for form in (word, word.capitalize()) for suffix in ("", ".", ",")
    ]


def fit_language_profiles(
    reference_docs: DataFrame, languages: Sequence[str], n_words: int = 20
) -> list[LanguageProfile]:
    """Fit a profile for each of ``languages`` on all its rows in ``reference_docs`` (lang, text).

    Languages with no words are omitted. Word frequency ties are broken lexicographically.
    """
    texts = reference_docs.filter(col("lang").isin(*languages)).select("lang", "text")
    text = col("text")
    doc_class_counts = texts.select(
        "lang", posexplode(count_character_classes(text, split_words(text)))
    )
    class_counts = (
        doc_class_counts.groupBy("lang", "pos").agg(F.sum("col").alias("n")).collect()
    )
    normalized_words = transform(split_words(text), plain_form)
    words = texts.select("lang", explode(normalized_words).alias("word"))
    word_totals = dict(words.groupBy("lang").count().collect())
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "word"))
    word_counts = words.groupBy("lang", "word").agg(F.count("*").alias("n"))
    alphabetic_words = word_counts.filter(col("word").rlike(r"^[\p{L}\p{M}]+$"))
    top_words = (
        alphabetic_words.withColumn("rank", rank)
        .filter(col("rank") <= n_words)
        .collect()
    )

    def build_profile(lang: str) -> LanguageProfile:
        counts = [row.n for row in sorted(class_counts) if row.lang == lang]
        word_frequencies = {
            row.word: 1000 * row.n / word_totals[lang]
            for row in top_words
            if row.lang == lang
        }
        return LanguageProfile(
            lang, [1000 * count / sum(counts) for count in counts], word_frequencies
        )

    return [build_profile(lang) for lang in sorted(word_totals)]
