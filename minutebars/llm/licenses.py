"""License detection by matching digests of canonicalized text.

Canonicalization removes differences that the SPDX matching guidelines ignore: case, whitespace,
punctuation, comment markers, list numbering, copyright lines and equivalent spellings. Digests are
hash-joined to those of known texts, so a match is always an entire known text and a license with
one word changed matches nothing.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    create_map,
    explode,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_replace,
    sha2,
    sort_array,
    split,
    transform,
    when,
)

from minutebars.llm.frames import bind_once, materialize_join_side
from minutebars.llm.license_texts import iter_known_texts
from minutebars.operators.skew import join_skewed
from minutebars.sources.scratch import materialize

# Maps spelling variants in license texts to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organisation": "organization",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_PATTERN = (
    r"(?:copyright\h*+(?:\(c\)|©|\d{4}|[<\[{]y)|\(c\)\h*+\d{4}|©)[^\n]*+"
)
_RIGHTS_RESERVED_PATTERN = rf"(?:\n{_LINE_PREFIX_PATTERN}all rights reserved\.?)?"
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\h"
_IGNORED_TEXT_PATTERN = rf"\n{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}{_RIGHTS_RESERVED_PATTERN}|{_LIST_MARKER_PATTERN})"


def _canonicalize_lines(text: Column) -> Column:
    """Normalize case and spelling, keeping only letters, digits and newlines."""
    lines = concat(lit("\n"), lower(coalesce(text.cast("string"), lit(""))))
    cleaned = regexp_replace(
        regexp_replace(lines, _IGNORED_TEXT_PATTERN, "\n"), " & ", " and "
    )
    space_delimited = regexp_replace(cleaned, r"[^a-z \p{L}\p{N}\n]++|(\n)", " $1 ")
    spelling_map = create_map(
        *(lit(word) for pair in EQUIVALENT_SPELLINGS.items() for word in pair)
    )
    words = transform(
        split(space_delimited, " "),
        lambda word: when(
            word.isin(*EQUIVALENT_SPELLINGS), spelling_map[word]
        ).otherwise(word),
    )
    return regexp_replace(
        concat_ws("", words), "copyright(\n?)owner", "copyright$1holder"
    )


def _hash_canonical_lines(canonical_lines: Column) -> Column:
    concatenated = concat_ws("", split(canonical_lines, "\n"))
    return bind_once(concatenated, lambda text: when(text != "", sha2(text, 256)))


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 of a text's canonical form, or null if that form is empty."""
    return _hash_canonical_lines(_canonicalize_lines(text))


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Load common short licenses, standard headers and one-line notices as (license_id, text)."""
    columns = list(map(list, zip(*iter_known_texts())))
    return spark.createDataFrame(pa.table(columns, names=["license_id", "text"]))


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read license texts from a directory with one file per license, named by its identifier."""
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "").alias(
        "license_id"
    )
    return spark.read.text(directory, wholetext=True).select(
        license_id, col("value").alias("text")
    )


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Detect licenses in ``docs`` (doc_id, text).

    The full document and each of its paragraphs and lines are matched against ``known_licenses``
    (license_id, text), which defaults to the built-in licenses. Returns one row per input row,
    including duplicates and null IDs, with:

    - ``licenses``: sorted IDs of all matching licenses, including those that share a text
    - ``is_license``: whether the entire document matches a known text
    - ``canonical_sha256``: the document digest; null if the text is null or canonicalizes to empty
    """
    known_licenses = (
        load_builtin_licenses(docs.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    digests = known_licenses.select(
        "license_id", canonical_digest(col("text")).alias("digest")
    ).dropna()
    lookup = digests.groupBy("digest").agg(collect_set("license_id").alias("ids"))
    lookup = materialize_join_side(
        lookup, "licenses", octet_length(concat_ws("", "digest", "ids"))
    )

    lines = col("lines")
    is_full_doc = col("pos") == 0
    segment_texts = concat(array(lines), split(lines, "\n\n"), split(lines, "\n"))
    segments = (
        docs.select("doc_id", _canonicalize_lines(col("text")).alias("lines"))
        .withColumn("whole", _hash_canonical_lines(lines))
        .select("doc_id", "whole", posexplode_outer(array_distinct(segment_texts)))
        .withColumn(
            "digest",
            when(is_full_doc, col("whole")).otherwise(
                _hash_canonical_lines(col("col"))
            ),
        )
        .join(lookup, "digest", "left")
        .filter(is_full_doc | col("ids").isNotNull())
    )
    segments = materialize(
        segments.select("doc_id", "whole", "pos", "ids"), "license-matches"
    )
    matches = segments.select("whole", explode("ids").alias("id"))
    licenses_by_digest = matches.groupBy("whole").agg(
        sort_array(collect_set("id")).alias("found")
    )
    return join_skewed(
        segments.filter(is_full_doc), licenses_by_digest, ["whole"], "left"
    ).select(
        "doc_id",
        coalesce("found", array().cast("array<string>")).alias("licenses"),
        col("ids").isNotNull().alias("is_license"),
        col("whole").alias("canonical_sha256"),
    )
