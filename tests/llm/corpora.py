"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two\xa0words stay\x1cone\x85",
    "Été ÉTÉ été İstanbul ΟΔΟΣ 東京都 😀😀 \x00 nul",
    "a  <|endoftext|> b<|startoftext|>\n\n it's THEY'LL 12345 ,. x.y",
    "line\nline\n\n \nline\r\nline\r\n#*$%&|<>",
    "x" * 5000,
    "go " * 70,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """key shard score label kept group pivot place variant rest spans count row weight fold
    n_words assessed digest cell node block position state lines whole pos col ids""".split()

_COMMON_WORDS = (
    "the the the the of of and and to to a a in is that it for was on with as".split()
)
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate a random mix of English stop words and synthetic words."""
    return [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int) -> str:
    """Generate text with ten words per sentence and three sentences per line."""
    sentences = [
        " ".join(random_words(rng, 10)).capitalize() + "." for _ in range(count // 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def junk(rng: random.Random, count: int) -> str:
    """Generate low-quality text by applying one randomly chosen corruption to every word."""
    corrupt_word = rng.choice(
        [
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word}###",
            lambda word: f"{word} {word} {word} {word} {word}",
            lambda word: str(rng.randrange(10**6)),
        ]
    )
    return " ".join(map(corrupt_word, random_words(rng, count)))


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    edited = list(words)
    for _ in range(n_edits):
        i = rng.randrange(len(edited) + 1)
        edited[i : i + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return edited


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    names = [name for name in _CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(names, lit("extra")))


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a three-partition DataFrame of (doc_id, text) rows, plus conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    )
