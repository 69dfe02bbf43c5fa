"""Join texts to a side table, shuffling only the texts that may have a match.

Labels, duplicates and spans cover only part of the corpus, but quickly become too large to
broadcast. A Bloom filter of their join keys is broadcast instead, and only the texts that pass it
are shuffled. A false positive shuffles one extra text and never changes the result.
"""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    conv,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from minutebars.llm.frames import fits_broadcast

# Spark's bitmaps take 4 KiB each, so the block limit caps the filter at 32 MiB.
_BLOCK_SHIFT = 15
_BLOCK_BITS = 1 << _BLOCK_SHIFT
_MOST_BLOCKS = 8192
_BITS_PER_KEY = 32


class KeySplit(NamedTuple):
    """Rows that may have a match, and rows that definitely do not."""

    likely: DataFrame
    unmatched: DataFrame


def _bloom_filter_position(
    rows: DataFrame, join_keys: Sequence[str], n_blocks: int
) -> tuple[Column, Column]:
    key_hash = xxhash64(*(rows[key].cast("long") for key in join_keys))
    return pmod(shiftright(key_hash, _BLOCK_SHIFT), n_blocks), pmod(
        key_hash, _BLOCK_BITS
    )


def split_by_bloom_filter(
    texts_df: DataFrame, side_df: DataFrame, join_keys: Sequence[str]
) -> KeySplit:
    """Split ``texts_df``, without shuffling it, by whether each key may be in the materialized ``side_df``.

    Join keys must be integers. Every row appears in exactly one output. The false positive rate is
    about 3%, and rises once ``side_df`` exceeds eight million rows.
    """
    n_blocks = min(
        max(ceil(side_df.count() * _BITS_PER_KEY / _BLOCK_BITS), 1), _MOST_BLOCKS
    )
    block, bit = _bloom_filter_position(side_df, join_keys, n_blocks)
    bitmap_df = side_df.groupBy(block.alias("block")).agg(
        bitmap_construct_agg(bit).alias("bits")
    )

    block, bit = _bloom_filter_position(texts_df, join_keys, n_blocks)
    byte = substring(bitmap_df["bits"], shiftright(bit, 3).cast("int") + 1, lit(1))
    is_set = getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
    might_match = (block == bitmap_df["block"]) & is_set
    splits = (
        texts_df.join(broadcast(bitmap_df), might_match, how)
        for how in ("left_semi", "left_anti")
    )
    return KeySplit(*splits)


def join_texts(
    texts_df: DataFrame,
    side_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    payload_bytes: Column | int = 0,
) -> DataFrame:
    """Run an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join to a materialized table.

    Broadcasts ``side_df`` if it is small enough, and otherwise uses ``bloom_filter_join``.
    ``payload_bytes`` is the size of a row's variable-length values. Both strategies return the same
    rows as a regular join.
    """
    if fits_broadcast(side_df, payload_bytes):
        return texts_df.join(broadcast(side_df), list(join_keys), how)
    return bloom_filter_join(texts_df, side_df, join_keys, how)


def bloom_filter_join(
    texts_df: DataFrame, side_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Run a sort-merge join that shuffles only the texts that pass the Bloom filter."""
    candidates_df, unmatched_df = split_by_bloom_filter(texts_df, side_df, join_keys)
    # Force a sort-merge join: tables can be far smaller on disk than in memory, misleading the planner.
    joined_df = candidates_df.join(side_df.hint("merge"), list(join_keys), how)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
