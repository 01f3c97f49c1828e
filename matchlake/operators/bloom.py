"""Bloom filtering before a join, so that only rows that may match are shuffled.

This is a blocked Bloom filter (Putze et al., 2007) stored as a table: each key hashes to one block
and sets one bit in each of its words. It is built and probed with built-in Spark functions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from matchlake.functions.columns import ColumnOrName
from matchlake.workspace import materialize

# Caps the broadcast at about 50 MB. At this size the false positive rate is 1% at 20 million keys
# and exceeds 50% from 100 million keys.
MAX_BLOCKS = 1 << 19

_KEYS_PER_BLOCK = 8
_WORDS_PER_BLOCK = 7
_BIT_INDEX_WIDTH = 6


@dataclass(frozen=True)
class BloomSplit:
    """Bloom filter result that unpacks to ``likely`` and ``others``. Each row is in exactly one.

    Each scans the input separately. ``marked`` has all rows from one scan, flagged ``is_likely``.
    """

    likely: DataFrame
    others: DataFrame
    marked: DataFrame

    def __iter__(self) -> Iterator[DataFrame]:
        return iter((self.likely, self.others))


def sift(
    df: DataFrame, key: ColumnOrName, keys_df: DataFrame, max_blocks: int = MAX_BLOCKS
) -> BloomSplit:
    """Split ``df`` by whether ``key`` may be present in the single-column ``keys_df``.

    ``likely`` contains every true match plus some false positives. Both keys must have the same
    type, and null keys match. ``keys_df`` may contain duplicates and is read more than once.
    """
    num_blocks = min(keys_df.count() // _KEYS_PER_BLOCK + 1, max_blocks)
    hash_col = "hash".ljust(max(map(len, df.columns)) + 1, "_")
    key_hash = col(hash_col)
    block = (
        shiftrightunsigned(key_hash, _WORDS_PER_BLOCK * _BIT_INDEX_WIDTH) % num_blocks
    )
    masks = {
        f"word_{word}": _bit_mask(key_hash, word) for word in range(_WORDS_PER_BLOCK)
    }
    bloom_df = materialize(
        keys_df.select(xxhash64(*keys_df.columns).alias(hash_col))
        .groupBy(block.alias("block"))
        .agg(*[bit_or(mask).alias(word) for word, mask in masks.items()])
    )
    bit_checks = (bloom_df[word].bitwiseAND(mask) != 0 for word, mask in masks.items())
    may_match = reduce(and_, bit_checks, block == bloom_df["block"])
    probe_df = df.select("*", xxhash64(key).alias(hash_col))
    is_likely = bloom_df["block"].isNotNull().alias("is_likely")
    return BloomSplit(
        likely=probe_df.join(broadcast(bloom_df), may_match, "left_semi").drop(
            hash_col
        ),
        others=probe_df.join(broadcast(bloom_df), may_match, "left_anti").drop(
            hash_col
        ),
        marked=probe_df.join(broadcast(bloom_df), may_match, "left").select(
            df["*"], is_likely
        ),
    )


def _bit_mask(key_hash: Column, word: int) -> Column:
    offset = shiftright(key_hash, word * _BIT_INDEX_WIDTH).bitwiseAND(
        (1 << _BIT_INDEX_WIDTH) - 1
    )
    return call_function("shiftleft", lit(1).cast("long"), offset.cast("int"))
