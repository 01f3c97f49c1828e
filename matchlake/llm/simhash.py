"""Near-duplicate detection with SimHash (Charikar, 2002) and Hamming ball intersection.

Two fingerprints are within a given radius if and only if their Hamming balls of half that radius
intersect. Each distinct fingerprint is exploded into the variants in its ball, which serve as join
keys for finding neighbours. The number of distinct fingerprints per variant is bounded (65 at
radius 3), so no corpus can produce a hot key, and exact duplicates cost only their fingerprinting.
"""

import math
from collections.abc import Iterable
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    get,
    isnull,
    posexplode,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from matchlake.functions.columns import alias_columns
from matchlake.llm.arrays import as_bytes
from matchlake.llm.corpus import (
    long_array,
    row_key,
    select_texts,
    with_keys,
    without_keys,
)
from matchlake.llm.tasks import map_values
from matchlake.operators.components import connected_components
from matchlake.operators.lookup import join_aggregates, null_safe_semi_join
from matchlake.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
# Target number of variants in each task's hash table (about 40 MB).
_VARIANTS_PER_TASK = 500_000


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``row_key``, ``fingerprint`` and near-duplicate group of each row.

    A group is a connected component of fingerprints linked by a Hamming distance of at most
    ``max_distance``. It has a ``component_id`` (its smallest ID) and a ``group_size``; ``is_first``
    marks the row with that ID.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Duplicate rows are
    each counted and get the same result. Null IDs are grouped too but sort last, so
    ``component_id`` is null only if all IDs in the group are. ID ties go to the smaller ``row_key``.
    """
    fingerprints = materialize(
        select_texts(docs, row_key=row_key(docs)).select(
            "doc_id", "row_key", simhash("text", shingle_words).alias("fingerprint")
        )
    )
    components = connected_components(
        find_hamming_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "group")
    members = join_aggregates(fingerprints, components, ["fingerprint"], "left")
    members = materialize(members.withColumn("group", coalesce("group", "fingerprint")))
    sort_key = struct(isnull("doc_id"), "doc_id", "row_key")
    groups = members.groupBy("group").agg(
        *alias_columns(first=F.min(sort_key), group_size=count("*"))
    )
    return join_aggregates(members, groups, ["group"]).select(
        "doc_id",
        "row_key",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "group_size",
        (col("row_key") == col("first.row_key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one copy of the first row in each ``simhash_groups`` group, with all its columns."""
    groups = simhash_groups(docs, shingle_words, max_distance)
    duplicate_keys = (
        groups.groupBy("row_key", "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    duplicate_keys = materialize(duplicate_keys)
    first_row_copies = with_keys(docs, duplicate_keys.filter("is_first"))
    deduplicated = first_row_copies.groupBy(row_key(docs)).agg(
        any_value(struct("*")).alias("row")
    )
    return without_keys(docs, duplicate_keys).union(deduplicated.select("row.*"))


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bitwise majority of the XXH64 hashes of its word shingles.

    The text is ASCII-lowercased first. A text shorter than ``shingle_words`` is a single shingle.
    """
    return map_values(
        lambda texts: [_fingerprint(text, shingle_words) for text in as_bytes(texts)],
        text,
        "long",
    )


def find_hamming_edges(
    fingerprints: DataFrame, radius: int = MAX_DISTANCE
) -> DataFrame:
    """Return enough edges to connect every pair of ``fingerprint`` values within ``radius``.

    Fingerprints that share a variant are linked to its minimum fingerprint rather than pairwise.
    """
    ball_masks = [
        mask
        for size in range(radius // 2 + 1)
        for mask in _bit_masks(range(_BITS), size)
    ]
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism,
        math.ceil(fingerprints.count() * len(ball_masks) / _VARIANTS_PER_TASK),
    )
    fingerprint = col("fingerprint")
    distinct_df = (
        fingerprints.select(fingerprint)
        .distinct()
        .repartition(n_partitions, fingerprint)
    )

    def distance_to(other: str) -> Column:
        return bit_count(fingerprint.bitwiseXOR(col(other)))

    variants = _explode_variants(distinct_df, long_array(ball_masks))
    probes = (
        variants.union(
            _odd_radius_variants(distinct_df, ball_masks, radius, n_partitions)
        )
        if radius % 2
        else variants
    )
    min_by_variant = (
        variants.repartition(n_partitions, "variant")
        .groupBy("variant")
        .agg(F.min(fingerprint).alias("least"))
    )
    # Variants outside the ball only need pairs at exactly the radius; closer ones match inside it.
    min_distance = when(distance_to("variant") > radius // 2, radius).otherwise(1)
    return (
        probes.repartition(n_partitions, "variant")
        .join(min_by_variant.hint("shuffle_hash"), "variant")
        .filter(distance_to("least").between(min_distance, radius))
        .select(fingerprint, "least")
        .distinct()
    )


def _odd_radius_variants(
    distinct_df: DataFrame, ball_masks: list[int], radius: int, n_partitions: int
) -> DataFrame:
    """Generate the variants one bit outside the ball, needed for pairs at exactly an odd radius.

    Most can be pruned. The two fingerprints differ in parity, so only the even one is expanded. A
    majority of their differing bits fall in one 32-bit half, so bits are flipped within one half,
    and only if the other half occurs in the ball of some odd-parity fingerprint.
    """
    fingerprint = col("fingerprint")
    halves = (range(_BITS // 2), range(_BITS // 2, _BITS))
    half_masks = long_array(_bit_masks(bits, len(bits))[0] for bits in halves)
    by_half = distinct_df.select(
        fingerprint, posexplode(half_masks).alias("half", "cover")
    )
    half_mask = col("cover")
    is_even = bit_count(fingerprint) % 2 == 0
    odd_keys = (
        _explode_variants(by_half.filter(~is_even), long_array(ball_masks))
        .filter(fingerprint.bitwiseXOR(col("variant")).bitwiseAND(half_mask) == 0)
        .select(col("variant").bitwiseOR(half_mask).alias("other_half"))
    )
    even_df = by_half.filter(is_even).withColumn(
        "other_half", fingerprint.bitwiseOR(half_mask)
    )
    candidates = null_safe_semi_join(
        even_df, odd_keys.distinct().hint("merge")
    ).repartition(n_partitions, fingerprint)
    flip_masks = array(
        *[long_array(_bit_masks(bits, radius // 2 + 1)) for bits in halves]
    )
    return _explode_variants(candidates, get(flip_masks, "half")).select(
        fingerprint, "variant"
    )


def _explode_variants(fingerprints: DataFrame, masks: Column) -> DataFrame:
    variant = col("fingerprint").bitwiseXOR(col("mask"))
    return (
        fingerprints.withColumn("mask", explode(masks))
        .withColumn("variant", variant)
        .drop("mask")
    )


def _bit_masks(bits: Iterable[int], size: int) -> list[int]:
    """Return all masks with exactly ``size`` of ``bits`` set, as signed 64-bit integers."""
    masks = [
        sum(1 << bit for bit in positions) for positions in combinations(bits, size)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [words[shift:] for shift in range(min(shingle_words, len(words)))]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
