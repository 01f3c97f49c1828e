"""Tests that SimHash groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from matchlake.llm.simhash import (
    find_hamming_edges,
    drop_near_duplicates,
    simhash_groups,
)
from tests.inputs import make_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_ids, generate_text
from tests.support import assert_rows, tuples

ALL_BITS = 2**64 - 1


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) & ALL_BITS).bit_count()


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def connected_components(nodes: set[int], edges: list[tuple]) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return components


def near_duplicate_components(
    fingerprints: set[int], radius: int
) -> dict[int, frozenset]:
    return connected_components(
        fingerprints,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= radius
        ],
    )


@pytest.mark.parametrize("radius", range(5))
def test_hamming_edge_components_match_brute_force(spark, radius):
    rng = random.Random(radius)
    fingerprints = {0, ALL_BITS, 1 << 63, 1 << 63 | 1 << 32 | 1 << 31}
    for _ in range(120):
        fingerprint = rng.getrandbits(64)
        for _ in range(4):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            fingerprints.add(fingerprint)
    fingerprints = set(map(signed, fingerprints))
    edges = tuples(
        find_hamming_edges(
            make_df(spark, "fingerprint long", zip(fingerprints)), radius
        )
    )
    assert all(0 < hamming_distance(*edge) <= radius for edge in edges)
    assert connected_components(fingerprints, edges) == near_duplicate_components(
        fingerprints, radius
    )


def test_groups_match_brute_force(spark):
    variants = [
        f"{generate_text(seed % 5, 600)} {generate_text(seed, seed % 7)}"
        for seed in range(60)
    ]
    rows = [
        *with_ids(
            [*variants, *["one hot text of copies"] * 50, generate_text(1, 40_000)]
        ),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = near_duplicate_components({value for _, value in fingerprints}, 3)
    assert any(len(component) > 3 for component in components.values())

    def get_component_id(value: int) -> int | None:
        ids = [
            doc_id
            for doc_id, other in fingerprints
            if other in components[value] and doc_id is not None
        ]
        return min(ids, default=None)

    result = simhash_groups(documents(spark, rows)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_rows(
        result,
        [(doc_id, value, get_component_id(value)) for doc_id, value in fingerprints],
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs = documents(
        spark, [(5, "Some Text here"), (3, "some  text HERE"), *EDGE_CASE_ROWS]
    )
    deduplicated = drop_near_duplicates(docs)
    dropped_rows = [(5, "Some Text here"), (9002, ""), EDGE_CASE_ROWS[2], (None, None)]
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated, {row for row in tuples(docs) if row[:2] not in dropped_rows}
    )
