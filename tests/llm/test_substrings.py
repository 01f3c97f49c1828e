"""Tests for substring deduplication against exact n-gram counts, and for its count-min sketch."""

import random
from collections import Counter

import pytest

from matchlake.llm import count_min
from matchlake.llm.substrings import remove_repeated_passages
from tests.inputs import make_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_ids, generate_text
from tests.support import assert_rows, sort_rows, tuples


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    words_per_doc = [(text or "").encode().split() for _, text in rows]
    ngrams_per_doc = [
        list(zip(*(words[shift:] for shift in range(window))))
        for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    results = []
    for (doc_id, _), words, ngrams in zip(rows, words_per_doc, ngrams_per_doc):
        starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), retained_words))
    return sort_rows(results)


def build_corpus(window: int) -> list[tuple]:
    passages = [
        generate_text(f"shared {extra}", window + extra) for extra in (-1, 0, 1, 25)
    ]
    texts = [
        f"{generate_text(n, n % 50)} {passages[n % 4]}\t{generate_text(-n, n % 9)}"
        for n in range(1, 40)
    ]
    periodic = ["x " * window, "y " * (window + 1), "p q " * window, "z " * 3000]
    intra_doc_repeat = (
        f"{generate_text('twice', window)} and {generate_text('twice', window)}"
    )
    word_boundary_cases = [f"{'w ' * (window - 2)}ab c", f"{'w ' * (window - 2)}a bc"]
    duplicate_rows = [(7000, generate_text("row", window + 3))] * 2
    long_text = f"{generate_text('long', 30_000)} {passages[3]}"
    return [
        *with_ids(
            [*texts, *periodic, intra_doc_repeat, *word_boundary_cases, long_text]
        ),
        *duplicate_rows,
        *EDGE_CASE_ROWS,
    ]


def run_substring_dedup(spark, rows: list[tuple], **options) -> list[tuple]:
    result = remove_repeated_passages(documents(spark, rows), **options).drop("removed")
    return sort_rows(
        (*counts, text.encode().split()) for *counts, text in tuples(result)
    )


@pytest.mark.parametrize("window", [1, 2, 6, 35])
def test_removal_matches_brute_force(spark, window):
    assert run_substring_dedup(
        spark, build_corpus(window), window=window
    ) == brute_force_dedup(build_corpus(window), window)


def test_removal_is_exact_with_saturated_sketch_and_no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(count_min, "BROADCAST_LIMIT_BYTES", 0)
    assert run_substring_dedup(
        spark, build_corpus(35), counters_per_hash=0.001
    ) == brute_force_dedup(build_corpus(35), 35)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(spark, [(1, "Title\n\nx y z\nend,  really"), (2, "x y\tz")])
    expected = [
        (1, 6, 3, [{"start": 1, "end": 4}], "Title\n\nend,  really"),
        (2, 3, 3, [{"start": 0, "end": 3}], ""),
    ]
    assert_rows(remove_repeated_passages(docs, window=3), expected)


def test_sketch_has_no_false_negatives_and_few_false_positives(spark):
    rng = random.Random(0)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(80_000)]
    repeated = hashes[:500]
    hash_arrays = [
        [{"hash": value} for value in (hashes + repeated)[start::7]]
        for start in range(7)
    ]
    df = make_df(
        spark, "items array<struct<hash: long>>", zip(hash_arrays)
    ).repartition(4)
    candidates = {value for (value,) in tuples(count_min.find_repeat_candidates(df))}
    assert candidates >= set(repeated)
    assert len(candidates) < len(repeated) + 0.02 * len(hashes)
