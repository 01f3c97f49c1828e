"""Tests that differences decoded from fingerprints match exact set differences."""

import re

import pytest
from pyspark.sql.functions import col, lit, when
from xxhash import xxh64_intdigest

from matchlake.llm.fingerprints import (
    compare_versions,
    diff_fingerprints,
    fingerprint,
    paragraph_digests,
)
from tests.inputs import make_df
from tests.support import get_physical_plan


def digest(paragraph: str) -> int:
    value = xxh64_intdigest(paragraph, seed=42)
    return value - (value >> 63 << 64)


def make_paragraphs(indices: range) -> str:
    return "\n".join(f"paragraph {index}" for index in indices)


def collect_differences(spark, pairs: list[tuple], **options):
    schema = "number int, text string, other string, fingerprint string"
    df = make_df(spark, schema, [(n, *pair, "clash") for n, pair in enumerate(pairs)])
    result = compare_versions(df.repartition(4), "other", **options)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    return [
        diff
        for _, diff in sorted(result.select("number", "other_difference").collect())
    ]


@pytest.mark.parametrize("width", [1, 32])
def test_recovers_exact_paragraph_differences(spark, width):
    pairs = [
        (
            make_paragraphs(range(size)),
            make_paragraphs(range(size // 3, size + size % 7)),
        )
        for size in range(90)
    ]
    pairs += [
        (None, ""),
        (None, "a"),
        ("a\n\n a \r\nb", "b\na"),
        (make_paragraphs(range(5000)), "other"),
    ]
    for pair, diff in zip(pairs, collect_differences(spark, pairs, width=width)):
        a, b = (
            {line.strip() for line in (text or "").split("\n")} - {""} for text in pair
        )
        assert diff.only_left == sorted(map(digest, a - b))
        assert diff.only_right == sorted(map(digest, b - a))
        assert diff.likeness == pytest.approx(len(a & b) / len(a | b) if a | b else 1)


def test_table_width_scales_with_difference_not_text_length(spark):
    long_text = make_paragraphs(range(3000))
    small_diff, large_diff = collect_differences(
        spark,
        [
            (long_text, make_paragraphs(range(4, 3005))),
            (long_text, make_paragraphs(range(400, 3000))),
        ],
    )
    assert (
        small_diff.width,
        len(small_diff.only_left),
        len(small_diff.only_right),
    ) == (32, 4, 5)
    assert (large_diff.width, len(large_diff.only_left)) == (256, 400)


def test_serialized_fingerprint_is_bounded_and_distinguishes_texts(spark):
    texts = [None, "", "a\nb", "a\nb", "a\nc", make_paragraphs(range(20_000))]
    rows = compare_versions(make_df(spark, "text string", zip(texts))).collect()
    null_fp, empty_fp, original_fp, duplicate_fp, edited_fp, long_fp = (
        row.fingerprint for row in rows
    )
    assert null_fp == empty_fp == "20" and original_fp == duplicate_fp != edited_fp
    assert len(long_fp) < 3500


def test_splits_long_paragraph_at_sentence_boundary(spark):
    chunks = ["One. Two is longer.", "3.5 is no end! Nor", "Last"]
    text = lit(f"{chunks[0]} {chunks[1]}\n{chunks[2]}")
    [(digests,)] = (
        spark.range(1).select(paragraph_digests(text, paragraph_chars=15)).collect()
    )
    assert digests == list(map(digest, chunks))


def test_empty_input_returns_no_comparisons(spark):
    assert collect_differences(spark, []) == []


def test_null_fingerprint_returns_null_difference(spark):
    df = spark.range(1).select("id", fingerprint(lit("a")).alias("a"))
    assert (
        df.select(diff_fingerprints("a", when(col("id") > 0, col("a")))).first()[0]
        is None
    )
