"""Tests that Bloom filtering loses no rows or keys, even when the filter is saturated."""

import pytest

from matchlake.llm import bloom
from matchlake.llm.corpus import row_key, with_keys, without_keys
from matchlake.operators import sizing
from matchlake.workspace import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_ids
from tests.support import assert_rows, tuples


def test_no_false_negatives_and_few_false_positives(spark):
    rows = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS hash", "id AS block", "1 AS word_0"
    )
    candidates, unmatched = map(
        tuples,
        bloom.split_by_bloom_filter(
            rows, "hash", rows.filter("block < 2000")[["hash"]]
        ),
    )
    candidate_ids = {row_id for _, row_id, _ in candidates}
    assert candidate_ids >= set(range(2000)) and len(candidate_ids) < 2010
    assert_rows(rows, candidates + unmatched)


def test_empty_filter_matches_no_rows(spark):
    candidates, unmatched = bloom.split_by_bloom_filter(
        spark.range(5), "id", spark.range(0)
    )
    assert (candidates.count(), unmatched.count()) == (0, 5)


@pytest.mark.parametrize(("keep", "wanted"), [(with_keys, True), (without_keys, False)])
def test_results_unchanged_with_saturated_filter_and_broadcast_disabled(
    spark, monkeypatch, keep, wanted
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", 0)
    docs = documents(spark, [*with_ids(["a row", "other"] * 150), *EDGE_CASE_ROWS])
    matching_docs = docs.filter("text LIKE 'a r%'")
    keys = materialize(matching_docs.select(row_key(matching_docs).alias("row_key")))
    expected = [
        row for row in tuples(docs) if (row[1] or "").startswith("a r") == wanted
    ]
    assert_rows(keep(docs, keys), expected)
