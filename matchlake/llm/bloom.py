"""Bloom filter wrapper sized for the corpus operators."""

from pyspark.sql import DataFrame

from matchlake.functions.columns import ColumnOrName
from matchlake.operators import bloom
from matchlake.operators.bloom import MAX_BLOCKS, BloomSplit


def split_by_bloom_filter(
    rows: DataFrame, key: ColumnOrName, stored_keys: DataFrame
) -> BloomSplit:
    """Split ``rows`` by whether ``key`` may be present in the single-column ``stored_keys``."""
    return bloom.sift(rows, key, stored_keys, MAX_BLOCKS)
