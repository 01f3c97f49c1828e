"""Helpers for reading corpus tables, computing row keys and joining results back to documents."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from matchlake.functions.columns import ColumnOrName, as_column, alias_columns
from matchlake.llm.bloom import BloomSplit, split_by_bloom_filter
from matchlake.operators.sizing import broadcast_if_small
from matchlake.sources.tables import table_path
from matchlake.workspace import materialize

_KEY_HEX_DIGITS = 32
_SAMPLING_BUCKETS = 1 << 53


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, table))


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Replace null ``text`` with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def select_texts(docs: DataFrame, **extra_columns: ColumnOrName) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and any ``extra_columns``."""
    return docs.select(
        *alias_columns(
            doc_id=col("doc_id").cast("long"), text=sanitize_text(), **extra_columns
        )
    )


def row_key(docs: DataFrame) -> Column:
    """Hash ``doc_id`` and ``text`` into a 128-bit row key.

    The key distinguishes rows even when ids are null or reused. Duplicate rows share a key.
    """
    hash_input = concat(
        sanitize_text(docs["doc_id"]), lit(":"), sanitize_text(docs["text"])
    )
    return unhex(substring(sha2(hash_input, 256), 1, _KEY_HEX_DIGITS))


def prepare_for_join(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so its size is known, then broadcast it if it is small enough."""
    return broadcast_if_small(materialize(df))


def split_documents_by_bloom_filter(docs: DataFrame, stored: DataFrame) -> BloomSplit:
    """Split ``docs`` by whether ``row_key`` may be in ``stored``; non-matches can skip the join."""
    return split_by_bloom_filter(docs, row_key(docs), stored.select("row_key"))


def join_on_row_key(docs: DataFrame, stored: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to ``stored`` on ``row_key``, broadcasting ``stored`` if it is small enough."""
    return docs.join(
        broadcast_if_small(stored), row_key(docs) == stored["row_key"], how
    )


def with_keys(docs: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``row_key`` is in ``stored`` (left semi join)."""
    return join_on_row_key(
        split_documents_by_bloom_filter(docs, stored).likely, stored, "left_semi"
    )


def without_keys(docs: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``row_key`` is not in ``stored`` (left anti join)."""
    candidates, unmatched = split_documents_by_bloom_filter(docs, stored)
    return unmatched.union(join_on_row_key(candidates, stored, "left_anti"))


def in_fold(fold: int, num_folds: int, id_column: str = "doc_id") -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` is ``fold``. False for null ids."""
    return (crc32(col(id_column).cast("string")) % num_folds).eqNullSafe(fold)


def hash_fraction(text: ColumnOrName = "text") -> Column:
    """Hash ``text`` to a value in [0, 1) for deterministic sampling."""
    return pmod(xxhash64(text), lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<long>`` literal, passing all values to Spark in a single call."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<long>"
    )
