"""Lookup joins and null-safe joins. The caller decides whether to broadcast the right side."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matchlake.functions.sql import quoted


def lookup(df: DataFrame, lookup_df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Add a label column for each id column in ``labels``, using an ``(id, label)`` lookup table.

    A label with the same name as its id column replaces it. Null and unmatched ids get a null
    label, and the row count is preserved as long as the lookup ids are unique. If the lookup table
    is broadcast, Spark reuses the broadcast for all columns. Supports streaming DataFrames.
    """
    columns = {name: quoted(name) for name in df.columns}
    for index, (id_col, label_col) in enumerate(labels.items()):
        aliased_lookup = lookup_df.toDF(f"_id_{index}", f"_label_{index}")
        df = df.join(aliased_lookup, expr(f"{quoted(id_col)} = _id_{index}"), "left")
        columns[label_col] = f"_label_{index} AS {quoted(label_col)}"
    return df.selectExpr(*columns.values())


def join_aggregates(
    df: DataFrame, agg_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``agg_df``, which has one row per key, using null-safe equality.

    Use this to join an aggregate back to its source rows. A plain join would reuse the aggregate's
    partitioning, and Spark's skew join optimisation applies only when both sides come directly
    from a shuffle. The null-safe comparison forces a separate shuffle on each side.
    """
    return _null_safe_join(df, agg_df, key, how)


def null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df`` on all of its columns, treating nulls as equal."""
    return _null_safe_join(df, keys_df, keys_df.columns, "left_semi")


def null_safe_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``: the complement of ``null_safe_semi_join``."""
    return _null_safe_join(df, keys_df, keys_df.columns, "left_anti")


def _null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    aliases = {name: f"_key_{index}" for index, name in enumerate(key)}
    condition = " AND ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )
