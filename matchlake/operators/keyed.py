"""Per-key aggregations. Each operator reduces hot keys map-side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from matchlake.functions.columns import ColumnOrName, alias_columns
from matchlake.functions.sql import format_identifiers, quoted


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str] = (), /, **aggs: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values (nulls lowest).

    Ties are broken by the greatest values in the remaining columns, so retries are deterministic.
    ``aggs`` are aggregates over all rows of the key; they add or replace columns.
    """
    return _extreme_per_key("max", rows, key, order_by, aggs)


def earliest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str] = (), /, **aggs: Column
) -> DataFrame:
    """Like ``latest_per_key``, but keep the row with the smallest values."""
    return _extreme_per_key("min", rows, key, order_by, aggs)


def sum_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Group by ``key`` and sum every other column."""
    sums = {name: F.sum(name) for name in rows.columns if name not in key}
    return rows.groupBy(*key).agg(*alias_columns(**sums))


def count_duplicates(rows: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences as ``copies``, or sum that column if it exists.

    Rows are grouped by a single struct, which Spark compares as raw bytes. For wide rows this is
    faster than the code it generates for separate grouping keys.
    """
    row = expr(
        f"struct({format_identifiers(name for name in rows.columns if name != 'copies')})"
    )
    copies = F.sum("copies") if "copies" in rows.columns else count("*")
    return (
        rows.groupBy(row.alias("_row"))
        .agg(copies.alias("copies"))
        .select("_row.*", "copies")
    )


def top_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order_by``, with a 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle (for limits up to 1000 by default),
    so a large group is never shuffled to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)


def _extreme_per_key(
    agg_func: str,
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    aggs: dict,
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*key, *order_by, *aggs)]
    selected_row = expr(
        f"{agg_func}(struct({format_identifiers([*order_by, *other_cols])}))"
    )
    columns = [
        quoted(name) if name in key or name in aggs else f"_winner.{quoted(name)}"
        for name in dict.fromkeys([*rows.columns, *aggs])
    ]
    return (
        rows.groupBy(*key)
        .agg(*alias_columns(_winner=selected_row, **aggs))
        .selectExpr(*columns)
    )
