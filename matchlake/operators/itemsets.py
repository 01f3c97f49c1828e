"""Exact two-pass frequent itemset mining for small baskets."""

from fractions import Fraction
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    broadcast,
    col,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    size,
)

from matchlake.functions.columns import value_or_null
from matchlake.operators.keyed import sum_per_key
from matchlake.workspace import materialize


def find_frequent_itemsets(
    baskets: DataFrame, weight_col: str, min_support: Fraction
) -> tuple[DataFrame, int]:
    """Return each frequent ``item_set`` of two or more items, and the total basket weight.

    An itemset is frequent if its share of the total weight is at least ``min_support``.
    ``baskets`` has a short array of distinct ``items``. All other columns, including
    ``weight_col``, are summed over the baskets that contain the itemset.

    The first pass finds the frequent pairs. With baskets of up to n items there are at most
    C(n, 2) / min_support of them, regardless of the basket count, so they are broadcast. Every
    pair within a frequent itemset is frequent (Agrawal and Srikant, 1994), so the second pass
    counts only sorted candidates whose adjacent pairs are frequent. Only counts are shuffled.
    """
    baskets = materialize(baskets)
    measures = [name for name in baskets.columns if name != "items"]
    stats = baskets.agg(F.sum(weight_col), F.max(size("items"))).first()
    total_weight = stats[0] or 0
    max_items = max(stats[1] or 0, 2)
    item_cols = [f"item_{index}" for index in range(max_items)]

    def find_frequent(df: DataFrame, key: list[str]) -> DataFrame:
        counts = sum_per_key(df.select(*key, *measures), key)
        return counts.filter(col(weight_col) >= ceil(total_weight * min_support))

    pairs = (
        baskets.withColumn("choices", array_append("items", None))
        .withColumn("item_0", explode("items"))
        .withColumn("item_1", explode("items"))
        .filter(col("item_0") < col("item_1"))
    )
    frequent_pairs = broadcast(
        materialize(
            find_frequent(pairs, item_cols[:2]).select(*item_cols[:2], weight_col)
        )
    )
    candidates = pairs.join(frequent_pairs, item_cols[:2], "left_semi")
    for prev_col, next_col in pairwise(item_cols[1:]):
        # Each candidate either ends here (marked by a null) or is extended by a frequent pair.
        is_complete = isnull(next_col)
        candidates = (
            candidates.withColumn(
                next_col, explode_outer(value_or_null(isnotnull(prev_col), "choices"))
            )
            .filter(is_complete | (col(next_col) > col(prev_col)))
            .join(
                frequent_pairs.toDF(prev_col, next_col, "_link"),
                [prev_col, next_col],
                "left",
            )
            .filter(is_complete | isnotnull("_link"))
            .drop("_link")
        )
    item_set = array_compact(array(*item_cols)).alias("item_set")
    return (
        find_frequent(candidates, item_cols).select(item_set, *measures),
        total_weight,
    )
