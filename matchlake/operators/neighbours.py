"""Approximate nearest neighbour search over sets, by Jaccard similarity.

Sorting sets by their MinHash signatures puts similar ones close together. Each of several such
orderings is split into blocks of equal, bounded size, and a set's neighbours are the most similar
candidates across its blocks. The cost is linear in the number of sets and, unlike hash buckets,
blocks cannot become skewed when many sets are similar.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from matchlake.functions.columns import quotient
from matchlake.operators.ordering import with_position

NUM_ORDERINGS = 8
BLOCK_SIZE = 256

_SIGNATURE_LENGTH = 8


def find_nearest_sets(
    sets: DataFrame,
    k: int,
    num_orderings: int = NUM_ORDERINGS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each set.

    ``sets`` has a unique bigint ``id`` and a non-empty array of distinct integer ``members``.
    The result has ``id``, ``neighbour``, its rank as ``place``, and the exact ``similarity``.
    """
    if block_size < 2 * (k + 1):
        raise ValueError("half a block must hold a set and all its neighbours")
    signature = {
        f"hash_{index}": _min_hash(index) for index in range(_SIGNATURE_LENGTH)
    }
    exploded = sets.withColumn("ordering", explode(lit(list(range(num_orderings)))))
    ordered, total = with_position(
        exploded.withColumns(signature), ["ordering", *signature, "id"]
    )
    num_sets = max(total // num_orderings, 1)
    block = quotient(col("position") * ceil(num_sets / block_size), num_sets)

    # Each set has at most ``k`` candidates per ordering.
    candidate = struct(
        (-col("similarity")).alias("distance"), "neighbour", "similarity"
    )
    return (
        ordered.select("id", "members", block.alias("block"))
        .groupBy("block")
        .applyInArrow(
            _block_search(k), "id BIGINT, neighbour BIGINT, similarity DOUBLE"
        )
        .groupBy("id")
        .agg(F.slice(sort_array(collect_set(candidate)), 1, k).alias("best"))
        .select("id", posexplode("best").alias("rank", "hit"))
        .select(
            "id", (col("rank") + 1).alias("place"), "hit.neighbour", "hit.similarity"
        )
    )


def _min_hash(seed: int) -> Column:
    hashes = transform("members", lambda member: F.hash(member, "ordering", lit(seed)))
    return array_min(hashes)


def _block_search(k: int) -> Callable[[pa.Table], pa.Table]:
    def find_neighbours(block: pa.Table) -> pa.Table:
        ids = block["id"].to_numpy()
        members = block["members"].combine_chunks()
        sizes = members.value_lengths().to_numpy()
        vocabulary, columns = np.unique(
            members.flatten().to_numpy(), return_inverse=True
        )
        multi_hot = np.zeros((len(ids), len(vocabulary)), dtype=np.float32)
        multi_hot[np.repeat(np.arange(len(ids)), sizes), columns] = 1

        intersection_sizes = multi_hot @ multi_hot.T
        similarity = intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)
        np.fill_diagonal(similarity, -1)
        num_neighbours = min(k, len(ids) - 1)
        nearest = np.argpartition(-similarity, num_neighbours, axis=1)[
            :, :num_neighbours
        ]
        return pa.table(
            {
                "id": np.repeat(ids, num_neighbours),
                "neighbour": ids[nearest].ravel(),
                "similarity": np.take_along_axis(similarity, nearest, axis=1).ravel(),
            }
        )

    return find_neighbours
