"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The iteration count grows with the logarithm of a component's size, not with its diameter. Each step
is an aggregation and a join, so a high-degree node's neighbours are never collected in one task.
Before each iteration, every task contracts its local edges, which cheaply shortens long paths.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, greatest, least, lit, nullif

from matchlake.functions.columns import explode_rows, alias_columns
from matchlake.operators.lookup import join_aggregates
from matchlake.workspace import materialize

# Arrow batches a task contracts at a time: 40 MB of edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 256


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked by two-column ``edges`` with its ``component``'s minimum id."""
    endpoints = alias_columns(
        node=greatest(*edges.columns), lesser=least(*edges.columns)
    )
    directed_edges = edges.select(*endpoints).filter(F.col("node") != F.col("lesser"))
    while True:
        directed_edges = materialize(_local_stars(directed_edges))
        if _is_star_forest(directed_edges):
            roots = directed_edges.select(
                F.col("lesser").alias("node"), "lesser"
            ).distinct()
            return directed_edges.unionByName(roots).toDF("node", "component")
        directed_edges = _small_star(_large_star(directed_edges))


def union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run local union-find on the ``src``-``dst`` edges; return each node's component minimum."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _local_stars(edges: DataFrame) -> DataFrame:
    """Connect each node directly to the smallest node reachable within its chunk of a partition."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            node_ids = np.concatenate(
                [col.to_numpy() for col in pa.Table.from_batches(chunk).columns]
            )
            nodes, indices = np.unique(node_ids, return_inverse=True)
            roots = union_roots(np.arange(len(nodes)), *indices.reshape(2, -1))
            is_child = nodes[roots] < nodes
            yield pa.record_batch(
                {"node": nodes[is_child], "lesser": nodes[roots][is_child]}
            )

    return edges.hint("rebalance").mapInArrow(contract_edges, edges.schema)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lesser").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).toDF("lesser", "least")
    return join_aggregates(edges, min_neighbours, ["lesser"], "left").select(
        "node", coalesce("least", "lesser").alias("lesser")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = coalesce(nullif("lesser", "least"), "node")
    return (
        join_aggregates(edges, _min_neighbours(edges), ["node"])
        .select(*alias_columns(node=source_node, lesser="least"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    endpoints = explode_rows(
        {"end": "node", "points_down": lit(True)},
        {"end": "lesser", "points_down": lit(False)},
    )
    violation = bool_or("points_down") & (count("*") > 1)
    return (
        edges.select(endpoints)
        .groupBy("end")
        .agg(violation.alias("open"))
        .filter("open")
        .isEmpty()
    )
