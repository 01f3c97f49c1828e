"""An exact co-occurrence join for members that repeatedly share the same part of a group.

Small groups are expanded into pairs directly, at a bounded cost per row. Large groups may have too
many pairs to enumerate. Members with the same signature (their (group, part) memberships in large
groups) form an equivalence class, or *band*, with one representative, so duplicates of a huge group
cost a single pair. Band signatures are compared in tiles of the pairwise comparison matrix, and
each tile emits only partner counts and spanning edges.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    explode,
    greatest,
    inline,
    least,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from matchlake.functions.columns import bigint, alias_columns, quotient
from matchlake.operators.components import union_roots
from matchlake.operators.keyed import sum_per_key
from matchlake.operators.lookup import (
    join_aggregates,
    null_safe_semi_join,
    null_safe_anti_join,
)
from matchlake.operators.sizing import broadcast_if_small, estimate_num_tasks
from matchlake.schemas import LONG, build_struct
from matchlake.workspace import materialize

LARGE_GROUP_THRESHOLD = 64
TILE_SIZE = 4096
# Maximum hash buckets (strips) per part of a large group. Caps the tiles a row is replicated to.
MAX_STRIPS = 64

# Members with more large-group memberships are excluded from bands, to bound collected list sizes.
MOST_BAND_SEATS = 1024

# Approximate limit on pairs generated or counted per task, so task memory does not grow with input.
PAIRS_PER_TASK = 1 << 20

_BAND_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class CooccurrenceGraph:
    """A compact co-occurrence graph that avoids enumerating pairs within and between bands.

    ``counts`` has each ``member`` and its degree, ``partners``. ``links`` has edges ``a``, ``b``
    that yield the same connected components as the full graph.
    """

    counts: DataFrame
    links: DataFrame


def build_cooccurrence_graph(
    memberships: DataFrame,
    min_shared: int,
    crowd_size: int = LARGE_GROUP_THRESHOLD,
    tile_size: int = TILE_SIZE,
) -> CooccurrenceGraph:
    """Build the graph of members that share a part in at least ``min_shared`` distinct groups.

    ``memberships`` has the non-null columns ``group``, ``part`` and ``member``. A member is
    expected in only a few parts of any one group. Groups with more than ``crowd_size`` distinct
    memberships are treated as large.
    """
    memberships = materialize(memberships.distinct())
    sizes = materialize(memberships.groupBy("group").count())
    size = col("count")
    large_groups = broadcast_if_small(
        materialize(sizes.filter(size > crowd_size).select("group"))
    )
    [num_ordered_pairs] = (
        sizes.filter(size <= crowd_size)
        .agg(zeroifnull(F.sum(size * (size - 1))))
        .first()
    )
    num_tasks = estimate_num_tasks(
        memberships.sparkSession, num_ordered_pairs // 2, PAIRS_PER_TASK
    )
    if large_groups.isEmpty():
        return _build_graph_from_pairs(
            _count_shared_groups(memberships, num_tasks).filter(
                col("shared") >= min_shared
            )
        )

    large_group_rows = materialize(null_safe_semi_join(memberships, large_groups))
    membership_counts = materialize(
        large_group_rows.groupBy("member").agg(count("*").alias("seats"))
    )
    small_group_pairs = materialize(
        _count_shared_groups(null_safe_anti_join(memberships, large_groups), num_tasks)
    )
    # Pairs that qualify through large groups alone are handled below, to avoid double counting.
    num_shared_large = zeroifnull("crowds")
    pair_graph = _build_graph_from_pairs(
        small_group_pairs.join(
            _count_shared_large_groups(
                small_group_pairs, large_group_rows, membership_counts
            ),
            ["a", "b"],
            "left",
        ).filter(
            (num_shared_large < min_shared)
            & (num_shared_large + col("shared") >= min_shared)
        )
    )
    candidates = membership_counts.filter(col("seats") >= min_shared)
    if candidates.isEmpty():
        return pair_graph
    within_limit = col("seats") <= MOST_BAND_SEATS
    candidate_rows = join_aggregates(large_group_rows, candidates, ["member"])
    graphs = [
        pair_graph,
        _build_graph_from_bands(
            candidate_rows.filter(within_limit), min_shared, tile_size
        ),
    ]
    if not candidates.filter(~within_limit).isEmpty():
        graphs.append(
            _build_graph_from_pairs(
                _find_large_group_pairs(
                    candidate_rows.filter(~within_limit), candidate_rows, min_shared
                )
            )
        )
    counts = sum_per_key(
        reduce(DataFrame.unionByName, [g.counts for g in graphs]), ["member"]
    )
    return CooccurrenceGraph(
        counts, reduce(DataFrame.unionByName, [g.links for g in graphs])
    )


def _build_graph_from_pairs(pairs: DataFrame) -> CooccurrenceGraph:
    edges = materialize(pairs.select("a", "b"))
    endpoints = edges.select(explode(array("a", "b")).alias("member"))
    return CooccurrenceGraph(
        endpoints.groupBy("member").agg(count("*").alias("partners")), edges
    )


def _find_large_group_pairs(
    subset: DataFrame, memberships: DataFrame, min_shared: int
) -> DataFrame:
    """Find pairs that qualify through large groups alone and include a member of ``subset``."""
    left, right = (df.select("group", "part", "member") for df in (subset, memberships))
    return (
        left.join(right.toDF("group", "part", "other"), ["group", "part"])
        .filter(col("member") != col("other"))
        .groupBy(
            *alias_columns(a=least("member", "other"), b=greatest("member", "other"))
        )
        .agg(count_distinct("group").alias("crowds"))
        .filter(col("crowds") >= min_shared)
    )


def _build_graph_from_bands(
    memberships: DataFrame, min_shared: int, tile_size: int
) -> CooccurrenceGraph:
    """Build the graph of pairs that qualify through large groups alone.

    If two bands share enough large groups, every member of one is adjacent to every member of the
    other. Likewise, a band that appears in enough large groups forms a clique.
    """
    signatures = memberships.groupBy("member").agg(
        sort_array(collect_list(struct("group", "part"))).alias("places")
    )
    signatures = materialize(
        signatures.filter(F.size(array_distinct("places.group")) >= min_shared)
    )
    bands = signatures.groupBy("places").agg(
        *alias_columns(band=F.min("member"), size=count("*"))
    )
    bands = materialize(bands)

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_bands(tile, min_shared)

    member_type = memberships.schema["member"].dataType
    tiles = _assign_tiles(bands, min_shared, tile_size).groupBy(
        "group", "part", "low", "high"
    )
    tiles = materialize(
        tiles.applyInArrow(
            compare_tile,
            build_struct(band=member_type, root=member_type, partners=LONG),
        )
    )
    intra_band_degrees = bands.select("band", (col("size") - 1).alias("partners"))
    degrees = sum_per_key(
        tiles.drop("root").unionByName(intra_band_degrees), ["band"]
    ).filter("partners > 0")
    members = join_aggregates(
        join_aggregates(signatures, bands, ["places"]), degrees, ["band"]
    )
    edges = tiles.select(*alias_columns(a="band", b="root")).union(
        members.select("band", "member")
    )
    return CooccurrenceGraph(members.select("member", "partners"), edges)


def _assign_tiles(bands: DataFrame, min_shared: int, tile_size: int) -> DataFrame:
    """Replicate each band to every tile of its hash bucket (``strip``), using prefix filtering.

    Only memberships that could be the first shared by a qualifying pair are kept. A tile pairs
    the ``low`` and ``high`` buckets of one (group, part).
    """
    last_prefix_group = element_at(array_distinct("places.group"), -min_shared)
    prefixes = bands.select("*", inline("places")).filter(
        col("group") <= last_prefix_group
    )
    last_strip = least(quotient("count", tile_size), bigint(MAX_STRIPS - 1))
    return (
        join_aggregates(
            prefixes, prefixes.groupBy("group", "part").count(), ["group", "part"]
        )
        .withColumn("strip", pmod(xxhash64("band"), last_strip + 1))
        .withColumn("other", explode(sequence(bigint(0), last_strip)))
        .select(
            "*",
            *alias_columns(
                low=least("strip", "other"), high=greatest("strip", "other")
            ),
        )
    )


def _compare_bands(tile: pa.Table, min_shared: int) -> pa.Table:
    """Count each band's ``partners`` that first co-occur in this tile, and find their ``root``."""
    [first_row] = tile[:1].to_pylist()
    group_part = (first_row["group"], first_row["part"])
    strips = tile["strip"]
    sizes = tile["size"].to_numpy()
    low_rows, high_rows = (
        np.flatnonzero(strips.to_numpy() == first_row[side]) for side in ("low", "high")
    )
    low_rows, high_rows = (
        np.array_split(side, len(side) // _BAND_CHUNK_SIZE + 1)
        for side in (low_rows, high_rows)
    )
    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    indexed_chunks = [
        (b, _build_inverted_index(tile["places"].take(b))) for b in high_rows
    ]
    for a in low_rows:
        index_a = _build_inverted_index(tile["places"].take(a))
        for b, index_b in indexed_chunks:
            shared_counts, seen_earlier = np.zeros((2, len(a), len(b)), np.int16)
            for group, parts in index_a.keys() & index_b.keys():
                in_parts = np.bincount(index_b[group, parts], minlength=len(b)).astype(
                    np.int16
                )
                # Inclusion-exclusion counts each group once, however many parts are shared.
                shared_counts[index_a[group, parts]] += (
                    in_parts if len(parts) % 2 else -in_parts
                )
                if (group, parts[0]) < group_part:
                    seen_earlier[index_a[group, parts]] |= in_parts
            is_canonical_pair = (a[:, None] < b) | (
                first_row["low"] < first_row["high"]
            )
            adjacency = (
                (shared_counts >= min_shared) & (seen_earlier == 0) & is_canonical_pair
            )
            degrees[a] += adjacency @ sizes[b]
            degrees[b] += sizes[a] @ adjacency
            endpoints = np.nonzero(adjacency)
            roots = union_roots(roots, a[endpoints[0]], b[endpoints[1]])
    result = pa.table(
        {"band": tile["band"], "root": tile["band"].take(roots), "partners": degrees}
    )
    return result.filter(degrees > 0)


def _build_inverted_index(signatures: pa.ChunkedArray) -> dict[tuple, list[int]]:
    """Map each (group, subset of parts) to the rows whose signature contains all those parts."""
    index = defaultdict(list)
    for row, signature in enumerate(signatures.to_pylist()):
        for group, memberships in groupby(signature, itemgetter("group")):
            parts = [membership["part"] for membership in memberships]
            for size in range(len(parts)):
                for subset in combinations(parts, size + 1):
                    index[group, subset].append(row)
    return index


def _count_shared_groups(memberships: DataFrame, num_tasks: int) -> DataFrame:
    """Count the groups in which each pair shares a part. Every group must be of bounded size.

    Spark sizes tasks by their input rows, not by the far larger number of pairs they generate. Each
    task therefore pre-aggregates one hash bucket of groups and shuffles each pair only once.
    """
    if num_tasks == 1:
        return (
            _generate_group_pairs(memberships)
            .groupBy("a", "b")
            .agg(count("*").alias("shared"))
        )
    bucketed = memberships.withColumn("lot", pmod(F.hash("group"), num_tasks))
    return (
        _generate_group_pairs(bucketed.repartitionById(num_tasks, "lot"), "lot")
        .groupBy("lot", "a", "b")
        .count()
        .drop("lot")
        .repartition(num_tasks, "a", "b")
        .groupBy("a", "b")
        .agg(F.sum("count").alias("shared"))
    )


def _generate_group_pairs(memberships: DataFrame, *extra_cols: str) -> DataFrame:
    """Emit each pair once per group in which it shares a part, with the group's ``extra_cols``."""
    return (
        memberships.groupBy(*extra_cols, "group")
        .agg(collect_list(struct("part", "member")).alias("members"))
        .select("*", inline("members").alias("part_a", "a"))
        .select("*", inline("members").alias("part_b", "b"))
        .filter((col("part_a") == col("part_b")) & (col("a") < col("b")))
        .select(*extra_cols, "group", "a", "b")
        .distinct()
    )


def _count_shared_large_groups(
    pairs: DataFrame, large_group_rows: DataFrame, seats: DataFrame
) -> DataFrame:
    """Count the large groups in which each pair shares a part, as ``crowds``.

    ``seats`` holds each member's membership count. The join starts from the member with fewer
    memberships, which avoids row explosion when the other appears in every large group.
    """
    memberships = large_group_rows.select("group", "part", "member")
    a, b = (
        struct(*alias_columns(seats=f"seats_{side}", member=side))
        for side in ("a", "b")
    )
    return (
        pairs.join(seats.toDF("a", "seats_a"), "a")
        .join(seats.toDF("b", "seats_b"), "b")
        .select(
            "a",
            "b",
            *alias_columns(rarer=least(a, b).member, commoner=greatest(a, b).member),
        )
        .join(memberships.toDF("group", "part", "rarer"), "rarer")
        .join(
            memberships.toDF("group", "part", "commoner"),
            ["group", "part", "commoner"],
            "left_semi",
        )
        .groupBy("a", "b")
        .agg(count_distinct("group").alias("crowds"))
    )
