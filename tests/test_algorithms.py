"""Tests comparing distributed algorithms with brute-force versions on small edge-case inputs."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby
from math import comb
from random import Random

import pytest
from pyspark.sql import functions as F

from matchlake.operators import overlap, temporal
from matchlake.operators.components import connected_components
from matchlake.operators.itemsets import find_frequent_itemsets
from matchlake.operators.neighbours import find_nearest_sets
from matchlake.operators.ordering import with_position
from matchlake.operators.overlap import CooccurrenceGraph, build_cooccurrence_graph
from matchlake.operators.paired_comparison import TOLERANCE, strengths
from matchlake.operators.temporal import (
    asof_join_forward,
    merge_intervals,
    aggregate_forward_window,
)
from matchlake.plans.history import get_state_as_of, build_version_history
from matchlake.reports.players import compute_streaks
from matchlake.sources.tables import read_table
from tests.brute_force import find_components, jaccard, strength_errors
from tests.inputs import make_df
from tests.support import assert_matches_sql, assert_rows, tuples


def make_skewed_timed_rows(seed: int, num_rows: int) -> list[tuple]:
    """Generate ``(id, key, time)`` rows skewed towards one key."""
    rng = Random(seed)
    return [
        (id_, rng.choice([1, 1, 1, 2, 3, None]), rng.randrange(-60, 60))
        for id_ in range(num_rows)
    ]


@pytest.mark.parametrize("block_width", [1, 7, 1000])
def test_asof_join_matches_next_event_per_key(spark, block_width):
    probes = make_skewed_timed_rows(1, 120)
    events = make_skewed_timed_rows(2, 40)
    joined_df = asof_join_forward(
        make_df(spark, "probe INT, key INT, time BIGINT", probes),
        make_df(spark, "event INT, key INT, time BIGINT", events),
        "key",
        "time",
        block_width,
    )

    def find_next_event(key: int | None, time: int) -> int | None:
        candidates = [
            (ts, id_)
            for id_, event_key, ts in events
            if key and event_key == key and ts >= time
        ]
        return min(candidates)[1] if candidates else None

    assert_rows(
        joined_df,
        [(id_, key, time, find_next_event(key, time)) for id_, key, time in probes],
    )


@pytest.mark.parametrize(("span", "slices"), [(1, 4096), (10, 4096), (10, 3)])
def test_forward_window_aggregation_includes_both_bounds(
    spark, monkeypatch, span, slices
):
    monkeypatch.setattr(temporal, "_SLICES_PER_SPAN", slices)
    probes = make_skewed_timed_rows(3, 120)
    events = make_skewed_timed_rows(4, 150)
    aggregated_df = aggregate_forward_window(
        make_df(spark, "probe INT, key INT, time BIGINT", probes),
        make_df(spark, "first INT, key INT, time BIGINT", events).selectExpr(
            "*", "1L AS events"
        ),
        "key",
        "time",
        span,
        events=F.sum,
        first=F.min,
    )

    def aggregate_events(key: int | None, time: int) -> tuple:
        ids = [
            id_
            for id_, event_key, ts in events
            if key and event_key == key and time <= ts <= time + span
        ]
        return (len(ids), min(ids)) if ids else (None, None)

    assert_rows(
        aggregated_df,
        [(id_, key, time, *aggregate_events(key, time)) for id_, key, time in probes],
    )


def test_merges_nested_intervals_and_intervals_within_gap(spark):
    intervals = [
        (1, 0, 0),
        (1, 10, 10),
        (1, 21, 90),
        (1, 40, 41),
        (1, 100, 100),
        (2, -5, 5),
    ]
    df = make_df(spark, "key INT, first BIGINT, last BIGINT", intervals).selectExpr(
        "*", "1L AS n"
    )
    merged_df = merge_intervals(df, ["key"], "first", "last", "n", gap=10)
    assert_rows(merged_df, [(1, 0, 10, 2), (1, 21, 100, 3), (2, -5, 5, 1)])


def test_positions_follow_global_order_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df, total = with_position(
        spark.range(500).selectExpr("-id AS value"), ["value"]
    )
    assert total == 500
    assert_rows(numbered_df, [(position - 499, position) for position in range(500)])


@pytest.mark.parametrize("in_one_task", ["true", "false"])
def test_connected_components_handles_long_chains_and_hubs(
    spark, settings, in_one_task
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": in_one_task})
    rng = Random(5)
    chain = rng.sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, spoke) for spoke in range(900, 960)],
        (7, 7),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(300, 400)) for _ in range(90)]
    components_df = connected_components(
        make_df(spark, "a BIGINT, b BIGINT", edges + edges[:9])
    )
    assert_rows(components_df, find_components(edges).items())


def assert_partners(graph: CooccurrenceGraph, memberships: list[tuple]) -> None:
    """Check partner counts and components against all pairs sharing a part in 3 or more groups."""
    shared_groups = defaultdict(set)
    for (*part_key_a, a), (*part_key_b, b) in combinations(sorted(set(memberships)), 2):
        if part_key_a == part_key_b:
            shared_groups[a, b].add(part_key_a[0])
    pairs = [pair for pair, groups in shared_groups.items() if len(groups) >= 3]
    assert_rows(
        graph.counts, Counter(member for pair in pairs for member in pair).items()
    )
    assert find_components(tuples(graph.links)) == find_components(pairs)


@pytest.mark.parametrize("crowd_size", [0, 6, 1000])
def test_cooccurrence_is_exact_for_any_large_group_threshold(
    spark, outcome, crowd_size
):
    rng = Random(6)
    group_sizes = [60, 50, 40, 30] + [rng.randrange(2, 10) for _ in range(60)]
    memberships = [
        (group, rng.randrange(2), rng.randrange(30))
        for group, size in enumerate(group_sizes)
        for _ in range(size)
    ]
    df = make_df(spark, "group INT, part INT, member INT", memberships)
    graph = outcome(lambda crowd_size: build_cooccurrence_graph(df, 3, crowd_size, 8))
    assert_partners(graph, memberships)


def test_cooccurrence_is_exact_when_members_share_all_large_groups(spark, monkeypatch):
    monkeypatch.setattr(overlap, "MOST_BAND_SEATS", 5)
    rng = Random(10)
    part_keys = [(group, part) for group in range(5) for part in range(2)]
    signatures = [rng.sample(part_keys, size) for size in (1, 2, 3, 3, 4, 4, 5, 7)]
    # Three memberships across only two large groups do not meet the co-occurrence threshold.
    signatures.append([(0, 0), (0, 1), (1, 0)])
    memberships = [
        (*part_key, member)
        for member in range(45)
        for part_key in rng.choice(signatures)
    ]
    memberships += [
        (group, 0, rng.randrange(48)) for group in range(5, 90) for _ in range(4)
    ]

    df = make_df(spark, "group INT, part INT, member INT", memberships)
    assert_partners(
        build_cooccurrence_graph(df, 3, crowd_size=4, tile_size=4), memberships
    )


@pytest.mark.parametrize("crowd_size", [7, 1000])
def test_partition_count_scales_with_pair_count(spark, monkeypatch, crowd_size):
    monkeypatch.setattr(overlap, "PAIRS_PER_TASK", 50)
    original_materialize = overlap.materialize
    partition_counts = []

    def record_partition_count(df):
        if "a" in df.columns:
            partition_counts.append(df.rdd.getNumPartitions())
        return original_materialize(df)

    monkeypatch.setattr(overlap, "materialize", record_partition_count)
    rng = Random(11)
    memberships = [
        (group, rng.randrange(2), member)
        for group in range(80)
        for member in rng.sample(range(30), 6 if group else 20)
    ]
    # Sharing both parts of only two groups does not meet the co-occurrence threshold.
    memberships += [
        (group, part, member)
        for group in (80, 81)
        for part in (0, 1)
        for member in (40, 41)
    ]
    df = make_df(spark, "group INT, part INT, member INT", memberships)
    assert_partners(build_cooccurrence_graph(df, 3, crowd_size), memberships)
    assert partition_counts[0] >= 79 * comb(6, 2) / 50


def test_identical_large_groups_avoid_pair_explosion(spark):
    df = spark.range(150_000).selectExpr(
        "id % 3 AS group", "0 AS part", "id DIV 3 AS member"
    )
    graph = build_cooccurrence_graph(df, 3)
    assert_rows(graph.counts.groupBy("partners").count(), [(49_999, 50_000)])
    assert graph.links.count() <= 50_001


def test_large_groups_with_mixed_parts_avoid_pair_explosion(spark):
    num_members, num_groups = 2048, 11
    ids_df = spark.range(num_members * num_groups)
    memberships_df = ids_df.selectExpr(
        f"int(id % {num_groups}) AS group", f"id DIV {num_groups} AS member"
    )
    graph = build_cooccurrence_graph(
        memberships_df.selectExpr("*", "getbit(member, group) AS part"), 3, 64, 500
    )
    expected_partners = sum(
        comb(num_groups, num_shared) for num_shared in range(3, num_groups)
    )
    assert_rows(
        graph.counts.groupBy("partners").count(), [(expected_partners, num_members)]
    )
    assert graph.links.count() < 4 * num_members * num_groups


def test_finds_frequent_itemsets_of_every_size(spark):
    rng = Random(7)
    baskets = [(sorted(rng.sample(range(9), rng.randrange(7))), 1) for _ in range(180)]
    baskets += [([1, 2, 3, 4, 5, 6], 10), ([20, 21], 10)]
    support_counts = Counter()
    for items, weight in baskets:
        for size in range(2, 7):
            support_counts.update(dict.fromkeys(combinations(items, size), weight))

    df = make_df(spark, "items ARRAY<INT>, weight BIGINT", baskets)
    itemsets, total = find_frequent_itemsets(df, "weight", Fraction(1, 20))
    assert total == 200
    assert_rows(
        itemsets,
        [
            (list(items), count)
            for items, count in support_counts.items()
            if count >= 10
        ],
    )


def test_nearest_neighbours_are_near_optimal_with_small_blocks(spark):
    rng = Random(8)
    clusters = [rng.sample(range(120), 20) for _ in range(25)]
    sets = {id_: set(rng.sample(rng.choice(clusters), 12)) for id_ in range(1000)}
    sets |= dict.fromkeys(range(1000, 1500), set(range(10)))
    df = make_df(
        spark, "id BIGINT, members ARRAY<BIGINT>", [(i, list(sets[i])) for i in sets]
    )

    actual = tuples(find_nearest_sets(df, 3, block_size=32))

    assert sorted(row[:2] for row in actual) == [
        (id_, rank) for id_ in sets for rank in (1, 2, 3)
    ]
    assert len(
        {(id_, other_id) for id_, _, other_id, _ in actual if id_ != other_id}
    ) == len(actual)
    assert all(
        similarity == jaccard(sets[id_], sets[other_id])
        for id_, _, other_id, similarity in actual
    )
    optimal_total = sum(
        sum(
            sorted(
                jaccard(sets[id_], sets[other_id])
                for other_id in sets
                if other_id != id_
            )[-3:]
        )
        for id_ in sets
    )
    assert sum(row[3] for row in actual) >= 0.9 * optimal_total


@pytest.mark.parametrize("block_size", [2, 512])
def test_strengths_converge_for_any_block_size(spark, block_size):
    win_counts = Counter(
        {(1, 2): 6, (2, 1): 2, (2, 3): 3, (3, 1): 1, (4, 1): 2, (8, 9): 1, (9, 8): 1}
    )
    pairs = {pair for a, b in win_counts for pair in ((a, b), (b, a))}
    records = [(a, b, win_counts[a, b], win_counts[b, a]) for a, b in pairs]
    df = make_df(
        spark, "id BIGINT, opponent BIGINT, wins BIGINT, losses BIGINT", records
    )
    strength_by_id = {row[0]: row[3] for row in tuples(strengths(df, block_size))}
    assert strength_by_id.keys() == {1, 2, 3, 4, 8, 9}
    assert max(strength_errors(win_counts, strength_by_id)) < 10 * TOLERANCE


@pytest.mark.parametrize("blocks", ["1", "60"])
def test_streaks_span_partition_boundaries(spark, settings, blocks):
    settings(
        {"spark.sql.shuffle.partitions": blocks, "spark.sql.adaptive.enabled": "false"}
    )
    rng = Random(9)
    games = [
        (key or 4, time, id_, rng.random() < 0.7)
        for id_, key, time in make_skewed_timed_rows(9, 300)
    ]
    expected = []
    for account_id, account_games in groupby(sorted(games), key=lambda game: game[0]):
        streaks = [
            len(list(run)) * (1 if win else -1)
            for win, run in groupby(g[3] for g in account_games)
        ]
        expected.append(
            (
                account_id,
                sum(map(abs, streaks)),
                max(0, *streaks),
                -min(0, *streaks),
                streaks[-1],
            )
        )
    df = make_df(
        spark, "account_id INT, start_time BIGINT, match_id INT, win BOOLEAN", games
    )
    assert_rows(compute_streaks(df), expected)


@pytest.mark.parametrize("blocks", [1, 12])
def test_version_history_is_independent_of_block_count(spark, tables, blocks):
    history_df = build_version_history(
        read_table(spark, tables["rough"], "change_messages"), blocks
    )
    assert_matches_sql(history_df, "row_version_history", tables["rough"])
    row_keys = [row[:2] for row in tuples(get_state_as_of(history_df, 900))]
    assert 0 < len(row_keys) == len(set(row_keys))
