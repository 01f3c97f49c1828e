"""Iterative player and hero reports, checked against brute-force implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, product

import pytest

from matchlake.reports.ratings import hero_strength_ratings, player_weekly_ratings
from matchlake.reports.social import similar_hero_pools, teammate_groups
from tests import brute_force as plain
from tests.inputs import moment, make_source_row, write_tables
from tests.support import assert_rows, exported_rows, tuples

on_two_inputs = pytest.mark.parametrize("inputs", ["medium", "rough"])


@on_two_inputs
def test_teammate_groups(spark, tables, outcome, inputs):
    pair_counts = Counter()
    for match in plain.group_by_match(exported_rows(tables[inputs])).values():
        teams = [
            sorted(plain.get_team_accounts(match, radiant)) for radiant in (True, False)
        ]
        pair_counts.update({pair for team in teams for pair in combinations(team, 2)})
    edges = [pair for pair, match_count in pair_counts.items() if match_count >= 3]
    component = plain.find_components(edges)
    size = Counter(component.values())
    degree = Counter(node for edge in edges for node in edge)

    actual = outcome(lambda inputs: teammate_groups(spark, tables[inputs]).toArrow())

    assert edges
    assert_rows(
        actual,
        [(id_, component[id_], size[component[id_]], degree[id_]) for id_ in component],
    )


@on_two_inputs
def test_weekly_ratings(spark, tables, outcome, inputs):
    matches_by_week = defaultdict(list)
    for match in plain.group_by_match(exported_rows(tables[inputs])).values():
        result = plain.get_match_result(match)
        starts = {row["start_time"] for row in match} - {None}
        if result is not None and starts:
            day = moment(min(starts)).date()
            winners = plain.get_team_accounts(match, result)
            losers = plain.get_team_accounts(match, not result)
            matches_by_week[day - timedelta(day.weekday())].append(
                (winners - losers, losers - winners)
            )

    ratings = defaultdict(lambda: 1500.0)
    expected = []

    def mean_rating(team: set[int]) -> float:
        return sum(ratings[account] for account in team) / len(team) if team else 1500

    for week in sorted(matches_by_week):
        elo_deltas = defaultdict(list)
        for winners, losers in matches_by_week[week]:
            for team, opponents, score in ((winners, losers, 1), (losers, winners, 0)):
                delta = 32 * (
                    score
                    - 1
                    / (1 + 10 ** ((mean_rating(opponents) - mean_rating(team)) / 400))
                )
                for account in team:
                    elo_deltas[account].append(delta)
        for account, account_deltas in elo_deltas.items():
            ratings[account] += sum(account_deltas)
            expected.append((account, week, len(account_deltas), ratings[account]))

    actual = outcome(
        lambda inputs: player_weekly_ratings(spark, tables[inputs]).toArrow()
    )
    assert_rows(actual, expected)


def test_weeks_with_disjoint_players_are_batched_without_copying_ratings(
    spark, tmp_path
):
    weekly_rows = [
        make_source_row(account_id=n, match_id=n, start_time=n * 7 * 86_400)
        for n in range(60)
    ]
    returning_player = make_source_row(account_id=0, match_id=99)
    ratings = player_weekly_ratings(
        spark, write_tables(tmp_path, match_data=[*weekly_rows, returning_player])
    )
    assert_rows(
        ratings.groupBy("rating").count(),
        [(1516.0, 60), (1516 + 32 / (1 + 10**0.04), 1)],
    )
    assert len(ratings.inputFiles()) == 3
    assert spark.read.parquet(*ratings.inputFiles()).count() == 61


@on_two_inputs
def test_hero_strengths(spark, tables, inputs):
    pairwise_wins = Counter()
    for match in plain.group_by_match(exported_rows(tables[inputs])).values():
        if (result := plain.get_match_result(match)) is not None:
            pairs = product(
                plain.get_team_heroes(match, result),
                plain.get_team_heroes(match, not result),
            )
            pairwise_wins.update(
                (winner, loser) for winner, loser in pairs if winner != loser
            )
    wins = Counter(winner for winner, _ in pairwise_wins.elements())
    matchups = wins + Counter(loser for _, loser in pairwise_wins.elements())

    actual = tuples(hero_strength_ratings(spark, tables[inputs]))

    assert sorted(row[:3] for row in actual) == sorted(
        (h, matchups[h], wins[h]) for h in matchups
    )
    assert (
        max(plain.strength_errors(pairwise_wins, {row[0]: row[3] for row in actual}))
        < 1e-10
    )


@on_two_inputs
def test_similar_pools(spark, tables, inputs):
    pools = defaultdict(set)
    for row in exported_rows(tables[inputs]):
        if plain.is_known_account(row) and (row["hero_id"] or 0) > 0:
            pools[row["account_id"]].add(row["hero_id"])
    pools = {account: pool for account, pool in pools.items() if len(pool) >= 10}

    neighbours = defaultdict(list)
    for account, rank, other, score in sorted(
        tuples(similar_hero_pools(spark, tables[inputs]))
    ):
        neighbours[account].append((-score, other))
        assert rank == len(neighbours[account]) and other != account
        assert score == plain.jaccard(pools[account], pools[other])

    assert neighbours.keys() == pools.keys()
    assert all(
        len(set(top_k)) == 3 and top_k == sorted(top_k) for top_k in neighbours.values()
    )
    optimal_total = sum(
        sum(
            sorted(
                plain.jaccard(pool, pools[other]) for other in pools.keys() - {account}
            )[-3:]
        )
        for account, pool in pools.items()
    )
    assert (
        -sum(score for top_k in neighbours.values() for score, _ in top_k)
        >= 0.95 * optimal_total
    )


def test_two_eligible_players_have_only_each_other_as_neighbours(spark, tmp_path):
    heroes = {1: range(1, 11), 2: range(11, 21), 3: range(1, 10)}
    rows = [
        make_source_row(account_id=id_, hero_id=hero)
        for id_ in heroes
        for hero in heroes[id_]
    ]
    actual = similar_hero_pools(spark, write_tables(tmp_path, match_data=rows))
    assert_rows(actual, [(1, 1, 2, 0.0), (2, 1, 1, 0.0)])
