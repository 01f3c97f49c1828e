"""Tests that approximate reports stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from matchlake.reports import estimates
from tests.brute_force import build_of, is_known_account
from tests.inputs import moment
from tests.support import exported_rows, tuples


@pytest.mark.parametrize("inputs", ["large", "rough"])
def test_active_player_counts_are_within_five_percent(spark, tables, inputs):
    activity = [
        (moment(row["start_time"]).date(), row["account_id"])
        for row in exported_rows(tables[inputs])
        if is_known_account(row) and row["start_time"] is not None
    ]
    first_day = min(activity)[0]
    accounts_by_period = defaultdict(list)
    for day, account_id in activity:
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", first_day),
        ):
            accounts_by_period[period].append(account_id)

    actual = tuples(estimates.approx_active_players(spark, tables[inputs]))

    assert sorted(row[:2] for row in actual) == sorted(accounts_by_period)
    for grain, start, row_count, approx_players in actual:
        assert row_count == len(accounts_by_period[grain, start])
        assert approx_players == pytest.approx(
            len(set(accounts_by_period[grain, start])), rel=0.05
        )


@pytest.mark.parametrize("inputs", ["large", "rough"])
def test_farm_quantile_rank_error_is_within_one_percent(spark, tables, inputs):
    values_by_group = defaultdict(list)
    for row in exported_rows(tables[inputs]):
        for metric in ("gold_per_min", "xp_per_min"):
            if (row["hero_id"] or 0) > 0 and row[metric] is not None:
                values_by_group[row["hero_id"], metric].append(row[metric])

    actual = tuples(estimates.approx_hero_farm_quantiles(spark, tables[inputs]))

    expected_keys = [
        (*group, pct) for group in values_by_group for pct in (10, 25, 50, 75, 90, 99)
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected_keys)
    for hero_id, metric, pct, n, estimate in actual:
        sorted_values = sorted(values_by_group[hero_id, metric])
        assert n == len(sorted_values) and estimate in sorted_values
        assert bisect_left(sorted_values, estimate) * 100 <= (pct + 1) * n
        assert bisect_right(sorted_values, estimate) * 100 >= (pct - 1) * n


@pytest.mark.parametrize("inputs", ["large", "small", "rough"])
def test_popular_builds_includes_all_frequent_and_no_rare_builds(spark, tables, inputs):
    exact_counts = Counter(filter(None, map(build_of, exported_rows(tables[inputs]))))
    total = exact_counts.total()

    actual = tuples(estimates.approx_popular_builds(spark, tables[inputs]))

    assert {row[0] for row in actual} >= {
        build for build in exact_counts if exact_counts[build] >= total / 2000
    }
    for build, estimate, reported_total in actual:
        assert exact_counts[build] >= total / 4000
        assert abs(estimate - exact_counts[build]) <= total / 4000
        assert reported_total == total
