"""Model tests: scored row coverage, holdout quality and data leakage."""

import json
from collections import Counter, defaultdict
from math import isfinite
from statistics import fmean, median

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import spark_partition_id

from matchlake.jobs import JOBS
from matchlake.models import training
from matchlake.models.archetypes import assign_archetypes
from matchlake.models.recommendations import recommend
from matchlake.workspace import materialize
from tests import brute_force as plain
from tests.inputs import make_df, make_source_row, write_tables
from tests.support import assert_rows, exported_rows, tuples


def check_draft(found: list[tuple], rows: list[dict]) -> bool:
    results = {
        match_id: plain.get_match_result(match)
        for match_id, match in plain.group_by_match(rows).items()
        if plain.get_match_result(match) is not None
        and len(plain.get_team_heroes(match, True))
        == len(plain.get_team_heroes(match, False))
        == 5
    }
    expected = [
        (match_id, results[match_id]) for match_id in sorted(plain.held_out(results))
    ]
    assert sorted(row[:2] for row in found) == expected
    assert all(0 <= row[2] <= 1 for row in found)
    return plain.area_under_roc(row[1:] for row in found) >= 0.6


def check_gold_rate(found: list[tuple], rows: list[dict]) -> bool:
    holdout_ids = plain.held_out(plain.group_by_match(rows))
    examples = {
        (r["match_id"], r["player_slot"], r["hero_id"], r["gold_per_min"]) for r in rows
    }
    examples = {
        example for example in examples if None not in example and example[2] > 0
    }
    assert sorted(row[:4] for row in found) == sorted(
        e for e in examples if e[0] in holdout_ids
    )
    assert all(isfinite(row[4]) for row in found)
    baseline = median(
        example[3] for example in examples if example[0] not in holdout_ids
    )
    mae = fmean(abs(row[3] - row[4]) for row in found)
    return mae <= 0.7 * fmean(abs(row[3] - baseline) for row in found)


def check_leaver_risk(found: list[tuple], rows: list[dict]) -> bool:
    holdout_ids = plain.held_out(plain.group_by_match(rows))
    abandoned = defaultdict(bool)
    for row in rows:
        if (
            plain.is_known_account(row)
            and row["match_id"] in holdout_ids
            and row["leaver_status"] is not None
        ):
            abandoned[row["account_id"], row["match_id"]] |= row["leaver_status"] >= 2
    assert sorted(row[:3] for row in found) == sorted(
        (*key, abandoned[key]) for key in abandoned
    )
    assert all(0 <= row[3] <= 1 for row in found)
    return plain.area_under_roc(row[2:] for row in found) >= 0.62


def check_recommendations(found: list[tuple], rows: list[dict]) -> bool:
    holdout_ids = plain.held_out(plain.group_by_match(rows))
    plays = {
        (r["account_id"], r["match_id"], r["hero_id"] or 0)
        for r in rows
        if plain.is_known_account(r)
    }
    train_pools = defaultdict(set)
    holdout_pools = defaultdict(set)
    popularity = Counter()
    for account, match_id, hero in plays:
        if match_id is not None and hero > 0:
            (holdout_pools if match_id in holdout_ids else train_pools)[account].add(
                hero
            )
            popularity.update([] if match_id in holdout_ids else [hero])
    popular_heroes = sorted(popularity, key=lambda hero: (-popularity[hero], hero))
    recommendations = defaultdict(list)
    for account, *recommendation in sorted(found):
        recommendations[account].append(recommendation)

    assert recommendations.keys() <= train_pools.keys()
    hit_gain = 0
    for account, pool in train_pools.items():
        baseline = [hero for hero in popular_heroes if hero not in pool][:5]
        ranks, heroes, scores = (
            zip(*recommendations[account]) if baseline else ((), (), ())
        )
        assert ranks == tuple(range(1, len(baseline) + 1))
        assert len(set(heroes) & popularity.keys() - pool) == len(baseline)
        assert all(map(isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
        hit_gain += len(holdout_pools[account] & set(heroes)) - len(
            holdout_pools[account] & set(baseline)
        )
    return hit_gain > 0


def check_archetypes(found: list[tuple], rows: list[dict]) -> bool:
    def compute_sse(builds: list[tuple]) -> float:
        item_counts = Counter()
        for build, weight, _ in builds:
            item_counts.update(dict.fromkeys(build.split(","), weight))
        total = sum(weight for _, weight, _ in builds)
        return sum(count * (1 - count / total) for count in item_counts.values())

    distinct_rows = {tuple(row.values()): row for row in rows}.values()
    build_counts = Counter(filter(None, map(plain.build_of, distinct_rows)))
    assert sorted(row[:2] for row in found) == sorted(build_counts.items())
    assert {row[2] for row in found} <= set(range(12))
    within_cluster_sse = sum(
        compute_sse([row for row in found if row[2] == cluster])
        for cluster in range(12)
    )
    return within_cluster_sse <= 0.85 * compute_sse(found)


# Each check asserts invariants for any input and returns whether the quality threshold is met.
CHECKS = {
    "draft_win_model": check_draft,
    "gold_rate_model": check_gold_rate,
    "leaver_risk_model": check_leaver_risk,
    "hero_recommendations": check_recommendations,
    "build_archetypes": check_archetypes,
}

# Per model: the label that must not leak from holdout matches, a function that perturbs it,
# and the ground-truth columns in the output.
LEAKAGE_CASES = {
    "draft_win_model": ("radiant_win", lambda won: not won, ["radiant_win"]),
    "gold_rate_model": ("gold_per_min", lambda gold: gold + 300, ["gold_per_min"]),
    "leaver_risk_model": ("leaver_status", lambda status: 4 - status, ["abandoned"]),
    "hero_recommendations": ("hero_id", lambda hero: hero + 1, []),
}


@pytest.mark.parametrize("inputs", ["medium", "rough"])
@pytest.mark.parametrize("job", CHECKS)
def test_model_scores_expected_rows_and_meets_threshold(
    spark, tables, outcome, job, inputs
):
    actual = outcome(lambda job, inputs: tuples(JOBS[job](spark, tables[inputs])))
    meets_threshold = CHECKS[job](actual, exported_rows(tables[inputs]))
    # The "rough" tables are pure noise, so there is no signal to learn.
    assert meets_threshold or inputs == "rough"


@pytest.mark.parametrize("job", LEAKAGE_CASES)
def test_holdout_labels_do_not_leak_into_model(
    spark, tables, tmp_path_factory, outcome, job
):
    def score_original_and_perturbed(job: str) -> list:
        label_column, perturb, ground_truth_columns = LEAKAGE_CASES[job]
        rows = exported_rows(tables["small"])
        holdout_ids = plain.held_out(plain.group_by_match(rows))
        perturbed_rows = [
            (
                row | {label_column: perturb(row[label_column])}
                if row["match_id"] in holdout_ids and row[label_column] is not None
                else row
            )
            for row in rows
        ]
        perturbed_dir = write_tables(
            tmp_path_factory.mktemp(job), match_data=perturbed_rows
        )
        predictions = [
            JOBS[job](spark, data_dir) for data_dir in (tables["small"], perturbed_dir)
        ]
        return [df.drop(*ground_truth_columns).toArrow() for df in predictions]

    before, after = outcome(score_original_and_perturbed)
    assert_rows(after, tuples(before), tolerance=1e-6)


@pytest.mark.parametrize("matches", [1, 2])
@pytest.mark.parametrize("job", CHECKS)
def test_model_handles_minimal_input(spark, tmp_path_factory, outcome, job, matches):
    def score_matches(job: str, matches: int) -> list[tuple]:
        rows = [
            make_source_row(
                match_id=match_id, player_slot=slot, hero_id=slot + 1, item_0=1
            )
            for match_id in range(matches)
            for slot in (0, 1, 2, 3, 4, 128, 129, 130, 131, 132)
        ]
        folder = tmp_path_factory.mktemp(f"{job}-{matches}-")
        return tuples(JOBS[job](spark, write_tables(folder, match_data=rows)))

    actual = outcome(score_matches)
    assert len(actual) == {"gold_rate_model": 10, "hero_recommendations": 0}.get(job, 1)
    assert all(isfinite(row[-1]) for row in actual)


def test_recommends_rarest_hero_in_large_catalog(spark):
    common = [
        (100 + hero % 2 * 20 + n, hero, 5) for hero in range(1, 2995) for n in range(20)
    ]
    rare = [
        (account, hero, 4)
        for account in range(18)
        for hero in range(2995, 3001)
        if account or hero < 3000
    ]
    plays = make_df(
        spark, "account_id BIGINT, hero_id BIGINT, plays BIGINT", common + rare
    )
    top_recommendation = recommend(materialize(plays)).filter(
        "account_id = 0 AND place = 1"
    )
    assert_rows(top_recommendation.select("hero_id"), [(3000,)])


def test_saved_model_assigns_archetype_to_unseen_build(spark, tmp_path):
    rows = [
        make_source_row(item_0=item, item_1=item + 1, item_2=item + 2)
        for item in (10, 20)
    ]
    data_dir = write_tables(tmp_path, match_data=rows)
    archetypes = {
        row[0]: row[2]
        for row in tuples(JOBS["build_archetypes"](spark, data_dir, data_dir))
    }
    model = PipelineModel.load(str(next(tmp_path.glob("run-*/model"))))
    assigned = assign_archetypes(
        make_df(spark, "build STRING", [("20,21,999",)]), model
    )
    assert archetypes["10,11,12"] != archetypes["20,21,22"]
    assert_rows(assigned, [("20,21,999", archetypes["20,21,22"])])


def test_all_builds_are_clustered_with_bounded_partition_size(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(training, "TRAINING_ROWS_PER_TASK", 200)
    original_fit, sizes = KMeans.fit, []

    def spy_fit(kmeans, rows):
        sizes.extend(
            size for _, size in tuples(rows.groupBy(spark_partition_id()).count())
        )
        return original_fit(kmeans, rows)

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    actual = tuples(JOBS["build_archetypes"](spark, tables["small"]))
    assert check_archetypes(actual, exported_rows(tables["small"]))
    assert sum(sizes) == len(actual)
    assert max(sizes) <= 200


def test_holdout_metrics_are_saved_with_model(spark, tables, tmp_path):
    predictions = tuples(
        JOBS["leaver_risk_model"](spark, tables["medium"], str(tmp_path))
    )
    metrics = json.loads(next(tmp_path.glob("run-*/quality.json")).read_text())
    exact_auc = plain.area_under_roc(row[2:] for row in predictions)
    assert metrics == {"area_under_roc": pytest.approx(exact_auc, abs=0.005)}
