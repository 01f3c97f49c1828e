"""Query plan checks for cases where correct output alone does not show that a job scales."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from matchlake.jobs import JOBS
from matchlake.operators import sizing
from matchlake.operators.keyed import latest_per_key, top_per_group
from matchlake.operators.lookup import join_aggregates
from matchlake.plans.ingestion import filter_new_fetches, parse_requested_details
from matchlake.schemas import FETCH
from matchlake.sinks.table import Table
from matchlake.sources.changes import parse_changes
from matchlake.sources.dictionaries import read_item_display_names, resolve_item_names
from matchlake.sources.tables import read_table, stream_table
from matchlake.streaming.redelivery import RedeliveryFilter
from matchlake.streaming.sessions import PlayerSessions
from matchlake.workspace import SHARED_FOLDER_SETTING, materialize, shared_folder
from tests.inputs import (
    NEW_YEAR_EPOCH,
    add_file,
    make_envelope,
    make_df,
    insert,
    make_message,
    make_source_row,
    write_tables,
)
from tests.support import assert_rows, get_physical_plan, tuples

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "job",
    ["after_image_rows", "batch_day_rows", "spec_driven_reshape", "wide_match_rows"],
)
def test_row_level_jobs_do_not_shuffle(spark, tables, job):
    assert not re.search(
        r"\bExchange", get_physical_plan(JOBS[job](spark, tables["small"]))
    )


@pytest.mark.parametrize(
    ("job", "columns", "pushed"),
    [
        ("weekly_retention_cohorts", "account_id,start_time", "IsNotNull(account_id)"),
        (
            "hero_matchups",
            "player_slot,hero_id,radiant_win,match_id",
            "IsNotNull(match_id)",
        ),
        (
            "approx_hero_farm_quantiles",
            "hero_id,gold_per_min,xp_per_min",
            "GreaterThan(hero_id,0)",
        ),
    ],
)
def test_scan_uses_column_pruning_and_predicate_pushdown(
    spark, tables, job, columns, pushed
):
    [scan] = re.findall(
        "FileScan.*", get_physical_plan(JOBS[job](spark, tables["small"]))
    )
    assert (
        re.sub(r":\w+", "", re.search("ReadSchema: struct<(.*)>", scan)[1]) == columns
    )
    assert pushed in scan


def test_filters_on_parsed_fields_do_not_reparse_json(spark, tables):
    changes = parse_changes(read_table(spark, tables["small"], "change_messages"))
    filtered = changes.filter("op = 'c' AND after.hero_id > 0").select("after.*")
    assert get_physical_plan(filtered).count("from_json") == get_physical_plan(
        changes
    ).count("from_json")


def test_json_parsing_does_not_shuffle_large_input(spark, tables, settings):
    settings({"spark.sql.files.openCostInBytes": "64m"})
    messages = read_table(spark, tables["large"], "change_messages")
    assert "Exchange" not in get_physical_plan(parse_changes(messages))


def test_lookup_is_broadcast_once_and_only_within_size_limit(
    spark, tables, settings, monkeypatch
):
    settings(NO_AUTOMATIC_BROADCAST)
    df = read_table(spark, tables["rough"], "match_data")
    broadcast = resolve_item_names(df, read_item_display_names(spark, tables["rough"]))
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", 100)
    shuffled = resolve_item_names(df, read_item_display_names(spark, tables["rough"]))

    assert_rows(shuffled, tuples(broadcast))
    assert get_physical_plan(broadcast).count("BroadcastHashJoin") == 10
    assert get_physical_plan(broadcast).count("ReusedExchange") == 9
    assert "Broadcast" not in get_physical_plan(shuffled)


@pytest.mark.parametrize(
    "bulky",
    ["repeat('x', 100000)", "array_repeat(1L, 10000)", "map(1, repeat('x', 100000))"],
)
def test_files_small_only_when_compressed_are_not_broadcast(spark, bulky):
    compressed = materialize(spark.range(1000).selectExpr(f"{bulky} AS label"))
    assert sizing.stored_bytes(compressed) < sizing.BROADCAST_LIMIT_BYTES
    assert not sizing.fits_broadcast(compressed)
    assert sizing.fits_broadcast(materialize(spark.range(1000)))


def test_hot_keys_are_reduced_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS key", "id AS time")
    latest_plan = get_physical_plan(latest_per_key(df, ["key"], ["time"]))
    top_plan = get_physical_plan(top_per_group(df, ["key"], ["time"], 5))
    assert re.search("Exchange.*partial_max", latest_plan, re.DOTALL)
    assert re.search("Exchange.*WindowGroupLimit.*Partial", top_plan, re.DOTALL)


def test_join_aggregates_splits_skewed_partition(spark, settings):
    settings(
        {
            **NO_AUTOMATIC_BROADCAST,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 9 > 0, -1, id) AS key", "id"
    )
    joined = join_aggregates(df, df.groupBy("key").count(), ["key"])
    totals = joined.agg(count("id"), F.max(col("count") + col("id")))
    assert_rows(totals, [(60_000, 53_333 + 59_999)])
    assert "skew=true" in get_physical_plan(totals)


@pytest.mark.parametrize(
    "job", ["match_integrity_audit", "player_farm_percentile", "hero_skill_openings"]
)
def test_jobs_reusing_intermediate_results_scan_input_once(spark, tables, job):
    result = JOBS[job](spark, tables["small"])
    result.collect()
    assert get_physical_plan(result).count("FileScan") == 1


def test_old_redelivery_scans_only_state_for_its_log_file(spark, tmp_path, monkeypatch):
    def make_change(offset: int, file: int) -> dict:
        return make_message(
            offset,
            make_envelope(
                "c", None, make_source_row(), file=f"log.{file}", pos=1, row=0
            ),
        )

    data_dir = write_tables(
        tmp_path, change_messages=[make_change(n, n) for n in range(5)]
    )
    stream = stream_table(spark, data_dir, "change_messages")
    job = RedeliveryFilter(spark, None).catch_up(stream)
    scanned, scan = set(), job.positions._scan
    monkeypatch.setattr(
        job.positions, "_scan", lambda names: scanned.update(names) or scan(names)
    )
    add_file(data_dir, "change_messages", [make_change(10, 0), make_change(11, 9)])

    assert_rows(
        job.catch_up(stream).result().select("msg_offset"), zip([0, 1, 2, 3, 4, 11])
    )
    assert_rows(scan(list(scanned)), [("log.0", 1, 0, 0)])


def test_late_game_does_not_load_intervening_sessions(spark, tmp_path):
    starts = [NEW_YEAR_EPOCH + month * 30 * 86_400 for month in range(6)]
    games = [insert(n, match_id=n, start_time=start) for n, start in enumerate(starts)]
    stream = stream_table(
        spark, write_tables(tmp_path, change_messages=games), "change_messages"
    )
    late_games = make_df(
        spark, "account_id BIGINT, start_time BIGINT", [(7, starts[0]), (7, starts[-1])]
    )
    nearby_sessions = (
        PlayerSessions(spark, None).catch_up(stream)._sessions_within_reach(late_games)
    )
    assert_rows(nearby_sessions.select("first_start"), [(starts[0],), (starts[-1],)])
    assert len(nearby_sessions.inputFiles()) == 2


def test_filter_new_fetches_does_not_shuffle_bodies(spark, tables, tmp_path, settings):
    settings(NO_AUTOMATIC_BROADCAST)
    documents = read_table(spark, tables["rough"], "match_documents")
    landed = Table(spark, str(tmp_path), FETCH)
    landed.append(documents.filter("fetch_id % 3 > 0"))
    new_fetches = filter_new_fetches(documents, landed)
    assert_rows(new_fetches, tuples(documents.filter("fetch_id % 3 <= 0")))
    assert not re.search(r"\bExchange", get_physical_plan(new_fetches))


def test_unrequested_documents_are_not_parsed(spark, tables):
    polls = materialize(make_df(spark, "requested_match_id BIGINT", [(1,)]))
    plan = get_physical_plan(
        parse_requested_details(
            read_table(spark, tables["small"], "match_documents"), polls
        )
    )
    assert plan.rindex("from_json") < plan.index("LeftSemi")


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
