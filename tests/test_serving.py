"""Tests for the serving job's options, using small hand-written change messages."""

import json
import os
import time
from datetime import UTC, datetime
from pathlib import Path

import pytest

from matchlake.schemas import SERVING_ROW
from matchlake.sinks import keyed_table
from matchlake.sinks.keyed_table import open_table
from matchlake.sources.dictionaries import read_hero_names
from matchlake.sources.documents import read_landing_folder
from matchlake.sources.tables import (
    STREAM_DEFAULTS,
    read_table,
    stream_table,
    table_path,
)
from matchlake.sources.topic import FileTopic, KafkaTopic, kafka_records_to_messages
from matchlake.streaming.drills import OffsetRecorder
from matchlake.streaming.landing import LandingFeed
from matchlake.streaming.reconciliation import serving_source_reconciliation
from matchlake.streaming.sampled_serving import stream_serving_from_sample
from matchlake.streaming.serving import (
    ServingJob,
    ServingTargets,
    rejected_message_replay,
    stream_serving_append,
    stream_serving_upsert,
    stream_serving_with_history,
)
from matchlake.streaming.standings import HeroStandings
from tests.inputs import (
    HEROES,
    NEW_YEAR_EPOCH,
    add_file,
    make_envelope,
    make_df,
    insert,
    make_match_body,
    make_message,
    moment,
    make_source_row,
    write_tables,
)
from tests.support import assert_matches_sql, assert_rows, tuples


def test_serving_row_is_enriched_with_names_start_time_and_win_flag(spark, tmp_path):
    row = {
        "hero_id": 2,
        "player_slot": 132,
        "radiant_win": False,
        "start_time": NEW_YEAR_EPOCH + 3661,
    }
    items = {"item_0": 2, "item_1": 2, "item_2": 999, "item_neutral": 1}
    data_dir = write_tables(
        tmp_path, change_messages=[insert(1, **row, **items), make_message(2, None)]
    )

    [serving_row] = stream_serving_upsert(spark, data_dir).toArrow().to_pylist()

    assert serving_row == dict.fromkeys(SERVING_ROW.names) | {
        **{
            "match_id": 100,
            "hero": "birch",
            "account_id": 7,
            "player_slot": 132,
            "win": True,
        },
        **{"item_0": "Äxe ", "item_1": "Äxe ", "item_neutral": "Boots"},
        **{
            "start_time": "2025-01-01 01:01:01",
            "duration": 1800,
            "cluster": 1,
            "lobby_type": 0,
        },
        **{"leaver_status": 0, "gold_per_min": 400, "xp_per_min": 500},
    }


@pytest.mark.parametrize(("last_batch_wins", "gold"), [(False, 1), (True, 3)])
def test_late_older_row_overwrites_only_with_last_batch_wins(
    spark, tmp_path_factory, outcome, last_batch_wins, gold
):
    def run_two_batches(last_batch_wins: bool, gold: int) -> ServingJob:
        first_batch = [
            insert(1, gold_per_min=1),
            insert(2, gold_per_min=2, start_time=NEW_YEAR_EPOCH - 1),
        ]
        data_dir = write_tables(
            tmp_path_factory.mktemp(f"late-{gold}-"), change_messages=first_batch
        )
        targets = ServingTargets(keyed_partitions=["match_id"])
        job = ServingJob(
            spark, None, data_dir, targets, last_batch_wins=last_batch_wins
        )
        job.catch_up(stream_table(spark, data_dir, "change_messages"))
        add_file(
            data_dir,
            "change_messages",
            [insert(3, gold_per_min=3, start_time=NEW_YEAR_EPOCH - 9)],
        )
        return job.catch_up(stream_table(spark, data_dir, "change_messages"))

    job = outcome(run_two_batches)
    assert_rows(job.result().select("gold_per_min"), [(gold,)])
    assert_rows(job.keyed.read(version=1).select("gold_per_min"), [(1,)])
    assert len(list(Path(job.keyed.path).glob("*/match_range=0/match_id=100"))) == 2


def test_replay_recovers_rejected_rows_after_hero_is_added_to_catalog(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, change_messages=[insert(n, hero_id=n) for n in (1, 3, 4)]
    )
    job = ServingJob(spark, None, data_dir)
    job.catch_up(stream_table(spark, data_dir, "change_messages"))
    add_file(
        data_dir, "hero_catalog", [{"id": len(HEROES) + 1, "name": "npc_hero_cedar"}]
    )
    job.replay_rejected()
    job.replay_rejected()
    assert_rows(job.result().select("hero"), [("ash",), ("cedar",)])


def test_second_replay_recovers_no_rows_and_serves_new_hero(spark, tmp_path):
    body = json.dumps({"result": {"heroes": [{"id": 3, "name": "npc_hero_cedar"}]}})
    pull = {
        "pull_id": 1,
        "kind": "heroes",
        "pulled_at": moment(NEW_YEAR_EPOCH),
        "body": body,
    }
    messages = [insert(1, hero_id=3), insert(2, hero_id=4)]
    data_dir = write_tables(
        tmp_path, change_messages=messages, catalog_documents=[pull]
    )
    recovered_df = rejected_message_replay(spark, data_dir, f"{tmp_path}/out")
    assert_rows(recovered_df.select("hero", "msg_offset"), [("cedar", 1)])

    add_file(data_dir, "change_messages", [insert(3, hero_id=3, match_id=101)])
    assert_rows(rejected_message_replay(spark, data_dir, f"{tmp_path}/out"), [])
    keyed_df = open_table(spark, f"{tmp_path}/out/keyed").read()
    assert_rows(keyed_df.select("match_id", "hero"), [(100, "cedar"), (101, "cedar")])


@pytest.mark.parametrize("options", [{}, {"maxFilesPerTrigger": "1"}])
def test_reads_new_file_with_old_modification_time(spark, tmp_path, options):
    landing_dir = tmp_path / "landing"
    topic = FileTopic(f"{tmp_path}/change_messages.parquet", options)
    consumer = OffsetRecorder(spark, None, "earliest")
    ingestion_job = LandingFeed(spark, None)
    landing_dir.mkdir()
    for index, days_old in enumerate([0, 30]):
        add_file(tmp_path, "change_messages", [insert(index)])
        (landing_dir / f"{index}.json").write_text(
            make_match_body(make_source_row(match_id=index))
        )
        for file in (
            landing_dir / f"{index}.json",
            Path(topic.path, f"{index + 1}.parquet"),
        ):
            os.utime(file, (time.time() - days_old * 86_400,) * 2)
        consumer.consume(topic)
        ingestion_job.catch_up(
            read_landing_folder(spark, str(landing_dir), as_stream=True, **options)
        )
    assert_rows(consumer.received.read().select("msg_offset"), [(0,), (1,)])
    assert_rows(ingestion_job.result().select("match_id"), [(0,), (1,)])


def test_schema_inferred_from_latest_insert_is_fixed_across_restarts(spark, tmp_path):
    sample = make_source_row(
        account_id=None, cluster=1.5, rank=3, Rank="x", hero=True, tags=[1]
    )
    del sample["duration"]
    messages = [
        insert(1, rank="high", Rank=5, xp_per_min=2**40, dropped=1),
        make_message(2, make_envelope("c", None, sample)),
        make_message(
            3, make_envelope("u", None, make_source_row(match_id=None, other=1))
        ),
        make_message(4, make_envelope("d", make_source_row(), None)),
    ]
    data_dir = write_tables(tmp_path, change_messages=messages)
    out_dir = f"{tmp_path}/out"
    stream_serving_from_sample(spark, data_dir, out_dir)
    add_file(data_dir, "change_messages", [insert(5, hero_id=2, rank=9, newer=1)])
    serving_df = stream_serving_from_sample(spark, data_dir, out_dir)

    columns = ["msg_offset", "account_id", "hero", "cluster", "duration", "xp_per_min"]
    expected = [
        (1, 7, "ash", 1, None, None, ["Rank=5"]),
        (2, None, "ash", 1, None, 500, ["Rank=x", "hero=1", "rank=3", "tags=[1]"]),
        (3, 7, "ash", 1, None, 500, []),
        (5, 7, "birch", 1, None, 500, ["rank=9"]),
    ]
    assert_rows(serving_df.select(*columns, "extra_fields"), expected)
    keyed, rejected = (
        open_table(spark, f"{out_dir}/{name}") for name in ("keyed", "rejected")
    )
    assert_rows(keyed.read().select("hero", "extra_rank"), [("ash", 3), ("birch", 9)])
    assert_rows(rejected.read().select("reason"), [("no_match_id",), ("delete",)])


@pytest.mark.parametrize("inputs", ["small", "empty"])
def test_complete_sample_gives_same_output_as_declared_schema(spark, tables, inputs):
    inferred_df = stream_serving_from_sample(spark, tables[inputs]).drop(
        "msg_offset", "extra_fields"
    )
    declared_df = stream_serving_append(spark, tables[inputs])
    assert inferred_df.dtypes == declared_df.dtypes
    assert_rows(inferred_df, tuples(declared_df))


def test_reconciliation_detects_deleted_moved_and_stale_rows(spark, tmp_path):
    changes = [
        make_envelope("d", make_source_row(match_id=0), None),
        make_envelope(
            "u", make_source_row(match_id=1), make_source_row(match_id=1, hero_id=2)
        ),
        make_envelope(
            "u", make_source_row(match_id=2), make_source_row(match_id=2, start_time=0)
        ),
        make_envelope(
            "u",
            make_source_row(match_id=3),
            make_source_row(match_id=3, gold_per_min=1),
        ),
        make_envelope("d", make_source_row(match_id=9), None),
    ]
    messages = [insert(n, match_id=n) for n in range(5)]
    messages += [
        make_message(10 + n, change, NEW_YEAR_EPOCH + n)
        for n, change in enumerate(changes)
    ]
    mismatches_df = serving_source_reconciliation(
        spark, write_tables(tmp_path, change_messages=messages)
    )
    statuses = enumerate(["deleted", "moved", "stale"])
    assert_rows(
        mismatches_df,
        [(n, "ash", s, n, 10 + n, moment(NEW_YEAR_EPOCH + n)) for n, s in statuses],
    )


def test_session_config_overrides_hero_name_token(spark, tmp_path, settings):
    settings({"spark.matchlake.heroes.token": "npc_"})
    names_df = read_hero_names(spark, write_tables(tmp_path))
    assert_rows(names_df, [(1, "hero_ash"), (2, "hero_hero_birch")])


def test_running_job_starts_at_latest_offset_and_publishes_each_batch(spark, tmp_path):
    data_dir = write_tables(tmp_path, change_messages=[insert(1, match_id=1)])
    job = HeroStandings(spark, None)
    topic = FileTopic(table_path(data_dir, "change_messages"))
    query = job.start(topic.stream(spark, job.checkpoint), interval="100 milliseconds")
    try:
        add_file(data_dir, "change_messages", [insert(2, match_id=2, hero_id=5)])
        query.processAllAvailable()
        assert_rows(job.result(), [(5, 1, 1, 400.0)])
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("options", "batches"),
    [
        ({"latestFirst": "false"}, 3),
        ({"maxFilesPerTrigger": "2"}, 2),
        ({"maxBytesPerTrigger": "1000000"}, 1),
    ],
)
def test_backlog_is_batched_by_default_trigger_limit_unless_overridden(
    spark, tmp_path, monkeypatch, options, batches
):
    monkeypatch.setitem(STREAM_DEFAULTS, "maxBytesPerTrigger", "1")
    for offset in range(3):
        add_file(tmp_path, "change_messages", [insert(offset)])
    consumer = OffsetRecorder(spark, None, "earliest")
    consumer.consume(FileTopic(table_path(str(tmp_path), "change_messages"), options))
    assert (consumer.received.version, consumer.received.read().count()) == (batches, 3)


def test_kafka_records_to_messages_preserves_order_within_partitions(spark):
    sent_at = datetime(2025, 1, 1, tzinfo=UTC)
    records_df = make_df(
        spark,
        "`partition` INT, `offset` BIGINT, `timestamp` TIMESTAMP, value BINARY",
        [(0, 0, sent_at, b"a"), (1, 0, sent_at, b"b"), (0, 1, sent_at, None)],
    )
    msg_time = sent_at.replace(tzinfo=None)
    expected = [(0, msg_time, b"a"), (1, msg_time, b"b"), (4096, msg_time, None)]
    assert_rows(kafka_records_to_messages(records_df), expected)


def test_kafka_reader_options_set_and_validate_starting_offsets():
    topic = KafkaTopic("broker:9092", "changes", {"minPartitions": "64"})
    assert topic.reader_options("earliest") == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "changes",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "100000000",
        "minPartitions": "64",
    }
    with pytest.raises(ValueError, match="start position"):
        topic.reader_options("yesterday")


def test_backfill_merges_only_rows_with_duplicate_keys(spark, tmp_path, monkeypatch):
    rows = [make_source_row(match_id=match_id, item_0=1) for match_id in range(300)]
    rows += [
        make_source_row(match_id=0, item_0=2),
        make_source_row(match_id=1, item_0=3),
        rows[2],
    ]
    data_dir = write_tables(tmp_path, match_data=rows)
    job = ServingJob(spark, None, data_dir)
    merge, merge_counts = job.keyed.merge, []
    monkeypatch.setattr(
        job.keyed, "merge", lambda df: merge_counts.append(df.count()) or merge(df)
    )
    for _ in range(2):
        job.backfill(read_table(spark, data_dir, "match_data"))
    expected = [(match_id, "Boots" if match_id else "Äxe ") for match_id in range(300)]
    assert_rows(job.result().select("match_id", "item_0"), expected)
    assert job.keyed.version == 1
    assert sum(merge_counts) < 20


@pytest.mark.parametrize("inputs", ["small", "rough"])
def test_serving_with_history_matches_sql_with_selective_merge(
    spark, tables, monkeypatch, inputs
):
    monkeypatch.setattr(keyed_table, "MERGED_WHOLE_BYTES", 0)
    serving_df = stream_serving_with_history(spark, tables[inputs])
    assert_matches_sql(serving_df, "stream_serving_with_history", tables[inputs])
