"""End-to-end CLI tests, from raw JSON files to output tables."""

import json

import pyarrow.parquet as pq
import pytest

from matchlake.cli import main
from matchlake.jobs import JOBS
from matchlake.plans.day_table import DayTable
from matchlake.plans.panels import Dashboard
from matchlake.schemas import SERVING_ROW, SOURCE_ROW
from matchlake.sinks.database import DatabaseTable
from matchlake.sinks.keyed_table import open_table
from matchlake.sources.database import Database
from matchlake.streaming.capture_check import CaptureCheck
from matchlake.streaming.standings import HeroStandings
from tests.inputs import (
    HEROES,
    ITEMS,
    NEW_YEAR_EPOCH,
    add_file,
    insert,
    make_match_body,
    make_message,
    moment,
    create_database,
    make_source_row,
    write_tables,
)
from tests.support import assert_rows

ROWS = [
    make_source_row(item_0=1),
    make_source_row(account_id=8, player_slot=128, hero_id=2),
]
TOPIC_ARG = "--topic ~/change_messages.parquet"


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a directory of raw files and input tables."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "match_100.json").write_text(make_match_body(*ROWS))
    # Simulate a truncated download.
    (landing_dir / "match_101.json").write_text(make_match_body(*ROWS)[:-9])
    for kind, entries in (("heroes", HEROES), ("items", ITEMS)):
        (tmp_path / f"{kind}.json").write_text(
            json.dumps({"result": {kind: entries}}, indent=2)
        )
    write_tables(tmp_path, match_data=ROWS, change_messages=[insert(1)])
    return lambda cmd: main([arg.replace("~", str(tmp_path)) for arg in cmd.split()])


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys() and all(descriptions.values())


def test_run_shows_or_saves_result(command, tmp_path, capsys):
    command("run day_key_collapse_audit --data ~")
    assert "2025-01-01" in capsys.readouterr().out
    command("run source_table_dedup --data ~ --out ~/out --save ~/saved")
    assert len(pq.read_table(tmp_path / "saved")) == len(ROWS)
    with pytest.raises(SystemExit, match="keeps no tables"):
        command("run hero_matchups --data ~ --out ~/out")


def test_run_applies_and_validates_job_parameters(command, tmp_path):
    command(
        "run source_replica_sync --data ~ --set exported_at=2025-01-01T00:00 --save ~/saved"
    )
    assert_rows(
        pq.read_table(tmp_path / "saved", columns=["copies"]), [(1,)] * (len(ROWS) + 1)
    )
    with pytest.raises(SystemExit, match="takes exported_at, not hours"):
        command("run source_replica_sync --data ~ --set hours=1")
    with pytest.raises(SystemExit, match="hours: invalid literal"):
        command("run serving_incremental_pull --data ~ --set hours=many")


def test_day_rows_transforms_raw_files(command, tmp_path):
    command(
        "day-rows --landing ~/landing --heroes ~/heroes.json --items ~/items.json --save ~/out"
    )
    saved_table = pq.read_table(tmp_path / "out", columns=["hero", "items", "win"])
    assert_rows(
        saved_table,
        [("ash", ["boots", *[None] * 9], True), ("birch", [None] * 10, False)],
    )


def test_feed_days_ingests_raw_files_into_day_table(spark, command, tmp_path):
    command("deploy --heroes ~/heroes.json --items ~/items.json --out ~/names")
    command("feed-days --landing ~/landing --dictionaries ~/names --out ~/out --once")
    stored_df = DayTable(spark, str(tmp_path / "out")).read()
    assert_rows(
        stored_df.select("day", "hero", "items"),
        [(1, "ash", ["boots"]), (1, "birch", [])],
    )


def test_day_table_streamed_from_topic_supports_compaction_and_time_travel(
    command, tmp_path, capsys
):
    for offset in (2, 3):
        body = make_match_body(make_source_row(gold_per_min=offset)).encode()
        add_file(tmp_path, "change_messages", [make_message(offset, body)])
        command(
            f"follow days {TOPIC_ARG} --start earliest --dictionaries ~ --out ~/out --once"
        )
    command("compact ~/out/days")
    [obsolete_path] = capsys.readouterr().out.split()
    assert "commit=00000001" in obsolete_path
    command("read ~/out/days --save ~/now")
    command("read ~/out/days --version 1 --save ~/then")
    for output_dir, expected_gold in (("now", 3), ("then", 2)):
        assert_rows(
            pq.read_table(tmp_path / output_dir, columns=["gold_per_min"]),
            [(expected_gold,)],
        )


def test_database_load_is_idempotent_and_feeds_backfill(spark, command, tmp_path):
    url = create_database()
    for _ in range(2):
        command(f"land --landing ~/landing --out ~/out --jdbc-url {url} --once")
    loaded_df = DatabaseTable(spark, Database(url), "match_data", SOURCE_ROW).read()
    assert_rows(loaded_df, [tuple(row.values()) for row in ROWS])

    command(f"backfill-database --jdbc-url {url} --dictionaries ~ --out ~/out")
    serving_df = open_table(spark, str(tmp_path / "out" / "backfill")).read()
    assert_rows(serving_df.select("hero", "win"), [("ash", True), ("birch", False)])


def test_serve_defaults_to_latest_offset_and_writes_to_database(
    spark, command, tmp_path
):
    url = create_database()
    serve_cmd = f"serve {TOPIC_ARG} --dictionaries ~ --out ~/out --checkpoint ~/cp --jdbc-url {url} --once"
    command(serve_cmd)
    add_file(tmp_path, "change_messages", [insert(2, hero_id=2, item_0=1)])
    command(serve_cmd)
    serving_df = DatabaseTable(spark, Database(url), "match_data", SERVING_ROW).read()
    expected = [("birch", "Boots", moment(NEW_YEAR_EPOCH))]
    assert_rows(serving_df.select("hero", "item_0", "start_time"), expected)


@pytest.mark.parametrize("into_database", [False, True])
def test_single_consumer_updates_both_tables_and_dashboard(
    spark, command, tmp_path, into_database
):
    jdbc_args = (
        f"--jdbc-url {create_database()} --jdbc-work-schema aside"
        if into_database
        else ""
    )
    serve_cmd = f"serve {TOPIC_ARG} --start earliest --dictionaries ~ --out ~/out --once --dashboard {jdbc_args}"
    command(serve_cmd)
    add_file(tmp_path, "change_messages", [insert(2, gold_per_min=600)])
    command(serve_cmd)
    panels_df = Dashboard(spark, f"{tmp_path}/out/panels").panels()
    assert_rows(
        panels_df.filter("panel = 'hero'"), [("hero", "ash", 2, 2, 1.0, 500.0, 500.0)]
    )
    assert_rows(
        open_table(spark, f"{tmp_path}/out/keyed").read().select("gold_per_min"),
        [(600,)],
    )


def test_serve_uses_inferred_or_saved_payload_schema(spark, command, tmp_path):
    (tmp_path / "sample.json").write_bytes(insert(0, rank=1)["msg_value"])
    add_file(tmp_path, "change_messages", [insert(2, rank=5)])
    for output_dir, schema_arg in (
        ("a", "--sample ~/sample.json"),
        ("b", "--schema ~/a/payload_schema.json"),
    ):
        command(
            f"serve {TOPIC_ARG} --start earliest --dictionaries ~ --out ~/{output_dir} {schema_arg} --once"
        )
        appended_df = open_table(spark, f"{tmp_path}/{output_dir}/appended").read()
        assert_rows(appended_df.select("msg_offset", "extra_rank"), [(1, None), (2, 5)])


def test_redelivered_insert_does_not_overwrite_correction_or_add_duplicates(
    spark, command, tmp_path
):
    options = f"{TOPIC_ARG} --start earliest --dictionaries ~ --once"
    correction = insert(2, gold_per_min=777)
    duplicate = insert(1) | {"msg_offset": 3}
    # A duplicate on another partition can have a lower offset than the original delivery.
    for messages in ([correction], [duplicate, duplicate | {"msg_offset": 0}]):
        add_file(tmp_path, "change_messages", messages)
        command(f"serve {options} --log-order --out ~/served")
        command(f"append-once {options} --out ~/once")
    for table, expected in (
        ("served/keyed", [(777,)]),
        ("once/appended", [(400,), (777,)]),
    ):
        assert_rows(
            open_table(spark, str(tmp_path / table)).read().select("gold_per_min"),
            expected,
        )


@pytest.mark.parametrize("rule", ["", "--last-batch-wins"])
def test_backfill_is_idempotent_and_preserves_streamed_rows(
    spark, command, tmp_path, rule
):
    serve_cmd = (
        f"serve {TOPIC_ARG} --start earliest --dictionaries ~ --out ~/out --once {rule}"
    )
    command(serve_cmd)
    for _ in range(2):
        command(f"{serve_cmd} --backfill ~/match_data.parquet")
    keyed_table = open_table(spark, str(tmp_path / "out" / "keyed"))
    assert keyed_table.version == 2
    assert_rows(
        keyed_table.read().select("hero", "msg_offset"), [("ash", 1), ("birch", None)]
    )


def test_deploy_rejects_failed_pull_and_can_retain_removed_ids(command, tmp_path):
    # Simulate an error response and a hero catalog that omits the existing IDs.
    (tmp_path / "items.json").write_text("<html>busy</html>")
    new_heroes = [{"id": 3, "name": "npc_hero_cedar"}]
    (tmp_path / "heroes.json").write_text(
        json.dumps({"result": {"heroes": new_heroes}})
    )
    deploy_cmd = "deploy --heroes ~/heroes.json --items ~/items.json --out ~/names"
    with pytest.raises(ValueError, match="no usable pull of items"):
        command(deploy_cmd)
    command(f"{deploy_cmd} --previous ~")
    for table, entries in (
        ("hero_catalog", HEROES + new_heroes),
        ("item_catalog", ITEMS),
    ):
        deployed_table = pq.read_table(tmp_path / "names" / f"{table}.parquet")
        assert_rows(deployed_table, [tuple(entry.values()) for entry in entries])


def test_streaming_views_consume_topic(spark, command, tmp_path):
    command(f"follow standings {TOPIC_ARG} --start earliest --out ~/standings --once")
    assert_rows(
        HeroStandings(spark, str(tmp_path / "standings")).result(), [(1, 1, 1, 400.0)]
    )

    command(f"check-capture {TOPIC_ARG} --landing ~/landing --out ~/capture --once")
    unconfirmed_df = CaptureCheck(spark, str(tmp_path / "capture")).unconfirmed.read()
    assert_rows(unconfirmed_df.select("requested_match_id"), [(100,), (101,)])


def test_apply_spec_transforms_raw_files(command, tmp_path):
    spec = {"who": {"path": "result.players[*].account_id", "type": "bigint"}}
    (tmp_path / "spec.json").write_text(json.dumps(spec))
    command("apply-spec ~/spec.json --landing ~/landing --save ~/out")
    assert_rows(pq.read_table(tmp_path / "out", columns=["who"]), [(7,), (8,)])
