"""Batch jobs that persist tables: rerun behaviour and quarantined records."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from matchlake.jobs import JOBS
from matchlake.plans.dictionaries import publish_lookup
from matchlake.sinks.keyed_table import KeyedTable, open_table
from tests.inputs import (
    NEW_YEAR_EPOCH,
    add_file,
    make_envelope,
    make_fetch,
    make_df,
    insert,
    make_match_body,
    make_message,
    moment,
    make_source_row,
    write_tables,
)
from tests.rough_tables import generate_dirty_tables
from tests.support import assert_matches_sql, assert_rows, exported_rows, tuples

# Maps each job to the input table that is halved for its first run.
RERUNS = {
    "land_match_rows": "match_documents",
    "day_table_load": "match_documents",
    "poll_and_land_latest": "match_documents",
    "documents_to_serving": "match_documents",
    "source_table_backfill": "match_data",
    "keyed_merge_with_deletes": "change_messages",
    "source_replica_sync": "change_messages",
    "upsert_last_batch_wins": "change_messages",
    "serving_incremental_pull": "change_messages",
    "serving_log_compaction": "change_messages",
    "dictionary_refresh_merge": "catalog_documents",
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on the given inputs and reads one of its output tables."""

    def run_job(job: str, output_table: str, **inputs: list[dict]):
        JOBS[job](spark, write_tables(tmp_path, **inputs), str(tmp_path / "out"))
        return open_table(spark, str(tmp_path / "out" / output_table)).read()

    return run_job


@pytest.mark.parametrize("job", RERUNS)
def test_incremental_rerun_matches_full_load(
    spark, tables, tmp_path_factory, outcome, job
):
    def run_twice(job: str):
        folder = tmp_path_factory.getbasetemp() / f"rerun-{job}"
        inputs = generate_dirty_tables()
        subset = {
            name: rows[:: 2 if name == RERUNS[job] else 1]
            for name, rows in inputs.items()
        }
        JOBS[job](spark, write_tables(folder, **subset), str(folder / "out"))
        return JOBS[job](spark, tables["rough"], str(folder / "out")).toArrow()

    assert_matches_sql(outcome(run_twice), job, tables["rough"])


def test_initial_merge_rewrites_only_potentially_affected_rows(spark, tmp_path):
    exported = [
        make_source_row(match_id=match_id) for match_id in [*range(1000), 1, 7, None]
    ]
    exported += [
        make_source_row(match_id=7, gold_per_min=None),
        make_source_row(hero_id=None),
    ]
    # The truncated message is synthetic.
    changes = [
        make_envelope("d", make_source_row(match_id=1), None),
        make_envelope(
            "u", make_source_row(match_id=2), make_source_row(match_id=2, hero_id=2)
        ),
        make_envelope("u", make_source_row(match_id=3), make_source_row(match_id=None)),
        make_envelope(
            "u",
            make_source_row(match_id=4),
            make_source_row(match_id=4, gold_per_min=1),
        ),
        b'{"payload":',
        None,
    ]
    messages = [
        make_message(offset, change) for offset, change in enumerate(changes * 2)
    ]
    data_dir = write_tables(tmp_path, match_data=exported, change_messages=messages)
    merged = JOBS["keyed_merge_with_deletes"](spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(merged, "keyed_merge_with_deletes", data_dir)

    snapshot = open_table(spark, str(tmp_path / "out" / "merged")).read(1)
    assert_rows(
        snapshot.select("match_id", "last_offset"), [(n, None) for n in range(1000)]
    )
    replaced_files = set(snapshot.inputFiles()) - set(merged.inputFiles())
    assert spark.read.parquet(*replaced_files).count() < 20


def test_failed_merge_leaves_initial_snapshot_readable(
    spark, tables, tmp_path, monkeypatch
):
    def merge():
        return JOBS["keyed_merge_with_deletes"](spark, tables["rough"], str(tmp_path))

    def crash(*_: object) -> None:
        raise RuntimeError("crash for the test")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="for the test"
    ):
        patch.setattr(KeyedTable, "_touched_by", crash)
        merge()
    keys = {(row["match_id"], row["hero_id"]) for row in exported_rows(tables["rough"])}
    stored = open_table(spark, str(tmp_path / "merged")).read()
    expected = [(*key, None) for key in keys if None not in key]
    assert_rows(stored.select("match_id", "hero_id", "last_offset"), expected)
    assert_matches_sql(merge(), "keyed_merge_with_deletes", tables["rough"])


def test_documents_without_rows_are_quarantined_with_reason(run):
    # The malformed bodies are synthetic.
    bodies = [
        make_match_body(make_source_row()),
        '{"result":',
        '{"result":{"error":"busy"}}',
        "{}",
        None,
    ]
    documents = [make_fetch(fetch_id, body) for fetch_id, body in enumerate(bodies)]
    rejected = run("land_match_rows", "rejected", match_documents=documents)
    reasons = [
        (1, "unreadable"),
        (2, "error_response"),
        (3, "no_players"),
        (4, "unreadable"),
    ]
    assert_rows(rejected.select("fetch_id", "reason"), reasons)


def test_later_fetch_with_reused_id_is_ingested(run):
    first, second = (
        make_fetch(
            7,
            make_match_body(make_source_row(gold_per_min=gold)),
            at=NEW_YEAR_EPOCH + gold,
        )
        for gold in (1, 2)
    )
    run("land_match_rows", "rows", match_documents=[first])
    landed = run("land_match_rows", "rows", match_documents=[second])
    assert_rows(landed.select("gold_per_min"), [(1,), (2,)])


def test_pipeline_rerun_appends_only_new_documents(spark, run, tmp_path):
    first, second = (
        make_fetch(gold, make_match_body(make_source_row(gold_per_min=gold)))
        for gold in (1, 2)
    )
    run("documents_to_serving", "appended", match_documents=[first])
    add_file(tmp_path, "match_documents", [second])
    keyed = JOBS["documents_to_serving"](spark, str(tmp_path), str(tmp_path / "out"))
    appended = open_table(spark, str(tmp_path / "out" / "appended")).read()
    assert_rows(keyed.select("gold_per_min"), [(2,)])
    assert_rows(appended.select("gold_per_min"), [(1,), (2,)])


def test_daily_upsert_processes_new_messages_for_already_loaded_day(run):
    initial_messages = [
        insert(1, at=NEW_YEAR_EPOCH - 1),
        insert(2),
        insert(3, hero_id=2),
    ]
    run("upsert_last_batch_wins", "keyed", change_messages=initial_messages)
    new_messages = [
        insert(4),
        insert(5, hero_id=2, start_time=0),
        insert(6, match_id=101),
    ]
    new_inputs = {
        "change_messages": new_messages,
        "hero_catalog": [],
        "item_catalog": [],
    }
    keyed = run("upsert_last_batch_wins", "keyed", **new_inputs)
    expected = [(100, "ash", 4, 2), (100, "birch", 3, 1), (101, "ash", 6, 1)]
    assert_rows(keyed.select("match_id", "hero", "msg_offset", "batches"), expected)


def test_daily_upsert_handles_out_of_order_timestamps(spark, run, tmp_path):
    run(
        "upsert_last_batch_wins",
        "keyed",
        change_messages=[insert(1, at=NEW_YEAR_EPOCH + 1)],
    )
    late_messages = [
        insert(2, at=NEW_YEAR_EPOCH - 1),
        insert(3, at=NEW_YEAR_EPOCH - 1, hero_id=2),
    ]
    new_inputs = {
        "change_messages": late_messages,
        "hero_catalog": [],
        "item_catalog": [],
    }
    keyed = run("upsert_last_batch_wins", "keyed", **new_inputs)
    assert_rows(
        keyed.select("hero", "msg_offset", "batches"), [("ash", 1, 2), ("birch", 3, 1)]
    )

    rerun_result = JOBS["upsert_last_batch_wins"](
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert rerun_result.inputFiles() == keyed.inputFiles()


def test_day_table_sorts_partitions_descending_and_rejects_null_keys(run, tmp_path):
    def make_document(match_id: int) -> dict:
        match = {"match_id": match_id, "start_time": NEW_YEAR_EPOCH - match_id % 2}
        rows = [
            make_source_row(account_id=account, **match) for account in (1, None, 2)
        ]
        return make_fetch(match_id, make_match_body(*rows))

    rejected = run(
        "day_table_load",
        "rejected",
        match_documents=list(map(make_document, (2, 1, 4))),
    )

    assert_rows(rejected.select("fetch_id", "player_index"), [(1, 1), (2, 1), (4, 1)])
    table_dir = tmp_path / "out" / "days"
    assert list(table_dir.glob("*/year=2024/month=12/day=31/*.parquet"))
    [file] = table_dir.glob("*/year=2025/month=1/day=1/*.parquet")
    stored = pq.ParquetFile(file).read(["match_id", "account_id"]).to_pydict()
    assert stored == {"match_id": [4, 4, 2, 2], "account_id": [2, 1, 2, 1]}


def test_polls_without_match_or_details_are_quarantined(run):
    def make_poll(poll_id: int, *match_ids: int) -> dict:
        body = json.dumps(
            {"result": {"matches": [{"match_id": id_} for id_ in match_ids]}}
        )
        return {
            "poll_id": poll_id,
            "polled_at": moment(NEW_YEAR_EPOCH + poll_id),
            "body": body,
        }

    unanswered = run(
        "poll_and_land_latest",
        "unanswered",
        match_listings=[make_poll(1, 99, 100), make_poll(2), make_poll(3, 100)],
        match_documents=[
            make_fetch(1, make_match_body(make_source_row()), at=NEW_YEAR_EPOCH + 1)
        ],
    )
    assert_rows(
        unanswered.select("poll_id", "reason"),
        [(2, "no_latest_match"), (3, "no_details")],
    )


def test_delete_of_nonexistent_row_is_reported(run):
    delete = make_envelope(
        "d", make_source_row(match_id=5), None, ts_ms=2_000_000_000_000
    )
    unmatched = run(
        "source_replica_sync", "overdrawn", change_messages=[make_message(1, delete)]
    )
    assert_rows(unmatched.select("match_id", "copies"), [(5, -1)])


def test_source_rows_with_null_keys_are_quarantined(run):
    rows = [
        make_source_row(),
        make_source_row(match_id=None),
        make_source_row(player_slot=None),
    ]
    null_key_rows = run("source_table_dedup", "keyless", match_data=rows)
    assert_rows(
        null_key_rows.select("match_id", "player_slot"), [(None, 0), (100, None)]
    )


def test_relabel_updates_only_labels_and_is_idempotent(spark, run, tmp_path):
    body = json.dumps({"result": {"items": [{"id": 1, "localized_name": "Shoes"}]}})
    pull = {
        "pull_id": 1,
        "kind": "items",
        "pulled_at": moment(NEW_YEAR_EPOCH),
        "body": body,
    }
    row = make_source_row(item_0=1, item_1=2)
    labelled = run(
        "serving_relabel", "labelled", match_data=[row], catalog_documents=[pull]
    )
    stored = labelled.select(*row, "item_0_label", "item_1_label")
    assert_rows(stored, [(*row.values(), "Shoes", "Äxe ")])

    assert_rows(
        JOBS["serving_relabel"](spark, str(tmp_path), str(tmp_path / "out")), []
    )
    assert open_table(spark, str(tmp_path / "out" / "labelled")).version == 2


def test_backfill_rejects_export_with_schema_drift(spark, tmp_path):
    make_df(spark, "match_id STRING", [("1",)]).write.parquet(
        str(tmp_path / "match_data.parquet")
    )
    with pytest.raises(ValueError, match="match_id should be bigint but is string"):
        JOBS["source_table_backfill"](spark, str(tmp_path))


def test_lookup_with_duplicate_id_does_not_overwrite_valid_lookup(spark, tmp_path):
    publish_lookup(make_df(spark, "id BIGINT, hero STRING", [(1, "a")]), str(tmp_path))
    with pytest.raises(PySparkException, match="id 2 is not unique"):
        publish_lookup(
            make_df(spark, "id BIGINT, hero STRING", [(2, "b"), (2, "c")]),
            str(tmp_path),
        )
    assert_rows(open_table(spark, str(tmp_path)).read(), [(1, "a")])


def test_inferred_schema_is_saved_and_reused_by_later_runs(spark, tmp_path):
    sample = {
        "payload": {
            "op": "c",
            "after": {"b": 1, "a": None, "c": [1], "d": 0.5, "e": True},
        }
    }
    data_dir = write_tables(tmp_path, change_messages=[make_message(5, sample)])
    fields = dict(
        row[:2] for row in tuples(JOBS["schema_from_sample"](spark, data_dir, data_dir))
    )
    types = [fields[f"payload.after.{name}"] for name in "abcde"]
    assert types == ["string", "bigint", "array", "double", "boolean"]
    assert Path(data_dir, "payload_schema.json").exists()

    add_file(data_dir, "change_messages", [insert(1, b="text", a="kept")])
    after_images = JOBS["sampled_after_images"](spark, data_dir, data_dir)
    assert after_images.columns == ["msg_offset", *"abcde"]
    assert_rows(
        after_images,
        [(5, None, 1, [1], 0.5, True), (1, "kept", None, None, None, None)],
    )


def test_null_in_schema_sample_does_not_null_out_column(spark, tmp_path):
    messages = [insert(1, account_id=None), insert(2, account_id=4_294_967_295)]
    after_images = JOBS["sampled_after_images"](
        spark, write_tables(tmp_path, change_messages=messages)
    )
    assert_rows(
        after_images.select("msg_offset", "account_id"), [(1, None), (2, "4294967295")]
    )


def test_inferred_and_declared_schemas_yield_same_after_images(spark, tables):
    declared = JOBS["after_image_rows"](spark, tables["small"])
    inferred = JOBS["sampled_after_images"](spark, tables["small"])
    cast_columns = [
        inferred[field.name].cast(field.dataType) for field in declared.schema
    ]
    assert_rows(inferred.select(*cast_columns), tuples(declared))
