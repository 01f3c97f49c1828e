"""Reconciliation of the keyed serving table against the topic. All messages are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from matchlake import workspace
from matchlake.sources.tables import STREAM_DEFAULTS, stream_table
from matchlake.streaming import reconciliation
from matchlake.streaming.reconciliation import serving_source_reconciliation
from matchlake.streaming.serving import ServingJob
from tests.inputs import (
    add_file,
    make_envelope,
    insert,
    make_message,
    make_source_row,
    write_tables,
)
from tests.rough_tables import generate_dirty_tables
from tests.support import assert_matches_sql, assert_rows, get_physical_plan

REPORT_COLUMNS = ["match_id", "status", "served_offset", "last_offset"]


def delete_message(offset: int, **overrides) -> dict:
    return make_message(offset, make_envelope("d", make_source_row(**overrides), None))


def write_interleaved_dirty_topic(folder: Path) -> str:
    """Write the dirty tables, interleaving offsets across the topic's files."""
    inputs = generate_dirty_tables()
    messages = inputs.pop("change_messages")
    for file_index in (0, 1):
        add_file(folder, "change_messages", messages[file_index::3])
    return write_tables(folder, change_messages=messages[2::3], **inputs)


def test_single_batch_is_reconciled_without_rescan_or_copy(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path / "scratch"))
    messages = [
        *(insert(n, match_id=n) for n in range(50)),
        delete_message(50, match_id=7),
    ]
    data_dir = write_tables(tmp_path, change_messages=messages)
    report = serving_source_reconciliation(spark, data_dir, str(tmp_path / "out"))

    assert_rows(report.select(*REPORT_COLUMNS), [(7, "deleted", 7, 50)])
    assert not any("change_messages" in file for file in report.inputFiles())
    assert (
        spark.read.parquet(*map(str, (tmp_path / "scratch").rglob("*.parquet"))).count()
        == 1
    )


def test_batches_are_parsed_once_and_sorted_with_one_task_per_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(STREAM_DEFAULTS, "maxBytesPerTrigger", "1")
    data_dir = write_interleaved_dirty_topic(tmp_path)
    report = serving_source_reconciliation(spark, data_dir)

    assert_matches_sql(report, "serving_source_reconciliation", data_dir)
    assert not any("change_messages" in file for file in report.inputFiles())
    assert ", 3), REPARTITION_BY_NUM" in get_physical_plan(report)


def test_topic_exceeding_single_batch_estimate_is_fully_reconciled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(STREAM_DEFAULTS, "maxBytesPerTrigger", "1")
    monkeypatch.setattr(reconciliation, "stored_bytes", lambda _: 0)
    data_dir = write_interleaved_dirty_topic(tmp_path)
    report = serving_source_reconciliation(spark, data_dir)
    assert_matches_sql(report, "serving_source_reconciliation", data_dir)


def test_serving_job_resumes_after_failure_before_first_commit(spark, tmp_path):
    def crash(*_: object) -> None:
        raise RuntimeError("crash for the test")

    data_dir = write_tables(tmp_path, change_messages=[insert(1)])
    failing_job = ServingJob(spark, None, data_dir)
    failing_job.keyed._commit = crash
    with pytest.raises(StreamingQueryException, match="crash for the test"):
        failing_job.catch_up(stream_table(spark, data_dir, "change_messages"))
    add_file(data_dir, "change_messages", [delete_message(2)])
    report = serving_source_reconciliation(spark, data_dir, failing_job.folder)
    assert_rows(report.select(*REPORT_COLUMNS), [(100, "deleted", 1, 2)])


def test_handles_null_keys_malformed_messages_and_duplicate_offsets(spark, tmp_path):
    def make_row(match_id: object, **overrides) -> dict:
        return make_source_row(match_id=match_id, **overrides)

    # The malformed messages and type mismatches are synthetic.
    changes = [
        make_envelope("u", make_row(0), make_row(None)),
        make_envelope("u", make_row(1), make_row(1, hero_id=999)),
        make_envelope("u", make_row(2), {}),
        {
            "payload": {
                "op": {"code": "d"},
                "before": make_row(3, duration="long"),
                "after": [1],
            }
        },
        {"payload": {"before": [make_row(5)], "after": make_row(4, start_time=None)}},
        make_envelope("d", make_row(5, hero_id=None), None),
        make_envelope("d", make_row("5"), None),
        *[b'{"payload":', b"", b"{}", None],
    ]
    messages = [insert(n, match_id=n) for n in range(6)]
    messages += [make_message(10 + n, change) for n, change in enumerate(changes)]
    data_dir = write_tables(tmp_path, change_messages=messages * 2)
    report = serving_source_reconciliation(spark, data_dir).select(*REPORT_COLUMNS)
    statuses = enumerate(["moved", "moved", "moved", "deleted", "stale"])
    assert_rows(report, [(n, status, n, 10 + n) for n, status in statuses])
