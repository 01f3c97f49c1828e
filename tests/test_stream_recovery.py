"""Tests that streaming results do not depend on micro-batch boundaries or failure points."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from matchlake.sources.tables import stream_table
from matchlake.streaming.archive import ArchiveJob
from matchlake.streaming.assembly import COMPLETED_MATCH, MatchAssembly
from matchlake.streaming.capture_check import CaptureCheck, union_fetches_and_messages
from matchlake.streaming.dashboard import DashboardJob
from matchlake.streaming.day_feed import DayFeed
from matchlake.streaming.job import StreamJob
from matchlake.streaming.landing import LandingFeed
from matchlake.streaming.quarantine import QuarantineJob
from matchlake.streaming.redelivery import RedeliveryFilter
from matchlake.streaming.serving import AppendJob, LogOrderServingJob, ServingJob
from matchlake.streaming.sessions import PlayerSessions
from matchlake.streaming.standings import HeroStandings
from matchlake.streaming.trending import TrendingHeroes
from matchlake.streaming.volume import HourlyVolume
from tests.inputs import add_file, insert
from tests.rough_tables import generate_dirty_tables
from tests.support import assert_matches_sql, assert_rows, tuples

NUM_CHUNKS = 3

# Reference SQL name -> (job class, function returning the tables whose commits fail in turn).
CASES = {
    "stream_serving_upsert": (ServingJob, lambda job: [job.appended, job.rejected]),
    "stream_serving_log_order": (LogOrderServingJob, lambda job: []),
    "dashboard_refresh": (DashboardJob, lambda job: [job.dashboard.totals]),
    "change_message_quarantine": (QuarantineJob, lambda job: [job.quarantined]),
    "live_day_table": (DayFeed, lambda job: [job.table.rejected]),
    "land_match_rows": (
        LandingFeed,
        lambda job: [job.landing.target, job.landing.rejected],
    ),
    "change_log_archive": (ArchiveJob, lambda job: []),
    "live_redelivery_dedup": (
        RedeliveryFilter,
        lambda job: [job.overtaken, job.positions],
    ),
    "live_hero_scoreboard": (HeroStandings, lambda job: [job.seats]),
    "live_match_assembly": (MatchAssembly, lambda job: [job.seats]),
    "live_hourly_volume": (HourlyVolume, lambda job: [job.counts, job.counted]),
    "live_trending_heroes": (TrendingHeroes, lambda job: [job.counts, job.picks]),
    "live_player_sessions": (PlayerSessions, lambda job: [job.games]),
    "live_fetch_capture_join": (CaptureCheck, lambda job: [job.fetches, job.inserts]),
}


def crash(*_: object, **__: object) -> None:
    raise RuntimeError("crash for the test")


def delete_last_commit(job: StreamJob) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits_dir = Path(job.checkpoint, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def run_chunks_with_failures(
    spark: SparkSession,
    work_dir: Path,
    lookup_dir: str,
    job_class: type,
    get_tables_to_fail: Callable,
) -> StreamJob:
    """Stream the dirty tables in out-of-order chunks, injecting failures on the middle chunk."""

    def create_job() -> StreamJob:
        needs_lookups = issubclass(job_class, AppendJob | QuarantineJob | DayFeed)
        return job_class(
            spark, str(work_dir / "out"), *([lookup_dir] if needs_lookups else [])
        )

    def read_stream() -> DataFrame:
        messages_df = stream_table(spark, str(work_dir), "change_messages")
        documents_df = stream_table(spark, str(work_dir), "match_documents")
        if job_class is CaptureCheck:
            return union_fetches_and_messages(documents_df, messages_df)
        return documents_df if job_class in (DayFeed, LandingFeed) else messages_df

    inputs = generate_dirty_tables()
    for chunk_index in range(NUM_CHUNKS):
        for table in ("change_messages", "match_documents"):
            add_file(work_dir, table, inputs[table][chunk_index::NUM_CHUNKS])
        for table_index in range(
            len(get_tables_to_fail(create_job())) if chunk_index == 1 else 0
        ):
            failing_job = create_job()
            get_tables_to_fail(failing_job)[table_index]._commit = crash
            with pytest.raises(StreamingQueryException, match="crash for the test"):
                failing_job.catch_up(read_stream())
        job = create_job().catch_up(read_stream())
        if chunk_index == 1:
            delete_last_commit(job)
    return job


def check_side_tables(job: StreamJob, data_dir: str) -> None:
    messages = {
        row["msg_offset"]: row for row in generate_dirty_tables()["change_messages"]
    }
    match job:
        case AppendJob():
            assert_matches_sql(job.appended.read(), "stream_serving_append", data_dir)
        case QuarantineJob():
            quarantined = tuples(
                job.quarantined.read().select("msg_offset", "msg_value")
            )
            accepted = tuples(job.accepted.read().select("msg_offset"))
            assert sorted(row[0] for row in quarantined + accepted) == sorted(messages)
            assert all(
                value == messages[offset]["msg_value"] for offset, value in quarantined
            )
        case ArchiveJob():
            for offset, day in tuples(job.records().select("msg_offset", "msg_date")):
                assert day == messages[offset]["msg_time"].date()
                assert Path(job.path, f"msg_date={day}").is_dir()
        case MatchAssembly():
            complete = tuples(
                job.result().filter("complete").select(*COMPLETED_MATCH.names)
            )
            emitted = tuples(job.completed.read())
            assert [row[0] for row in emitted] == [row[0] for row in complete] != []
            assert job.incomplete().count() == job.result().count() - len(complete)
        case HourlyVolume():
            late_count_df = job.late.read().selectExpr("count(*)")
            assert_rows(
                late_count_df, tuples(job.result().selectExpr("sum(late_rows)"))
            )
        case CaptureCheck():
            unconfirmed_df = job.unconfirmed.read().drop("fetched_at")
            assert_rows(unconfirmed_df, tuples(job.result().filter("inserts = 0")))


def test_match_is_emitted_with_lineups_once_all_ten_slots_arrive(spark, tmp_path):
    slots = [132, 0, 131, 1, 130, 2, 0, 129, 3, 128, 4, 4]
    rows = [insert(n, player_slot=slot, hero_id=20 + n) for n, slot in enumerate(slots)]
    job, emitted = MatchAssembly(spark, None), []
    for chunk in (rows[:10], rows[10:11], rows[11:]):
        add_file(tmp_path, "change_messages", chunk)
        job.catch_up(stream_table(spark, str(tmp_path), "change_messages"))
        emitted.append(tuples(job.completed.read()))
    expected_match = (100, [21, 23, 25, 28, 30], [29, 27, 24, 22, 20], 0, 10)
    assert emitted == [[], [expected_match], [expected_match]]
