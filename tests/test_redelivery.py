"""Deduplication of redelivered messages, tested on small synthetic inputs."""

from matchlake.sinks.table import Table
from matchlake.streaming.redelivery import live_redelivery_dedup
from tests.inputs import (
    add_file,
    make_envelope,
    insert,
    make_message,
    make_source_row,
    write_tables,
)
from tests.support import assert_rows


def test_parsed_batch_is_cached_before_write_scans_it_repeatedly(
    spark, tmp_path, monkeypatch
):
    original_append = Table.append
    cache_loaded_flags = []

    def spy_append(table, df, batch):
        if table.path.endswith("/passed"):
            scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
            caches = [scans.apply(n).cacheBuilder() for n in range(scans.size())]
            cache_loaded_flags.extend(
                cache.isCachedColumnBuffersLoaded() for cache in caches
            )
        original_append(table, df, batch)

    monkeypatch.setattr(Table, "append", spy_append)
    live_redelivery_dedup(
        spark, write_tables(tmp_path, change_messages=[insert(1), insert(2)])
    )
    assert set(cache_loaded_flags) == {True}


def test_handles_malformed_messages_and_duplicate_offsets_across_batches(
    spark, tmp_path
):
    def make_change(
        offset: int, op: str | None, pos: int | None, match_id: int | None = 100
    ) -> dict:
        row = make_source_row(match_id=match_id)
        return make_message(
            offset, make_envelope(op, None, row, file="log.1", pos=pos, row=0)
        )

    def run_batch(*messages: dict):
        add_file(tmp_path, "change_messages", list(messages))
        deduplicated = live_redelivery_dedup(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return deduplicated.select("msg_offset", "log_pos", "match_id")

    assert_rows(run_batch(), [])

    invalid = [
        make_message(1, None),
        make_message(2, b""),
        make_message(3, b'{"payload":'),
        make_change(4, None, 1),
    ]
    passthrough_rows = [(5, 1, 100), (6, 1, 100), (7, None, 100), (8, None, 100)]
    dedup_exempt = [
        make_change(5, "r", 1),
        make_change(6, "r", 1),
        make_change(7, "c", None),
        make_change(8, "c", None),
    ]
    assert_rows(run_batch(*invalid, *dedup_exempt), passthrough_rows)

    duplicates = [make_change(10, "c", 1, None), make_change(11, "c", 1)] * 2
    expected = [*passthrough_rows, (10, 1, None), (10, 1, None)]
    assert_rows(
        run_batch(*duplicates, make_change(20, "u", 2)), [*expected, (20, 2, 100)]
    )
    assert_rows(
        run_batch(make_change(15, "u", 2, 7), make_change(30, "c", 1)),
        [*expected, (15, 2, 7)],
    )
