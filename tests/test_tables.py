"""Tests that sinks stay consistent across batch replays, write failures and table maintenance."""

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from matchlake.files import Folder
from matchlake.operators import sizing
from matchlake.schemas import LONG, STRING, TIMESTAMP, build_struct
from matchlake.sinks import keyed_table
from matchlake.sinks.base import Batch
from matchlake.sinks.database import DatabaseTable, PlainDatabaseTable
from matchlake.sinks.keyed_table import (
    KeyedTable,
    MergeRule,
    DeduplicationStore,
    open_table,
)
from matchlake.sinks.parts import partition_by_week
from matchlake.sinks.table import Table
from matchlake.sources.database import Database
from tests.inputs import make_df, create_database
from tests.support import assert_rows, get_physical_plan, tuples

ROW_SCHEMA = build_struct(key=LONG, value=LONG)
PARTITION_BY_TENS = {"tens": "key DIV 10"}


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, ROW_SCHEMA, values)


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "table")


def make_database_table(spark) -> DatabaseTable:
    return DatabaseTable(
        spark, Database(create_database()), "served", ROW_SCHEMA, split_by="key"
    )


@pytest.mark.parametrize("kind", ["parquet", "database"])
def test_append_is_idempotent_per_writer_and_matches_columns_by_name(
    spark, rows, path, kind
):
    sink = (
        Table(spark, path, ROW_SCHEMA)
        if kind == "parquet"
        else make_database_table(spark)
    )
    assert_rows(sink.read(), [])
    sink.append(rows((1, 10), (None, 20)), Batch("a", 0))
    sink.append(rows((1, 99)), Batch("a", 0))
    sink.append(
        rows((1, 10)).selectExpr("value", "'extra' AS other", "key"), Batch("b", 0)
    )
    assert_rows(sink.read(), [(1, 10), (None, 20), (1, 10)])
    assert (sink.last_batch("a"), sink.last_batch("c")) == (0, None)


@pytest.mark.parametrize("kind", ["parquet", "database"])
def test_failed_append_commits_nothing_and_can_be_retried(spark, rows, path, kind):
    sink = (
        Table(spark, path, ROW_SCHEMA)
        if kind == "parquet"
        else make_database_table(spark)
    )
    sink.append(rows((1, 1)))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "id AS key", "6 DIV (3 - id) AS value"
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        sink.append(failing_df, Batch("a", 0))
    assert_rows(sink.read(), [(1, 1)])
    sink.append(rows((2, 2)), Batch("a", 0))
    assert_rows(sink.read(), [(1, 1), (2, 2)])


def test_database_sink_rejects_duplicates_staged_by_task_retry(
    spark, rows, monkeypatch
):
    sink = make_database_table(spark)
    write = sink._write
    monkeypatch.setattr(sink, "_write", lambda df, *args: write(df.union(df), *args))
    with pytest.raises(RuntimeError, match="staged 2 rows instead of 1"):
        sink.append(rows((1, 1)), Batch("a", 0))
    assert sink.last_batch("a") is None
    assert_rows(sink.read(), [])


def test_database_sink_restages_batch_after_transient_failure(spark, rows, monkeypatch):
    sink = make_database_table(spark)
    write, duplicates = sink._write, [rows((1, 1))]

    def write_with_duplicate_once(df, table: str, mode: str) -> None:
        write(
            df.union(duplicates.pop()) if duplicates and mode == "append" else df,
            table,
            mode,
        )

    monkeypatch.setattr(sink, "_write", write_with_duplicate_once)
    sink.append(rows((1, 1), (2, 2)), Batch("a", 0))
    assert not duplicates
    assert_rows(sink.read(), [(1, 1), (2, 2)])


def list_tables(spark, database: Database) -> set[str]:
    query = (
        "SELECT schemaname, tablename FROM sys.systables NATURAL JOIN sys.sysschemas"
    )
    tables = spark.read.jdbc(
        database.url, f"({query} WHERE tabletype = 'T') AS listed"
    ).collect()
    return {".".join(row).lower() for row in tables}


def test_work_schema_keeps_helper_tables_outside_cdc_schema(spark, rows, monkeypatch):
    database = Database(create_database())
    seen_tables = set()
    sink = DatabaseTable(
        spark, database, "game.served", ROW_SCHEMA, "key", work_schema="aside"
    )
    commit_staged = sink._take_over

    def record_tables_and_commit(*args) -> None:
        seen_tables.update(list_tables(spark, database))
        commit_staged(*args)

    monkeypatch.setattr(sink, "_take_over", record_tables_and_commit)
    for _ in range(2):
        sink.append(rows((1, 1)), Batch("a", 0))
    assert_rows(sink.read(), [(1, 1)])
    assert sorted(name.partition(".")[0] for name in seen_tables) == [
        "aside",
        "aside",
        "game",
    ]


def test_insert_only_sink_creates_no_tables(spark, rows):
    database = Database(create_database())
    rows((1, 1)).write.jdbc(database.url, "served")
    sink = PlainDatabaseTable(spark, database, "served", ROW_SCHEMA, "key")
    sink.append(rows((2, 2)), Batch("a", 0))
    assert_rows(sink.read(), [(1, 1), (2, 2)])
    assert list_tables(spark, database) == {"app.served"}


def test_reopened_table_supports_time_travel(spark, rows, path):
    writer = Table(spark, path, ROW_SCHEMA, partition_by=["key"])
    writer.append(rows((1, 1)))
    writer.append(rows((None, 2)))
    writer.replace(rows((3, 3)))

    reader = open_table(spark, path)
    assert_rows(reader.read(2), [(1, 1), (None, 2)])
    assert_rows(reader.read(), [(3, 3)])
    assert_rows(reader.written_since(1), [(None, 2), (3, 3)])


def test_compaction_preserves_duplicates_and_committed_batch_ids(spark, rows, path):
    table = Table(spark, path, ROW_SCHEMA)
    for batch_id in range(2):
        table.append(rows((1, 1), (batch_id, 2)), Batch("a", batch_id))
    table.compact()
    assert_rows(table.read(), [(1, 1), (1, 1), (0, 2), (1, 2)])
    assert len(table.read().inputFiles()) == 1
    assert table.has_taken(Batch("a", 1))


def test_new_downstream_table_does_not_read_superseded_files(spark, rows, path):
    source = Table(spark, path, ROW_SCHEMA)
    downstream = Table(spark, f"{path}-follower", ROW_SCHEMA)
    for key in range(2):
        source.append(rows((key, 1)))
    source.compact()
    scanned_files = []
    source.feed(downstream, lambda df: scanned_files.extend(df.inputFiles()) or df)
    assert scanned_files == source.read().inputFiles()
    assert_rows(downstream.read(), [(0, 1), (1, 1)])


def test_upsert_rewrites_only_affected_partitions_and_read_is_scan_only(
    spark, rows, path
):
    table = KeyedTable(
        spark, path, ROW_SCHEMA, MergeRule(["key"], summed=["value"]), PARTITION_BY_TENS
    )
    table.upsert(rows((5, 1), (15, 1), (25, 1), (None, 1)))
    initial_files = set(table.read().inputFiles())
    for i in range(20):
        table.upsert(rows((10 + i % 2, 1)))
    table.upsert(rows((25, -1)))

    assert_rows(table.read(), [(5, 1), (10, 10), (11, 10), (15, 1), (None, 1)])
    assert_rows(table.written_since(20), [(11, 10)])
    assert not re.search("Exchange|Aggregate|Join", get_physical_plan(table.read()))
    unchanged_files = initial_files & set(table.read().inputFiles())
    assert {Path(file).parent.name for file in unchanged_files} == {"tens=0", "tens=-1"}
    [scanned_file] = table.find(rows((5, 0)).select("key")).inputFiles()
    assert "tens=0" in scanned_file

    active_dirs = {
        Path(file.removeprefix("file:")).parent for file in table.read().inputFiles()
    }
    superseded_dirs = set(map(Path, table.retired_folders(table.version)))
    assert len(active_dirs) == 3
    assert superseded_dirs == set(Path(path).glob("commit=*/tens=*")) - active_dirs
    assert table.retired_folders(1) == []


@pytest.mark.parametrize("broadcast_limit", [0, sizing.BROADCAST_LIMIT_BYTES])
def test_keyed_table_merges_across_batches(
    spark, rows, path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rule = MergeRule(["key"], latest_by=["value"], visible="value < 100")
    table = KeyedTable(spark, path, ROW_SCHEMA, rule, {"pair": "key DIV 2"})
    table.upsert(rows((1, 5), (1, 6), (2, 5), (3, 100), (4, 5), (None, 5)))
    table.upsert(rows((1, 4), (2, 7), (3, 1), (None, 8)))

    expected = [(1, 6), (2, 7), (4, 5), (None, 8)]
    assert_rows(table.read(), expected)
    assert_rows(
        table.find(rows((3,), (None,), (9,)).select("key")), [(3, 100), (None, 8)]
    )
    open_table(spark, path).compact()
    table.upsert(rows((3, 2)))
    assert_rows(table.read(), expected)


@pytest.mark.parametrize("partition_by", [[], ["value"]])
def test_upsert_merges_only_rows_matching_batch_keys(
    spark, rows, path, monkeypatch, partition_by
):
    monkeypatch.setattr(keyed_table, "MERGED_WHOLE_BYTES", 0)
    rule = MergeRule(["key"], latest_by=["value"])
    table = KeyedTable(
        spark, path, ROW_SCHEMA, rule, {"half": "key DIV 500"}, partition_by
    )
    existing = dict.fromkeys([*range(1000), None], 5)
    table.upsert(rows(*existing.items()))

    merge, merge_counts = table.merge, []
    monkeypatch.setattr(
        table, "merge", lambda df: merge_counts.append(df.count()) or merge(df)
    )
    table.upsert(rows((1, 4), (2, 6), (2, 7), (600, 6), (1000, 1), (None, 8)))
    assert_rows(table.read(), (existing | {2: 7, 600: 6, 1000: 1, None: 8}).items())
    assert sum(merge_counts) < 20


@pytest.mark.parametrize("partition_by", [[], ["value"]])
@pytest.mark.parametrize(
    "changes", [[], [(1, 4), (2, 6), (2, 6), (3, None), (70, 1), (None, 8)]]
)
@pytest.mark.parametrize(
    "base", [[], [(1, 5), (1, 6), (2, 5), (3, 5), (15, None), (None, 5)] * 2]
)
def test_upsert_onto_matches_two_sequential_upserts(
    spark, rows, path, base, changes, partition_by
):
    rule = MergeRule(["key"], latest_by=["value"])
    combined, sequential = (
        KeyedTable(
            spark, f"{path}-{i}", ROW_SCHEMA, rule, PARTITION_BY_TENS, partition_by
        )
        for i in range(2)
    )
    combined.upsert_onto(rows(*base), rows(*changes))
    sequential.upsert(rows(*base))
    sequential.upsert(rows(*changes))
    for table in (combined, sequential):
        table.upsert(rows((2, 9), (15, 9)))

    for version in (1, 2, 3):
        assert_rows(combined.read(version), tuples(sequential.read(version)))
    assert_rows(combined.written_since(1, 2), tuples(sequential.written_since(1, 2)))


def test_failed_base_write_commits_nothing_and_can_be_retried(spark, rows, path):
    table = KeyedTable(
        spark,
        path,
        ROW_SCHEMA,
        MergeRule(["key"], latest_by=["value"]),
        PARTITION_BY_TENS,
    )

    def crash(*_: object) -> None:
        raise RuntimeError("crash for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="for the test"
    ):
        patch.setattr(table, "_publish", crash)
        table.upsert_onto(rows((1, 1), (15, 1)), rows((1, 2)))
    assert_rows(table.read(), [])

    table.upsert_onto(rows((1, 1), (15, 1)), rows((1, 2)))
    assert_rows(table.read(), [(1, 2), (15, 1)])
    active_dirs = {
        Path(file.removeprefix("file:")).parent for file in table.read().inputFiles()
    }
    superseded_dirs = set(map(Path, table.retired_folders(table.version)))
    assert superseded_dirs == set(Path(path).glob("commit=*/tens=*")) - active_dirs


@pytest.mark.parametrize(
    ("data_type", "parts", "values"),
    [
        (LONG, PARTITION_BY_TENS, [-(2**63), -1, 0, 2**63 - 1]),
        (LONG, PARTITION_BY_TENS, [step << 30 for step in range(100)]),
        (STRING, {"hash": "crc32(key)"}, ["it's", "", "ü", "${x}"]),
        (
            TIMESTAMP,
            partition_by_week("key"),
            [datetime(2024, 3, 10, 2, 30, 0, us) for us in range(4)],
        ),
    ],
    ids=["extremes", "scattered", "texts", "times"],
)
def test_deduplication_store_handles_edge_case_keys(
    spark, path, data_type, parts, values
):
    schema = build_struct(key=data_type)
    store = DeduplicationStore(spark, path, schema, parts)
    store.upsert(make_df(spark, schema, [(value,) for value in [*values[1:], None]]))
    incoming_df = make_df(
        spark, schema, [(value,) for value in [*values, *values, None]]
    )
    assert_rows(store.unseen(incoming_df), [(values[0],)])


def test_opening_keyed_table_with_different_type_or_merge_rule_fails(spark, rows, path):
    with pytest.raises(FileNotFoundError):
        open_table(spark, path)
    KeyedTable(spark, path, ROW_SCHEMA, MergeRule(["key"])).upsert(rows((1, 1)))
    with pytest.raises(ValueError, match="was written as"):
        Table(spark, path, ROW_SCHEMA)
    with pytest.raises(ValueError, match="was written as"):
        KeyedTable(spark, path, ROW_SCHEMA, MergeRule(["value"]))


def test_folder_create_does_not_overwrite_existing_file(spark, path):
    folder = Folder(spark, path)
    folder.create("record.json", {"first": True})
    with pytest.raises(FileExistsError):
        folder.create("record.json", {"first": False})
    assert folder.read("record.json") == {"first": True}
