"""Replicate the source table, which has no primary key, from its snapshot and the CDC topic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from matchlake.functions.columns import all_not_null, bigint, explode_rows
from matchlake.operators.keyed import count_duplicates, latest_per_key
from matchlake.schemas import BOOLEAN, LONG, SOURCE_ROW, build_struct
from matchlake.sinks.keyed_table import KeyedTable, MergeRule
from matchlake.sinks.parts import partition_by_match
from matchlake.sinks.table import store
from matchlake.sources.changes import (
    DELETE,
    INSERT,
    LOG_POSITION,
    UPDATE,
    deduplicate_by_log_position,
    image_columns,
    op_is,
    parse_changes,
    to_row_events,
)
from matchlake.sources.tables import read_table
from matchlake.workspace import resolve_output_folder

DEFAULT_EXPORT_TIME = datetime(2025, 1, 2, tzinfo=UTC)


def source_replica_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exported_at: datetime = DEFAULT_EXPORT_TIME,
) -> DataFrame:
    """Rebuild the current source table as distinct rows with a ``copies`` count.

    With no primary key, each change increments the count of its after image and decrements that of
    its before image. Negative counts indicate lost messages and are written to ``overdrawn``.
    Changes apply from ``exported_at`` onward; a naive datetime is treated as UTC.
    """
    exported_at = exported_at.replace(tzinfo=exported_at.tzinfo or UTC)
    messages = read_table(spark, data_dir, "change_messages")
    changes = deduplicate_by_log_position(
        parse_changes(messages, "op", "before", "after", "committed_ms", *LOG_POSITION)
        .filter(op_is(INSERT, UPDATE, DELETE))
        .filter(col("committed_ms") >= round(exported_at.timestamp() * 1000))
        .select(*LOG_POSITION, "msg_offset", "before", "after")
    )
    signed_images = explode_rows(
        {"image": "after", "copies": bigint(1)},
        {"image": "before", "copies": bigint(-1)},
    )
    deltas = (
        changes.select(signed_images)
        .filter(isnotnull("image"))
        .selectExpr(*image_columns("image"), "copies")
    )
    snapshot = read_table(spark, data_dir, "match_data").withColumn("copies", bigint(1))
    folder = resolve_output_folder(spark, out_dir)
    net_counts = count_duplicates(snapshot.unionByName(deltas)).filter(
        col("copies") != 0
    )
    replica = store(net_counts, f"{folder}/replica")
    store(replica.filter(col("copies") < 0), f"{folder}/overdrawn")
    return replica.filter(col("copies") > 0)


def keyed_merge_with_deletes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge CDC events into the snapshot by match and hero id, handling deletes and key changes.

    ``last_offset`` is the offset of the message that wrote a row, null for unchanged snapshot rows.
    """
    key_columns = ["match_id", "hero_id"]
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/merged",
        build_struct(SOURCE_ROW, last_offset=LONG, present=BOOLEAN),
        MergeRule(key_columns, latest_by=["last_offset"], visible="present"),
        partition_by_match(spark),
    )
    messages = read_table(spark, data_dir, "change_messages")
    events = to_row_events(
        messages,
        key_columns,
        [name for name in SOURCE_ROW.names if name not in key_columns],
    )
    changes = events.withColumnRenamed("msg_offset", "last_offset")
    if table.version:
        table.upsert(changes)
    else:
        snapshot = read_table(spark, data_dir, "match_data").filter(
            all_not_null(*key_columns)
        )
        initial_rows = snapshot.withColumns(
            {"last_offset": bigint(None), "present": lit(True)}
        )
        table.upsert_onto(initial_rows, changes)
    return table.read().drop("present")


def source_table_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate by match and player slot, storing the most frequently inserted version.

    Rows with a null match id or player slot are written to ``keyless``.
    """
    key_columns = ["match_id", "player_slot"]
    source_rows = read_table(spark, data_dir, "match_data")
    version_counts = count_duplicates(source_rows.filter(all_not_null(*key_columns)))
    aggregates = {"stored_rows": F.sum("copies"), "versions": count("*")}
    deduplicated = latest_per_key(version_counts, key_columns, ["copies"], **aggregates)
    folder = resolve_output_folder(spark, out_dir)
    store(source_rows.filter(~all_not_null(*key_columns)), f"{folder}/keyless")
    return store(deduplicated.drop("copies"), f"{folder}/cleaned")
