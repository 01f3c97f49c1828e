"""Serving table batch maintenance: backfill, daily upserts, incremental pulls and compaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    make_dt_interval,
    struct,
    when,
)

from matchlake.functions.columns import alias_columns
from matchlake.functions.time import utc_date
from matchlake.operators.keyed import latest_per_key
from matchlake.operators.lookup import null_safe_anti_join
from matchlake.plans.serving_rows import (
    SERVING_KEY,
    is_accepted,
    validate_messages,
    enrich_source_rows,
)
from matchlake.schemas import DATE, INT, LONG, SOURCE_ROW, STRING, build_struct
from matchlake.sinks.keyed_table import KeyedTable, MergeRule
from matchlake.sinks.parts import partition_by_match
from matchlake.sinks.table import Table, store
from matchlake.sources.dictionaries import read_hero_names
from matchlake.sources.tables import read_table, table_path
from matchlake.sources.topic import get_offset_range
from matchlake.workspace import materialize, resolve_output_folder

# Deduplication order: for each serving key, the row that sorts last by these columns is kept.
SERVING_ORDER = ["start_time", "msg_offset"]

LOG_ROW = build_struct(SOURCE_ROW, hero=STRING, msg_offset=LONG, start_date=DATE)
DAILY_ROW = build_struct(
    match_id=LONG,
    hero=STRING,
    batch_date=DATE,
    msg_offset=LONG,
    account_id=LONG,
    start_time=LONG,
    gold_per_min=INT,
    batches=LONG,
)


def backfill(source_rows: DataFrame, dictionary_dir: str, folder: str) -> DataFrame:
    """Enrich ``source_rows`` like the streaming job and write them, replacing any prior backfill.

    Raises ``ValueError`` if a declared source column is missing or has a different type.
    """
    return store(enrich_source_rows(source_rows, dictionary_dir), f"{folder}/backfill")


def source_table_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the full snapshot, covering history a stream started at the latest offset misses."""
    snapshot = spark.read.parquet(table_path(data_dir, "match_data"))
    return backfill(snapshot, data_dir, resolve_output_folder(spark, out_dir))


def upsert_last_batch_wins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the topic in daily batches, with later batches overwriting earlier ones.

    Within a batch, the row with the latest start time is kept. ``batches`` counts the days that
    wrote a key. The ``applied`` table records the latest row per key and day, so a rerun reapplies
    only the rows that changed, regardless of their date.
    """
    folder = resolve_output_folder(spark, out_dir)
    daily_key = [*SERVING_KEY, "batch_date"]
    # A key's batch count and each day's maximum sort order never decrease, so newer rows sort last.
    order_columns = ["batches", "batch_date", *SERVING_ORDER]
    serving_table, applied_table = (
        KeyedTable(
            spark,
            f"{folder}/{name}",
            DAILY_ROW,
            MergeRule(key, order_columns),
            partition_by_match(spark),
        )
        for name, key in (("keyed", SERVING_KEY), ("applied", daily_key))
    )
    rows = _read_accepted_rows(spark, data_dir).withColumn(
        "batch_date", col("msg_time").cast("date")
    )
    rows = materialize(
        rows.select(*[name for name in DAILY_ROW.names if name != "batches"])
    )
    applied_rows = applied_table.find(rows.select(*SERVING_KEY))
    daily_latest = latest_per_key(
        rows.unionByName(applied_rows.drop("batches")), daily_key, SERVING_ORDER
    )
    running_batch_count = count("*").over(
        Window.partitionBy(*SERVING_KEY).orderBy("batch_date")
    )
    changes = null_safe_anti_join(
        daily_latest.withColumn("batches", running_batch_count), applied_rows
    )

    changes = materialize(changes, partition_by=["batch_date"])
    batch_dates = sorted(
        batch_date
        for (batch_date,) in changes.select("batch_date").distinct().collect()
    )
    for batch_date in batch_dates:
        serving_table.upsert(
            changes.filter(col("batch_date") == batch_date), unique=True
        )
    if batch_dates:
        applied_table.upsert(changes, unique=True)
    return serving_table.read()


def get_changed_keys(
    table: KeyedTable, version: int, columns: Sequence[str]
) -> DataFrame:
    """Return the serving table keys inserted or updated since ``version``.

    ``new`` and ``old`` hold the current and previous values of ``columns``; ``old`` is null for
    inserts. Only partitions rewritten since ``version`` are read.
    """
    row_struct = struct(*dict.fromkeys([*SERVING_ORDER, *columns]))
    new_rows = materialize(
        table.written_since(version).select(*table.key, row_struct.alias("new"))
    )
    old_rows = table.find(new_rows.select(*table.key), version)
    return new_rows.join(
        old_rows.select(*table.key, row_struct.alias("old")), table.key, "left"
    )


def serving_incremental_pull(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, hours: int = 72
) -> DataFrame:
    """Return the serving table keys inserted or updated in the last ``hours`` of the topic."""
    path = f"{resolve_output_folder(spark, out_dir)}/keyed"
    table = KeyedTable(
        spark,
        path,
        LOG_ROW,
        MergeRule(SERVING_KEY, SERVING_ORDER),
        partition_by_match(spark),
    )
    max_msg_time = (
        read_table(spark, data_dir, "change_messages").agg(F.max("msg_time")).scalar()
    )
    rows = materialize(
        _read_accepted_rows(spark, data_dir).withColumn("newest", max_msg_time)
    )
    is_recent = col("msg_time") >= col("newest") - make_dt_interval(hours=lit(hours))

    table.replace(rows.filter(~is_recent))
    last_pulled_version = table.version
    table.upsert(rows.filter(is_recent))

    return get_changed_keys(table, last_pulled_version, ["gold_per_min"]).select(
        *SERVING_KEY,
        when(isnull("old"), "insert").otherwise("update").alias("change"),
        *alias_columns(old_offset="old.msg_offset", new_offset="new.msg_offset"),
        *alias_columns(
            old_gold_per_min="old.gold_per_min", new_gold_per_min="new.gold_per_min"
        ),
    )


def compact_log(log_table: Table, path: str) -> DataFrame:
    """Compact a serving log to the latest row per key, in a few files per start date.

    Until the rewrite is complete, readers of ``path`` see the previous compaction.
    """
    return store(
        latest_per_key(log_table.read(), SERVING_KEY, SERVING_ORDER),
        path,
        ["start_date"],
    )


def serving_log_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 4
) -> DataFrame:
    """Append to the serving log in ``batches``, compact it, and compare row counts by start date."""
    folder = resolve_output_folder(spark, out_dir)
    log_table = Table(spark, f"{folder}/log", LOG_ROW)
    new_rows = null_safe_anti_join(
        _read_accepted_rows(spark, data_dir), log_table.read().select("msg_offset")
    )
    _append_in_batches(materialize(new_rows), log_table, batches)
    compacted = compact_log(log_table, f"{folder}/compacted")

    log_counts = (
        log_table.read().groupBy("start_date").agg(count("*").alias("log_rows"))
    )
    retained_rows = compacted.select("start_date", "match_id", "gold_per_min")
    return (
        log_counts.unionByName(retained_rows, allowMissingColumns=True)
        .groupBy("start_date")
        .agg(
            F.sum("log_rows").alias("log_rows"),
            count("match_id").alias("kept_rows"),
            count_distinct("match_id").alias("kept_matches"),
            coalesce(F.sum("gold_per_min"), lit(0)).alias("kept_gold"),
        )
    )


def _read_accepted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_table(spark, data_dir, "change_messages")
    return (
        validate_messages(messages, read_hero_names(spark, data_dir))
        .filter(is_accepted())
        .withColumn("start_date", utc_date("start_time"))
        .selectExpr(*LOG_ROW.names, "msg_time")
    )


def _append_in_batches(df: DataFrame, log_table: Table, batches: int) -> None:
    """Append ``df`` in batches of equal-width offset ranges."""
    offsets = get_offset_range(df)
    offsets_per_batch = (offsets.stop - offsets.start) // batches + 1
    for first_offset in offsets[::offsets_per_batch]:
        last_offset = min(first_offset + offsets_per_batch, offsets.stop) - 1
        log_table.append(
            df.filter(col("msg_offset").between(first_offset, last_offset))
        )
