"""Version history of player rows (SCD Type 2), with a validity interval for each version."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
)

from matchlake.functions.columns import (
    is_distinct_from,
    floor_to,
    alias_columns,
    value_or_null,
)
from matchlake.sinks.table import store
from matchlake.sources.changes import to_row_events
from matchlake.sources.tables import read_table
from matchlake.sources.topic import get_offset_range
from matchlake.workspace import materialize, resolve_output_folder

SLOT_KEY = ["match_id", "player_slot"]
TRACKED_COLUMNS = [
    "account_id",
    "hero_id",
    "leaver_status",
    "gold_per_min",
    "xp_per_min",
]

OFFSET_BLOCKS = 1 << 14


def build_version_history(
    messages: DataFrame, num_blocks: int = OFFSET_BLOCKS
) -> DataFrame:
    """Build one row per version of a player slot's tracked columns from the change messages.

    Offsets are split into ``num_blocks`` blocks, so even a frequently updated slot is spread over
    many tasks. Only one summary row per slot and block is sorted across the whole topic.
    """
    offsets = get_offset_range(messages)
    changes = materialize(
        _get_state_changes(messages, (offsets.stop - offsets.start) // num_blocks + 1)
    )
    version = col("earlier_versions") + count("state").over(_block_window())
    next_change = coalesce(lead("at").over(_block_window()), "change_after_block")
    return (
        changes.join(_get_block_context(changes), [*SLOT_KEY, "block"])
        .filter(~(col("leads_block") & col("repeats_earlier_block")))
        .withColumns({"version": version.cast("int"), "closed": next_change})
        .filter(isnotnull("state"))
        .select(
            *SLOT_KEY,
            "version",
            "state.*",
            *alias_columns(from_offset="at.msg_offset", to_offset="closed.msg_offset"),
            *alias_columns(valid_from="at.msg_time", valid_to="closed.msg_time"),
        )
    )


def get_state_as_of(history: DataFrame, offset: int) -> DataFrame:
    """Return the versions that were valid immediately after the message at ``offset``."""
    is_open = isnull("to_offset") | (col("to_offset") > offset)
    return history.filter((col("from_offset") <= offset) & is_open)


def row_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the version history of every player slot in the topic for point-in-time queries."""
    history = build_version_history(read_table(spark, data_dir, "change_messages"))
    return store(history, f"{resolve_output_folder(spark, out_dir)}/history")


def _block_window() -> WindowSpec:
    return Window.partitionBy(*SLOT_KEY, "block").orderBy("msg_offset")


def _get_state_changes(messages: DataFrame, block_width: int) -> DataFrame:
    """Return the first event per slot and block, plus later events that change its ``state``.

    The state is null while the slot has no row.
    """
    return (
        to_row_events(messages, SLOT_KEY, TRACKED_COLUMNS)
        .select(
            *SLOT_KEY,
            "msg_offset",
            floor_to("msg_offset", block_width).alias("block"),
            struct("msg_offset", "msg_time").alias("at"),
            value_or_null("present", struct(*TRACKED_COLUMNS)).alias("state"),
        )
        .withColumn("leads_block", row_number().over(_block_window()) == 1)
        .withColumn(
            "changes", is_distinct_from("state", lag("state").over(_block_window()))
        )
        .filter(col("leads_block") | col("changes"))
        .drop("changes")
    )


def _get_block_context(changes: DataFrame) -> DataFrame:
    """Compute the context needed to link a slot's versions across block boundaries.

    For each block, return whether its first state equals the previous block's last state, the
    number of versions in earlier blocks, and the first change in any later block.
    """
    summaries = changes.groupBy(*SLOT_KEY, "block").agg(
        min_by("state", "msg_offset").alias("first_state"),
        max_by("state", "msg_offset").alias("last_state"),
        F.min("at").alias("first_step"),
        F.min(value_or_null(~col("leads_block"), "at")).alias("second_step"),
        count("state").alias("writes"),
    )
    asc_window = Window.partitionBy(*SLOT_KEY).orderBy("block")
    desc_window = Window.partitionBy(*SLOT_KEY).orderBy(desc("block"))
    is_continuation = col("repeats_earlier_block")
    version_count = col("writes") - (is_continuation & isnotnull("first_state")).cast(
        "int"
    )
    first_change = value_or_null(is_continuation, "second_step").otherwise(
        col("first_step")
    )
    next_change = F.min(first_change).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return summaries.withColumn(
        "repeats_earlier_block",
        ~is_distinct_from("first_state", lag("last_state").over(asc_window)),
    ).select(
        *SLOT_KEY,
        "block",
        is_continuation,
        (F.sum(version_count).over(asc_window) - version_count).alias(
            "earlier_versions"
        ),
        next_change.alias("change_after_block"),
    )
