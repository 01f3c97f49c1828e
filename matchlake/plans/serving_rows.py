"""Transform CDC messages and source rows into serving rows, for both batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from matchlake.functions.columns import value_or_null
from matchlake.functions.players import player_win
from matchlake.functions.time import utc_timestamp
from matchlake.operators.reshape import conform_to_schema
from matchlake.schemas import MESSAGE, SERVING_ROW, SOURCE_ROW, STRING, build_struct
from matchlake.sources.changes import DELETE, image_columns, op_is, parse_changes
from matchlake.sources.dictionaries import (
    read_hero_names,
    read_item_display_names,
    resolve_hero_names,
    resolve_item_names,
)

SERVING_KEY = ["match_id", "hero"]

REJECTED_MESSAGE = build_struct(MESSAGE, op=STRING, reason=STRING)
UNKNOWN_HERO = "unknown_hero"


def validate_messages(
    messages: DataFrame, hero_names: DataFrame, *envelope_columns: str
) -> DataFrame:
    """Parse with the declared schema and run ``validate_changes``, keeping ``envelope_columns``."""
    return validate_changes(
        parse_changes(messages, "op", "after", *envelope_columns), hero_names
    )


def validate_changes(changes: DataFrame, hero_names: DataFrame) -> DataFrame:
    """Flatten each parsed message's after image and add ``hero`` and a rejection ``reason``.

    ``reason`` explains why a message cannot be written to a table keyed by match and hero. Only
    rejected messages keep their raw bytes, which are large and needed only for replay.
    """
    flattened = changes.selectExpr(
        "* EXCEPT (after)", "after IS NOT NULL AS has_row", *image_columns("after")
    )
    rejection_reason = (
        when(isnull("msg_value"), "tombstone")
        .when(~col("readable"), "unreadable")
        .when(~col("has_row") & op_is(DELETE), "delete")
        .when(~col("has_row"), "no_after_image")
        .when(isnull("match_id"), "no_match_id")
        .when(isnull("hero"), UNKNOWN_HERO)
    )
    return (
        resolve_hero_names(flattened, hero_names)
        .withColumn("reason", rejection_reason)
        .withColumn("msg_value", value_or_null(~is_accepted(), "msg_value"))
        .drop("readable")
    )


def is_accepted() -> Column:
    """Return whether a validated message can be written to a table keyed by match and hero."""
    return isnull("reason")


def to_serving_rows(source_rows: DataFrame, item_names: DataFrame) -> DataFrame:
    """Resolve item names, convert ``start_time`` to a UTC timestamp and add a per-player ``win``."""
    win = player_win(missing_result_is_dire_win=True)
    return resolve_item_names(source_rows, item_names).withColumns(
        {"start_time": utc_timestamp("start_time"), "win": win}
    )


def with_hero_names(source_rows: DataFrame, dictionary_dir: str) -> DataFrame:
    """Add the ``hero`` name to source rows, completing their serving key."""
    conformed = conform_to_schema(source_rows, SOURCE_ROW)
    return resolve_hero_names(
        conformed, read_hero_names(source_rows.sparkSession, dictionary_dir)
    )


def enrich_source_rows(source_rows: DataFrame, dictionary_dir: str) -> DataFrame:
    """Convert source rows to serving rows, resolving names from the deployed dictionaries.

    Raises ``ValueError`` if a declared source column is missing or has a different type.
    """
    with_heroes = with_hero_names(source_rows, dictionary_dir)
    serving_rows = to_serving_rows(
        with_heroes, read_item_display_names(source_rows.sparkSession, dictionary_dir)
    )
    return conform_to_schema(serving_rows, SERVING_ROW)


def with_start_as_text(serving_rows: DataFrame) -> DataFrame:
    """Cast ``start_time`` to a ``yyyy-MM-dd HH:mm:ss`` string."""
    return serving_rows.withColumn("start_time", col("start_time").cast("string"))
