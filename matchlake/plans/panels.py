"""Dashboard panels over the append-only serving table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from matchlake.functions.columns import alias_columns, quotient
from matchlake.functions.items import sorted_distinct, item_slots_array
from matchlake.functions.labels import map_lookup
from matchlake.functions.players import has_abandoned, is_radiant, win_aggregates
from matchlake.functions.time import HOUR
from matchlake.schemas import LONG, STRING, build_struct
from matchlake.sinks.base import Batch, Sink
from matchlake.sinks.keyed_table import KeyedTable, MergeRule
from matchlake.sinks.table import Table

LOBBY_NAMES = {4: "against bots", 8: "one against one", 12: "custom"}
LEAVER_STATUS_NAMES = {0: "stayed", 1: "briefly away"}

_TOTAL_COLUMNS = [
    "player_rows",
    "decided",
    "wins",
    "gold",
    "gold_rows",
    "xp",
    "xp_rows",
]


def get_panel_labels() -> dict[str, Column]:
    """Return the label expression that each panel groups by, excluding the item panel."""
    fallback_lobby_label = concat(lit("type "), "lobby_type")
    conduct = map_lookup("leaver_status", LEAVER_STATUS_NAMES)
    duration_bucket = when(col("duration") > HOUR, 60).otherwise(
        quotient("duration", 600) * 10
    )
    start_hour = substring_index(col("start_time").cast("string"), ":", 1)
    return {
        "overall": lit("all players"),
        "hero": col("hero"),
        "side": when(is_radiant(), "radiant").when(~is_radiant(), "dire"),
        "lobby": coalesce(map_lookup("lobby_type", LOBBY_NAMES), fallback_lobby_label),
        "cluster": col("cluster").cast("string"),
        "conduct": when(has_abandoned(), "abandoned").otherwise(conduct),
        "length": concat(lit("from "), duration_bucket, lit(" minutes")),
        "start_hour": concat(start_hour, lit(":00")),
    }


def panel_totals(serving_rows: DataFrame) -> DataFrame:
    """Aggregate totals by panel and label in one pass. Totals are additive across batches.

    The item panel counts a row once for each distinct item it contains.
    """

    def build_group_key(panel: str, label: Column) -> Column:
        return struct(*alias_columns(panel=lit(panel), label=label))

    fixed_keys = array(
        *[build_group_key(panel, label) for panel, label in get_panel_labels().items()]
    )
    item_keys = transform("held", lambda item: build_group_key("item", item))
    return (
        serving_rows.select(
            "*",
            *alias_columns(fixed=fixed_keys, held=sorted_distinct(item_slots_array())),
        )
        .select("win", "gold_per_min", "xp_per_min", inline(concat("fixed", item_keys)))
        .groupBy("panel", "label")
        .agg(
            *alias_columns(player_rows=count("*"), **win_aggregates()),
            *alias_columns(gold=F.sum("gold_per_min"), gold_rows=count("gold_per_min")),
            *alias_columns(xp=F.sum("xp_per_min"), xp_rows=count("xp_per_min")),
        )
    )


class Dashboard:
    """Incremental panels over an append-only serving table. A refresh reads only new rows."""

    def __init__(self, spark: SparkSession, path: str):
        schema = build_struct(
            panel=STRING, label=STRING, **dict.fromkeys(_TOTAL_COLUMNS, LONG)
        )
        merge_rule = MergeRule(["panel", "label"], summed=_TOTAL_COLUMNS)
        self.totals = KeyedTable(spark, path, schema, merge_rule)

    def refresh(self, serving_sink: Sink, batch_df: DataFrame, batch: Batch) -> None:
        """Update the totals after ``batch_df`` is written to ``serving_sink`` as ``batch``.

        A Parquet table supplies all unprocessed rows, so panels added later are backfilled. A
        database sink cannot, so its totals start from the first batch passed to this method.
        """
        if isinstance(serving_sink, Table):
            serving_sink.feed(self.totals, panel_totals)
        else:
            self.totals.upsert(panel_totals(batch_df), batch, unique=True)

    def panels(self) -> DataFrame:
        """Return one row per panel and label, with missing values grouped under a null label."""
        return self.totals.read().select(
            "panel",
            "label",
            "player_rows",
            "wins",
            try_divide("wins", "decided").alias("win_rate"),
            try_divide("gold", "gold_rows").alias("avg_gold_per_min"),
            try_divide("xp", "xp_rows").alias("avg_xp_per_min"),
        )
