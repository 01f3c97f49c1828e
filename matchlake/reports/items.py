"""Item reports."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    posexplode,
    size,
    try_divide,
)

from matchlake.functions.columns import bigint, alias_columns, value_or_null
from matchlake.functions.items import (
    item_build,
    has_build,
    format_id_list,
    item_slots_array,
)
from matchlake.functions.players import has_picked_hero, win_aggregates
from matchlake.operators.itemsets import find_frequent_itemsets
from matchlake.operators.keyed import top_per_group
from matchlake.operators.lookup import lookup
from matchlake.schemas import ITEM_SLOTS, MAIN_SLOTS
from matchlake.sources.dictionaries import read_item_display_names
from matchlake.sources.matches import read_distinct_rows

TOP_ITEMS = 6
MIN_SUPPORT = Fraction(1, 200)


def item_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's end-of-match counts by slot type and the win rate of its holders."""
    slot = col("slot")
    is_main_slot = slot < len(MAIN_SLOTS)
    is_neutral_slot = slot == ITEM_SLOTS.index("item_neutral")
    count_aggs = {
        "main_copies": count_if(is_main_slot),
        "backpack_copies": count_if(~is_main_slot & ~is_neutral_slot),
        "neutral_copies": count_if(is_neutral_slot),
        "holders": count_if("first_copy"),
        **win_aggregates(),
    }
    item_stats = (
        read_distinct_rows(spark, data_dir)
        .select("win", item_slots_array().alias("held"))
        .select("*", posexplode("held").alias("slot", "item_id"))
        .filter(col("item_id") > 0)
        .withColumn("first_copy", array_position("held", col("item_id")) == slot + 1)
        .withColumn("win", value_or_null("first_copy", "win"))
        .groupBy("item_id")
        .agg(*alias_columns(**count_aggs))
    )
    return lookup(
        item_stats, read_item_display_names(spark, data_dir), {"item_id": "item"}
    ).select(
        "item_id", "item", *count_aggs, try_divide("wins", "decided").alias("win_rate")
    )


def hero_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hero's six most common main-slot items, grouped by display name."""
    picks = (
        read_distinct_rows(spark, data_dir)
        .filter(has_picked_hero())
        .select("hero_id", *MAIN_SLOTS)
    )
    # Every row gets exactly one null sentinel item, so its holder count is the hero's row count.
    distinct_items = array_distinct(array(lit(None), *MAIN_SLOTS))
    hero_row_count = F.max("holders").over(Window.partitionBy("hero_id"))
    hero_item_stats = (
        lookup(
            picks,
            read_item_display_names(spark, data_dir),
            {slot: slot for slot in MAIN_SLOTS},
        )
        .select("hero_id", explode(distinct_items).alias("item"))
        .groupBy("hero_id", "item")
        .agg(count("*").alias("holders"))
        .withColumn("hold_rate", col("holders") / hero_row_count)
        .filter(isnotnull("item"))
    )
    top_items = top_per_group(
        hero_item_stats, ["hero_id"], [desc("holders"), "item"], TOP_ITEMS
    )
    return top_items.select("hero_id", "place", "item", "holders", "hold_rate")


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets (minimum support: 1 in 200 builds) and compute their win rates."""
    builds = (
        read_distinct_rows(spark, data_dir)
        .filter(has_build())
        .select(
            item_build().alias("items"),
            bigint(1).alias("holders"),
            isnotnull("win").cast("bigint").alias("decided"),
            col("win").cast("bigint").alias("wins"),
        )
    )
    itemsets, total_builds = find_frequent_itemsets(builds, "holders", MIN_SUPPORT)
    return itemsets.select(
        format_id_list("item_set").alias("item_set"),
        size("item_set").alias("set_size"),
        "holders",
        try_divide("holders", lit(total_builds)).alias("support"),
        try_divide("wins", "decided").alias("win_rate"),
    )
