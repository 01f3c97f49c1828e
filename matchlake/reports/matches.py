"""Match reports: side balance, leavers, concurrency and gold leads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    grouping_id,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    try_element_at,
)

from matchlake.functions.columns import (
    unique_value_or_null,
    all_not_null,
    explode_rows,
    floor_to,
    alias_columns,
    value_or_null,
    sum_if,
)
from matchlake.functions.labels import map_lookup
from matchlake.functions.players import STANDARD_SLOTS, has_abandoned, is_radiant
from matchlake.functions.time import utc_date, utc_timestamp
from matchlake.operators.keyed import sum_per_key
from matchlake.sources.matches import read_source_rows

LEAD_BUCKET_WIDTH = 200

# Cube level names by grouping ID. Each set bit marks a column that is aggregated over.
_GROUPING_LEVELS = {0b00: "both", 0b01: "cluster", 0b10: "lobby_type", 0b11: "all"}


def aggregate_per_match(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per match with the minimum of each of ``columns``, computed independently."""
    min_aggs = [F.min(name).alias(name) for name in columns]
    return df.filter(isnotnull("match_id")).groupBy("match_id").agg(*min_aggs)


def side_win_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of match count, Radiant win rate and mean duration by cluster and lobby type."""
    matches = aggregate_per_match(
        read_source_rows(spark, data_dir),
        "cluster",
        "lobby_type",
        "duration",
        "radiant_win",
    )
    metrics = {
        "matches": count("match_id"),
        "decided": count("radiant_win"),
        "radiant_wins": count_if("radiant_win"),
        "radiant_rate": try_divide(count_if("radiant_win"), count("radiant_win")),
        "avg_duration": avg("duration"),
    }
    # An all-null row affects no metric, but guarantees a grand total row when there are no matches.
    placeholder_row = spark.range(1).select()
    return (
        matches.unionByName(placeholder_row, allowMissingColumns=True)
        .cube("cluster", "lobby_type")
        .agg(
            *alias_columns(level=map_lookup(grouping_id(), _GROUPING_LEVELS), **metrics)
        )
        .filter((col("matches") > 0) | (col("level") == "all"))
        .select("level", "cluster", "lobby_type", *metrics)
    )


def leaver_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a side's win rate by the number of leavers on that side and on the enemy side."""
    is_radiant_side = col("side")
    side_rows = explode_rows(
        {"own_leavers": "radiant", "enemy_leavers": "dire", "won": "radiant_win"},
        {"own_leavers": "dire", "enemy_leavers": "radiant", "won": ~col("radiant_win")},
    )
    return (
        read_source_rows(spark, data_dir)
        .filter(isnotnull("match_id"))
        .groupBy(
            "match_id",
            *alias_columns(
                leaver=value_or_null(has_abandoned(), "player_slot"), side=is_radiant()
            )
        )
        .agg(
            *alias_columns(
                least_result=F.min("radiant_win"), greatest_result=F.max("radiant_win")
            )
        )
        .groupBy("match_id")
        .agg(
            F.min("least_result").alias("radiant_win"),
            (F.min("least_result") == F.max("greatest_result")).alias("decided"),
            (F.min(is_radiant_side) != F.max(is_radiant_side)).alias("has_both_sides"),
            count(value_or_null(is_radiant_side, "leaver"))
            .cast("int")
            .alias("radiant"),
            count(value_or_null(~is_radiant_side, "leaver")).cast("int").alias("dire"),
        )
        .filter(col("decided") & col("has_both_sides"))
        .select(side_rows)
        .groupBy("own_leavers", "enemy_leavers")
        .agg(*alias_columns(sides=count("*"), wins=count_if("won")))
        .withColumn("win_rate", col("wins") / col("sides"))
    )


def peak_concurrent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cluster's daily peak of concurrent matches and when it was first reached.

    Start and end events are netted per second, then cumulatively summed within each day. Matches
    carried over from earlier days are a constant offset for the whole day, so they are added to
    the day's peak afterwards.
    """
    start = col("start_time")
    duration = col("duration")
    event_rows = explode_rows(
        {"moment": start, "starts": lit(1), "net": lit(1)},
        {"moment": start + duration, "starts": lit(0), "net": lit(-1)},
    )
    events = (
        aggregate_per_match(
            read_source_rows(spark, data_dir), "cluster", "start_time", "duration"
        )
        .filter(all_not_null("cluster", start) & (duration > 0))
        .select("cluster", event_rows)
    )
    intraday_window = Window.partitionBy("cluster", "start_date").orderBy("moment")
    cluster_window = Window.partitionBy("cluster").orderBy("start_date")
    peak_candidate = value_or_null(
        col("starts") > 0, struct("rise", (-col("moment")).alias("earliness"))
    )
    carryover = F.sum("net").over(cluster_window) - col("net")
    return (
        sum_per_key(events, ["cluster", "moment"])
        .withColumn("start_date", utc_date("moment"))
        .withColumn("rise", F.sum("net").over(intraday_window))
        .groupBy("cluster", "start_date")
        .agg(
            *alias_columns(
                started=F.sum("starts"), net=F.sum("net"), top=F.max(peak_candidate)
            )
        )
        .withColumn("peak", col("top.rise") + carryover)
        .withColumn("peak_at", utc_timestamp(-col("top.earliness")))
        .filter(col("started") > 0)
        .select("cluster", "start_date", "started", "peak", "peak_at")
    )


def gold_lead_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Radiant's win rate by gold-per-minute lead.

    Only matches with exactly ten players, one in each standard slot, are included.
    """
    num_slots = len(STANDARD_SLOTS)
    slot_bitmasks = map_from_arrays(
        lit([*STANDARD_SLOTS]), lit([1 << i for i in range(num_slots)])
    )
    required_cols = ["match_id", "player_slot", "gold_per_min", "radiant_win"]
    gold_lead = sum_if(is_radiant(), "gold_per_min") - sum_if(
        ~is_radiant(), "gold_per_min"
    )
    num_filled_slots = bit_count(bit_or(try_element_at(slot_bitmasks, "player_slot")))
    has_valid_slots = (count("*") == num_slots) & (num_filled_slots == num_slots)
    return (
        read_source_rows(spark, data_dir)
        .select(*required_cols)
        .dropna()
        .distinct()
        .groupBy("match_id")
        .agg(
            *alias_columns(
                is_clean=has_valid_slots,
                radiant_win=unique_value_or_null("radiant_win"),
                lead=gold_lead,
            )
        )
        .filter(col("is_clean") & isnotnull("radiant_win"))
        .groupBy(floor_to("lead", LEAD_BUCKET_WIDTH).alias("lead_from"))
        .agg(*alias_columns(matches=count("*"), radiant_wins=count_if("radiant_win")))
        .withColumn("radiant_rate", col("radiant_wins") / col("matches"))
    )
