"""Approximate reports from sketches, whose size does not grow with the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
)

from matchlake.functions.columns import explode_rows, alias_columns
from matchlake.functions.items import item_build, has_build, format_id_list
from matchlake.functions.players import is_known_account, has_picked_hero
from matchlake.functions.time import week_start, utc_date
from matchlake.operators.reshape import zip_explode
from matchlake.sinks.table import store
from matchlake.sources.matches import read_source_rows
from matchlake.workspace import resolve_output_folder

# 2^15 registers: at most 32 kB a day, with a standard error of 0.6 percent.
HLL_LOG_REGISTERS = 15

PERCENTS = [10, 25, 50, 75, 90, 99]
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Midpoint between popular builds (at least 1 in 2000 rows) and rare ones (under 1 in 4000).
HEAVY_HITTER_THRESHOLD = (1 / 2000 + 1 / 4000) / 2
# This many counters gives a map size of 2^15, bounding the sketch's error at 3.5 / 2^15 of the
# row count: less than the margin between the threshold and either bound.
BUILD_COUNTERS = 24_000
_SKETCH_MERGE_GROUPS = 256


def build_daily_player_sketches(source_rows: DataFrame) -> DataFrame:
    """Compute a daily row count and HyperLogLog sketch of known accounts."""
    sketch = hll_sketch_agg("account_id", HLL_LOG_REGISTERS)
    return (
        source_rows.filter(is_known_account() & isnotnull("start_time"))
        .groupBy(utc_date("start_time").alias("day"))
        .agg(*alias_columns(player_rows=count("*"), sketch=sketch))
    )


def estimate_active_players(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall active players using only the daily sketches."""
    periods = explode_rows(
        {"grain": lit("day"), "period": "day"},
        {"grain": lit("week"), "period": week_start("day")},
        {"grain": lit("all"), "period": lit(None)},
    )
    return (
        daily_sketches.select("*", periods)
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min("day")).alias("period_start"),
            F.sum("player_rows").alias("player_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("players"),
        )
        .drop("period")
    )


def approx_active_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store one small sketch per day and estimate daily, weekly and overall players from them."""
    sketches = build_daily_player_sketches(read_source_rows(spark, data_dir))
    return estimate_active_players(
        store(sketches, f"{resolve_output_folder(spark, out_dir)}/daily_sketches")
    )


def approx_hero_farm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six percentiles of gold and experience per minute for each hero."""
    probabilities = [percent / 100 for percent in PERCENTS]
    summaries = {
        metric: struct(
            count(metric).alias("n"),
            percentile_approx(metric, probabilities, QUANTILE_ACCURACY).alias("levels"),
        )
        for metric in ("gold_per_min", "xp_per_min")
    }
    hero_metrics = (
        read_source_rows(spark, data_dir)
        .filter(has_picked_hero())
        .groupBy("hero_id")
        .agg(*alias_columns(**summaries))
        .unpivot("hero_id", list(summaries), "metric", "summary")
    )
    quantiles = zip_explode(
        hero_metrics, ["*"], pct=lit(PERCENTS), estimate="summary.levels"
    )
    return quantiles.select("hero_id", "metric", "pct", "summary.n", "estimate")


def approx_popular_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most common final builds, with approximate counts, in one pass.

    Builds have very high cardinality, so exact counts would shuffle nearly every input row.
    Instead, each task builds a frequent-items sketch, and the sketches are merged in two stages.
    """
    max_items_tracked = lit(BUILD_COUNTERS)
    top_k = lit(int(1 / HEAVY_HITTER_THRESHOLD) + 1)
    partial_sketch = call_function(
        "approx_top_k_accumulate", "build", max_items_tracked
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    top_builds = call_function("approx_top_k_estimate", "sketch", top_k)
    merge_group = pmod(spark_partition_id(), _SKETCH_MERGE_GROUPS)
    return (
        read_source_rows(spark, data_dir)
        .filter(has_build())
        .select(
            *alias_columns(build=format_id_list(item_build()), merge_group=merge_group)
        )
        .groupBy("merge_group")
        .agg(*alias_columns(sketch=partial_sketch, total=count("*")))
        .groupBy(lit("all"))
        .agg(*alias_columns(sketch=merged_sketch, total=F.sum("total")))
        .select(inline(top_builds).alias("build", "estimate"), "total")
        .filter(col("estimate") >= col("total") * HEAVY_HITTER_THRESHOLD)
    )
