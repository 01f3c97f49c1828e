"""Player reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    try_divide,
)

from matchlake.functions.columns import (
    unique_value_or_null,
    all_not_null,
    explode_rows,
    alias_columns,
    value_or_null,
    quotient,
    sum_if,
)
from matchlake.functions.players import (
    has_abandoned,
    is_known_account,
    has_picked_hero,
    player_win,
)
from matchlake.functions.time import utc_week
from matchlake.operators.lookup import join_aggregates
from matchlake.sources.matches import read_distinct_rows, read_source_rows


def player_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's results, activity span, most played hero and median gold per minute.

    Rows are pre-aggregated by hero and by gold per minute to limit skew. A hot key such as the
    anonymous account then sends only its distinct values to the task that computes its top hero
    and exact median.
    """
    by_hero, value = col("by_hero"), col("value")
    account_window = Window.partitionBy("account_id")
    is_hero = by_hero & (value > 0)
    top_hero_id = F.min(value_or_null(is_hero, struct(-col("n"), value))).value
    midpoint_offset = 2 * col("rates_so_far") - col("rates")
    median_low = F.min(value_or_null(~by_hero & (midpoint_offset >= 0), value))
    median_high = F.min(value_or_null(~by_hero & (midpoint_offset > 0), value))
    return (
        _aggregate_career_stats(read_distinct_rows(spark, data_dir))
        .withColumn(
            "rates_so_far", sum_if(~by_hero, "n").over(account_window.orderBy(value))
        )
        .withColumn("rates", sum_if(~by_hero, "n").over(account_window))
        .groupBy("account_id")
        .agg(
            (~is_known_account()).alias("anonymous"),
            sum_if(by_hero, "n").alias("games"),
            F.sum("decided").alias("decided"),
            F.sum("wins").alias("wins"),
            try_divide(F.sum("wins"), F.sum("decided")).alias("win_rate"),
            F.sum("abandons").alias("abandons"),
            count_if(is_hero).alias("heroes"),
            top_hero_id.alias("top_hero_id"),
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            ((median_low + median_high) / 2).alias("median_gold"),
        )
    )


def player_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each known player's longest winning streak, longest losing streak and current streak."""
    games = (
        read_source_rows(spark, data_dir)
        .withColumn("win", player_win())
        .filter(is_known_account() & all_not_null("match_id", "start_time", "win"))
        .groupBy("account_id", "match_id")
        .agg(
            *alias_columns(
                start_time=F.min("start_time"), win=unique_value_or_null("win")
            )
        )
        .filter(isnotnull("win"))
    )
    return compute_streaks(games)


def compute_streaks(games: DataFrame) -> DataFrame:
    """Compute each account's win and loss streaks, ordering by ``start_time`` and ``match_id``.

    Games are range-partitioned into blocks, so a very active account is spread across tasks. Only
    a block's first and last streaks can cross a partition boundary, so only those are merged.
    """
    win, is_tail = col("win"), col("is_tail")
    boundary_rows = explode_rows(
        {"is_tail": lit(False), "win": "head_win", "length": "head_length"},
        {"is_tail": lit(True), "win": "tail_win", "length": "tail_length"},
    )
    account_window = Window.partitionBy("account_id").orderBy("block", is_tail)
    wins = sum_if(win, "length")
    losses = sum_if(~win, "length")
    return (
        _summarize_blocks(games)
        .select("*", boundary_rows)
        .filter((col("runs") > 1) | ~is_tail)
        .withColumn("turns", is_tail | (win != lag(win).over(account_window)))
        .withColumn("streak", count_if("turns").over(account_window))
        .groupBy("account_id", "streak")
        .agg(
            sum_if(~is_tail, "games").alias("games"),
            greatest(F.max("longest_wins"), wins).alias("longest_wins"),
            greatest(F.max("longest_losses"), losses).alias("longest_losses"),
            (wins - losses).alias("signed_length"),
        )
        .groupBy("account_id")
        .agg(
            F.sum("games").alias("games"),
            F.max("longest_wins").alias("longest_wins"),
            F.max("longest_losses").alias("longest_losses"),
            max_by("signed_length", "streak").alias("current_streak"),
        )
    )


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention of known players, grouped into cohorts by first active week."""
    weeks_later = quotient(datediff("week", "cohort_week"), 7).cast("int")
    # Every member is active in the cohort's first week, so the maximum active count is its size.
    cohort_size = F.max("active").over(Window.partitionBy("cohort_week"))
    return (
        read_source_rows(spark, data_dir)
        .filter(is_known_account() & isnotnull("start_time"))
        .select("account_id", utc_week("start_time").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("account_id")))
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active") / col("cohort_size"))
    )


def player_farm_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each performance's gold-per-minute percentile within its hero and lobby type.

    The percentile is the exact fraction of peers at or below that value. It is computed from counts
    per distinct value and joined back, so a popular hero's rows are never sorted in a single task.
    """
    key_cols = ["hero_id", "lobby_type", "gold_per_min"]
    performances = (
        read_source_rows(spark, data_dir)
        .filter(has_picked_hero())
        .select("match_id", "player_slot", *key_cols)
        .dropna()
        .distinct()
    )
    peer_window = Window.partitionBy("hero_id", "lobby_type")
    percentiles = (
        performances.groupBy(*key_cols)
        .count()
        .withColumn("reached", F.sum("count").over(peer_window.orderBy("gold_per_min")))
        .withColumn("peers", F.sum("count").over(peer_window))
        .select(*key_cols, "peers", (col("reached") / col("peers")).alias("percentile"))
    )
    return join_aggregates(performances, percentiles, key_cols)


def _aggregate_career_stats(df: DataFrame) -> DataFrame:
    """Aggregate each account's rows twice: by hero (``by_hero``, with results) and by gold rate."""
    by_hero = col("by_hero")
    grouping_rows = explode_rows(
        {"by_hero": lit(True), "value": "hero_id"},
        {"by_hero": lit(False), "value": col("gold_per_min").cast("bigint")},
    )
    return (
        df.filter(isnotnull("account_id"))
        .select("*", grouping_rows)
        .filter(by_hero | isnotnull("value"))
        .groupBy("account_id", "by_hero", "value")
        .agg(
            count("*").alias("n"),
            count(value_or_null(by_hero, "win")).alias("decided"),
            count_if(by_hero & col("win")).alias("wins"),
            count_if(by_hero & has_abandoned()).alias("abandons"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
    )


def _summarize_blocks(games: DataFrame) -> DataFrame:
    win = col("win")
    block_window = Window.partitionBy("account_id", "block").orderBy(
        "start_time", "match_id"
    )
    return (
        games.repartitionByRange("account_id", "start_time", "match_id")
        .withColumn("block", spark_partition_id())
        .withColumn("turns", win != lag(win).over(block_window))
        .withColumn("run", count_if("turns").over(block_window))
        .groupBy("account_id", "block", "run", "win")
        .agg(count("*").alias("length"))
        .groupBy("account_id", "block")
        .agg(
            F.sum("length").alias("games"),
            count("*").alias("runs"),
            F.max(value_or_null(win, "length")).alias("longest_wins"),
            F.max(value_or_null(~win, "length")).alias("longest_losses"),
            *alias_columns(
                head_win=min_by(win, "run"), head_length=min_by("length", "run")
            ),
            *alias_columns(
                tail_win=max_by(win, "run"), tail_length=max_by("length", "run")
            ),
        )
    )
