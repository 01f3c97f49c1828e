"""Hero and player ratings adjusted for opponent strength."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    count,
    isnotnull,
    lag,
    lead,
    when,
    zeroifnull,
)

from matchlake.files import Folder
from matchlake.functions.columns import (
    unique_value_or_null,
    alias_columns,
    value_or_null,
)
from matchlake.functions.players import is_known_account, is_radiant
from matchlake.functions.time import utc_week
from matchlake.operators.lookup import join_aggregates
from matchlake.operators.paired_comparison import strengths
from matchlake.operators.reshape import create_empty_df
from matchlake.reports.heroes import hero_matchups
from matchlake.schemas import DATE, DOUBLE, LONG, build_struct
from matchlake.sources.matches import read_source_rows
from matchlake.workspace import materialize, create_scratch_folder

# Elo parameters: the initial rating, the maximum change per match, and the rating difference at
# which a side is expected to win ten times as often as it loses.
INITIAL_RATING = 1500
K_FACTOR = 32
ELO_SCALE = 400

# ``edge`` is the offset from the initial rating, so a new player needs no row.
_STANDING = build_struct(account_id=LONG, week_start=DATE, matches=LONG, edge=DOUBLE)
_NO_NEXT_STAGE = -1


def hero_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate heroes by their matchup results, adjusted for opponent strength."""
    matchups = hero_matchups(spark, data_dir)
    pairwise_results = matchups.select(
        *alias_columns(id="hero_id", opponent="enemy_id"), "wins", "losses"
    )
    return strengths(pairwise_results).withColumnRenamed("id", "hero_id")


def player_weekly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute known players' weekly Elo ratings, starting each week from their previous ratings.

    A week depends only on earlier weeks that share a player; all weeks whose dependencies are met
    run together as one stage. A stage writes only its own players' standings, partitioned by the
    next stage that needs them, so each is written once and read once however long the player is
    inactive.
    """
    participants = materialize(
        _get_rated_participants(read_source_rows(spark, data_dir))
    )
    participants, num_stages = _assign_stages(participants)
    standings_dir = Folder(spark, create_scratch_folder(spark))
    for stage in range(num_stages):
        partition_dir = f"next_stage={stage}"
        prior_standings = create_empty_df(spark, _STANDING)
        if standings_dir.contains(partition_dir):
            prior_standings = spark.read.schema(_STANDING).parquet(
                f"{standings_dir.path}/{partition_dir}"
            )
        updated_standings = _update_standings(
            prior_standings, participants.filter(col("stage") == stage)
        )
        updated_standings.write.partitionBy("next_stage").parquet(
            standings_dir.path, mode="append"
        )
    all_standings = spark.read.schema(_STANDING).parquet(standings_dir.path)
    rating = (INITIAL_RATING + col("edge")).alias("rating")
    return all_standings.select("account_id", "week_start", "matches", rating)


def _get_rated_participants(df: DataFrame) -> DataFrame:
    """Return results for known accounts on exactly one side of a decided match with a start time."""
    df = df.filter(isnotnull("match_id"))
    matches = (
        df.groupBy("match_id")
        .agg(
            *alias_columns(
                radiant_win=unique_value_or_null("radiant_win"),
                week_start=utc_week(F.min("start_time")),
            )
        )
        .dropna()
    )
    participants = (
        df.filter(is_known_account())
        .groupBy("match_id", "account_id")
        .agg(unique_value_or_null(is_radiant()).alias("on_radiant"))
        .dropna()
    )
    won = (col("on_radiant") == col("radiant_win")).alias("won")
    return join_aggregates(participants, matches, ["match_id"]).select(
        "match_id", "account_id", won, "week_start"
    )


def _assign_stages(participants: DataFrame) -> tuple[DataFrame, int]:
    """Return ``participants`` with ``stage`` and each account's ``next_stage``, and the stage count.

    Only one row per week is collected to the driver and broadcast.
    """
    account_window = Window.partitionBy("account_id").orderBy("week_start")
    account_weeks = participants.select("account_id", "week_start").distinct()
    dependencies = account_weeks.withColumn(
        "last_week", lag("week_start").over(account_window)
    )
    dependencies = dependencies.groupBy("week_start").agg(collect_set("last_week"))
    stage_by_week = {}
    for week, upstream_weeks in sorted(dependencies.collect()):
        stage_by_week[week] = max(
            (stage_by_week[upstream] + 1 for upstream in upstream_weeks), default=0
        )
    schedule = participants.sparkSession.createDataFrame(
        stage_by_week.items(), "week_start DATE, stage INT"
    )
    account_stages = account_weeks.join(broadcast(schedule), "week_start")
    account_stages = account_stages.withColumn(
        "next_stage", lead("stage", default=_NO_NEXT_STAGE).over(account_window)
    )
    participant_stages = join_aggregates(
        participants, account_stages, ["account_id", "week_start"]
    )
    return materialize(participant_stages, partition_by=["stage"]), len(
        set(stage_by_week.values())
    )


def _update_standings(standings: DataFrame, participants: DataFrame) -> DataFrame:
    """Return updated standings for ``participants``, which must have only one week per account."""
    won, rating_delta = col("won"), col("stake")
    rated_participants = join_aggregates(
        participants, standings.select("account_id", "edge"), ["account_id"], "left"
    )
    rating_offset = zeroifnull("edge")
    winner_avg, loser_avg = (
        zeroifnull(avg(value_or_null(side, rating_offset))) for side in (won, ~won)
    )
    match_deltas = rated_participants.groupBy("match_id").agg(
        (K_FACTOR / (1 + F.pow(10, (winner_avg - loser_avg) / ELO_SCALE))).alias(
            "stake"
        )
    )
    weekly_delta = F.sum(when(won, rating_delta).otherwise(-rating_delta))
    return (
        join_aggregates(rated_participants, match_deltas, ["match_id"])
        .groupBy("account_id", "week_start", "next_stage")
        .agg(
            *alias_columns(matches=count("*"), edge=F.min(rating_offset) + weekly_delta)
        )
        .hint("rebalance", "next_stage")
    )
