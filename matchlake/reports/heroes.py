"""Hero reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    rank,
    size,
    sort_array,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from matchlake.functions.columns import (
    all_not_null,
    bigint,
    explode_rows,
    alias_columns,
    value_or_null,
    quotient,
)
from matchlake.functions.items import format_id_list
from matchlake.functions.players import has_picked_hero, win_aggregates
from matchlake.functions.time import utc_date
from matchlake.operators.keyed import sum_per_key, top_per_group
from matchlake.schemas import INT, LONG, MATCH, select_fields, build_struct
from matchlake.sources.dictionaries import read_hero_names, resolve_hero_names
from matchlake.sources.documents import (
    get_latest_per_match,
    parse_documents,
    player_rows,
)
from matchlake.sources.matches import (
    get_decided_match_teams,
    read_distinct_rows,
    read_source_rows,
)
from matchlake.sources.tables import read_table
from matchlake.workspace import materialize

BUCKET_MINUTES = 10
LAST_BUCKET_MINUTE = 60
OPENING_LENGTH = 4
TOP_OPENINGS = 3


def hero_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's pick share, win rate and average gold and experience per minute."""
    avg_aggs = {
        "avg_gold_per_min": avg("gold_per_min"),
        "avg_xp_per_min": avg("xp_per_min"),
    }
    hero_stats = materialize(
        read_distinct_rows(spark, data_dir)
        .filter(isnotnull("hero_id"))
        .groupBy("hero_id")
        .agg(*alias_columns(picks=count("*"), **win_aggregates(), **avg_aggs))
    )
    rate_cols = alias_columns(
        win_rate=try_divide("wins", "decided"),
        pick_share=col("picks") / hero_stats.agg(F.sum("picks")).scalar(),
    )
    return resolve_hero_names(hero_stats, read_hero_names(spark, data_dir)).select(
        "hero_id", "hero", "picks", "decided", "wins", *rate_cols, *avg_aggs
    )


def hero_win_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's win rate per ten-minute match duration bucket and overall."""
    duration_bucket = quotient("duration", BUCKET_MINUTES * 60) * BUCKET_MINUTES
    hero_window = Window.partitionBy("hero_id")
    return (
        read_distinct_rows(spark, data_dir)
        .filter(has_picked_hero() & isnotnull("win") & (col("duration") >= 0))
        .groupBy(
            "hero_id",
            least(duration_bucket, lit(LAST_BUCKET_MINUTE))
            .cast("int")
            .alias("from_minute"),
        )
        .agg(*alias_columns(games=count("*"), wins=count_if("win")))
        .withColumn("win_rate", col("wins") / col("games"))
        .withColumn(
            "hero_win_rate",
            F.sum("wins").over(hero_window) / F.sum("games").over(hero_window),
        )
    )


def hero_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's daily pick rank, rolling 7-day picks and win rate, and prior 7-day picks."""
    rank_window = Window.partitionBy("start_date").orderBy(desc("picks"))
    hero_window = Window.partitionBy("hero_id").orderBy("day_number")
    week_window = hero_window.rangeBetween(-6, 0)
    prior_week_window = hero_window.rangeBetween(-13, -7)
    win_rate = try_divide(
        F.sum("wins").over(week_window), F.sum("decided").over(week_window)
    )
    return (
        read_distinct_rows(spark, data_dir)
        .filter(has_picked_hero() & isnotnull("start_time"))
        .groupBy("hero_id", utc_date("start_time").alias("start_date"))
        .agg(*alias_columns(picks=count("*"), **win_aggregates()))
        .withColumn("day_number", unix_date("start_date"))
        .select(
            "hero_id",
            "start_date",
            "picks",
            rank().over(rank_window).alias("day_rank"),
            F.sum("picks").over(week_window).alias("picks_7d"),
            coalesce(F.sum("picks").over(prior_week_window), lit(0)).alias(
                "picks_prior_7d"
            ),
            win_rate.alias("win_rate_7d"),
        )
    )


def hero_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the counter-pick matrix: each hero's wins and losses against each opposing hero."""
    radiant_won = col("radiant_win")
    radiant = col("radiant")
    dire = col("dire")
    winner_loser_counts = (
        get_decided_match_teams(read_source_rows(spark, data_dir))
        .withColumn("winner", explode(when(radiant_won, radiant).otherwise(dire)))
        .withColumn("loser", explode(when(radiant_won, dire).otherwise(radiant)))
        .filter(col("winner") != col("loser"))
        .groupBy("winner", "loser")
        .count()
    )
    symmetric_rows = explode_rows(
        {
            "hero_id": "winner",
            "enemy_id": "loser",
            "wins": "count",
            "losses": bigint(0),
        },
        {
            "hero_id": "loser",
            "enemy_id": "winner",
            "wins": bigint(0),
            "losses": "count",
        },
    )
    matchups = sum_per_key(
        winner_loser_counts.select(symmetric_rows), ["hero_id", "enemy_id"]
    )
    return matchups.withColumn("win_rate", col("wins") / (col("wins") + col("losses")))


def hero_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each allied hero pair's win rate with the mean of their individual win rates.

    A self-pair counts every team the hero played on, so one aggregation yields both the pair and
    the individual rates.
    """
    hero_a, hero_b = col("hero_a"), col("hero_b")
    team_rows = explode_rows(
        {"team": "radiant", "won": "radiant_win"},
        {"team": "dire", "won": ~col("radiant_win")},
    )
    individual_rate = F.max(value_or_null(hero_a == hero_b, "win_rate"))
    rate_a, rate_b = (
        individual_rate.over(Window.partitionBy(hero)) for hero in (hero_a, hero_b)
    )
    return (
        get_decided_match_teams(read_source_rows(spark, data_dir))
        .select(team_rows)
        .withColumn("hero_a", explode("team"))
        .withColumn("hero_b", explode("team"))
        .filter(hero_a <= hero_b)
        .groupBy(hero_a, hero_b)
        .agg(*alias_columns(games=count("*"), wins=count_if("won")))
        .withColumn("win_rate", col("wins") / col("games"))
        .withColumn("expected_rate", (rate_a + rate_b) / 2)
        .filter(hero_a < hero_b)
    )


def hero_combat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each hero's kills, deaths, assists and damage (only available in match documents)."""
    player_schema = build_struct(
        hero_id=LONG, kills=INT, deaths=INT, assists=INT, hero_damage=INT
    )
    kills = F.sum("kills")
    deaths = F.sum("deaths")
    assists = F.sum("assists")
    has_damage_rate = isnotnull("hero_damage") & (col("duration") > 0)
    damage = F.sum(value_or_null(has_damage_rate, "hero_damage"))
    seconds = F.sum(value_or_null(has_damage_rate, "duration"))
    return (
        _read_latest_picks(spark, data_dir, player_schema)
        .filter(all_not_null("kills", "deaths", "assists"))
        .groupBy("hero_id")
        .agg(
            *alias_columns(
                games=count("*"), kills=kills, deaths=deaths, assists=assists
            ),
            ((kills + assists) / when(deaths != 0, deaths).otherwise(1)).alias("kda"),
            (60 * damage / seconds).alias("damage_per_min"),
        )
    )


def hero_skill_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hero's three most common openings (the first four ability upgrades, in order)."""
    player_schema = build_struct(
        hero_id=LONG, ability_upgrades=ArrayType(build_struct(level=INT, ability=INT))
    )
    valid_upgrades = F.filter(
        "ability_upgrades", lambda upgrade: all_not_null(upgrade.level, upgrade.ability)
    )
    opening_counts = (
        _read_latest_picks(spark, data_dir, player_schema)
        .withColumn(
            "first", F.slice(sort_array(valid_upgrades).ability, 1, OPENING_LENGTH)
        )
        .filter(size("first") == OPENING_LENGTH)
        .groupBy("hero_id", format_id_list("first").alias("opening"))
        .agg(count("*").alias("games"))
    )
    hero_totals = opening_counts.groupBy("hero_id").agg(
        F.sum("games").alias("hero_games")
    )
    return (
        top_per_group(
            opening_counts, ["hero_id"], [desc("games"), "opening"], TOP_OPENINGS
        )
        .join(hero_totals, "hero_id")
        .withColumn("share", col("games") / col("hero_games"))
        .select("hero_id", "place", "opening", "games", "share")
    )


def _read_latest_picks(
    spark: SparkSession, data_dir: str, player_schema: StructType
) -> DataFrame:
    """Read the players who picked a hero from each match's latest document."""
    documents = read_table(spark, data_dir, "match_documents")
    parsed = parse_documents(
        documents, select_fields(MATCH, "match_id", "duration"), player_schema
    )
    return player_rows(get_latest_per_match(parsed)).filter(has_picked_hero())
