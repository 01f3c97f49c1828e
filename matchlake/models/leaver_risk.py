"""Empirical Bayes estimate of the probability that a player abandons a future match.

True abandonment rates are assumed to follow a beta prior fitted to all players' histories. A
player's risk is their observed rate shrunk towards the prior mean, with more shrinkage for players
with fewer matches.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    try_divide,
)

from matchlake.files import Folder
from matchlake.functions.columns import alias_columns, value_or_null
from matchlake.functions.players import has_abandoned, is_known_account
from matchlake.models.training import ModelRun, area_under_roc, training_condition
from matchlake.schemas import LONG, build_struct
from matchlake.sources.matches import read_source_rows

_ACCOUNT_STATS_SCHEMA = build_struct(account_id=LONG, games=LONG, abandons=LONG)
_PRIOR_FILE = "prior.json"
_PRIOR_GAMES_RANGE = (1.0, 1000.0)


@dataclass(frozen=True)
class Prior:
    """A beta prior with mean abandonment ``rate`` and an effective sample size of ``games``."""

    rate: float
    games: float


def train(examples: DataFrame, path: str) -> None:
    """Save per-account game and abandon counts, and the prior fitted to them, under ``path``."""
    spark = examples.sparkSession
    account_stats = examples.groupBy("account_id").agg(
        *alias_columns(games=count("*"), abandons=count_if("abandoned"))
    )
    account_stats.write.parquet(f"{path}/records")
    Folder(spark, path).create(_PRIOR_FILE, asdict(_fit_prior(_records(spark, path))))


def with_risk(players: DataFrame, path: str) -> DataFrame:
    """Add the ``risk`` of each ``account_id`` to ``players`` using the model saved at ``path``."""
    spark = players.sparkSession
    prior = Prior(**Folder(spark, path).read(_PRIOR_FILE))
    risk = (col("abandons") + prior.rate * prior.games) / (col("games") + prior.games)
    account_risks = _records(spark, path).select("account_id", risk.alias("risk"))
    return players.join(account_risks, "account_id", "left").fillna(
        {"risk": prior.rate}
    )


def leaver_risk_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on known accounts' histories and predict their abandonment risk in holdout matches."""
    source_df = read_source_rows(spark, data_dir)
    is_training = training_condition(source_df)
    examples = (
        source_df.filter(is_known_account() & isnotnull("leaver_status"))
        .groupBy("account_id", "match_id")
        .agg(bool_or(has_abandoned()).alias("abandoned"))
    )
    run = ModelRun(spark, out_dir)
    train(examples.filter(is_training), run.model_path)
    scored = with_risk(examples.filter(~is_training), run.model_path)
    run.report(area_under_roc=area_under_roc(scored, "abandoned", "risk"))
    return scored


def _records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_ACCOUNT_STATS_SCHEMA).parquet(f"{path}/records")


def _fit_prior(account_stats: DataFrame) -> Prior:
    """Fit the prior by the method of moments, weighting players equally regardless of activity."""
    games = col("games")
    abandons = col("abandons")
    player_rate = abandons / games
    has_multiple_games = games > 1
    moments = account_stats.agg(
        (coalesce(F.sum(player_rate), lit(0)) + 0.5) / (count("*") + 1),
        avg(value_or_null(has_multiple_games, player_rate)),
        avg(
            value_or_null(
                has_multiple_games, player_rate * try_divide(abandons - 1, games - 1)
            )
        ),
    )
    rate, mean, second_moment = (moment or 0.0 for moment in moments.first())
    min_games, max_games = _PRIOR_GAMES_RANGE
    variance = second_moment - mean**2
    games = mean * (1 - mean) / variance - 1 if variance > 0 else max_games
    return Prior(rate, min(max(games, min_games), max_games))
