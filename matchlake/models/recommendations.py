"""Hero recommendations using implicit-feedback matrix factorisation (Hu, Koren and Volinsky, 2008).

Spark's alternating least squares (ALS) fits latent factors for players and heroes. Training uses
all plays without sampling, and both factor matrices stay distributed.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count_distinct,
    log1p,
    posexplode,
    size,
)

from matchlake.functions.players import is_known_account, has_picked_hero
from matchlake.models.training import training_condition
from matchlake.operators.ordering import with_position
from matchlake.operators.reshape import create_empty_df
from matchlake.operators.sizing import broadcast_if_small
from matchlake.schemas import DOUBLE, INT, LONG, build_struct
from matchlake.sinks.table import store
from matchlake.sources.matches import read_source_rows
from matchlake.workspace import materialize, resolve_output_folder

NUM_RECOMMENDATIONS = 5
RECOMMENDATION_SCHEMA = build_struct(
    account_id=LONG, place=INT, hero_id=LONG, score=DOUBLE
)

ALS_PARAMS = {"rank": 8, "maxIter": 8, "regParam": 0.1, "alpha": 1.0, "seed": 0}

_ACCOUNTS_PER_BLOCK = 100_000


def count_hero_plays(df: DataFrame) -> DataFrame:
    """Count distinct matches per known account and hero, as ``plays``."""
    return (
        df.filter(is_known_account() & has_picked_hero())
        .groupBy("account_id", "hero_id")
        .agg(count_distinct("match_id").alias("plays"))
    )


def recommend(plays: DataFrame) -> DataFrame:
    """Return the top-scoring unplayed heroes for each account in the materialized ``plays``."""
    accounts, account_count = _index_ids(plays, "account_id", "user")
    if not account_count:
        return create_empty_df(plays.sparkSession, RECOMMENDATION_SCHEMA)
    heroes = broadcast_if_small(_index_ids(plays, "hero_id", "item")[0])
    ratings = materialize(plays.join(heroes, "hero_id").join(accounts, "account_id"))
    num_blocks = account_count // _ACCOUNTS_PER_BLOCK + 2
    als = ALS(
        implicitPrefs=True,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        **ALS_PARAMS,
    )
    model = als.fit(ratings.withColumn("rating", log1p("plays")))

    hero_pools = ratings.groupBy("user", "account_id").agg(
        collect_list("item").alias("pool")
    )
    num_candidates = (
        hero_pools.agg(F.max(size("pool"))).first()[0] + NUM_RECOMMENDATIONS
    )
    unplayed = F.filter(
        "recommendations", lambda hero: ~array_contains("pool", hero["item"])
    )
    return (
        model.recommendForAllUsers(num_candidates)
        .join(hero_pools, "user")
        .select("account_id", posexplode(F.slice(unplayed, 1, NUM_RECOMMENDATIONS)))
        .join(heroes, col("col.item") == heroes["item"])
        .selectExpr(
            "account_id", "pos + 1 AS place", "hero_id", "double(col.rating) AS score"
        )
    )


def hero_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit ALS on the training matches and write the top five unplayed heroes for each player."""
    source_df = read_source_rows(spark, data_dir)
    recs = recommend(
        materialize(count_hero_plays(source_df.filter(training_condition(source_df))))
    )
    return store(recs, f"{resolve_output_folder(spark, out_dir)}/recommendations")


def _index_ids(plays: DataFrame, id_col: str, index_col: str) -> tuple[DataFrame, int]:
    """Map distinct ids to the 32-bit indices ALS requires; return the mapping and its size."""
    ids, count = with_position(plays.select(id_col).distinct(), [id_col])
    return ids.select(id_col, col("position").cast(INT).alias(index_col)), count
