"""Social reports: teammate groups and hero pool similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, size

from matchlake.functions.columns import alias_columns
from matchlake.functions.players import is_known_account, is_radiant, has_picked_hero
from matchlake.operators.components import connected_components
from matchlake.operators.lookup import join_aggregates
from matchlake.operators.neighbours import find_nearest_sets
from matchlake.operators.overlap import build_cooccurrence_graph
from matchlake.sources.matches import read_source_rows

MIN_SHARED_MATCHES = 3
MIN_POOL_SIZE = 10
NUM_NEIGHBOURS = 3


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of known players, linking teammates in at least three matches."""
    participants = (
        read_source_rows(spark, data_dir)
        .filter(is_known_account())
        .select(
            *alias_columns(group="match_id", part=is_radiant(), member="account_id")
        )
        .dropna()
    )
    teammate_graph = build_cooccurrence_graph(participants, MIN_SHARED_MATCHES)
    components = connected_components(teammate_graph.links).toDF(
        "account_id", "group_id"
    )
    degrees = teammate_graph.counts.toDF("account_id", "links")
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_aggregates(
        components.join(degrees, "account_id"), group_sizes, ["group_id"]
    ).select("account_id", "group_id", "group_size", "links")


def similar_hero_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three nearest neighbours by hero pool for each known player with at least ten heroes."""
    hero_pools = (
        read_source_rows(spark, data_dir)
        .filter(is_known_account() & has_picked_hero())
        .groupBy(col("account_id").alias("id"))
        .agg(collect_set("hero_id").alias("members"))
        .filter(size("members") >= MIN_POOL_SIZE)
    )
    return find_nearest_sets(hero_pools, NUM_NEIGHBOURS).toDF(
        "account_id", "place", "neighbour_id", "similarity"
    )
