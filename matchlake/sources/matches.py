"""Views of the source table shared by several reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, isnotnull

from matchlake.functions.columns import unique_value_or_null, value_or_null
from matchlake.functions.players import is_radiant, has_picked_hero, player_win
from matchlake.operators.keyed import count_duplicates
from matchlake.sources.tables import read_table


def read_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source table as exported, including duplicates."""
    return read_table(spark, data_dir, "match_data")


def read_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source table, drop exact duplicates and add a ``win`` column."""
    return (
        count_duplicates(read_source_rows(spark, data_dir))
        .drop("copies")
        .withColumn("win", player_win())
    )


def get_decided_match_teams(rows: DataFrame) -> DataFrame:
    """Return one row per match with a consistent ``radiant_win``, with each team's hero ids.

    The ``radiant`` and ``dire`` sets are bounded by the number of heroes, however many rows a match
    has, and are partially aggregated in each task before the shuffle.
    """
    return (
        rows.filter(isnotnull("match_id"))
        .groupBy("match_id")
        .agg(
            unique_value_or_null("radiant_win").alias("radiant_win"),
            collect_set(
                value_or_null(has_picked_hero() & is_radiant(), "hero_id")
            ).alias("radiant"),
            collect_set(
                value_or_null(has_picked_hero() & ~is_radiant(), "hero_id")
            ).alias("dire"),
        )
        .filter(isnotnull("radiant_win"))
    )
