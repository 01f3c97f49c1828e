"""Incremental ranking of the most picked heroes per sliding window."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit

from matchlake.functions.columns import floor_to
from matchlake.functions.players import has_picked_hero
from matchlake.functions.time import HOUR, utc_timestamp
from matchlake.operators.keyed import top_per_group
from matchlake.schemas import (
    INT,
    LONG,
    SOURCE_ROW,
    TIMESTAMP,
    select_fields,
    build_struct,
)
from matchlake.sinks.base import Batch
from matchlake.sinks.keyed_table import KeyedTable, MergeRule, DeduplicationStore
from matchlake.sinks.parts import partition_by_match, partition_by_week
from matchlake.sources.changes import extract_inserted_rows
from matchlake.sources.tables import stream_table
from matchlake.streaming.job import MicroBatchJob
from matchlake.workspace import cached

WINDOW_HOURS = 6
TOP_HEROES = 5

_PICK = select_fields(SOURCE_ROW, "match_id", "hero_id", "start_time")


class TrendingHeroes(MicroBatchJob):
    """Counts deduplicated picks and re-ranks only the windows affected by each batch."""

    def __init__(self, spark: SparkSession, folder: str | None):
        super().__init__(spark, folder)
        self.picks = DeduplicationStore(
            spark, f"{self.folder}/picks", _PICK, partition_by_match(spark)
        )
        self.counts = KeyedTable(
            spark,
            f"{self.folder}/counts",
            build_struct(window_start=TIMESTAMP, hero_id=LONG, picks=LONG),
            MergeRule(["window_start", "hero_id"], summed=["picks"]),
            partition_by_week("window_start"),
        )
        # A window's total increases monotonically, so the highest total marks the latest ranking.
        self.ranking = KeyedTable(
            spark,
            f"{self.folder}/ranking",
            build_struct(
                window_start=TIMESTAMP,
                place=INT,
                hero_id=LONG,
                picks=LONG,
                window_picks=LONG,
            ),
            MergeRule(["window_start", "place"], latest_by=["window_picks"]),
            partition_by_week("window_start"),
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            extract_inserted_rows(messages, _PICK.names)
            .drop("msg_offset")
            .dropna()
            .filter(has_picked_hero())
        )

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        with cached(self.picks.unseen(rows)) as new_picks, cached(
            _count_per_window(new_picks)
        ) as deltas:
            existing_counts = self.counts.find(deltas.select("window_start"))
            ranking = _rank_heroes(
                self.counts.merge(deltas.unionByName(existing_counts))
            )
            self.ranking.upsert(ranking, batch, unique=True)
            self.counts.upsert(deltas, batch, unique=True)
            self.picks.upsert(new_picks, batch, unique=True)

    def result(self) -> DataFrame:
        return self.ranking.read()


def live_trending_heroes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the five most picked heroes per six-hour window, sliding every hour on the hour."""
    messages = stream_table(spark, data_dir, "change_messages")
    return TrendingHeroes(spark, out_dir).catch_up(messages).result()


def _count_per_window(picks: DataFrame) -> DataFrame:
    """Count picks per window and hero, pre-aggregating so that only hourly counts are exploded."""
    window_start = utc_timestamp(col("hour") - col("hours_in") * HOUR).alias(
        "window_start"
    )
    return (
        picks.groupBy("hero_id", floor_to("start_time", HOUR).alias("hour"))
        .count()
        .withColumn("hours_in", explode(lit(list(range(WINDOW_HOURS)))))
        .groupBy(window_start, "hero_id")
        .agg(F.sum("count").alias("picks"))
    )


def _rank_heroes(counts: DataFrame) -> DataFrame:
    window_picks = F.sum("picks").over(Window.partitionBy("window_start"))
    with_totals = counts.withColumn("window_picks", window_picks)
    return top_per_group(
        with_totals, ["window_start"], [desc("picks"), "hero_id"], TOP_HEROES
    )
