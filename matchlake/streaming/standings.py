"""Streaming hero standings, with retractions for updates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, try_divide

from matchlake.functions.players import player_win
from matchlake.operators.keyed import sum_per_key
from matchlake.schemas import BOOLEAN, LONG, SOURCE_ROW, select_fields, build_struct
from matchlake.sinks.base import Batch
from matchlake.sinks.keyed_table import KeyedTable, MergeRule
from matchlake.sinks.parts import partition_by_match
from matchlake.sinks.table import Table
from matchlake.sources.changes import to_row_events
from matchlake.sources.tables import stream_table
from matchlake.streaming.job import MicroBatchJob
from matchlake.workspace import cached

_SLOT_KEY = ["match_id", "player_slot"]
_VALUE_COLUMNS = ["hero_id", "radiant_win", "gold_per_min"]


class HeroStandings(MicroBatchJob):
    """Tracks the latest row per match and player slot and applies batch deltas to hero totals."""

    def __init__(self, spark: SparkSession, folder: str | None):
        super().__init__(spark, folder)
        self.seats = KeyedTable(
            spark,
            f"{self.folder}/seats",
            build_struct(
                select_fields(SOURCE_ROW, *_SLOT_KEY, *_VALUE_COLUMNS),
                msg_offset=LONG,
                present=BOOLEAN,
            ),
            MergeRule(_SLOT_KEY, latest_by=["msg_offset"], visible="present"),
            partition_by_match(spark),
        )
        self.standings = Table(
            spark,
            f"{self.folder}/standings",
            build_struct(
                hero_id=LONG, picks=LONG, wins=LONG, gold=LONG, gold_rows=LONG
            ),
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return to_row_events(messages, _SLOT_KEY, _VALUE_COLUMNS).drop("msg_time")

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        before = self.seats.find(rows.select(*_SLOT_KEY))
        with cached(self.seats.merge(rows.unionByName(before))) as after:
            deltas = _aggregate_hero_totals(after, sign=1).unionByName(
                _aggregate_hero_totals(before, sign=-1)
            )
            standings = sum_per_key(
                self.standings.read().unionByName(deltas), ["hero_id"]
            )
            self.standings.replace(standings.filter(col("picks") > 0), batch)
            self.seats.upsert(after, batch, unique=True)

    def result(self) -> DataFrame:
        mean_gold = try_divide("gold", "gold_rows").alias("avg_gold_per_min")
        return self.standings.read().select("hero_id", "picks", "wins", mean_gold)


def live_hero_scoreboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute picks, wins and mean gold per minute for each hero after applying all CDC changes."""
    messages = stream_table(spark, data_dir, "change_messages")
    return HeroStandings(spark, out_dir).catch_up(messages).result()


def _aggregate_hero_totals(player_slots: DataFrame, sign: int) -> DataFrame:
    return (
        player_slots.filter(col("present") & isnotnull("hero_id"))
        .withColumn("win", player_win(missing_result_is_dire_win=True))
        .groupBy("hero_id")
        .agg(
            (sign * count("*")).alias("picks"),
            (sign * count_if("win")).alias("wins"),
            (sign * F.sum("gold_per_min")).alias("gold"),
            (sign * count("gold_per_min")).alias("gold_rows"),
        )
    )
