"""Reassemble each match from its ten separately delivered player rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, isnotnull
from pyspark.sql.types import ArrayType

from matchlake.functions.columns import alias_columns, value_or_null
from matchlake.functions.players import (
    DIRE_SLOTS,
    RADIANT_SLOTS,
    STANDARD_SLOTS,
    in_standard_slot,
)
from matchlake.operators.lookup import null_safe_anti_join
from matchlake.schemas import INT, LONG, build_struct
from matchlake.sinks.base import Batch
from matchlake.sinks.keyed_table import KeyedTable, MergeRule
from matchlake.sinks.parts import partition_by_match
from matchlake.sinks.table import Table
from matchlake.sources.changes import extract_inserted_rows
from matchlake.sources.tables import stream_table
from matchlake.streaming.job import MicroBatchJob

COMPLETED_MATCH = build_struct(
    match_id=LONG,
    radiant_heroes=ArrayType(LONG),
    dire_heroes=ArrayType(LONG),
    first_offset=LONG,
    completed_offset=LONG,
)


class MatchAssembly(MicroBatchJob):
    """Keeps the first row per player slot and emits a match to ``completed`` once it has all ten."""

    def __init__(self, spark: SparkSession, folder: str | None):
        super().__init__(spark, folder)
        self.seats = KeyedTable(
            spark,
            f"{self.folder}/seats",
            build_struct(match_id=LONG, player_slot=INT, hero_id=LONG, msg_offset=LONG),
            MergeRule(["match_id", "player_slot"], earliest_by=["msg_offset"]),
            partition_by_match(spark),
        )
        self.completed = Table(spark, f"{self.folder}/completed", COMPLETED_MATCH)

    def prepare(self, messages: DataFrame) -> DataFrame:
        slot_rows = extract_inserted_rows(
            messages, ["match_id", "player_slot", "hero_id"]
        )
        return slot_rows.filter(isnotnull("match_id") & in_standard_slot())

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        existing_slots = self.seats.find(rows.select("match_id"))
        merged_slots = self.seats.merge(rows.unionByName(existing_slots))
        emitted_ids = (
            _assemble_matches(existing_slots).filter("complete").select("match_id")
        )
        self.completed.append(
            null_safe_anti_join(
                _assemble_matches(merged_slots).filter("complete"), emitted_ids
            ),
            batch,
        )
        self.seats.upsert(rows, batch)

    def incomplete(self) -> DataFrame:
        """Return the matches that are still missing player rows."""
        return self.result().filter(~col("complete"))

    def result(self) -> DataFrame:
        return _assemble_matches(self.seats.read())


def live_match_assembly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assemble matches from inserted rows and return their line-ups, including incomplete ones."""
    messages = stream_table(spark, data_dir, "change_messages")
    return MatchAssembly(spark, out_dir).catch_up(messages).result()


def _assemble_matches(slot_rows: DataFrame) -> DataFrame:
    is_complete = count("*") == len(STANDARD_SLOTS)
    return slot_rows.groupBy("match_id").agg(
        *alias_columns(slots=count("*").cast("int"), complete=is_complete),
        *alias_columns(
            radiant_heroes=_collect_team_heroes(RADIANT_SLOTS),
            dire_heroes=_collect_team_heroes(DIRE_SLOTS),
        ),
        F.min("msg_offset").alias("first_offset"),
        value_or_null(is_complete, F.max("msg_offset")).alias("completed_offset"),
    )


def _collect_team_heroes(slots: tuple[int, ...]) -> Column:
    heroes = [
        F.max(value_or_null(col("player_slot") == slot, "hero_id")) for slot in slots
    ]
    return array_compact(array(*heroes))
