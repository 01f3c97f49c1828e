"""Incremental player sessionization that handles out-of-order games."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from matchlake.functions.columns import bigint, alias_columns, quotient
from matchlake.functions.players import is_known_account
from matchlake.functions.time import DAY, HOUR, utc_timestamp
from matchlake.operators.lookup import null_safe_semi_join
from matchlake.operators.temporal import merge_intervals
from matchlake.schemas import LONG, SOURCE_ROW, select_fields, build_struct
from matchlake.sinks.base import Batch
from matchlake.sinks.keyed_table import KeyedTable, MergeRule, DeduplicationStore
from matchlake.sinks.parts import partition_by_match
from matchlake.sources.changes import extract_inserted_rows
from matchlake.sources.tables import stream_table
from matchlake.streaming.job import MicroBatchJob
from matchlake.workspace import cached

SESSION_GAP_SECONDS = 2 * HOUR

_WEEK = 7 * DAY
_GAME = select_fields(SOURCE_ROW, "match_id", "account_id", "start_time")
_SESSION = build_struct(last_start=LONG, first_start=LONG, account_id=LONG)


class PlayerSessions(MicroBatchJob):
    """Merges new games into each account's stored sessions.

    Sessions are keyed by account and interval, and their game counts are summed. An extended or
    merged session is retracted by writing its negated count; rows that sum to zero are removed.
    """

    def __init__(self, spark: SparkSession, folder: str | None):
        super().__init__(spark, folder)
        self.games = DeduplicationStore(
            spark, f"{self.folder}/games", _GAME, partition_by_match(spark)
        )
        self.sessions = KeyedTable(
            spark,
            f"{self.folder}/sessions",
            build_struct(_SESSION, games=LONG),
            MergeRule(_SESSION.names, summed=["games"]),
            {
                f"{bound}_week": f"{bound}_start DIV {_WEEK}"
                for bound in ("first", "last")
            },
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            extract_inserted_rows(messages, _GAME.names)
            .drop("msg_offset")
            .dropna()
            .filter(is_known_account())
        )

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        interval_columns = alias_columns(
            first_start="start_time", last_start="start_time", games=bigint(1)
        )
        with cached(self.games.unseen(rows)) as new_games:
            existing_sessions = self._sessions_within_reach(new_games)
            intervals = new_games.select("account_id", *interval_columns).unionByName(
                existing_sessions
            )
            merged_sessions = merge_intervals(
                intervals,
                ["account_id"],
                "first_start",
                "last_start",
                "games",
                SESSION_GAP_SECONDS,
            )
            retractions = existing_sessions.withColumn("games", -col("games"))
            self.sessions.upsert(merged_sessions.unionByName(retractions), batch)
            self.games.upsert(new_games, batch, unique=True)

    def result(self) -> DataFrame:
        return self.sessions.read().select(
            "account_id",
            utc_timestamp("first_start").alias("first_start"),
            utc_timestamp("last_start").alias("last_start"),
            "games",
        )

    def _sessions_within_reach(self, games: DataFrame) -> DataFrame:
        """Return stored sessions of the same accounts that ``games`` could merge into."""
        if not self.sessions.version:
            return self.sessions.read()
        bounds = [col("start_time") + sign * SESSION_GAP_SECONDS for sign in (-1, 1)]
        weeks_df = games.select(
            explode(array(*[quotient(bound, _WEEK) for bound in bounds]))
        )
        weeks = [week for (week,) in weeks_df.distinct().collect()]
        candidates = self.sessions.read_parts(
            lambda first, last: any(first <= w <= last for w in weeks)
        )
        return null_safe_semi_join(candidates, games.select("account_id"))


def live_player_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each known player's games, with a maximum two-hour gap between start times."""
    messages = stream_table(spark, data_dir, "change_messages")
    return PlayerSessions(spark, out_dir).catch_up(messages).result()
