"""Ingest the poller's saved responses into the source table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, isnotnull, isnull, lit, when
from pyspark.sql.types import ArrayType

from matchlake.functions.time import MICROS_PER_SECOND, epoch_micros
from matchlake.operators.lookup import null_safe_semi_join, null_safe_anti_join
from matchlake.operators.reshape import conform_to_schema
from matchlake.operators.sizing import broadcast_if_small
from matchlake.operators.temporal import asof_join_forward
from matchlake.schemas import (
    BOOLEAN,
    FETCH,
    INT,
    LONG,
    MATCH,
    PLAYER,
    SOURCE_ROW,
    STRING,
    TIMESTAMP,
    build_struct,
)
from matchlake.sinks.base import Sink
from matchlake.sinks.table import Table, store
from matchlake.sources.documents import has_players, parse_documents, player_rows
from matchlake.sources.listings import parse_listings
from matchlake.sources.tables import read_table
from matchlake.workspace import materialize, resolve_output_folder

POLLED_ROW = build_struct(
    build_struct(poll_id=LONG, fetch_id=LONG, player_index=INT), SOURCE_ROW
)

_RESULT = build_struct(MATCH, error=STRING)
_LEDGER_ROW = build_struct(
    FETCH, build_struct(readable=BOOLEAN), _RESULT, players=ArrayType(PLAYER)
)


def filter_new_fetches(fetches: DataFrame, table: Table) -> DataFrame:
    """Return the ``fetches`` that are not yet in ``table``.

    Fetches are keyed by timestamp and id. The timestamp enables data skipping on ``table`` and
    distinguishes ingested files whose hashed ids collide. Only keys are compared, so response
    bodies are not shuffled unless the new keys are too large to broadcast.
    """
    if not table.version:
        return fetches
    keys = fetches.select("fetched_at", "fetch_id")
    fetched_at = col("fetched_at")
    # Collect the bounds as strings to avoid time zone conversion of timezone-naive timestamps.
    bounds = keys.agg(
        F.min(fetched_at).cast(STRING), F.max(fetched_at).cast(STRING)
    ).first()
    existing = table.read().filter(
        fetched_at.between(*[lit(bound).cast(TIMESTAMP) for bound in bounds])
    )
    new_keys = materialize(null_safe_anti_join(keys, existing.select(*keys.columns)))
    return null_safe_semi_join(fetches, broadcast_if_small(new_keys))


class FetchIngestor:
    """Appends the player rows of each fetch to ``target`` exactly once.

    New fetches are parsed and committed to a ledger in ``folder`` first. The target and the
    rejected documents table are both loaded from the ledger, so a rerun resumes an interrupted
    load without appending duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str, target: Sink | None = None):
        self.target = target or Table(spark, f"{folder}/rows", SOURCE_ROW)
        self.ledger = Table(spark, f"{folder}/ledger", _LEDGER_ROW)
        self.rejected = Table(
            spark, f"{folder}/rejected", build_struct(FETCH, reason=STRING)
        )

    def parse(self, documents: DataFrame) -> DataFrame:
        """Parse ``documents`` into the ledger schema."""
        return parse_documents(documents, _RESULT)

    def append(self, parsed: DataFrame) -> None:
        """Ingest parsed fetches, which must not already be in the ledger."""
        self.ledger.append(parsed)
        self.ledger.feed(self.target, player_rows)
        self.ledger.feed(self.rejected, _get_rejected_documents)

    def load(self, documents: DataFrame) -> None:
        """Ingest new ``documents``, skipping previously ingested ones without parsing them."""
        self.append(self.parse(filter_new_fetches(documents, self.ledger)))


def land_match_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: Sink | None = None,
) -> DataFrame:
    """Flatten match documents into player rows, append them to a source table and return it."""
    ingestor = FetchIngestor(spark, resolve_output_folder(spark, out_dir), target)
    ingestor.load(read_table(spark, data_dir, "match_documents"))
    return ingestor.target.read()


def poll_and_land_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the poller, ingesting the first usable details fetched for each poll's latest match.

    Polls with no match, or no usable details for their match, are written to ``unanswered``.
    """
    folder = resolve_output_folder(spark, out_dir)
    listings = parse_listings(read_table(spark, data_dir, "match_listings"), "match_id")
    latest_match = array_max("matches.match_id").alias("requested_match_id")
    polls = materialize(listings.select("poll_id", "polled_at", latest_match))
    details = materialize(
        parse_requested_details(read_table(spark, data_dir, "match_documents"), polls)
    )
    joined = materialize(_join_first_fetch_after_poll(polls, details))

    reason = when(isnull("requested_match_id"), "no_latest_match").otherwise(
        "no_details"
    )
    unanswered = joined.filter(isnull("fetch_id")).select(
        *polls.columns, reason.alias("reason")
    )
    store(unanswered, f"{folder}/unanswered")
    players = player_rows(
        joined.select("poll_id", "fetch_id").join(details, "fetch_id")
    )
    return store(conform_to_schema(players, POLLED_ROW), f"{folder}/rows")


def parse_requested_details(documents: DataFrame, polls: DataFrame) -> DataFrame:
    """Parse only the documents requested by the materialized ``polls`` and keep the usable ones."""
    requested_ids = broadcast_if_small(polls.select("requested_match_id"))
    return parse_documents(null_safe_semi_join(documents, requested_ids)).filter(
        has_players()
    )


def _join_first_fetch_after_poll(polls: DataFrame, details: DataFrame) -> DataFrame:
    fetched_micros = epoch_micros("fetched_at").alias("micros")
    return asof_join_forward(
        polls.withColumn("micros", epoch_micros("polled_at")),
        details.select("requested_match_id", "fetch_id", fetched_micros),
        key="requested_match_id",
        time="micros",
        block_width=MICROS_PER_SECOND,
    )


def _get_rejected_documents(parsed: DataFrame) -> DataFrame:
    reason = (
        when(~col("readable"), "unreadable")
        .when(isnotnull("error"), "error_response")
        .otherwise("no_players")
    )
    return parsed.filter(~has_players()).select(*FETCH.names, reason.alias("reason"))
