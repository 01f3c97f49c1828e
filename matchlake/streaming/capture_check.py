"""Verify that every fetched match appears in the change stream within ten minutes."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull

from matchlake.functions.columns import bigint, alias_columns, value_or_null
from matchlake.functions.time import MICROS_PER_SECOND, epoch_micros, utc_timestamp
from matchlake.operators.temporal import aggregate_forward_window
from matchlake.schemas import FETCH, LONG, TIMESTAMP, build_struct
from matchlake.sinks.base import Batch
from matchlake.sinks.keyed_table import KeyedTable, MergeRule, DeduplicationStore
from matchlake.sinks.parts import partition_by_match
from matchlake.sources.changes import INSERT, op_is, parse_changes
from matchlake.sources.tables import stream_table
from matchlake.streaming.job import MicroBatchJob
from matchlake.workspace import cached

CONFIRM_WITHIN_SECONDS = 600

_MATCH_KEY = "requested_match_id"
_INSERT = build_struct(requested_match_id=LONG, msg_time=TIMESTAMP, msg_offset=LONG)


def union_fetches_and_messages(documents: DataFrame, messages: DataFrame) -> DataFrame:
    """Union the two streams. Rows with a ``fetch_id`` are fetches; the rest are messages."""
    return messages.unionByName(
        documents.select(*FETCH.names), allowMissingColumns=True
    )


class CaptureCheck(MicroBatchJob):
    """Joins the two sides of ``union_fetches_and_messages``, regardless of arrival order.

    Spark's stream-stream outer join would drop rows behind its watermark and pair every fetch of a
    match with every insert. This job stores both sides instead, and each batch recomputes counts
    for the fetches it may affect. A fetch stays in ``unconfirmed`` until an insert confirms it.
    """

    def __init__(self, spark: SparkSession, folder: str | None):
        super().__init__(spark, folder)
        schema = build_struct(
            FETCH, inserts=LONG, first_offset=LONG, first_seen=TIMESTAMP
        )
        # A fetch's insert count never decreases, so the highest count is the latest version.
        latest_rule = MergeRule(
            [_MATCH_KEY, "fetched_at", "fetch_id"], latest_by=["inserts"]
        )
        unconfirmed_rule = replace(latest_rule, visible="inserts = 0")
        partitioning = partition_by_match(spark, _MATCH_KEY)
        self.fetches = KeyedTable(
            spark, f"{self.folder}/fetches", schema, latest_rule, partitioning
        )
        self.unconfirmed = KeyedTable(
            spark, f"{self.folder}/unconfirmed", schema, unconfirmed_rule, partitioning
        )
        self.inserts = DeduplicationStore(
            spark, f"{self.folder}/inserts", _INSERT, partitioning
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return (
            parse_changes(batch_df, "op", "after")
            .withColumn(
                _MATCH_KEY,
                value_or_null(op_is(INSERT), "after.match_id").otherwise(
                    col(_MATCH_KEY)
                ),
            )
            .filter(isnotnull("fetch_id") | isnotnull(_MATCH_KEY))
            .select(*FETCH.names, "msg_time", "msg_offset")
        )

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        match_keys = rows.select(_MATCH_KEY)
        cutoff_time = self._horizon(rows)
        new_inserts = rows.filter(isnull("fetch_id")).select(*_INSERT.names)
        existing_inserts = self.inserts.find(match_keys).filter(
            col("msg_time") >= cutoff_time
        )
        new_fetches = rows.filter(isnotnull("fetch_id")).withColumn(
            "inserts", bigint(0)
        )
        existing_fetches = self.fetches.find(match_keys).filter(
            col("fetched_at") >= cutoff_time
        )
        fetches = new_fetches.unionByName(
            existing_fetches, allowMissingColumns=True
        ).select(*FETCH.names, (col("inserts") == 0).alias("was_waiting"))
        with cached(
            _count_confirmations(fetches, new_inserts.unionByName(existing_inserts))
        ) as counts:
            self.unconfirmed.upsert(counts.filter("was_waiting"), batch, unique=True)
            self.fetches.upsert(counts, batch, unique=True)
        self.inserts.upsert(new_inserts, batch, unique=True)

    def result(self) -> DataFrame:
        return self.fetches.read().drop("fetched_at")

    def _horizon(self, rows: DataFrame) -> Column:
        """Return the cutoff time before which ``rows`` cannot affect any stored record."""
        min_micros = rows.agg(
            epoch_micros(F.min(coalesce("msg_time", "fetched_at")))
        ).first()[0]
        return utc_timestamp(
            bigint((min_micros or 0) // MICROS_PER_SECOND - CONFIRM_WITHIN_SECONDS)
        )


def live_fetch_capture_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """For each fetch, count the inserts for its match in the following ten minutes."""
    documents = stream_table(spark, data_dir, "match_documents")
    messages = stream_table(spark, data_dir, "change_messages")
    return (
        CaptureCheck(spark, out_dir)
        .catch_up(union_fetches_and_messages(documents, messages))
        .result()
    )


def _count_confirmations(fetches: DataFrame, inserts: DataFrame) -> DataFrame:
    events = inserts.select(
        _MATCH_KEY,
        *alias_columns(
            inserts=bigint(1), first_offset="msg_offset", first_seen="msg_time"
        ),
    )
    return aggregate_forward_window(
        fetches.withColumn("micros", epoch_micros("fetched_at")),
        events.withColumn("micros", epoch_micros("first_seen")),
        key=_MATCH_KEY,
        time="micros",
        span=CONFIRM_WITHIN_SECONDS * MICROS_PER_SECOND,
        inserts=F.sum,
        first_offset=F.min,
        first_seen=F.min,
    ).fillna({"inserts": 0})
