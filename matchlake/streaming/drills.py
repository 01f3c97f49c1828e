"""Simulate crash recovery and restarts by replaying a stored topic in two halves."""

from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from matchlake.functions.columns import bigint, alias_columns
from matchlake.operators.keyed import sum_per_key
from matchlake.schemas import LONG, MESSAGE, STRING, build_struct
from matchlake.sinks.base import Batch
from matchlake.sinks.table import Table
from matchlake.sources.changes import parse_changes
from matchlake.sources.tables import stream_parquet, table_path
from matchlake.sources.topic import (
    START_POSITIONS,
    FileTopic,
    KafkaTopic,
    get_offset_range,
)
from matchlake.streaming.job import MicroBatchJob
from matchlake.streaming.serving import ServingJob
from matchlake.workspace import create_scratch_folder


@dataclass(frozen=True, kw_only=True)
class ReplayedTopic(FileTopic):
    """A stored topic that excludes messages after offset ``cut`` unless ``complete`` is set.

    No data is copied. Each half is a separate source over the same files, and a glob filter hides
    all files from the second source until ``complete`` is set.
    """

    cut: int
    complete: bool

    def present(self, spark: SparkSession) -> DataFrame:
        messages = super().present(spark)
        return (
            messages
            if self.complete
            else messages.filter(col("msg_offset") <= self.cut)
        )

    def arrivals(self, spark: SparkSession) -> DataFrame:
        reader_options = (
            self.options if self.complete else {"pathGlobFilter": "_held_back"}
        )
        in_first_half = col("msg_offset") <= self.cut
        second_half = stream_parquet(spark, self.path, MESSAGE, reader_options).filter(
            ~in_first_half
        )
        return super().arrivals(spark).filter(in_first_half).unionByName(second_half)


class OffsetRecorder(MicroBatchJob):
    """A consumer that records the offset and operation of each message it receives."""

    def __init__(
        self, spark: SparkSession, folder: str | None, start_position: str = "latest"
    ):
        super().__init__(spark, folder)
        self.start_position = start_position
        self.received = Table(
            spark, f"{self.folder}/received", build_struct(msg_offset=LONG, op=STRING)
        )

    def consume(self, topic: FileTopic | KafkaTopic) -> None:
        self.catch_up(topic.stream(self.spark, self.checkpoint, self.start_position))

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            parse_changes(messages, "op")
            .select("msg_offset", "op")
            .fillna({"op": "none"})
        )

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        self.received.append(rows, batch)

    def result(self) -> DataFrame:
        offset_bounds = alias_columns(
            first_offset=F.min("msg_offset"), last_offset=F.max("msg_offset")
        )
        return (
            self.received.read()
            .groupBy(lit(self.start_position).alias("start_position"), "op")
            .agg(count("*").alias("messages"), *offset_bounds)
        )


class _CrashingServingJob(ServingJob):
    """Fails after writing a batch to the tables but before committing it to the checkpoint."""

    crashed = False

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        super().apply(rows, batch)
        self.crashed = True
        raise RuntimeError("rehearsed crash")


def stream_serving_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and resume the serving job, then count rows per match in both serving tables."""
    folder = create_scratch_folder(spark)
    first_half, full_topic = _split_topic_for_replay(spark, data_dir)

    crashing_job = _CrashingServingJob(spark, folder, data_dir)
    try:
        crashing_job.catch_up(first_half.arrivals(spark))
    except StreamingQueryException:
        if not crashing_job.crashed:
            raise
    job = ServingJob(spark, folder, data_dir).catch_up(full_topic.arrivals(spark))

    appended = job.appended.read().select("match_id", bigint(1).alias("appended_rows"))
    keyed = job.keyed.read().select("match_id", bigint(1).alias("keyed_rows"))
    combined = appended.unionByName(keyed, allowMissingColumns=True)
    return sum_per_key(combined, ["match_id"]).fillna(
        0, ["appended_rows", "keyed_rows"]
    )


def stream_start_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare what ``earliest`` and ``latest`` consumers receive across a start and a restart."""
    earliest, latest = (
        OffsetRecorder(spark, None, position) for position in START_POSITIONS
    )
    for topic in _split_topic_for_replay(spark, data_dir):
        earliest.consume(topic)
        latest.consume(topic)
    return earliest.result().unionByName(latest.result())


def _split_topic_for_replay(spark: SparkSession, data_dir: str) -> list[ReplayedTopic]:
    """Return two views of the change topic: up to the midpoint of its offset range, and in full."""
    path = table_path(data_dir, "change_messages")
    offsets = get_offset_range(FileTopic(path).present(spark))
    midpoint = (offsets.start + offsets.stop - 1) // 2
    return [
        ReplayedTopic(path, cut=midpoint, complete=complete)
        for complete in (False, True)
    ]
