"""Streaming counts of finished matches per hour and server cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from matchlake.functions.columns import all_not_null, bigint, alias_columns
from matchlake.functions.time import HOUR, utc_hour, utc_timestamp
from matchlake.schemas import INT, LONG, SOURCE_ROW, TIMESTAMP, build_struct
from matchlake.sinks.base import Batch
from matchlake.sinks.keyed_table import KeyedTable, MergeRule, DeduplicationStore
from matchlake.sinks.parts import partition_by_match, partition_by_week
from matchlake.sinks.table import Table
from matchlake.sources.changes import INSERT, image_columns, op_is, parse_changes
from matchlake.sources.tables import stream_table
from matchlake.streaming.job import MicroBatchJob
from matchlake.workspace import cached

LATE_AFTER_SECONDS = HOUR

_VOLUME_KEY = build_struct(end_hour=TIMESTAMP, cluster=INT)


class HourlyVolume(MicroBatchJob):
    """Aggregates inserts by the hour in which their match ended, without dropping late data.

    Rows arriving over an hour after the match ends are counted separately and stored in ``late``.
    """

    def __init__(self, spark: SparkSession, folder: str | None):
        super().__init__(spark, folder)
        self.counts = KeyedTable(
            spark,
            f"{self.folder}/counts",
            build_struct(_VOLUME_KEY, on_time_rows=LONG, late_rows=LONG, matches=LONG),
            MergeRule(
                _VOLUME_KEY.names, summed=["on_time_rows", "late_rows", "matches"]
            ),
            partition_by_week("end_hour"),
        )
        self.late = Table(
            spark,
            f"{self.folder}/late",
            build_struct(SOURCE_ROW, msg_offset=LONG, msg_time=TIMESTAMP),
        )
        self.counted = DeduplicationStore(
            spark,
            f"{self.folder}/counted",
            build_struct(_VOLUME_KEY, match_id=LONG),
            partition_by_match(spark),
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        end_time = col("start_time") + col("duration")
        is_late = col("msg_time") > utc_timestamp(end_time + LATE_AFTER_SECONDS)
        return (
            parse_changes(messages, "op", "after")
            .filter(op_is(INSERT))
            .selectExpr("msg_offset", "msg_time", *image_columns("after"))
            .filter(all_not_null("match_id", "start_time", "duration"))
            .withColumns({"end_hour": utc_hour(end_time), "is_late": is_late})
        )

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        self.late.append(rows.filter("is_late"), batch)
        row_counts = rows.groupBy(*_VOLUME_KEY.names).agg(
            *alias_columns(
                on_time_rows=count_if(~col("is_late")), late_rows=count_if("is_late")
            ),
            bigint(0).alias("matches"),
        )
        increment_columns = alias_columns(
            on_time_rows=bigint(0), late_rows=bigint(0), matches=bigint(1)
        )
        with cached(self.counted.unseen(rows)) as new_matches:
            match_increments = new_matches.select(
                *_VOLUME_KEY.names, *increment_columns
            )
            self.counts.upsert(row_counts.unionByName(match_increments), batch)
            self.counted.upsert(new_matches, batch, unique=True)

    def result(self) -> DataFrame:
        return self.counts.read()


def live_hourly_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count matches, on-time rows and late rows by match end hour and server cluster."""
    messages = stream_table(spark, data_dir, "change_messages")
    return HourlyVolume(spark, out_dir).catch_up(messages).result()
