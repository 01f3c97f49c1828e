"""A durable, typed archive of the change topic, which only retains messages for days."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from matchlake.functions.columns import alias_columns
from matchlake.functions.time import utc_timestamp_of_millis
from matchlake.schemas import (
    BOOLEAN,
    DATE,
    INT,
    LONG,
    SOURCE_ROW,
    STRING,
    TIMESTAMP,
    build_struct,
)
from matchlake.sources.changes import (
    LOG_POSITION,
    ROW_CHANGE_OPS,
    op_is,
    parse_changes,
    detect_schema_block,
)
from matchlake.sources.tables import read_table, stream_table
from matchlake.streaming.job import StreamJob

CHANGE_RECORD = build_struct(
    msg_offset=LONG,
    op=STRING,
    committed_at=TIMESTAMP,
    sent_at=TIMESTAMP,
    log_file=STRING,
    log_pos=LONG,
    log_row=INT,
    is_snapshot=BOOLEAN,
    has_before=BOOLEAN,
    has_after=BOOLEAN,
    match_id=LONG,
    player_slot=INT,
    before=SOURCE_ROW,
    after=SOURCE_ROW,
    msg_time=TIMESTAMP,
)


def to_change_records(
    messages: DataFrame, schema_block: bytes | None = None
) -> DataFrame:
    """Parse insert, snapshot read, update and delete messages into typed change records."""
    image = coalesce("after", "before")
    return (
        parse_changes(messages, schema_block=schema_block)
        .filter(op_is(*ROW_CHANGE_OPS))
        .select(
            "msg_offset",
            "op",
            utc_timestamp_of_millis("committed_ms").alias("committed_at"),
            utc_timestamp_of_millis("sent_ms").alias("sent_at"),
            *LOG_POSITION,
            col("snapshot").isin("true", "last").eqNullSafe(True).alias("is_snapshot"),
            *alias_columns(
                has_before=isnotnull("before"), has_after=isnotnull("after")
            ),
            *alias_columns(match_id=image.match_id, player_slot=image.player_slot),
            *alias_columns(
                before=_as_source_row("before"), after=_as_source_row("after")
            ),
            "msg_time",
        )
    )


class ArchiveJob(StreamJob):
    """Appends change records to an archive partitioned by arrival date, without a shuffle.

    Spark's file sink provides exactly-once writes, and the archive can itself be read as a stream.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None, schema_block: bytes | None = None
    ):
        super().__init__(spark, folder)
        self._schema_block = schema_block
        self.path = f"{self.folder}/archive"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            to_change_records(stream, self._schema_block)
            .withColumn("msg_date", col("msg_time").cast("date"))
            .writeStream.format("parquet")
            .partitionBy("msg_date")
            .option("path", self.path)
        )

    def records(self) -> DataFrame:
        """Read the full archive, including the before and after row images."""
        return self.spark.read.schema(
            build_struct(CHANGE_RECORD, msg_date=DATE)
        ).parquet(self.path)

    def result(self) -> DataFrame:
        return self.records().drop("before", "after", "msg_time", "msg_date")


def change_log_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the change topic and return each change's timestamps, log position and row key."""
    messages = stream_table(spark, data_dir, "change_messages")
    schema_block = detect_schema_block(read_table(spark, data_dir, "change_messages"))
    return ArchiveJob(spark, out_dir, schema_block).catch_up(messages).result()


def _as_source_row(image_col: str) -> Column:
    return col(image_col).withField("radiant_win", col(image_col).radiant_win == 1)
