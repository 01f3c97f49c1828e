"""Stream the change topic as ``msg_offset``, ``msg_time`` and ``msg_value`` columns.

``start`` sets a new consumer's starting position: ``latest`` skips existing messages and
``earliest`` includes them. An existing checkpoint takes precedence over ``start``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft, unix_millis

from matchlake.files import Folder
from matchlake.functions.time import utc_timestamp_of_millis
from matchlake.schemas import MESSAGE
from matchlake.sources.tables import stream_parquet

START_POSITIONS = ("earliest", "latest")

# Cap the batch size when consuming a broker backlog to limit reprocessing after a restart.
MESSAGES_PER_BATCH = 100_000_000

_START_POSITION_FILE = "start_position.json"
_PARTITION_BITS = 12


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(
        self, spark: SparkSession, checkpoint: str, start: str = "latest"
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.reader_options(start))
        return kafka_records_to_messages(reader.load())

    def reader_options(self, start: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": _validate_start_position(start),
            "maxOffsetsPerTrigger": str(MESSAGES_PER_BATCH),
            **self.options,
        }


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by Parquet files, where new messages arrive as new files."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(
        self, spark: SparkSession, checkpoint: str, start: str = "latest"
    ) -> DataFrame:
        checkpoint_dir = Folder(spark, checkpoint)
        skip_existing = _validate_start_position(start) == "latest"
        if not checkpoint_dir.contains(_START_POSITION_FILE):
            is_first_run = not checkpoint_dir.contains("offsets")
            offsets = (
                get_offset_range(self.present(spark))
                if skip_existing and is_first_run
                else ()
            )
            checkpoint_dir.create(
                _START_POSITION_FILE, {"after_offset": offsets[-1] if offsets else None}
            )
        after_offset = checkpoint_dir.read(_START_POSITION_FILE)["after_offset"]
        messages = self.arrivals(spark)
        return (
            messages
            if after_offset is None
            else messages.filter(col("msg_offset") > after_offset)
        )

    def present(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        return (
            spark.read.schema(MESSAGE)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def arrivals(self, spark: SparkSession) -> DataFrame:
        """Read all existing and future messages as a streaming DataFrame."""
        return stream_parquet(spark, self.path, MESSAGE, self.options)


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    Kafka offsets are per partition. Packing the partition into the low bits makes ``msg_offset``
    unique across the topic while preserving delivery order within each partition.
    """
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("msg_offset"),
        utc_timestamp_of_millis(unix_millis("timestamp")).alias("msg_time"),
        col("value").alias("msg_value"),
    )


def get_offset_range(messages: DataFrame) -> range:
    """Return the min-to-max offset range (inclusive), or an empty range if there are no messages."""
    min_offset, max_offset = messages.agg(
        F.min("msg_offset"), F.max("msg_offset")
    ).first()
    return range(0) if min_offset is None else range(min_offset, max_offset + 1)


def _validate_start_position(start: str) -> str:
    if start not in START_POSITIONS:
        raise ValueError(
            f"the start position must be one of {START_POSITIONS}, not {start!r}"
        )
    return start
