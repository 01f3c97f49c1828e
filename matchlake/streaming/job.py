"""Base classes for streaming jobs.

These jobs must not drop late rows, so a watermark could never evict their state. State is stored
in keyed tables instead of the executors' state store, and each batch reads only the keys it
affects. Writes are idempotent: every table records its committed batches, so a batch replayed
after a crash skips the tables it already wrote. A job with several output tables therefore writes
the table it uses to detect new rows last.
"""

import logging
from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchlake.files import Folder
from matchlake.session import apply_session_defaults
from matchlake.sinks.base import Batch
from matchlake.workspace import cached, resolve_output_folder

DEFAULT_INTERVAL = "30 seconds"

logger = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming query that stores its tables and, by default, its checkpoint in ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str | None, checkpoint: str | None = None
    ):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder)
        self.checkpoint = checkpoint or f"{self.folder}/checkpoint"

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer that loads ``stream`` into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(
        self, stream: DataFrame, interval: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the query, triggering one micro-batch every ``interval`` until stopped."""
        return self._named_writer(stream).trigger(processingTime=interval).start()

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all data that has arrived since the last run, then stop."""
        self._named_writer(stream).trigger(availableNow=True).start().awaitTermination()
        return self

    def _named_writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.writer(stream)
            .queryName(f"{type(self).__name__} {self.checkpoint}")
            .option("checkpointLocation", self.checkpoint)
        )


class MicroBatchJob(StreamJob):
    """A streaming job that parses each micro-batch once and writes it to several tables."""

    @abstractmethod
    def prepare(self, batch_df: DataFrame, /) -> DataFrame:
        """Apply row-level transformations. The plan, including lookups, is rebuilt per batch."""

    @abstractmethod
    def apply(self, rows: DataFrame, batch: Batch) -> None:
        """Write one batch of prepared rows. The batch may be replayed after a crash."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._take)

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so scope them by the query ID, which also changes.
        query_id = Folder(self.spark, self.checkpoint).read("metadata")["id"]
        # The query runs in a cloned session, so this does not affect the caller's session.
        apply_session_defaults(batch_df.sparkSession)
        with cached(self.prepare(batch_df)) as rows:
            self.apply(rows, Batch(query_id, batch_id))
        logger.info("%s finished batch %d", type(self).__name__, batch_id)
