"""Writer for a topic backed by Parquet files."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from matchlake.files import Folder
from matchlake.operators.reshape import conform_to_schema
from matchlake.schemas import MESSAGE
from matchlake.sinks.base import Batch, Sink
from matchlake.sources.topic import FileTopic


class FileTopicWriter(Sink):
    """Publishes each batch of messages atomically as a subfolder."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._folder.make()

    def last_batch(self, writer: str) -> int | None:
        batches = [
            name for name in self._folder.names() if name.startswith(f"{writer}-")
        ]
        return max(
            (int(name.removeprefix(f"{writer}-")) for name in batches), default=None
        )

    def read(self) -> DataFrame:
        return FileTopic(self._folder.path).present(self._spark)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        if self.has_taken(batch):
            return
        staging_name = self._folder.draft_name()
        conform_to_schema(rows, MESSAGE).write.parquet(
            f"{self._folder.path}/{staging_name}"
        )
        self._folder.publish(
            staging_name,
            f"{batch.writer}-{batch.number}" if batch else uuid.uuid4().hex,
        )
