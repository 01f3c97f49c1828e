"""Ingest match documents into the source table as the poller delivers them."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.plans.ingestion import FetchIngestor, filter_new_fetches
from matchlake.sinks.base import Batch, Sink
from matchlake.streaming.job import MicroBatchJob


class LandingFeed(MicroBatchJob):
    """Ingests each batch of documents into ``target``. Checkpointing avoids rereading old files."""

    def __init__(
        self, spark: SparkSession, folder: str | None, target: Sink | None = None
    ):
        super().__init__(spark, folder)
        self.landing = FetchIngestor(spark, self.folder, target)

    def prepare(self, documents: DataFrame) -> DataFrame:
        return self.landing.parse(documents)

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        self.landing.append(filter_new_fetches(rows, self.landing.ledger))

    def result(self) -> DataFrame:
        return self.landing.target.read()
