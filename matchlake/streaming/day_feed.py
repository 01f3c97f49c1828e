"""Incrementally load the day table from a stream of match documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, size

from matchlake.plans.day_table import DATE_COLUMNS, DayTable, build_day_rows
from matchlake.sinks.base import Batch
from matchlake.sources.dictionaries import read_hero_names, read_item_names
from matchlake.sources.tables import stream_table
from matchlake.streaming.job import MicroBatchJob


class DayFeed(MicroBatchJob):
    """Upserts each batch of documents into the day table; late documents update earlier days."""

    def __init__(self, spark: SparkSession, folder: str | None, dictionary_dir: str):
        super().__init__(spark, folder)
        self._dictionary_dir = dictionary_dir
        self.table = DayTable(spark, self.folder)

    def prepare(self, documents: DataFrame) -> DataFrame:
        heroes = read_hero_names(self.spark, self._dictionary_dir)
        return build_day_rows(
            documents, heroes, read_item_names(self.spark, self._dictionary_dir)
        )

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        self.table.load(rows, batch)

    def result(self) -> DataFrame:
        """Return summary counts for each day in the table."""
        return (
            self.table.read()
            .groupBy(*DATE_COLUMNS)
            .agg(
                count("*").alias("player_rows"),
                count_distinct("match_id").alias("matches"),
                count_if("win").alias("wins"),
                count("hero").alias("named_heroes"),
                F.sum(size("items")).alias("set_items"),
            )
        )


def live_day_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the match documents into the day table and return a summary per day."""
    documents = stream_table(spark, data_dir, "match_documents")
    return DayFeed(spark, out_dir, data_dir).catch_up(documents).result()
