"""Quarantine messages that fail validation for the keyed serving table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from matchlake.plans.serving_rows import (
    REJECTED_MESSAGE,
    is_accepted,
    validate_messages,
)
from matchlake.schemas import LONG, SOURCE_ROW, STRING, build_struct
from matchlake.sinks.base import Batch
from matchlake.sinks.table import Table
from matchlake.sources.dictionaries import read_hero_names
from matchlake.sources.tables import stream_table
from matchlake.streaming.job import MicroBatchJob


class QuarantineJob(MicroBatchJob):
    """Routes each message to ``accepted`` as a parsed row or to ``quarantined`` in raw form."""

    def __init__(self, spark: SparkSession, folder: str | None, dictionary_dir: str):
        super().__init__(spark, folder)
        self._dictionary_dir = dictionary_dir
        self.accepted = Table(
            spark,
            f"{self.folder}/accepted",
            build_struct(SOURCE_ROW, hero=STRING, msg_offset=LONG),
        )
        self.quarantined = Table(spark, f"{self.folder}/quarantined", REJECTED_MESSAGE)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return validate_messages(
            messages, read_hero_names(self.spark, self._dictionary_dir)
        )

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        self.accepted.append(rows.filter(is_accepted()), batch)
        self.quarantined.append(rows.filter(~is_accepted()), batch)

    def result(self) -> DataFrame:
        value_bytes = octet_length("msg_value").cast("bigint").alias("value_bytes")
        return self.quarantined.read().select("msg_offset", "reason", "op", value_bytes)


def change_message_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each message rejected from keyed serving, with its first rejection reason."""
    messages = stream_table(spark, data_dir, "change_messages")
    return QuarantineJob(spark, out_dir, data_dir).catch_up(messages).result()
