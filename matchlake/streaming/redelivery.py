"""Deduplicate changes redelivered by the CDC connector."""

from pyspark.sql import Column, DataFrame, SparkSession

from matchlake.functions.columns import all_not_null
from matchlake.operators.lookup import null_safe_semi_join, null_safe_anti_join
from matchlake.plans.serving_rows import enrich_source_rows
from matchlake.schemas import SERVING_ROW, select_fields
from matchlake.sinks.base import Batch, Sink
from matchlake.sinks.keyed_table import KeyedTable, MergeRule
from matchlake.sinks.table import Table
from matchlake.sources.changes import LOG_POSITION, SNAPSHOT_READ, op_is
from matchlake.sources.tables import stream_table
from matchlake.streaming.archive import CHANGE_RECORD, to_change_records
from matchlake.streaming.job import MicroBatchJob
from matchlake.workspace import cached


class RedeliveryFilter(MicroBatchJob):
    """Appends each log position's first delivery to ``passed``, however late duplicates arrive.

    Duplicates are detected using ``positions``, a narrow table partitioned by log file. If a lower
    offset arrives after a higher one was emitted, the higher offset is recorded in ``overtaken``.
    """

    def __init__(self, spark: SparkSession, folder: str | None):
        super().__init__(spark, folder)
        self.passed = Table(spark, f"{self.folder}/passed", CHANGE_RECORD)
        self.overtaken = Table(
            spark,
            f"{self.folder}/overtaken",
            select_fields(CHANGE_RECORD, "msg_offset"),
        )
        self.positions = KeyedTable(
            spark,
            f"{self.folder}/positions",
            select_fields(CHANGE_RECORD, *LOG_POSITION, "msg_offset"),
            MergeRule(LOG_POSITION, earliest_by=["msg_offset"]),
            parts={"log": "crc32(log_file)"},
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return to_change_records(messages)

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        batch_positions = rows.filter(~_is_exempt_from_deduplication()).select(
            *self.positions.schema.names
        )
        with (
            cached(
                self.positions.find(batch_positions.select(*LOG_POSITION))
            ) as seen_positions,
            cached(
                self.positions.merge(batch_positions.unionByName(seen_positions))
            ) as first_deliveries,
        ):
            offsets = first_deliveries.select("msg_offset")
            # Populate the caches with a single scan. Scans within one write start concurrently, and
            # each would reparse the batch on any executor where it is not yet cached.
            offsets.write.format("noop").mode("overwrite").save()
            deduplicated = rows.filter(_is_exempt_from_deduplication()).unionByName(
                null_safe_semi_join(rows, offsets)
            )
            self._pass_on(deduplicated, seen_positions, batch)
            self.overtaken.append(null_safe_anti_join(seen_positions, offsets), batch)
            self.positions.upsert(
                null_safe_anti_join(first_deliveries, seen_positions),
                batch,
                unique=True,
            )

    def result(self) -> DataFrame:
        emitted = self.passed.read().select(
            "msg_offset", "op", *LOG_POSITION, "match_id"
        )
        return null_safe_anti_join(emitted, self.overtaken.read())

    def _pass_on(
        self, deduplicated: DataFrame, seen_positions: DataFrame, batch: Batch
    ) -> None:
        self.passed.append(deduplicated, batch)


class AppendOnceJob(RedeliveryFilter):
    """Deduplicates changes and also writes each after image to ``appended`` on first delivery."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        dictionary_dir: str,
        target: Sink | None = None,
    ):
        super().__init__(spark, folder)
        self._dictionary_dir = dictionary_dir
        self.appended = target or Table(spark, f"{self.folder}/appended", SERVING_ROW)

    def result(self) -> DataFrame:
        return self.appended.read()

    def _pass_on(
        self, deduplicated: DataFrame, seen_positions: DataFrame, batch: Batch
    ) -> None:
        new_changes = null_safe_anti_join(
            deduplicated.filter(~_is_exempt_from_deduplication()),
            seen_positions.select(*LOG_POSITION),
        )
        images = (
            deduplicated.filter(_is_exempt_from_deduplication())
            .union(new_changes)
            .filter("has_after")
            .select("after.*")
        )
        self.appended.append(enrich_source_rows(images, self._dictionary_dir), batch)
        super()._pass_on(deduplicated, seen_positions, batch)


def live_redelivery_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the topic's changes, deduplicated by log position."""
    messages = stream_table(spark, data_dir, "change_messages")
    return RedeliveryFilter(spark, out_dir).catch_up(messages).result()


def stream_serving_append_once(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: Sink | None = None,
) -> DataFrame:
    """Stream the topic into an append-only serving table, deduplicating redelivered changes."""
    messages = stream_table(spark, data_dir, "change_messages")
    return AppendOnceJob(spark, out_dir, data_dir, target).catch_up(messages).result()


def _is_exempt_from_deduplication() -> Column:
    """Match rows with no unique log position: snapshot reads (all share one) or incomplete ones."""
    return op_is(SNAPSHOT_READ) | ~all_not_null(*LOG_POSITION)
