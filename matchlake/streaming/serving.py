"""Main streaming job: writes CDC messages to a keyed and an append-only serving table."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from matchlake.files import Folder
from matchlake.functions.columns import all_not_null, bigint
from matchlake.operators.lookup import null_safe_anti_join
from matchlake.operators.reshape import conform_to_schema
from matchlake.plans.dictionaries import deploy_pulls
from matchlake.plans.panels import Dashboard
from matchlake.plans.serving_rows import (
    REJECTED_MESSAGE,
    SERVING_KEY,
    UNKNOWN_HERO,
    is_accepted,
    validate_messages,
    to_serving_rows,
    with_hero_names,
    with_start_as_text,
)
from matchlake.schemas import INT, LONG, MESSAGE, SERVING_ROW, STRING, build_struct
from matchlake.session import UNSORTED_WRITE_SETTINGS, apply_session_defaults
from matchlake.sinks.base import Batch, Sink
from matchlake.sinks.keyed_table import KeyedTable, MergeRule
from matchlake.sinks.parts import partition_by_match
from matchlake.sinks.table import Table
from matchlake.sources.dictionaries import read_hero_names, read_item_display_names
from matchlake.sources.tables import read_table, stream_table
from matchlake.streaming.job import MicroBatchJob
from matchlake.workspace import cached, resolve_output_folder

_BACKFILL = Batch("backfill", 0)


@dataclass(frozen=True)
class ServingTargets:
    """Output locations for a serving job. Unset locations default to the job's folder.

    ``keyed_partitions`` lists the partition columns of the keyed table. If ``panels`` is set to a
    path, the job also maintains a dashboard of the appended rows.
    """

    keyed: str | None = None
    appended: Sink | None = None
    rejected: str | None = None
    checkpoint: str | None = None
    keyed_partitions: Sequence[str] = ()
    panels: str | None = None


class AppendJob(MicroBatchJob):
    """Appends the after image of every message to ``appended``, regardless of operation type.

    Messages without an after image are written to ``rejected``.
    """

    # Message or envelope columns that define the ordering of messages.
    ARRIVAL = build_struct(msg_offset=LONG)

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        dictionary_dir: str,
        targets: ServingTargets = ServingTargets(),
        *,
        row: StructType = SERVING_ROW,
    ):
        super().__init__(spark, folder, targets.checkpoint)
        self._dictionary_dir = dictionary_dir
        self.appended = targets.appended or Table(spark, f"{self.folder}/appended", row)
        self.rejected = Table(
            spark, targets.rejected or f"{self.folder}/rejected", REJECTED_MESSAGE
        )
        self.dashboard = Dashboard(spark, targets.panels) if targets.panels else None

    def prepare(self, messages: DataFrame) -> DataFrame:
        heroes = read_hero_names(self.spark, self._dictionary_dir)
        items = read_item_display_names(self.spark, self._dictionary_dir)
        return to_serving_rows(self._screen(messages, heroes), items)

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        self._append(rows.filter("has_row"), batch)
        self.rejected.append(rows.filter(~col("has_row")), batch)

    def result(self) -> DataFrame:
        return self.appended.read()

    def _screen(self, messages: DataFrame, heroes: DataFrame) -> DataFrame:
        envelope_columns = [
            name for name in self.ARRIVAL.names if name not in MESSAGE.names
        ]
        return validate_messages(messages, heroes, *envelope_columns)

    def _append(self, rows: DataFrame, batch: Batch) -> None:
        self.appended.append(rows, batch)
        if self.dashboard:
            self.dashboard.refresh(self.appended, rows, batch)


class ServingJob(AppendJob):
    """Appends every after image and also upserts it into ``keyed``. Rows are never deleted.

    ``keyed`` keeps the row with the latest start time per match and hero, breaking ties by the
    latest message. With ``last_batch_wins``, this applies only within a batch, and a later batch
    always overwrites. Messages without a valid key are written to ``rejected``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        dictionary_dir: str,
        targets: ServingTargets = ServingTargets(),
        *,
        row: StructType = SERVING_ROW,
        last_batch_wins: bool = False,
    ):
        super().__init__(spark, folder, dictionary_dir, targets, row=row)
        self._last_batch_wins = last_batch_wins
        self.keyed = KeyedTable(
            spark,
            targets.keyed or f"{self.folder}/keyed",
            build_struct(row, self.ARRIVAL, precedence=LONG),
            MergeRule(
                SERVING_KEY, latest_by=["precedence", "start_time", *self.ARRIVAL.names]
            ),
            partition_by_match(spark),
            partition_by=targets.keyed_partitions,
        )
        self.recovered = Table(
            spark, f"{self.folder}/recovered", build_struct(row, msg_offset=LONG)
        )

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        apply_session_defaults(rows.sparkSession, UNSORTED_WRITE_SETTINGS)
        self._upsert(rows, self.keyed.version if self._last_batch_wins else 0, batch)
        self._append(rows.filter("has_row"), batch)
        self.rejected.append(rows.filter(~is_accepted()), batch)

    def backfill(self, snapshot: DataFrame) -> None:
        """Run a one-time backfill of ``keyed`` with source rows that predate the stream.

        Backfilled rows are treated as older than any message, so this can run before or after the
        stream. ``snapshot`` is read multiple times and must not change during the backfill.
        """
        null_order_columns = {
            field.name: lit(None).cast(field.dataType) for field in self.ARRIVAL
        }
        precedence = bigint(-1 if self._last_batch_wins else 0)
        order_columns = {**null_order_columns, "precedence": precedence}
        items = read_item_display_names(self.spark, self._dictionary_dir)

        def to_backfill_rows(rows: DataFrame) -> DataFrame:
            return to_serving_rows(rows, items).withColumns(order_columns)

        valid_rows = with_hero_names(snapshot, self._dictionary_dir).filter(
            all_not_null(*SERVING_KEY)
        )
        self.keyed.load(valid_rows, to_backfill_rows, _BACKFILL)

    def replay_rejected(self) -> DataFrame:
        """Upsert rejected messages whose hero is now in the lookup tables and return their rows.

        The usual merge rule applies. Replayed rows are recorded in ``recovered`` so that later
        replays skip them.
        """
        pending = self.rejected.read().filter(col("reason") == UNKNOWN_HERO)
        pending = null_safe_anti_join(
            pending, self.recovered.read().select("msg_offset")
        )
        previous_version = self.recovered.version
        with cached(
            self.prepare(conform_to_schema(pending, MESSAGE)).filter(is_accepted())
        ) as rows:
            self._upsert(rows, precedence=0)
            self.recovered.append(rows)
        return self.recovered.written_since(previous_version)

    def result(self) -> DataFrame:
        """Return the keyed table with start times formatted as strings."""
        return with_start_as_text(conform_to_schema(self.keyed.read(), SERVING_ROW))

    def _upsert(
        self, rows: DataFrame, precedence: int, batch: Batch | None = None
    ) -> None:
        accepted = rows.filter(is_accepted()).withColumn(
            "precedence", bigint(precedence)
        )
        self.keyed.upsert(accepted, batch)


class LogOrderServingJob(ServingJob):
    """Breaks start time ties by the source database's log position instead of delivery order.

    Offsets are not ordered across topic partitions, and a redelivered change gets a new offset.
    Ordering by log position prevents either case from overwriting a later correction.
    """

    ARRIVAL = build_struct(log_file=STRING, log_pos=LONG, log_row=INT, msg_offset=LONG)


def stream_serving_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the CDC topic to both tables and return the keyed one (one row per match and hero)."""
    messages = stream_table(spark, data_dir, "change_messages")
    return ServingJob(spark, out_dir, data_dir).catch_up(messages).result()


def stream_serving_log_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert CDC messages by key in source log order, regardless of delivery order."""
    messages = stream_table(spark, data_dir, "change_messages")
    return LogOrderServingJob(spark, out_dir, data_dir).catch_up(messages).result()


def stream_serving_with_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the keyed serving table from a source snapshot, then apply the CDC stream."""
    job = ServingJob(spark, out_dir, data_dir)
    job.backfill(read_table(spark, data_dir, "match_data"))
    return job.catch_up(stream_table(spark, data_dir, "change_messages")).result()


def stream_serving_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: Sink | None = None,
) -> DataFrame:
    """Write one row per CDC after image to the append-only table, or to ``target`` if given."""
    messages = stream_table(spark, data_dir, "change_messages")
    job = AppendJob(spark, out_dir, data_dir, ServingTargets(appended=target))
    return job.catch_up(messages).result()


def rejected_message_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the CDC topic, refresh the lookup tables, and return the recovered rejected rows.

    Each refresh is deployed to a versioned folder under ``dictionaries`` and used by later runs.
    """
    folder = resolve_output_folder(spark, out_dir)
    deployments = Folder(spark, f"{folder}/dictionaries")
    deployments.make()
    version_dirs = [
        f"{deployments.path}/{name}" for name in deployments.names() if name.isdigit()
    ]
    current_dir = version_dirs[-1] if version_dirs else data_dir
    ServingJob(spark, folder, current_dir).catch_up(
        stream_table(spark, data_dir, "change_messages")
    )

    staging_name = f"draft-{uuid.uuid4().hex}"
    name = f"{len(version_dirs):08d}"
    catalog_documents = read_table(spark, data_dir, "catalog_documents")
    deploy_pulls(
        catalog_documents,
        f"{deployments.path}/{staging_name}",
        previous_dir=current_dir,
    )
    deployments.publish(staging_name, name)

    job = ServingJob(spark, folder, f"{deployments.path}/{name}")
    latest_rows = job.keyed.merge(
        job.replay_rejected().withColumn("precedence", bigint(0))
    )
    return latest_rows.select(
        *SERVING_KEY, "msg_offset", "account_id", "player_slot", "gold_per_min"
    )
