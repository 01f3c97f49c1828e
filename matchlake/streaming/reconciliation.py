"""Find serving rows that have since been deleted, rekeyed or updated in the source.

The keyed serving table never deletes rows, and it prioritizes start time over change order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from matchlake.files import Folder
from matchlake.functions.columns import (
    all_not_null,
    explode_rows,
    alias_columns,
    value_or_null,
)
from matchlake.operators.keyed import latest_per_key
from matchlake.operators.sizing import stored_bytes
from matchlake.plans.serving_rows import SERVING_KEY, is_accepted, validate_messages
from matchlake.schemas import LONG, SOURCE_ROW, TIMESTAMP, select_fields, build_struct
from matchlake.sinks.base import Batch
from matchlake.sinks.table import Table
from matchlake.sources.changes import parse_changes
from matchlake.sources.dictionaries import read_hero_names, resolve_hero_names
from matchlake.sources.tables import STREAM_DEFAULTS, read_table, stream_table
from matchlake.streaming.serving import ServingJob
from matchlake.workspace import materialize, create_scratch_folder

_IMAGE_KEY = select_fields(SOURCE_ROW, "match_id", "hero_id")
_CHANGED_KEYS = build_struct(
    msg_offset=LONG, msg_time=TIMESTAMP, before=_IMAGE_KEY, after=_IMAGE_KEY
)


class _ReconcilingJob(ServingJob):
    """Serves a topic from the beginning, extracting the before and after keys in the same parse.

    A single-batch topic is compared with the table while that batch is cached. For larger topics,
    keys are staged in a scratch table, since any later batch may change the serving rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dictionary_dir: str, topic_bytes: int
    ):
        super().__init__(spark, folder, dictionary_dir)
        self._fits_one_batch = topic_bytes <= int(STREAM_DEFAULTS["maxBytesPerTrigger"])
        self._waiting = Table(spark, create_scratch_folder(spark), _CHANGED_KEYS)
        self._heroes: DataFrame | None = None
        self._outdated: DataFrame | None = None

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        super().apply(rows, batch)
        keyed_rows = rows.filter(is_accepted() | isnotnull("before.match_id"))
        changes = keyed_rows.withColumn(
            "after", value_or_null("has_row", struct(*_IMAGE_KEY.names))
        )
        if self._fits_one_batch:
            self._outdated = (
                None if batch.number else materialize(self._compare(changes))
            )
        else:
            self._waiting.append(changes, batch)

    def outdated(self) -> DataFrame | None:
        """Return ``find_stale_rows`` output, or None if one batch was expected but 0 or 2+ ran."""
        if not self._waiting.version:
            return self._outdated
        changes = self._waiting.read()
        # Repartition: the keys are so compact that one task would sort many topic splits' worth.
        return self._compare(
            changes.repartition(len(changes.inputFiles()), "msg_offset")
        )

    def _compare(self, changes: DataFrame) -> DataFrame:
        return find_stale_rows(self.keyed.read(), changes, self._heroes)

    def _screen(self, messages: DataFrame, heroes: DataFrame) -> DataFrame:
        self._heroes = heroes
        before_key = struct(*[f"before.{name}" for name in _IMAGE_KEY.names])
        return validate_messages(messages, heroes, "before").withColumn(
            "before", before_key
        )


def find_stale_rows(
    serving_rows: DataFrame, changes: DataFrame, heroes: DataFrame
) -> DataFrame:
    """Return keys whose serving row is not from their latest change, with that change's status.

    ``changes`` holds the parsed messages. Their row images only need ``match_id`` and ``hero_id``.
    """
    removal_status = when(isnull("after"), "deleted").otherwise("moved")
    images = explode_rows(
        {"image": "before", "writes": lit(False), "status": removal_status},
        {"image": "after", "writes": lit(True), "status": lit("stale")},
    )
    events = changes.select(
        *alias_columns(last_offset="msg_offset", changed_at="msg_time"), images
    ).selectExpr("* EXCEPT (image)", "image.match_id", "image.hero_id")
    keyed_events = (
        resolve_hero_names(events, heroes)
        .filter(all_not_null(*SERVING_KEY))
        .drop("hero_id")
    )
    return (
        serving_rows.select(*SERVING_KEY, col("msg_offset").alias("served_offset"))
        .join(
            latest_per_key(keyed_events, SERVING_KEY, ["last_offset", "writes"]),
            SERVING_KEY,
        )
        .filter("served_offset != last_offset")
        .select(*SERVING_KEY, "status", "served_offset", "last_offset", "changed_at")
    )


def serving_source_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the rows of the keyed serving table that are out of sync with the source.

    ``out_dir`` is a serving job's folder. If already populated, it is only read. Otherwise the
    topic is loaded into it first, and the same pass collects the keys to compare.
    """
    job = ServingJob(spark, out_dir, data_dir)
    # A stream that resumes from a checkpoint may see only the rest of the topic.
    is_first_run = not job.keyed.version and not Folder(spark, job.checkpoint).contains(
        "offsets"
    )
    if is_first_run:
        topic_bytes = stored_bytes(read_table(spark, data_dir, "change_messages"))
        job = _ReconcilingJob(spark, job.folder, data_dir, topic_bytes)
    if not job.keyed.version:
        job.catch_up(stream_table(spark, data_dir, "change_messages"))
    if is_first_run and (stale_rows := job.outdated()) is not None:
        return stale_rows
    messages = read_table(spark, data_dir, "change_messages")
    changes = parse_changes(messages, "before", "after")
    return find_stale_rows(job.keyed.read(), changes, read_hero_names(spark, data_dir))
