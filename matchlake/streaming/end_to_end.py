"""End-to-end pipeline without a database or broker: documents, source rows, messages, serving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct, to_json

from matchlake.functions.columns import alias_columns
from matchlake.plans.ingestion import filter_new_fetches
from matchlake.schemas import INT, LONG, SOURCE_ROW, TIMESTAMP, build_struct
from matchlake.sinks.table import Table
from matchlake.sinks.topic import FileTopicWriter
from matchlake.sources.changes import IMAGE, INSERT
from matchlake.sources.documents import WRITE_ORDER, parse_documents, player_rows
from matchlake.sources.tables import read_table
from matchlake.sources.topic import FileTopic, get_offset_range
from matchlake.streaming.serving import ServingJob
from matchlake.workspace import resolve_output_folder


class DocumentServingJob(ServingJob):
    """Serves ``to_insert_messages`` output. Ties go to the later fetch, even if ingested first."""

    ARRIVAL = build_struct(msg_time=TIMESTAMP, log_pos=LONG, log_row=INT)


def to_insert_messages(source_rows: DataFrame, first_offset: int = 0) -> DataFrame:
    """Build one insert message per source row, as a CDC connector would emit it.

    The row's fetch time is the message time; its fetch ID and player index are the log position.
    """
    image = struct(*SOURCE_ROW.names).cast(IMAGE)
    log_position = struct(*alias_columns(pos="fetch_id", row="player_index"))
    payload = struct(*alias_columns(after=image, source=log_position, op=lit(INSERT)))
    envelope = to_json(struct(payload.alias("payload")), {"ignoreNullFields": "false"})
    return source_rows.select(
        (monotonically_increasing_id() + first_offset).alias("msg_offset"),
        col("fetched_at").alias("msg_time"),
        envelope.cast("binary").alias("msg_value"),
    )


def serve_documents(
    documents: DataFrame, dictionary_dir: str, folder: str
) -> ServingJob:
    """Run every pipeline stage on the fetches not yet ingested into ``folder``.

    Each stage resumes where it last stopped, so the pipeline is safe to rerun after any failure.
    """
    spark = documents.sparkSession
    source = Table(spark, f"{folder}/source", build_struct(SOURCE_ROW, WRITE_ORDER))
    source.append(player_rows(parse_documents(filter_new_fetches(documents, source))))

    topic = FileTopic(f"{folder}/topic")
    writer = FileTopicWriter(spark, topic.path)
    source.feed(
        writer,
        lambda rows: to_insert_messages(rows, get_offset_range(writer.read()).stop),
    )
    return DocumentServingJob(spark, folder, dictionary_dir).catch_up(
        topic.arrivals(spark)
    )


def documents_to_serving(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the landed documents into the keyed serving table via source rows and messages."""
    documents = read_table(spark, data_dir, "match_documents")
    return serve_documents(
        documents, data_dir, resolve_output_folder(spark, out_dir)
    ).result()
