"""Match documents: API responses to match detail requests, one per fetch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get_json_object,
    isnotnull,
    regexp_extract,
    size,
    unix_millis,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from matchlake.functions.columns import alias_columns
from matchlake.functions.time import utc_timestamp_of_millis
from matchlake.operators.keyed import latest_per_key
from matchlake.operators.parsing import parse_json
from matchlake.operators.reshape import flatten_children
from matchlake.schemas import FETCH, INT, MATCH, PLAYER, select_fields, build_struct
from matchlake.sources.tables import file_stream_reader

# Ordering columns for rows parsed from documents: higher values mean a later write.
WRITE_ORDER = build_struct(
    select_fields(FETCH, "fetched_at", "fetch_id"), player_index=INT
)


def read_landing_folder(
    spark: SparkSession, path: str, *, as_stream: bool = False, **options: str
) -> DataFrame:
    """Read a folder with one document per file into the ``match_documents`` schema.

    ``fetched_at`` is the file's modification time, ``fetch_id`` is a hash of its path and that
    time, and ``requested_match_id`` is the last number in its name.
    """
    reader = (
        file_stream_reader(spark, options)
        if as_stream
        else spark.read.options(**options)
    )
    files = reader.text(path, wholetext=True, recursiveFileLookup=True)
    modified_ms = unix_millis("_metadata.file_modification_time")
    last_number = regexp_extract("_metadata.file_name", "([0-9]+)[^0-9]*$", 1)
    return files.select(
        xxhash64("_metadata.file_path", modified_ms).alias("fetch_id"),
        last_number.try_cast("bigint").alias("requested_match_id"),
        utc_timestamp_of_millis(modified_ms).alias("fetched_at"),
        col("value").alias("body"),
    )


def messages_to_documents(messages: DataFrame) -> DataFrame:
    """Convert topic messages, each holding one document, to the ``match_documents`` schema."""
    body = col("msg_value").cast("string")
    match_id = get_json_object(body, "$.result.match_id").try_cast("bigint")
    return messages.select(
        *alias_columns(
            fetch_id="msg_offset",
            requested_match_id=match_id,
            fetched_at="msg_time",
            body=body,
        )
    )


def parse_documents(
    documents: DataFrame,
    match_schema: StructType = MATCH,
    player_schema: StructType = PLAYER,
) -> DataFrame:
    """Replace each document's body with the ``match_schema`` fields and a ``players`` array.

    The parsed columns are null if ``readable`` is false. Fields outside the schemas are skipped.
    """
    schema = build_struct(
        result=build_struct(match_schema, players=ArrayType(player_schema))
    )
    return parse_json(documents, "body", schema).selectExpr(
        "* EXCEPT (body, json)", "json IS NOT NULL AS readable", "json.result.*"
    )


def has_players() -> Column:
    """Return whether a parsed document has any players. The result is never null."""
    return (size("players") > 0).eqNullSafe(True)


def player_rows(parsed: DataFrame) -> DataFrame:
    """Explode parsed documents into one row per player, with match fields and ``player_index``."""
    return flatten_children(parsed, "players", "player_index")


def get_latest_per_match(parsed: DataFrame) -> DataFrame:
    """Return the latest document per match, ignoring those without a match id or players."""
    valid_documents = parsed.filter(isnotnull("match_id") & has_players())
    return latest_per_key(valid_documents, ["match_id"], ["fetched_at", "fetch_id"])
