"""CDC messages: JSON envelopes containing the before and after images of one source row."""

import json
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    struct,
    substr,
    try_validate_utf8,
    when,
)

from matchlake.functions.columns import (
    all_not_null,
    is_distinct_from,
    explode_rows,
    value_or_null,
)
from matchlake.operators.keyed import earliest_per_key
from matchlake.operators.parsing import parse_json
from matchlake.schemas import INT, LONG, SOURCE_ROW, STRING, select_fields, build_struct

# The source database has no native boolean type, so images encode the match result as 1 or 0.
IMAGE = build_struct(SOURCE_ROW, radiant_win=INT)

PAYLOAD = build_struct(op=STRING, ts_ms=LONG, before=IMAGE, after=IMAGE)
SOURCE_METADATA = build_struct(
    ts_ms=LONG, file=STRING, pos=LONG, row=INT, snapshot=STRING
)

# Output column names mapped to their fields in ``payload`` or ``payload.source``.
_PAYLOAD_COLUMNS = {
    "op": "op",
    "sent_ms": "ts_ms",
    "before": "before",
    "after": "after",
}
_SOURCE_METADATA_COLUMNS = {
    "committed_ms": "ts_ms",
    "log_file": "file",
    "log_pos": "pos",
    "log_row": "row",
    "snapshot": "snapshot",
}

LOG_POSITION = ["log_file", "log_pos", "log_row"]

# The connector's operation codes.
INSERT = "c"
SNAPSHOT_READ = "r"
UPDATE = "u"
DELETE = "d"
ROW_CHANGE_OPS = (INSERT, SNAPSHOT_READ, UPDATE, DELETE)

_MESSAGE_SAMPLE_SIZE = 16
_PAYLOAD_KEY = b'"payload"'
# Unlike Python's, Spark's parser limits nesting depth and number length (1,000) and names (50,000).
_PARSER_LIMIT_PATTERN = re.compile(
    rb"^(?:[^\[{]*+[\[{]){990}|[0-9.eE+-]{990}|^.{50000}", re.DOTALL
)


def parse_changes(
    messages: DataFrame, *columns: str, schema_block: bytes | None = None
) -> DataFrame:
    """Parse ``columns`` from each message's envelope. They are null if ``readable`` is false.

    The available columns are ``op``, ``sent_ms``, ``before``, ``after``, ``committed_ms``,
    ``snapshot`` and the log position; the default is all of them. ``schema_block`` is only an
    optimisation: batch reads infer it with ``detect_schema_block``, but streams cannot.
    """
    columns = columns or (*_PAYLOAD_COLUMNS, *_SOURCE_METADATA_COLUMNS)
    source_fields = {
        name: _SOURCE_METADATA_COLUMNS[name]
        for name in columns
        if name not in _PAYLOAD_COLUMNS
    }
    payload_fields = {
        name: _PAYLOAD_COLUMNS[name] for name in columns if name not in source_fields
    }
    payload_schema = select_fields(PAYLOAD, *payload_fields.values())
    if source_fields:
        payload_schema = build_struct(
            payload_schema,
            source=select_fields(SOURCE_METADATA, *source_fields.values()),
        )
    text = extract_envelope_text(messages, schema_block)
    return parse_json(messages, text, build_struct(payload=payload_schema)).selectExpr(
        "* EXCEPT (json)",
        "json IS NOT NULL AS readable",
        *[f"json.payload.{field} AS {name}" for name, field in payload_fields.items()],
        *[
            f"json.payload.source.{field} AS {name}"
            for name, field in source_fields.items()
        ],
    )


def detect_schema_block(messages: DataFrame) -> bytes | None:
    """Return the most common well-formed ``{"schema":...,`` prefix in a sample of ``messages``."""
    sample = messages.select("msg_value").dropna().take(_MESSAGE_SAMPLE_SIZE)
    prefix_counts = Counter(
        bytes(value).partition(_PAYLOAD_KEY)[0] for (value,) in sample
    )
    return next(
        (block for block, _ in prefix_counts.most_common() if _is_schema_block(block)),
        None,
    )


def extract_envelope_text(
    messages: DataFrame, schema_block: bytes | None = None
) -> Column:
    """Return ``msg_value`` as text, stripping a prefix that exactly matches a valid schema block.

    The connector repeats this block in every message, where it makes up five sixths of the bytes.
    Comparing it is much cheaper than parsing it, and when the payload follows it, stripping it
    affects neither the payload nor whether the message parses. Messages with any other prefix are
    left intact, and invalid UTF-8 yields null.
    """
    if schema_block is None and not messages.isStreaming:
        schema_block = detect_schema_block(messages)
    text = col("msg_value").cast("string")
    if schema_block:
        remainder = substr("msg_value", lit(len(schema_block) + 1)).cast("string")
        has_block = text.startswith((schema_block + _PAYLOAD_KEY).decode())
        text = when(has_block, concat(lit("{"), remainder)).otherwise(text)
    return try_validate_utf8(text)


def op_is(*codes: str) -> Column:
    return col("op").isin(*codes)


def image_columns(
    image: str, columns: Sequence[str] = tuple(SOURCE_ROW.names)
) -> list[str]:
    """Build SQL that flattens an image into source columns, with ``radiant_win`` as a boolean."""
    return [
        (
            f"{image}.{name} = 1 AS {name}"
            if name == "radiant_win"
            else f"{image}.{name} AS {name}"
        )
        for name in columns
    ]


def extract_inserted_rows(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the message offset and ``columns`` of each insert or snapshot row."""
    changes = parse_changes(messages, "op", "after").filter(
        op_is(INSERT, SNAPSHOT_READ)
    )
    return changes.selectExpr("msg_offset", *image_columns("after", columns))


def deduplicate_by_log_position(changes: DataFrame) -> DataFrame:
    """Keep the first delivered change for each log position."""
    return earliest_per_key(changes, LOG_POSITION, ["msg_offset"])


def to_row_events(
    messages: DataFrame, key_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Convert messages to upsert and delete events, at most one per message and key.

    An after image upserts its key (``present`` is true). A before image deletes its key, unless
    the same message upserts it. Images with a null key column are ignored.
    """
    old_key, new_key = (
        struct(*[f"{image}.{name}" for name in key_columns])
        for image in ("before", "after")
    )
    events = explode_rows(
        {
            "present": lit(False),
            "image": value_or_null(is_distinct_from(old_key, new_key), "before"),
        },
        {"present": lit(True), "image": "after"},
    )
    return (
        parse_changes(messages, "op", "before", "after")
        .filter(op_is(*ROW_CHANGE_OPS))
        .select("msg_offset", "msg_time", events)
        .selectExpr(
            "msg_offset",
            "msg_time",
            "present",
            *image_columns("image", [*key_columns, *value_columns]),
        )
        .filter(all_not_null(*key_columns))
    )


def _is_schema_block(prefix: bytes) -> bool:
    """Check that ``prefix`` opens a JSON object with only a schema, and a payload can follow it."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    if _PARSER_LIMIT_PATTERN.search(prefix):
        return False
    try:
        text = prefix.decode() + '"payload":null}'
        fields = json.loads(
            text, object_pairs_hook=list, parse_constant=reject_constant
        )
    except (ValueError, RecursionError):
        return False
    return [name for name, _ in fields] == ["schema", "payload"]
