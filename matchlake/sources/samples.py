"""Parse CDC messages using a schema inferred from a sample message."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from matchlake.files import Folder
from matchlake.functions.columns import alias_columns
from matchlake.operators.parsing import parse_json
from matchlake.schemas import BOOLEAN, DOUBLE, LONG, STRING, build_struct
from matchlake.sources.changes import (
    INSERT,
    extract_envelope_text,
    op_is,
    parse_changes,
)
from matchlake.sources.topic import get_offset_range

SCHEMA_FILE = "payload_schema.json"

_SCALAR_TYPES = {bool: BOOLEAN, int: LONG, float: DOUBLE}
_VARIANT = VariantType()


def infer_data_type(value: Any) -> DataType:
    """Infer the Spark type of a decoded JSON value. Nulls have no type and default to string."""
    if isinstance(value, dict):
        return StructType(
            [StructField(name, infer_data_type(value[name])) for name in value]
        )
    if isinstance(value, list):
        return ArrayType(infer_data_type(next(iter(value), None)))
    return _SCALAR_TYPES.get(type(value), STRING)


def infer_payload_schema(sample: bytes | str | None) -> StructType | None:
    """Infer the payload schema from a sample message, or return None if there is no sample."""
    return None if sample is None else infer_data_type(json.loads(sample)["payload"])


def get_or_create_schema(
    folder: Folder, infer_schema: Callable[[], StructType | None]
) -> StructType | None:
    """Load the payload schema from ``folder``, creating it with ``infer_schema`` if missing."""
    if not folder.contains(SCHEMA_FILE):
        if (schema := infer_schema()) is None:
            return None
        folder.create(SCHEMA_FILE, schema.jsonValue())
    return StructType.fromJson(folder.read(SCHEMA_FILE))


def sample_insert(messages: DataFrame, *, latest: bool = False) -> bytes | None:
    """Return the earliest (or ``latest``) insert message that has an after image.

    The 1% of offsets at that end of the range is searched first.
    """
    offsets = get_offset_range(messages)[:: -1 if latest else 1]
    in_initial_range = col("msg_offset").between(
        *sorted([offsets.start, _first_percentile_offset(offsets)])
    )
    for subset in (
        messages.filter(in_initial_range),
        messages.filter(~in_initial_range),
    ):
        inserts = parse_changes(subset, "op", "after").filter(
            op_is(INSERT) & isnotnull("after")
        )
        # Find the offset first so that only one message is fetched, rather than one per task.
        if insert_offsets := get_offset_range(inserts):
            return (
                messages.filter(col("msg_offset") == insert_offsets[-latest])
                .first()
                .msg_value
            )
    return None


def parse_with_sampled_schema(
    messages: DataFrame, image_schema: StructType
) -> DataFrame:
    """Add ``readable``, ``op`` and the ``after`` image, in the sampled types, to each message.

    String fields accept any value as plain text. The fields are named ``f0``, ``f1`` and so on.
    """
    read_types = {
        f.name: f.dataType if f.dataType in _SCALAR_TYPES.values() else _VARIANT
        for f in image_schema
    }
    schema = build_struct(
        payload=build_struct(op=STRING, after=build_struct(**read_types))
    )
    # Spark resolves names case-insensitively, so address the fields by position to avoid ambiguity.
    positional_schema = build_struct(
        **{f"f{index}": dtype for index, dtype in enumerate(read_types.values())}
    )
    after = col("json.payload.after").cast(positional_schema)
    fields = {
        name: after[name].try_cast(f.dataType)
        for name, f in zip(positional_schema.names, image_schema)
    }
    return parse_json(messages, extract_envelope_text(messages), schema).select(
        *messages.columns,
        isnotnull("json").alias("readable"),
        "json.payload.op",
        when(after.isNotNull(), struct(*alias_columns(**fields))).alias("after"),
    )


def _first_percentile_offset(offsets: range) -> int:
    return offsets.start + (offsets.stop - offsets.start) // 100
