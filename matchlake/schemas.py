"""Schemas for the input tables, their JSON payloads and the serving tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def build_struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``fields``.

    A duplicate field name keeps its first position and takes the last type given.
    """
    field_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields of ``schema``, in the order given."""
    return StructType([schema[name] for name in names])


MAIN_SLOTS = [f"item_{slot}" for slot in range(6)]
BACKPACK_SLOTS = [f"backpack_{slot}" for slot in range(3)]
ITEM_SLOTS = [*MAIN_SLOTS, *BACKPACK_SLOTS, "item_neutral"]

PLAYER = build_struct(
    account_id=LONG,
    player_slot=INT,
    hero_id=LONG,
    **dict.fromkeys(ITEM_SLOTS, LONG),
    leaver_status=INT,
    gold_per_min=INT,
    xp_per_min=INT,
)
MATCH = build_struct(
    radiant_win=BOOLEAN,
    duration=INT,
    start_time=LONG,
    match_id=LONG,
    cluster=INT,
    lobby_type=INT,
)
SOURCE_ROW = build_struct(PLAYER, MATCH)

MESSAGE = build_struct(msg_offset=LONG, msg_time=TIMESTAMP, msg_value=BINARY)
FETCH = build_struct(fetch_id=LONG, requested_match_id=LONG, fetched_at=TIMESTAMP)

INPUT_TABLES = {
    "match_data": SOURCE_ROW,
    "change_messages": MESSAGE,
    "match_documents": build_struct(FETCH, body=STRING),
    "match_listings": build_struct(poll_id=LONG, polled_at=TIMESTAMP, body=STRING),
    "hero_catalog": build_struct(id=LONG, name=STRING),
    "item_catalog": build_struct(id=LONG, name=STRING, localized_name=STRING),
    "catalog_documents": build_struct(
        pull_id=LONG, kind=STRING, pulled_at=TIMESTAMP, body=STRING
    ),
}

# Schemas of the two serving tables, in the column order downstream consumers expect.
SERVING_ROW = build_struct(
    account_id=LONG,
    **dict.fromkeys(BACKPACK_SLOTS, STRING),
    cluster=INT,
    duration=INT,
    gold_per_min=INT,
    hero=STRING,
    **dict.fromkeys(MAIN_SLOTS, STRING),
    item_neutral=STRING,
    leaver_status=INT,
    lobby_type=INT,
    match_id=LONG,
    player_slot=INT,
    win=BOOLEAN,
    start_time=TIMESTAMP,
    xp_per_min=INT,
)
DAY_ROW = build_struct(
    match_id=LONG,
    account_id=LONG,
    duration=INT,
    year=INT,
    month=INT,
    day=INT,
    hero=STRING,
    items=ArrayType(STRING),
    xp_per_min=INT,
    gold_per_min=INT,
    win=BOOLEAN,
)
