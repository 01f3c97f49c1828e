"""Strict JSON parsing, checked against Python's parser. All malformed input is synthetic."""

import json

import pytest
from pyspark.sql.functions import col, try_validate_utf8
from pyspark.sql.types import ArrayType, DataType, StructType

from matchlake.operators.parsing import parse_json
from matchlake.schemas import BOOLEAN, INT, LONG, MESSAGE, STRING, build_struct
from matchlake.sources.changes import parse_changes, detect_schema_block
from tests.inputs import make_envelope, make_df, insert, make_message, make_source_row
from tests.support import assert_rows, tuples

FLAT_SCHEMA = build_struct(
    id=LONG, name=STRING, inner=build_struct(small=INT, flag=BOOLEAN)
)
NESTED_SCHEMA = build_struct(
    FLAT_SCHEMA,
    parts=ArrayType(build_struct(id=LONG, name=STRING, steps=ArrayType(INT))),
)

VALID_JSON = (
    '{"skipped":[1.5,{"a":"}]"}],"id":12,"name":"é\\"x","inner":{"small":3,"flag":true},'
    '"parts":[{"id":4,"name":"p","steps":[5,null]},null]}'
)
TYPE_MISMATCH_JSON = [
    '{"id":"12","name":12,"inner":{"small":1.5,"flag":1}}',
    '{"id":1e3,"name":true,"inner":[{"small":1}],"parts":{"id":1}}',
    '{"id":9223372036854775808,"name":{"a":1},"inner":{"small":2147483648,"flag":"true"}}',
    '{"id":"","name":"","inner":"","parts":""}',
    '{"parts":[7,{"id":[1],"name":"kept","steps":[1,"2",{},3]},[],true,{"id":2}],"id":5}',
    '{"ID":1,"Name":"other case","id":2}',
]
NON_OBJECT_INPUTS = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"id":1}]',
    '{"id":1},{"id":2}',
    "<html>",
]
NONSTANDARD_JSON = [
    "{'id':1}",
    '{"id":NaN}',
    '{"id":01}',
    '{"id":1,}',
    "{id:1}",
    '{"name":"a\nb"}',
]


def conform_to_type(value: object, data_type: DataType) -> object:
    """Conform a decoded JSON value to ``data_type``, replacing type mismatches with null."""
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: conform_to_type(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [conform_to_type(element, data_type.elementType) for element in value]
    if type(value) is int and data_type in (INT, LONG):
        limit = 2 ** (31 if data_type == INT else 63)
        return value if -limit <= value < limit else None
    return (
        value if (type(value), data_type) in ((str, STRING), (bool, BOOLEAN)) else None
    )


def parse_json_strictly(text: bytes | None, schema: StructType) -> object:
    try:
        return (
            conform_to_type(json.loads(text.decode(), parse_constant=int), schema)
            if text
            else None
        )
    except ValueError:
        return None


def make_corrupted_variants(text: bytes) -> list[bytes]:
    """Return every truncation and one-byte deletion of ``text``, plus copies with trailing data."""
    truncations = [text[:end] for end in range(len(text))]
    deletions = [text[:index] + text[index + 1 :] for index in range(len(text))]
    suffixes = [
        b" \n",
        b"}",
        b"]",
        b",",
        b"x",
        text,
        b'],"x":[0',
        b'],"x":[{}',
        b',{}],"x":[0',
        b"]}",
    ]
    return truncations + deletions + [text + suffix for suffix in suffixes]


@pytest.mark.parametrize("schema", [FLAT_SCHEMA, NESTED_SCHEMA], ids=["flat", "nested"])
def test_parse_json_matches_strict_reference_parser(spark, schema):
    texts = [
        text.encode()
        for text in (
            VALID_JSON,
            *TYPE_MISMATCH_JSON,
            *NON_OBJECT_INPUTS,
            *NONSTANDARD_JSON,
        )
    ]
    texts += [
        None,
        *make_corrupted_variants(VALID_JSON.encode()),
        *make_corrupted_variants(TYPE_MISMATCH_JSON[4].encode()),
    ]
    df = make_df(spark, "text BINARY", [(text,) for text in texts])
    parsed = parse_json(df, try_validate_utf8(col("text").cast("string")), schema)
    assert dict(tuples(parsed)) == {
        text: parse_json_strictly(text, schema) for text in texts
    }
    assert parsed.count() == len(texts)


def test_large_document_is_parsed_in_full(spark):
    text = json.dumps({"padding": "x" * 3_000_000, "id": 1})
    df = make_df(spark, "text STRING", [(text,), (text[:-1],)])
    assert_rows(parse_json(df, "text", FLAT_SCHEMA).select("json.id"), [(1,), (None,)])


def test_skipping_schema_block_preserves_results(spark):
    valid_value = insert(0)["msg_value"]
    null_schema = make_envelope("u", make_source_row(), make_source_row(hero_id=2)) | {
        "schema": None
    }
    trailing_comma = valid_value.partition(b'"payload"')[0] + b"}"
    values = [valid_value] * 20 + [
        None,
        null_schema,
        trailing_comma,
        *make_corrupted_variants(valid_value),
    ]
    messages = make_df(
        spark,
        MESSAGE,
        [make_message(offset, value) for offset, value in enumerate(values)],
    )

    assert detect_schema_block(messages) == valid_value.partition(b'"payload"')[0]
    assert tuples(parse_changes(messages)) == tuples(
        parse_changes(messages, schema_block=b"")
    )


@pytest.mark.parametrize(
    "opening",
    [
        *[b'{"schema":{"cut":[,', b'{"schema":NaN,', b'{"schema":{"a":1,', b"{"],
        b'{"schema":"\xff",',
        pytest.param(b'{"schema":' + b"[" * 1200 + b"]" * 1200 + b",", id="too deep"),
    ],
)
def test_invalid_prefix_is_not_detected_as_schema_block(spark, opening):
    messages = make_df(
        spark, MESSAGE, [make_message(1, opening + b'"payload":{"op":"c"}}')]
    )
    assert detect_schema_block(messages) is None
