"""Strict, typed JSON parsing in one pass.

``from_json`` alone is too permissive for raw data: it returns partial results for truncated input,
ignores content after the first value, and coerces any value into a string field. Here input is
valid only if it is exactly one complete JSON object, and a field of the wrong type becomes null.
"""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from matchlake.functions.columns import ColumnOrName, as_column
from matchlake.functions.sql import quoted, string_literal
from matchlake.schemas import BOOLEAN, STRING, build_struct

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
_CORRUPT_RECORD_COLUMN = "_matchlake_fault"

# The input is wrapped in an array and followed by a sentinel, reached only if the input is
# complete. Both use an unguessable key, so input that closes the array cannot reopen it.
_SENTINEL_KEY = f"seal_{secrets.token_hex(16)}"
_WRAPPER_PREFIX = f'{{"{_SENTINEL_KEY}":['
_WRAPPER_SUFFIX = f',{{"{_SENTINEL_KEY}":true}}]}}'


def parse_json(
    df: DataFrame, json_col: ColumnOrName, schema: StructType, output_col: str = "json"
) -> DataFrame:
    """Parse ``json_col`` into ``output_col`` using ``schema``; invalid input yields null.

    Clean input is parsed once. Only input that causes a parse error is parsed again, to distinguish
    a type mismatch from malformed JSON. Supports streaming DataFrames.
    """
    text_df = df.withColumn("_text", as_column(json_col))
    elements = f"_framed.{_SENTINEL_KEY}"
    is_clean = f"_framed.{_CORRUPT_RECORD_COLUMN} IS NULL AND size({elements}) = 2 AND get({elements}, 1).{_SENTINEL_KEY}"
    is_well_formed = f"to_json({_parse_wrapped(StructType())}) = '{_WRAPPER_PREFIX}{{}}{_WRAPPER_SUFFIX}'"
    value = _decode_fields(f"get({elements}, 0)", schema)
    if _wire_type(schema, by_element=True) == _wire_type(schema):
        value = f"IF({is_clean} OR {is_well_formed}, {value}, NULL)"
    else:
        fallback = _parse_by_element("_text", schema)
        value = f"CASE WHEN {is_clean} THEN {value} WHEN {is_well_formed} THEN {fallback} END"
    # The generator blocks predicate pushdown, which would re-parse the JSON for each filter.
    pushdown_barrier = f"explode_outer(array({value})) AS {quoted(output_col)}"
    return text_df.selectExpr(
        "*", f"{_parse_wrapped(_wire_type(schema))} AS _framed"
    ).selectExpr("* EXCEPT (_text, _framed)", pushdown_barrier)


def _parse_wrapped(wire_type: StructType) -> str:
    wrapper_schema = build_struct(
        **{
            _SENTINEL_KEY: ArrayType(
                build_struct(wire_type, **{_SENTINEL_KEY: BOOLEAN})
            ),
            _CORRUPT_RECORD_COLUMN: STRING,
        }
    )
    return _from_json(
        f"concat('{_WRAPPER_PREFIX}', _text, '{_WRAPPER_SUFFIX}')", wrapper_schema
    )


def _parse_by_element(json_expr: str, schema: StructType) -> str:
    """Build SQL to parse array elements separately, so a type mismatch affects only its element."""
    parsed = _from_json(json_expr, _wire_type(schema, by_element=True))
    # The lambda binds the result to a name, so the JSON is parsed once rather than once per field.
    return f"transform(array({parsed}), parsed -> {_decode('parsed', schema, by_element=True)})[0]"


def _wire_type(data_type: DataType, by_element: bool = False) -> DataType:
    """Return the type for ``from_json``. Strings are read as variants to keep their JSON type."""
    if isinstance(data_type, StringType):
        return VariantType()
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _wire_type(field.dataType, by_element))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        if by_element and isinstance(data_type.elementType, StructType):
            return ArrayType(STRING)
        return ArrayType(
            VariantType() if by_element else _wire_type(data_type.elementType)
        )
    return data_type


def _decode(value: str, data_type: DataType, by_element: bool = False) -> str:
    """Build SQL to convert ``value`` from its wire type to ``data_type``."""
    if _wire_type(data_type, by_element) == data_type:
        return value
    if isinstance(data_type, StringType):
        return (
            f"IF(schema_of_variant({value}) = 'STRING', CAST({value} AS STRING), NULL)"
        )
    if isinstance(data_type, StructType):
        return _decode_fields(value, data_type, by_element)
    element_type = data_type.elementType
    if not by_element:
        element = _decode("element", element_type)
    elif isinstance(element_type, StructType):
        parsed = _parse_by_element("element", element_type)
        element = f"IF(startswith(element, '{{'), {parsed}, NULL)"
    else:
        wrapped = "to_json(named_struct('value', element))"
        element = (
            f"{_parse_by_element(wrapped, build_struct(value=element_type))}.value"
        )
    return f"transform({value}, element -> {element})"


def _decode_fields(value: str, schema: StructType, by_element: bool = False) -> str:
    fields = ", ".join(
        f"{string_literal(field.name)}, "
        + _decode(f"{value}.{quoted(field.name)}", field.dataType, by_element)
        for field in schema
    )
    return f"IF({value} IS NULL, NULL, named_struct({fields}))"


def _from_json(json_expr: str, schema: StructType) -> str:
    options = f"map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', '{_CORRUPT_RECORD_COLUMN}')"
    return f"from_json({json_expr}, {string_literal(schema.json())}, {options})"
