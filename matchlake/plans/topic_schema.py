"""Schema inference and schema drift detection for CDC messages."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    count,
    count_if,
    inline,
    is_variant_null,
    isnotnull,
    lit,
    map_entries,
    map_keys,
    size,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from matchlake.files import Folder
from matchlake.functions.columns import alias_columns
from matchlake.operators.parsing import parse_json
from matchlake.operators.reshape import zip_explode
from matchlake.schemas import SOURCE_ROW, STRING, select_fields, build_struct
from matchlake.sources.changes import extract_envelope_text
from matchlake.sources.samples import (
    parse_with_sampled_schema,
    infer_payload_schema,
    sample_insert,
    get_or_create_schema,
)
from matchlake.sources.tables import read_table
from matchlake.workspace import resolve_output_folder


def load_or_infer_payload_schema(messages: DataFrame, folder: str) -> StructType:
    """Load the payload schema from ``folder``; the first run infers it from the earliest insert."""
    schema_folder = Folder(messages.sparkSession, folder)
    return (
        get_or_create_schema(
            schema_folder, lambda: infer_payload_schema(sample_insert(messages))
        )
        or StructType()
    )


def schema_from_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer the payload schema from one message and count non-null values per leaf field."""
    messages = read_table(spark, data_dir, "change_messages")
    schema = build_struct(
        payload=load_or_infer_payload_schema(
            messages, resolve_output_folder(spark, out_dir)
        )
    )
    leaf_fields = list(_iter_leaf_fields(schema, (), "json"))
    non_null_counts = [
        count_if(isnotnull(path) & ~is_variant_null(path)) for _, path, _ in leaf_fields
    ]
    counts_df = (
        parse_json(
            messages, extract_envelope_text(messages), _to_permissive_type(schema)
        )
        .select(col("json").cast(_to_permissive_type(schema, numbered=True)))
        .agg(array(*non_null_counts).cast("array<bigint>").alias("filled"))
    )
    return zip_explode(
        counts_df,
        [],
        path=lit([".".join(name_parts) for name_parts, _, _ in leaf_fields]).cast(
            "array<string>"
        ),
        data_type=lit([_type_name(leaf_type) for _, _, leaf_type in leaf_fields]).cast(
            "array<string>"
        ),
        filled="filled",
    )


def sampled_after_images(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten each after image using the sampled schema, for a table with no declared schema.

    Columns come from the sample and are sorted by name. Values that do not match the inferred type
    become null. Fields that were null or strings in the sample keep any value as a string.
    """
    messages = read_table(spark, data_dir, "change_messages")
    payload_schema = load_or_infer_payload_schema(
        messages, resolve_output_folder(spark, out_dir)
    )
    after_schema = (
        payload_schema["after"].dataType if payload_schema.fields else StructType()
    )
    sorted_schema = select_fields(after_schema, *sorted(after_schema.names))
    after_images = parse_with_sampled_schema(messages, sorted_schema).select(
        "msg_offset", "after.*"
    )
    return after_images.toDF("msg_offset", *sorted_schema.names)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field seen in an after image and flag whether the declared schema includes it."""
    schema = build_struct(payload=build_struct(after=MapType(STRING, STRING)))
    messages = read_table(spark, data_dir, "change_messages")
    fields = inline(_deduplicate_keys(col("json.payload.after"))).alias(
        "field_name", "value"
    )
    return (
        parse_json(messages, extract_envelope_text(messages), schema)
        .select("msg_offset", fields)
        .groupBy("field_name")
        .agg(
            col("field_name").isin(SOURCE_ROW.names).alias("declared"),
            *alias_columns(messages=count("*"), filled=count("value")),
            *alias_columns(
                first_offset=F.min("msg_offset"), last_offset=F.max("msg_offset")
            ),
        )
    )


def _deduplicate_keys(map_column: Column) -> Column:
    """Return the map's entries, keeping only the last value for each duplicate key."""
    keys = map_keys(map_column)
    entries = map_entries(map_column)
    deduplicated = F.filter(
        entries,
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry.key
        ),
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )


def _to_permissive_type(data_type: DataType, numbered: bool = False) -> DataType:
    """Replace every leaf type with ``VariantType``, preserving the struct nesting.

    Spark cannot distinguish fields whose names differ only in case, so leaves are accessed after a
    cast to positional field names (``numbered=True``).
    """
    if not isinstance(data_type, StructType):
        return VariantType()
    names = (
        [f"f{index}" for index in range(len(data_type))]
        if numbered
        else data_type.names
    )
    types = [_to_permissive_type(field.dataType, numbered) for field in data_type]
    return StructType(list(map(StructField, names, types)))


def _iter_leaf_fields(
    data_type: DataType, name_parts: tuple[str, ...], positional_path: str
) -> Iterator[tuple[tuple[str, ...], str, DataType]]:
    """Yield each leaf field's name parts from the root, positional path and data type."""
    if not isinstance(data_type, StructType):
        yield name_parts, positional_path, data_type
        return
    for index, field in enumerate(data_type):
        yield from _iter_leaf_fields(
            field.dataType, (*name_parts, field.name), f"{positional_path}.f{index}"
        )


def _type_name(data_type: DataType) -> str:
    return "array" if isinstance(data_type, ArrayType) else data_type.simpleString()
