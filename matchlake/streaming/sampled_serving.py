"""Serving job for a source table whose schema is inferred from a sample rather than declared."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    isnotnull,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from matchlake.files import Folder
from matchlake.operators.reshape import create_empty_df
from matchlake.plans.serving_rows import validate_changes
from matchlake.schemas import DOUBLE, LONG, SERVING_ROW, STRING, build_struct
from matchlake.sources.changes import IMAGE
from matchlake.sources.samples import (
    parse_with_sampled_schema,
    infer_payload_schema,
    sample_insert,
    get_or_create_schema,
)
from matchlake.sources.tables import read_table, stream_table
from matchlake.streaming.serving import ServingJob, ServingTargets
from matchlake.workspace import resolve_output_folder

_SERVED_ROW = build_struct(build_struct(msg_offset=LONG), SERVING_ROW)
_NUMERIC_COMPATIBLE_TYPES = (LONG, DOUBLE, STRING)


class SampledServingJob(ServingJob):
    """Reads exactly the after-image fields in the sampled ``payload`` schema.

    Standard columns missing from the sample are null, and extra fields are included in the output.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        dictionary_dir: str,
        targets: ServingTargets = ServingTargets(),
        *,
        payload: StructType,
        last_batch_wins: bool = False,
    ):
        row_schema = build_sampled_serving_schema(payload)
        super().__init__(
            spark,
            folder,
            dictionary_dir,
            targets,
            row=row_schema,
            last_batch_wins=last_batch_wins,
        )
        self._image = payload["after"].dataType

    def result(self) -> DataFrame:
        """Return the appended table, with extra fields listed in ``extra_fields`` as name=value."""

        def format_entry(name: str, column: str) -> Column:
            is_nested = isinstance(self._image[name].dataType, (ArrayType, StructType))
            text = to_json(column) if is_nested else col(column).cast(STRING)
            return concat(lit(f"{name}="), text)

        entries = array(
            *[format_entry(*names) for names in _extra_columns(self._image).items()]
        )
        extra_fields = sort_array(array_compact(entries.cast(ArrayType(STRING))))
        return self.appended.read().select(
            *_SERVED_ROW.names, extra_fields.alias("extra_fields")
        )

    def _screen(self, messages: DataFrame, heroes: DataFrame) -> DataFrame:
        sampled_cols = {
            name: col(f"after.f{index}") for index, name in enumerate(self._image.names)
        }

        def cast_standard_field(field: StructField) -> Column:
            is_castable = (
                field.name in sampled_cols
                and self._image[field.name].dataType in _NUMERIC_COMPATIBLE_TYPES
            )
            value = sampled_cols[field.name] if is_castable else lit(None)
            return value.try_cast(field.dataType).alias(field.name)

        columns = {
            column: sampled_cols[name]
            for name, column in _extra_columns(self._image).items()
        }
        columns["after"] = when(
            isnotnull("after"), struct(*map(cast_standard_field, IMAGE))
        )
        return validate_changes(
            parse_with_sampled_schema(messages, self._image).withColumns(columns),
            heroes,
        )


def build_sampled_serving_schema(payload: StructType) -> StructType:
    """Build the serving schema: the standard columns plus any extra fields in ``payload``."""
    image_schema = payload["after"].dataType
    extra_types = {
        column: image_schema[name].dataType
        for name, column in _extra_columns(image_schema).items()
    }
    return build_struct(_SERVED_ROW, **extra_types)


def stream_serving_from_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve the topic with a schema inferred from its latest insert and saved for later runs.

    Nothing is consumed until the topic contains an insert.
    """
    folder = Folder(spark, resolve_output_folder(spark, out_dir))
    messages = read_table(spark, data_dir, "change_messages")
    payload = get_or_create_schema(
        folder, lambda: infer_payload_schema(sample_insert(messages, latest=True))
    )
    if payload is None:
        return create_empty_df(
            spark, build_struct(_SERVED_ROW, extra_fields=ArrayType(STRING))
        )
    job = SampledServingJob(spark, folder.path, data_dir, payload=payload)
    return job.catch_up(stream_table(spark, data_dir, "change_messages")).result()


def _extra_columns(image_schema: StructType) -> dict[str, str]:
    """Map each non-standard field to ``extra_<name>``, or ``extra_<index>`` if not snake_case."""
    return {
        name: f"extra_{name if re.fullmatch('[a-z][a-z0-9_]*', name) else index}"
        for index, name in enumerate(image_schema.names)
        if name not in IMAGE.names
    }
