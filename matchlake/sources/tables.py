"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from matchlake.files import Folder
from matchlake.schemas import INPUT_TABLES

# Process a backlog in micro-batches of about this size to limit reprocessing after a restart.
STREAM_DEFAULTS = {"maxBytesPerTrigger": str(64 << 30)}

# By default, Spark ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table from the beginning, picking up new files as they arrive."""
    return stream_parquet(spark, table_path(data_dir, name), INPUT_TABLES[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a Parquet file or folder. ``options`` are passed to Spark's file source."""
    if Folder(spark, path).is_file():
        # The file source requires a folder or a glob, so express a single file as a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return (
        file_stream_reader(spark, options)
        .schema(schema)
        .parquet(path, recursiveFileLookup=True)
    )


def file_stream_reader(
    spark: SparkSession, options: Mapping[str, str] | None = None
) -> DataStreamReader:
    """Create a file stream reader with a bounded micro-batch size.

    The limit is in bytes unless ``options`` sets ``maxFilesPerTrigger``.
    """
    options = {name.lower(): value for name, value in (options or {}).items()}
    defaults = {} if "maxfilespertrigger" in options else STREAM_DEFAULTS
    return spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS, **defaults).options(
        **options
    )
