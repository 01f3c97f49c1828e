"""Helpers for running NumPy and Arrow code in Spark tasks on slices of a few megabytes."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from matchlake.functions.columns import ColumnOrName

# Intermediate arrays are tens of times larger than the input text. A single text is never split,
# even if it exceeds this size.
SLICE_BYTES = 2 << 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_values(
    func: Callable[[pa.Array], object], column: ColumnOrName, return_type: str
) -> Column:
    """Apply ``func`` to ``column`` as an Arrow UDF. It must return one result per input value.

    If ``column`` is a struct, slices are sized by its first field.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(values[slc]), arrow_type) for slc in _compute_slices(values)]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(process_batch, data_type)(column)


def map_slices(
    func: Callable[[pa.RecordBatch], Mapping],
    df: DataFrame,
    schema: str,
    bulk: str = "text",
) -> DataFrame:
    """Map each slice of ``df`` to output columns with ``func``, sizing slices by column ``bulk``."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, bulk):
            yield pa.RecordBatch.from_pydict(func(batch), arrow_schema)

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def sum_over_tasks(
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    df: DataFrame,
    shape: int | tuple[int, ...],
    bulk: str = "text",
) -> np.ndarray:
    """Apply ``func`` to each partition's slices and sum the resulting arrays element-wise.

    The arrays are summed in a shuffle, so the driver collects a single array of ``shape``
    regardless of the number of tasks.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = func(_slice_batches(batches, bulk)).ravel()
        indices = np.flatnonzero(values)
        yield pa.record_batch(
            {"place": indices, "value": values[indices].astype(np.float64)}
        )

    _limit_arrow_batch_size(df.sparkSession)
    sums = (
        df.mapInArrow(process_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size from 64 MB to ``SLICE_BYTES`` unless it is already configured.

    Several copies of each batch are held off-heap, in both the JVM and the Python worker.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], bulk: str
) -> Iterator[pa.RecordBatch]:
    return (batch[slc] for batch in batches for slc in _compute_slices(batch[bulk]))


def _compute_slices(values: pa.Array) -> list[slice]:
    if pa.types.is_struct(values.type):
        return _compute_slices(values.field(0))
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_func(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return [slice(start, end) for start, end in pairwise(bounds)]
