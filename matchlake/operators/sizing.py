"""DataFrame size estimates for choosing join strategies and task counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    map_entries,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from matchlake.functions.columns import bigint

BROADCAST_LIMIT_BYTES = 64 << 20

_FIELD_BYTES = 8
_HEADER_BYTES = 24


def stored_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size, or a very large value if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression estimating the size of ``rows`` in a hash table."""
    return zeroifnull(F.sum(_estimate_value_bytes(struct("*"), rows.schema)))


def fits_broadcast(stored: DataFrame) -> bool:
    """Check whether ``stored``, a DataFrame read directly from files, is small enough to broadcast.

    Large files are ruled out without a scan. Small files can decompress to any size, so their
    rows are always measured.
    """
    if stored_bytes(stored) > BROADCAST_LIMIT_BYTES:
        return False
    return stored.agg(estimate_total_bytes(stored)).first()[0] <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``stored`` fits, otherwise a sort-merge join, which can spill."""
    return broadcast(stored) if fits_broadcast(stored) else stored.hint("merge")


def estimate_num_tasks(spark: SparkSession, count: int, per_task: int) -> int:
    """Return the number of tasks needed for ``count`` rows at ``per_task`` rows each.

    If more than one is needed, use at least the default parallelism so no core is idle.
    """
    num_tasks = -(-count // per_task)
    return max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else 1


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        field_sizes = (
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
        return sum(field_sizes, bigint(_HEADER_BYTES))
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        total_bytes = aggregate(
            value,
            bigint(0),
            lambda acc, x: acc + _estimate_value_bytes(x, element_type),
        )
        return zeroifnull(total_bytes) + _HEADER_BYTES
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    if isinstance(data_type, (StringType, BinaryType)):
        return zeroifnull(octet_length(value)) + bigint(_FIELD_BYTES)
    return bigint(_FIELD_BYTES)
