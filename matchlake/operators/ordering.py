"""Global row numbering without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from matchlake.workspace import materialize


def with_position(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Return ``df`` with a 0-based global ``position`` by ``order_by``, and the row count.

    Rows are numbered within each partition of a distributed sort. Only one summary row per
    partition is collected, to compute the global offsets. ``order_by`` should have no ties.
    """
    temp_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    numbered = materialize(df.orderBy(*order_by).withColumns(temp_cols))
    partition_stats = numbered.groupBy("_range").agg(F.min("_serial"), count("*"))
    offsets, total = {}, 0
    for partition_id, min_row_id, row_count in sorted(partition_stats.collect()):
        offsets[partition_id] = total - min_row_id
        total += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    position = col("_serial") + get(expr(f"array({offsets_sql})"), "_range")
    return numbered.withColumn("position", position).drop(*temp_cols), total
