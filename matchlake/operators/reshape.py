"""Shuffle-free reshaping. All transformations here support streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline, posexplode, posexplode_outer
from pyspark.sql.types import StructType

from matchlake.functions.columns import ColumnOrName
from matchlake.functions.sql import quoted


def flatten_children(
    df: DataFrame, array_col: str, position_col: str, *, keep_childless: bool = False
) -> DataFrame:
    """Explode ``array_col`` into one flattened row per struct, keeping the other parent columns.

    ``position_col`` names the new column holding the zero-based array index. With
    ``keep_childless``, a null or empty array produces one row with null child fields.
    """
    explode = posexplode_outer if keep_childless else posexplode
    exploded = df.select("*", explode(array_col).alias(position_col, "_child"))
    return exploded.selectExpr(f"* EXCEPT ({quoted(array_col)}, _child)", "_child.*")


def zip_explode(
    rows: DataFrame, keep: Sequence[str], /, **arrays: ColumnOrName
) -> DataFrame:
    """Zip and explode parallel arrays into one row per index and one column per keyword.

    Shorter arrays are padded with nulls. Rows in which any array is null are dropped.
    """
    return rows.select(*keep, inline(arrays_zip(*arrays.values())).alias(*arrays))


def pivot_by_position(
    df: DataFrame, array_col: str, width: int, prefix: str = "p"
) -> DataFrame:
    """Pivot the first ``width`` structs of ``array_col`` into ``p1_field``, ``p2_field``, etc.

    Positions past the end of the array are null.
    """
    fields = df.schema[array_col].dataType.elementType.names
    pivot_exprs = [
        f"get({quoted(array_col)}, {index}).{quoted(field)} AS "
        + quoted(f"{prefix}{index + 1}_{field}")
        for index in range(width)
        for field in fields
    ]
    return df.selectExpr(f"* EXCEPT ({quoted(array_col)})", *pivot_exprs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with ``schema`` that the optimizer can eliminate from joins."""
    return spark.range(0).select().to(schema.toNullable()).filter("false")


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` from ``rows`` by name, dropping any extra columns.

    Raises ``ValueError`` on a missing column or type mismatch; columns are never implicitly cast.
    """
    dtypes = dict(rows.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {dtypes.get(field.name, 'missing')}"
        for field in schema
        if dtypes.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            "columns do not match the declared schema: " + "; ".join(mismatches)
        )
    return (
        rows
        if list(dtypes) == schema.names
        else rows.selectExpr(*map(quoted, schema.names))
    )
