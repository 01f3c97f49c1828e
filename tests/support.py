"""Helpers for comparing results and reading input tables without Spark."""

import functools
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from matchlake.expected import expected_sql
from matchlake.schemas import INPUT_TABLES

EXPECTED_SQL = expected_sql()


def query_duckdb(data_dir: str, query: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir`` and the named ``extra_tables``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()


@functools.cache
def exported_rows(data_dir: str) -> list[dict]:
    """Return the source table in ``data_dir`` as a list of dicts."""
    return query_duckdb(data_dir, "FROM match_data").to_pylist()


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to Arrow, which avoids shifting timestamps to the local time zone."""
    return result if isinstance(result, pa.Table) else result.toArrow()


def tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a result as tuples in a deterministic order."""
    return sort_rows(
        zip(*(column.to_pylist() for column in to_arrow_table(result).columns))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final executed plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[tuple], tolerance=1e-9
) -> None:
    """Assert that rows match in any order, comparing floats with a relative ``tolerance``."""

    def approx_if_float(value: object) -> object:
        return (
            pytest.approx(value, rel=tolerance) if isinstance(value, float) else value
        )

    assert tuples(result) == [
        tuple(map(approx_if_float, row)) for row in sort_rows(expected)
    ]


def assert_matches_sql(result: DataFrame | pa.Table, job: str, data_dir: str) -> None:
    """Assert that the schema and rows match those of the job's DuckDB reference query."""
    actual = query_duckdb(
        data_dir, "FROM result ORDER BY ALL", result=to_arrow_table(result)
    )
    expected = query_duckdb(data_dir, f"FROM ({EXPECTED_SQL[job]}) ORDER BY ALL")
    assert actual.schema == expected.schema, f"{actual.schema} != {expected.schema}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"
    for name in expected.column_names:
        actual_values, expected_values = actual[name], expected[name]
        if pa.types.is_floating(expected_values.type):
            assert actual_values.is_null().equals(expected_values.is_null()), name
            np.testing.assert_allclose(
                actual_values.to_numpy(), expected_values.to_numpy(), 1e-9, err_msg=name
            )
        elif not actual_values.equals(expected_values):
            mismatch_index = next(
                i
                for i, (a, b) in enumerate(zip(actual_values, expected_values))
                if a != b
            )
            actual_values, expected_values = (
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{name}: found {actual_values}, expected {expected_values}"
            )
