"""General-purpose helpers for building column expressions."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    equal_null,
    isnotnull,
    lit,
    pmod,
    stack,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword, for use in ``select``, ``groupBy`` or ``agg``."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def explode_rows(*rows: Mapping[str, ColumnOrName]) -> Column:
    """Expand each input row into one row per mapping, with keys as columns. Use in ``select``."""
    names = list(rows[0])
    return stack(lit(len(rows)), *[row[name] for row in rows for name in names]).alias(
        *names
    )


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where all ``columns`` are non-null."""
    return reduce(and_, map(isnotnull, columns))


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~equal_null(left, right)


def bigint(value: int | None) -> Column:
    """Return a ``bigint`` literal, matching the result type of ``count``."""
    return lit(value).cast("bigint")


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return as_column(value) - pmod(value, step)


def quotient(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", value, lit(divisor))


def value_or_null(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Return ``value`` where ``condition`` is true, otherwise null, which aggregates ignore."""
    return when(as_column(condition), as_column(value))


def sum_if(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(value_or_null(condition, value).otherwise(0))


def unique_value_or_null(value: ColumnOrName) -> Column:
    """Aggregate a group to its only distinct non-null ``value``, or null if there are several."""
    return value_or_null(F.min(value) == F.max(value), F.min(value))
