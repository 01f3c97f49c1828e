"""UTC conversions that use plain arithmetic to stay independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    day,
    expr,
    floor,
    month,
    try_add,
    try_multiply,
    weekday,
    year,
)

from matchlake.functions.columns import ColumnOrName, as_column, floor_to, alias_columns

HOUR = 3600
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def utc_timestamp(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC ``TIMESTAMP_NTZ``."""
    return _epoch() + as_column(seconds) * expr("INTERVAL '1' SECOND")


def utc_timestamp_of_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC ``TIMESTAMP_NTZ``, returning null on overflow."""
    return try_add(_epoch(), try_multiply(expr("INTERVAL '0.001' SECOND"), millis))


def utc_hour(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC timestamp truncated to the hour."""
    return utc_timestamp(floor_to(seconds, HOUR))


def utc_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(as_column(seconds) / DAY).cast("int"))


def utc_week(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to the start date (Monday) of the UTC week."""
    return week_start(utc_date(seconds))


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before ``date``."""
    return date_sub(date, weekday(date))


def calendar_columns(seconds: ColumnOrName) -> list[Column]:
    """Derive UTC ``year``, ``month`` and ``day`` columns from epoch seconds."""
    date = utc_date(seconds)
    return alias_columns(year=year(date), month=month(date), day=day(date))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to epoch microseconds."""
    seconds = (as_column(timestamp) - _epoch()).cast("decimal(19, 6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
