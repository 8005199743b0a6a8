"""Month arithmetic and date conversions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    month,
    sequence,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    when,
    year,
)

from tallyhouse.functions import ColumnOrName, as_column

_SECONDS_PER_DAY = 86_400


def day_literal(day: date) -> Column:
    """Build a literal from a date collected from the data. Plain `lit` fails on mistyped years like 0024."""
    return lit(day.isoformat()).cast("date")


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential month index. Subtracting two indexes gives the number of months between them."""
    return year(day) * 12 + month(day) - 1


def month_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of month starts from `start` to `end` inclusive, or null if `start` > `end` or either is null."""
    start, end = as_column(start), as_column(end)
    return when(start <= end, sequence(start, end, expr("interval 1 month")))


def utc_midnight(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * _SECONDS_PER_DAY)


def _to_utc_ntz(timestamp: ColumnOrName) -> Column:
    return timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp),
        expr("timestamp_ntz '1970-01-01 00:00:00'"),
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a UTC string, e.g. '2024-01-01 00:00:00+00'."""
    return concat(_to_utc_ntz(timestamp).cast("string"), lit("+00"))
