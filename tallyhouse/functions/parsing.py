"""Parse source strings into typed columns. Malformed values become null instead of failing the job.

Spark's casts are too lenient on their own: they accept '2024', '1e3' and 'NaN', which are invalid
in this source. Values are therefore validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

from tallyhouse.functions import ColumnOrName, as_column

_TIME_PATTERN = r"\d\d(?::\d\d){0,2}(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)?"
_DATE_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d(?:T{_TIME_PATTERN})?\z"
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?\d+(?:\.\d+)? *\z"


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(pattern), text).try_cast(data_type)


def parse_day(text: ColumnOrName) -> Column:
    """Parse a valid yyyy-MM-dd date, ignoring an optional 'T' and time suffix."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_whole(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer as bigint. Values like '12.0' become null."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal number as double. Values like '$5', '5,10' and '750ml' become null."""
    return _cast_if_matches(text, _DECIMAL_PATTERN, "double")
