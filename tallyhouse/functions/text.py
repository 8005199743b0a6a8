"""String normalization for names and locations."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    trim,
    upper,
    when,
)

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.rules import LEGAL_SUFFIXES, UNASSIGNED

WHITESPACE = " \t\n\f\r"

_IRREGULAR_WHITESPACE = ("  ", "\t", "\n", "\f", "\r")
_LEGAL_SUFFIX_PATTERN = (
    rf"(?i)[,.{WHITESPACE}]*(?<!\w)(?:{'|'.join(LEGAL_SUFFIXES)})(?!\w)\.?"
)
_FIRST_PARTY_PATTERN = r"^[^/;|]*"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip all leading and trailing whitespace. Spark's `trim` only removes spaces."""
    return btrim(text, lit(WHITESPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is empty or whitespace-only. Returns null for null input."""
    return trim_whitespace(text) == ""


def cleaned(text: ColumnOrName) -> Column:
    """Trim and uppercase a string, preserving inner whitespace, empty strings and nulls."""
    return upper(trim_whitespace(text))


def coalesce_unassigned(location: ColumnOrName) -> Column:
    """Replace a null city or county with UNASSIGNED. Empty strings are not replaced."""
    return coalesce(location, lit(UNASSIGNED))


def name_key(name: ColumnOrName) -> Column:
    """Normalize a name into a join key: uppercase, trim and collapse whitespace."""
    name = as_column(name)
    # Most names have no whitespace to collapse, and substring checks are several times faster than the regex.
    needs_collapse = reduce(or_, map(name.contains, _IRREGULAR_WHITESPACE))
    return upper(
        trim(
            when(
                needs_collapse, regexp_replace(name, f"[{WHITESPACE}]+", " ")
            ).otherwise(name)
        )
    )


def without_legal_suffix(name: ColumnOrName) -> Column:
    """The cleaned name without legal forms and their punctuation: 'Foo, Inc. Bar LLC' is 'FOO BAR'."""
    return cleaned(regexp_replace(name, _LEGAL_SUFFIX_PATTERN, ""))


def primary_name(name: ColumnOrName) -> Column:
    """Extract the first party of a joint name and strip legal suffixes: 'Foo Ltd / Bar' becomes 'FOO'."""
    return without_legal_suffix(regexp_extract(name, _FIRST_PARTY_PATTERN, 0))
