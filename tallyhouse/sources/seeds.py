"""Read and write seed files: manually maintained mappings stored as CSV with a header."""

from pyspark.sql import DataFrame, SparkSession

# Escape quotes by doubling them, as spreadsheets do.
_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}


def write_seed_file(mapping: DataFrame, path: str) -> None:
    """Export a mapping for editing, preserving surrounding whitespace and keeping nulls distinct from empty strings."""
    mapping.write.options(
        **_CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)


def read_seed_file(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a mapping, failing fast on a header mismatch or malformed row to avoid incorrect mappings."""
    # With the default nullValue (the empty string), a quoted "" would also be read as null.
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "nullValue": "\0",
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)
