"""Data profiling for the raw table as stored, including duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, desc, upper, when

from tallyhouse.functions.measures import weighted_count
from tallyhouse.functions.parsing import parse_day, parse_decimal, parse_whole
from tallyhouse.functions.text import is_blank
from tallyhouse.models.staging import STAGED_COLUMNS
from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.ranking import add_row_number, top_n, with_global_aggregates
from tallyhouse.storage.scratch import checkpointed


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per `field_name` and exact `field_value`, including nulls, in a single scan."""
    unpivoted = df.unpivot([], list(columns), "field_name", "field_value")
    return unpivoted.groupBy("field_name", "field_value").agg(
        count("*").alias("row_count")
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Count nulls, blanks, distinct values and cast failures for each column.

    Rows are pre-aggregated by value, so each distinct value is evaluated only once.
    """
    counts = value_counts(raw, raw.columns)
    # Add a zero-count row per column so that an empty table still produces a profile.
    zero_counts = create_local_df(
        raw.sparkSession,
        [(name, None, 0) for name in raw.columns],
        counts.schema.toDDL(),
    )
    value = col("field_value")
    return (
        counts.unionByName(zero_counts)
        .groupBy(col("field_name").alias("column_name"))
        .agg(
            F.sum("row_count").alias("row_count"),
            weighted_count(value.isNull(), "row_count").alias("null_count"),
            weighted_count(is_blank(value), "row_count").alias("blank_count"),
            count(value).alias("distinct_count"),
            F.sum(_fails_cast(value).cast("int") * col("row_count")).alias(
                "unreadable_count"
            ),
        )
    )


def _fails_cast(value: Column) -> Column:
    """Return whether staging casts a non-null value of column `field_name` to null, or null for string columns."""
    failure_conditions = []
    for parser in (parse_day, parse_whole, parse_decimal):
        columns = [
            source
            for source, column_parser in STAGED_COLUMNS.values()
            if column_parser is parser
        ]
        failure_conditions.append(
            when(
                col("field_name").isin(columns),
                value.isNotNull() & parser(value).isNull(),
            )
        )
    return coalesce(*failure_conditions)


def top_frequent_values(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return a column's `n` most frequent non-null values, with its overall distinct and null counts."""
    counts = checkpointed(df.groupBy(column).agg(count("*").alias("row_count")))
    top_values = top_n(
        counts.filter(col(column).isNotNull()),
        [desc("row_count"), asc(column)],
        n,
        "count_rank",
    )
    null_rows = weighted_count(col(column).isNull(), "row_count")
    return with_global_aggregates(
        top_values, counts, distinct_values=count(column), null_rows=null_rows
    )


def find_locations_without_county(raw: DataFrame) -> DataFrame:
    """Return city, address and zip code value counts for rows with a null county."""
    return value_counts(
        raw.filter("county is null"), ["city", "address", "zipcode"]
    ).filter("field_value is not null")


def list_name_variants(raw: DataFrame, category_keyword: str = "VODKA") -> DataFrame:
    """List category and vendor name variants with their sort order, flagging categories that contain the keyword."""
    variants = value_counts(raw, ["category_name", "vendor_name"]).withColumnRenamed(
        "field_value", "raw_value"
    )
    numbered = add_row_number(
        variants.dropna(), [asc("raw_value")], "sort_order", within=["field_name"]
    )
    has_keyword = (col("field_name") == "category_name") & upper("raw_value").contains(
        category_keyword.upper()
    )
    return numbered.withColumn(f"is_{category_keyword.lower()}", has_keyword)
