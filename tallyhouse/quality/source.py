"""Pre-load completeness and schema drift checks on source responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    map_keys,
    try_element_at,
    when,
)

from tallyhouse.sources.pages import get_latest_source_counts, explode_pages
from tallyhouse.sources.schemas import LINE_KEY, SOURCE_FIELDS
from tallyhouse.storage.scratch import checkpointed


def check_fetch_completeness(pages: DataFrame, source_counts: DataFrame) -> DataFrame:
    """Check that each feed and month has no missing pages, a final empty page and the expected line count."""
    is_good = col("is_good")
    page_number = col("page_number")
    fetches = (
        explode_pages(pages, f"struct<{LINE_KEY} string>")
        .groupBy("feed_id", "month_start")
        .agg(
            count_distinct(when(is_good, page_number)).alias("good_pages"),
            count_distinct(when(is_good & (page_number >= 1), page_number)).alias(
                "numbered_pages"
            ),
            greatest(F.max(page_number), lit(0)).alias("last_page"),
            bool_or(is_good & col("record_position").isNull()).alias("finished"),
            count_distinct(f"record.{LINE_KEY}").alias("line_count"),
        )
        .withColumn("missing_pages", col("last_page") - col("numbered_pages"))
    )
    return (
        fetches.join(
            get_latest_source_counts(source_counts), ["feed_id", "month_start"], "left"
        )
        .select(
            "feed_id",
            "month_start",
            "good_pages",
            "missing_pages",
            "finished",
            "line_count",
            "expected_rows",
        )
        .withColumn(
            "complete",
            expr("missing_pages = 0 and finished and line_count <=> expected_rows"),
        )
    )


def profile_source_fields(pages: DataFrame) -> DataFrame:
    """Return monthly present, null and absent counts per top-level field, and whether it is in the raw schema."""
    field_names = array_distinct(map_keys("record"))
    # Append a null field name to every record; its count gives the month's total record count.
    fields = (
        explode_pages(pages, "map<string, string>")
        .filter("record is not null")
        .select(
            "month_start",
            "record",
            explode(array_append(field_names, None)).alias("field_name"),
        )
    )
    is_null = try_element_at("record", col("field_name")).isNull()
    aggregations = (
        count("*").alias("present_count"),
        count_if(is_null).alias("null_count"),
    )
    field_counts = checkpointed(
        fields.groupBy("month_start", "field_name").agg(*aggregations)
    )
    record_counts = field_counts.filter("field_name is null").select(
        "month_start", col("present_count").alias("records")
    )
    return (
        field_counts.filter("field_name is not null")
        .join(record_counts, "month_start")
        .select(
            "month_start",
            "field_name",
            "present_count",
            "null_count",
            (col("records") - col("present_count")).alias("absent_count"),
            col("field_name").isin(*SOURCE_FIELDS).alias("is_known"),
        )
    )
