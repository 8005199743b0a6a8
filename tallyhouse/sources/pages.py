"""Parsing for paginated source responses, where each page body is a JSON array of invoice lines."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    forall,
    from_json,
    get,
    lit,
    posexplode_outer,
    when,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.parsing import parse_day
from tallyhouse.operators.latest import keep_latest
from tallyhouse.sources.schemas import LINE_KEY, SOURCE_RECORD_SCHEMA

# Deduplication order: keep the record from the latest response, breaking ties by highest position in the page.
RECORD_ORDER = ("response_id", "record_position")

_HTTP_OK = 200
_SENTINEL = f"seal_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def explode_pages(
    pages: DataFrame, record_type: str = f"struct<{SOURCE_RECORD_SCHEMA}>"
) -> DataFrame:
    """Explode pages into one row per record. A page with no records yields one row with a null `record`.

    Replaces `body` with `is_good`, `record_position` (zero-based) and `record`. `is_good` is true if
    the status is 200 and the body is a complete JSON array of objects. Any other page yields no
    records, even if part of its body is valid.

    By default Spark accepts a single object as an array and ignores text after the closing bracket.
    To reject both, the body is wrapped in an array that must contain only the body and a random
    sentinel, which detects a body that adds elements or closes the array early. `record_type` must
    be able to hold the line key, as that field carries the sentinel.
    """
    body = when(col("http_status") == _HTTP_OK, col("body"))
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), body, lit(f',[{{"{LINE_KEY}":"{_SENTINEL}"}}]]}}')
    )
    parsed = from_json(
        envelope,
        f"{_SENTINEL} array<array<{record_type}>>, malformed string",
        _STRICT_JSON_OPTIONS,
    )
    envelope_items = col("page")[_SENTINEL]
    records = get(envelope_items, 0)
    sentinel = get(get(envelope_items, 1), 0)[LINE_KEY]
    has_only_objects = forall(records, lambda record: record.isNotNull())
    is_well_formed = (
        (sentinel == _SENTINEL) & col("page.malformed").isNull() & has_only_objects
    )
    page_columns = [column for column in pages.columns if column != "body"]
    return (
        pages.select(*page_columns, parsed.alias("page"))
        .select(*page_columns, when(is_well_formed, records).alias("records"))
        .select(
            *page_columns,
            col("records").isNotNull().alias("is_good"),
            posexplode_outer("records").alias("record_position", "record"),
        )
    )


def parse_page_records(pages: DataFrame) -> DataFrame:
    """Explode pages, flatten the source fields into columns and add an `is_accepted` flag.

    A record is accepted if it has a line key and a parseable date in the month requested for its page.
    """
    in_month = month_start(parse_day("record.date")) == col("month_start")
    is_accepted = coalesce(col(f"record.{LINE_KEY}").isNotNull() & in_month, lit(False))
    return (
        explode_pages(pages)
        .select("*", is_accepted.alias("is_accepted"), "record.*")
        .drop("record")
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest accepted record for each line key."""
    return keep_latest(records.filter("is_accepted"), [LINE_KEY], RECORD_ORDER)


def summarize_responses(records: DataFrame) -> DataFrame:
    """Return one row per response with its `is_good` flag and its total and accepted record counts."""
    return records.groupBy(
        "response_id", "feed_id", "month_start", "page_number", "fetched_at", "is_good"
    ).agg(
        count("record_position").alias("records"),
        count_if("is_accepted").alias("accepted_records"),
    )


def get_latest_source_counts(source_counts: DataFrame) -> DataFrame:
    """Return the latest row count reported by the source for each feed and month."""
    return keep_latest(
        source_counts, ["feed_id", "month_start"], ["checked_at", "expected_rows"]
    )
