"""Staging: one typed, cleaned row per invoice line."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tallyhouse.functions.parsing import parse_day, parse_decimal, parse_whole
from tallyhouse.functions.text import cleaned, coalesce_unassigned
from tallyhouse.operators.latest import keep_latest, keep_latest_in_ranges
from tallyhouse.operators.spread import reduce_by_key
from tallyhouse.sources.schemas import DELIVERY_ORDER, LINE_KEY, LOAD_ID, ROW_ID

# Maps each staged column to its raw source column and parser.
STAGED_COLUMNS = {
    "invoice_id": (LINE_KEY, col),
    "store_id": ("store", col),
    "vendor_id": ("vendor_no", col),
    "item_id": ("itemno", col),
    "transaction_date": ("date", parse_day),
    "store_name": ("name", cleaned),
    "city": ("city", cleaned),
    "county": ("county", cleaned),
    "category_name": ("category_name", cleaned),
    "vendor_name": ("vendor_name", cleaned),
    "item_description": ("im_desc", cleaned),
    "pack_size": ("pack", parse_whole),
    "bottle_volume_ml": ("bottle_volume_ml", parse_decimal),
    "state_bottle_cost": ("state_bottle_cost", parse_decimal),
    "state_bottle_retail": ("state_bottle_retail", parse_decimal),
    "bottles_sold": ("sale_bottles", parse_whole),
    "revenue": ("sale_dollars", parse_decimal),
    "volume_liters_sold": ("sale_liters", parse_decimal),
    "volume_gallons_sold": ("sale_gallons", parse_decimal),
    ROW_ID: (ROW_ID, col),
    LOAD_ID: (LOAD_ID, col),
}


@cache
def _typed_columns() -> tuple[Column, ...]:
    return tuple(
        parser(source).alias(name) for name, (source, parser) in STAGED_COLUMNS.items()
    )


def parse_raw_records(raw_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Rename, clean and cast the raw columns, appending any `extra_cols` derived from them."""
    return raw_df.select(*_typed_columns(), *extra_cols)


def get_latest_lines(
    parsed_df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest parsed record per invoice line, range-partitioned for writing if `partition_by` is set."""
    if partition_by:
        return keep_latest_in_ranges(
            parsed_df, ["invoice_id"], DELIVERY_ORDER, partition_by
        )
    return keep_latest(parsed_df, ["invoice_id"], DELIVERY_ORDER)


def build_staged_lines(raw_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Build the staging table, parsing before deduplication to shuffle numbers and dates rather than strings."""
    return get_latest_lines(parse_raw_records(raw_df, *extra_cols))


def get_latest_raw_records(
    raw_df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest unparsed record per invoice line, range-partitioned for writing if `partition_by` is set."""
    if partition_by:
        return keep_latest_in_ranges(raw_df, [LINE_KEY], DELIVERY_ORDER, partition_by)
    return reduce_by_key(
        raw_df, [LINE_KEY], lambda df: keep_latest(df, [LINE_KEY], DELIVERY_ORDER)
    )


def summarize_load_history(raw_df: DataFrame) -> DataFrame:
    """Return the delivery count and first load ID for each invoice line. Exact duplicates count once."""
    aggregates = (
        count_distinct(ROW_ID).alias("delivery_count"),
        F.min(LOAD_ID).alias("first_load_id"),
    )
    return reduce_by_key(
        raw_df, [LINE_KEY], lambda df: df.groupBy(LINE_KEY).agg(*aggregates)
    )


def get_latest_store_attributes(staged_df: DataFrame) -> DataFrame:
    """Return each store's name and location from its most recently loaded invoice line."""
    lines_df = staged_df.filter("store_id is not null")
    return keep_latest(
        lines_df, ["store_id"], [LOAD_ID, "transaction_date", "invoice_id"]
    ).select(
        "store_id",
        "store_name",
        coalesce_unassigned("city").alias("city"),
        coalesce_unassigned("county").alias("county"),
        col(LOAD_ID).alias("ingested_at"),
    )
