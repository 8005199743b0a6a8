"""The silver tables and the fact table. Each has one row per staged invoice line and needs no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    month,
    struct,
    try_divide,
    when,
    year,
)

from tallyhouse.functions.classes import is_return, transaction_type
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.text import name_key, coalesce_unassigned
from tallyhouse.models.mappings import (
    Mappings,
    build_category_lookup,
    build_vendor_lookup,
)
from tallyhouse.operators.lookups import broadcast_if_small
from tallyhouse.rules import OTHER

_MAPPED_COLUMNS = (
    "vendor_key",
    "vendor_name_standardized",
    "vendor_mapping_match",
    "category_key",
    "category_name_standardized",
    "category_mapping_match",
    "category_group",
    "spirit_type",
)


def with_sales_month(lines: DataFrame) -> DataFrame:
    """Add `sales_month`, the first day of the transaction month, or null if the date is missing."""
    return lines.withColumn("sales_month", month_start("transaction_date"))


def refine_geography(staged: DataFrame, *carried: str) -> DataFrame:
    """Return each invoice line's city and county, filling missing values with the default."""
    geography_columns = (
        coalesce_unassigned(column).alias(column) for column in ("city", "county")
    )
    return staged.select("invoice_id", "transaction_date", *geography_columns, *carried)


def build_core_lines(staged: DataFrame, *carried: str) -> DataFrame:
    """Refine geography and classify each line as a sale or return, passing through any `carried` columns.

    Geography is keyed by invoice and date, so it is null for an undated line. It derives from the
    same row, so it is computed inline to avoid a self-join.
    """
    has_date = col("transaction_date").isNotNull()
    return staged.select(
        "invoice_id",
        "store_id",
        "vendor_id",
        "item_id",
        "transaction_date",
        when(has_date, coalesce_unassigned("city")).alias("city"),
        when(has_date, coalesce_unassigned("county")).alias("county"),
        "store_name",
        "category_name",
        "vendor_name",
        "item_description",
        transaction_type("revenue").alias("transaction_type"),
        is_return("revenue").alias("is_return"),
        "pack_size",
        "bottle_volume_ml",
        "state_bottle_cost",
        "state_bottle_retail",
        "bottles_sold",
        "revenue",
        "volume_liters_sold",
        "volume_gallons_sold",
        *carried,
    )


def with_standard_vendor(lines: DataFrame, vendor_mapping: DataFrame) -> DataFrame:
    """Add the vendor join key, mapping match and standardized name, which falls back to the raw name."""
    return (
        lines.withColumn("vendor_key", name_key("vendor_name"))
        .join(
            broadcast_if_small(build_vendor_lookup(vendor_mapping)),
            "vendor_key",
            "left",
        )
        .select(
            *lines.columns,
            "vendor_key",
            coalesce("vendor_mapping_match", "vendor_name").alias(
                "vendor_name_standardized"
            ),
            "vendor_mapping_match",
        )
    )


def with_standard_category(lines: DataFrame, category_mapping: DataFrame) -> DataFrame:
    """Add the category join key, mapping match, standardized name (raw if unmapped), group and spirit type."""
    return (
        lines.withColumn("category_key", name_key("category_name"))
        .join(
            broadcast_if_small(build_category_lookup(category_mapping)),
            "category_key",
            "left",
        )
        .select(
            *lines.columns,
            "category_key",
            coalesce("category_mapping_match", "category_name").alias(
                "category_name_standardized"
            ),
            "category_mapping_match",
            coalesce("category_group", lit(OTHER)).alias("category_group"),
            coalesce("spirit_type", lit(OTHER)).alias("spirit_type"),
        )
    )


def standardize_lines(lines: DataFrame, mappings: Mappings) -> DataFrame:
    """Add the standardized vendor and category columns. A null match column indicates an unmapped name."""
    return with_standard_category(
        with_standard_vendor(lines, mappings.vendors), mappings.categories
    )


def find_lines_to_restate(lines: DataFrame, mappings: Mappings) -> DataFrame:
    """Return the stored lines whose mapped columns differ from the values that `mappings` produces."""
    mapped_values = struct(
        *(column for column in _MAPPED_COLUMNS if column in lines.columns)
    )
    stored_lines = lines.select(
        "invoice_id",
        "transaction_date",
        "sales_month",
        "vendor_name",
        "category_name",
        mapped_values.alias("stored"),
    )
    return standardize_lines(stored_lines, mappings).filter(
        ~mapped_values.eqNullSafe(col("stored"))
    )


def restate_lines(lines: DataFrame, mappings: Mappings) -> DataFrame:
    """Recompute the mapped columns of stored lines from `mappings`."""
    return standardize_lines(lines.drop(*_MAPPED_COLUMNS), mappings).select(
        *lines.columns
    )


def sales_fact(standardized: DataFrame, *carried: str) -> DataFrame:
    """Build the atomic fact table: standardized names, calendar columns, measures and unit prices. Includes returns."""
    return standardized.select(
        "invoice_id",
        "transaction_date",
        month_start("transaction_date").alias("sales_month"),
        year("transaction_date").cast("bigint").alias("calendar_year"),
        month("transaction_date").cast("bigint").alias("calendar_month"),
        "vendor_name_standardized",
        "category_name_standardized",
        "category_group",
        "spirit_type",
        "store_id",
        "store_name",
        "county",
        "city",
        "item_id",
        "item_description",
        "bottles_sold",
        "revenue",
        "volume_liters_sold",
        "volume_gallons_sold",
        try_divide("revenue", "volume_liters_sold").alias("price_per_liter"),
        try_divide("revenue", "bottles_sold").alias("avg_unit_price"),
        *carried,
    )
