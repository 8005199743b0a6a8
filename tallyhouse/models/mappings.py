"""Lookup tables built from the manually maintained mappings, with one row per name key.

The mappings contain duplicate and conflicting rows, so joining them directly would fan out sales
rows. Each lookup deduplicates by taking the minimum value per key.

Because a lookup is unique on its join key, Spark eliminates the join from any query that uses none
of its columns.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import name_key, trim_whitespace


@dataclass(frozen=True)
class Mappings:
    """The raw vendor and category mappings, before normalization and deduplication."""

    vendors: DataFrame
    categories: DataFrame


def normalize_vendor_mapping(vendor_mapping: DataFrame) -> DataFrame:
    """Return the `vendor_key` and trimmed `canonical_name` for each mapping row."""
    return vendor_mapping.select(
        name_key("raw_vendor_name").alias("vendor_key"),
        trim_whitespace("canonical_vendor_name").alias("canonical_name"),
    )


def normalize_category_mapping(category_mapping: DataFrame) -> DataFrame:
    """Return the `category_key` and trimmed `canonical_name`, group and spirit type for each mapping row."""
    return category_mapping.select(
        name_key("raw_category_name").alias("category_key"),
        trim_whitespace("canonical_category").alias("canonical_name"),
        trim_whitespace("category_group").alias("category_group"),
        trim_whitespace("spirit_type").alias("spirit_type"),
    )


def build_vendor_lookup(vendor_mapping: DataFrame) -> DataFrame:
    """Return one row per `vendor_key` with its canonical name, which is null if none has been entered yet."""
    normalized = normalize_vendor_mapping(vendor_mapping)
    return normalized.groupBy("vendor_key").agg(
        F.min("canonical_name").alias("vendor_mapping_match")
    )


def build_category_lookup(category_mapping: DataFrame) -> DataFrame:
    """Return one row per `category_key` with its canonical name, group and spirit type."""
    return (
        normalize_category_mapping(category_mapping)
        .groupBy("category_key")
        .agg(
            F.min("canonical_name").alias("category_mapping_match"),
            F.min("category_group").alias("category_group"),
            F.min("spirit_type").alias("spirit_type"),
        )
    )
