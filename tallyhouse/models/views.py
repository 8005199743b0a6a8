"""Models exposed as non-materialized views over the input tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.mappings import Mappings
from tallyhouse.models.marts import category_mart, aggregate_store_activity
from tallyhouse.models.silver import (
    build_core_lines,
    sales_fact,
    standardize_lines,
    with_sales_month,
    with_standard_category,
    with_standard_vendor,
)
from tallyhouse.models.staging import build_staged_lines
from tallyhouse.models.stores import current_stores, clean_store_snapshots
from tallyhouse.sources.inputs import Inputs


class Views:
    """Views for querying the raw data directly, without building the warehouse first.

    Each view is a lazy plan, so Spark prunes the columns, lookups and aggregates that a query
    does not use. Reports accept plain DataFrames, so they also run on materialized tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.inputs = Inputs(spark, data_dir)

    @cached_property
    def raw(self) -> DataFrame:
        """All raw invoice line records, as unparsed strings."""
        return self.inputs.read("sales_raw")

    @cached_property
    def vendor_mapping(self) -> DataFrame:
        """The manually maintained vendor name mapping."""
        return self.inputs.read("vendor_mapping")

    @cached_property
    def category_mapping(self) -> DataFrame:
        """The manually maintained mapping of category names, groups and types."""
        return self.inputs.read("category_mapping")

    @cached_property
    def mappings(self) -> Mappings:
        """The vendor and category mappings."""
        return Mappings(self.vendor_mapping, self.category_mapping)

    @cached_property
    def staged(self) -> DataFrame:
        """The latest record for each invoice line, cleaned and typed."""
        return build_staged_lines(self.raw)

    @cached_property
    def core(self) -> DataFrame:
        """The core lines with their sales month, for reports that do not need standardized names."""
        return with_sales_month(build_core_lines(self.staged))

    @cached_property
    def vendor_lines(self) -> DataFrame:
        """The staged lines with their sales month and standardized vendor."""
        return with_standard_vendor(with_sales_month(self.staged), self.vendor_mapping)

    @cached_property
    def category_lines(self) -> DataFrame:
        """The staged lines with their sales month and standardized category."""
        return with_standard_category(
            with_sales_month(self.staged), self.category_mapping
        )

    @cached_property
    def standardized(self) -> DataFrame:
        """The core lines with standardized vendor and category names."""
        return standardize_lines(self.core, self.mappings)

    @cached_property
    def fact(self) -> DataFrame:
        """The sales fact table at atomic grain."""
        return sales_fact(self.standardized)

    @cached_property
    def category_mart(self) -> DataFrame:
        """The monthly category mart."""
        return category_mart(self.category_lines)

    @cached_property
    def sightings(self) -> DataFrame:
        """The cleaned store snapshots."""
        return clean_store_snapshots(self.inputs.read("store_snapshots"))

    @cached_property
    def stores(self) -> DataFrame:
        """The latest attributes of every store in the snapshots."""
        return current_stores(self.sightings)

    @cached_property
    def store_totals(self) -> DataFrame:
        """The store mart's basic totals, excluding distinct counts and cross-store metrics."""
        return self.stores.join(
            aggregate_store_activity(self.staged), "store_id", "left"
        )
