"""Storage paths, partitioning and clustering for the warehouse tables."""

from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.mappings import Mappings
from tallyhouse.models.marts import CATEGORY, VENDOR
from tallyhouse.storage.scratch import new_scratch_path
from tallyhouse.storage.table import Table

PERIOD_COLUMNS = {"month": "sales_month", "day": "transaction_date"}


class Warehouse:
    """The warehouse tables stored under one root directory.

    Line-level tables are partitioned by date, and a merge rewrites whole partitions. Monthly
    partitions suit most data volumes; use daily partitions once a month holds terabytes. The
    granularity cannot be changed after the warehouse is created.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: str = "month"):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.tables: dict[str, Table] = {}
        table = self._table
        partition_columns = [PERIOD_COLUMNS[partition_by]]

        self.vendor_mapping = table("seeds", "vendor_mapping")
        self.category_mapping = table("seeds", "category_mapping")

        self.staging = table(
            "silver",
            "stg_sales",
            partition_by=partition_columns,
            cluster_by=["invoice_id"],
        )
        self.load_sizes = table("silver", "load_sizes")
        self.geography = table(
            "silver", "geography_refined", partition_by=partition_columns
        )
        self.core = table(
            "silver",
            "sales_core",
            partition_by=partition_columns,
            cluster_by=["vendor_name", "county"],
        )
        self.standardized = table(
            "silver",
            "sales_standardized",
            partition_by=partition_columns,
            cluster_by=[VENDOR, "category_group"],
        )

        self.store_history = table(
            "snapshots",
            "store_history",
            partition_by=["is_current"],
            cluster_by=["store_id"],
        )
        self.dim_store = table(
            "dimensions", "dim_store", cluster_by=["store_id", "valid_from"]
        )
        self.dim_date = table("dimensions", "dim_date", cluster_by=["date_day"])
        self.dim_month = table(
            "dimensions", "dim_month", cluster_by=["month_start_date"]
        )

        gold_table = partial(table, "gold", disjoint_files=True)
        # Cluster by invoice_id last so that a skewed vendor's range can be split across several files.
        self.fact = gold_table(
            "fct_sales",
            partition_by=partition_columns,
            cluster_by=[VENDOR, "category_group", "county", "invoice_id"],
        )
        self.category_mart = gold_table(
            "category_monthly", cluster_by=[CATEGORY, "category_group", "sales_month"]
        )
        self.vendor_mart = gold_table(
            "vendor_monthly", cluster_by=[VENDOR, "sales_month"]
        )
        self.county_mart = gold_table(
            "county_monthly", cluster_by=["county", "sales_month"]
        )
        self.store_mart = gold_table(
            "store_performance", cluster_by=["county", "store_id"]
        )

        self.test_results = table("quality", "test_results", cluster_by=["test_name"])

        self.extracts = {
            name: table("dashboard", f"{name}_extract")
            for name in ("fact", "store", "category", "vendor", "county")
        }
        self.growth_matrix = table("dashboard", "growth_matrix")
        self.store_sketches = table("dashboard", "store_sketches")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def mappings(self) -> Mappings:
        """Read the most recently loaded vendor and category mappings."""
        return Mappings(self.vendor_mapping.read(), self.category_mapping.read())

    def current_stores(self) -> DataFrame:
        """Return the current version of each store in the store dimension."""
        return self.dim_store.read().filter("is_current")

    def register_views(self) -> None:
        """Register the current snapshot of each existing table as a temp view with the same name."""
        for name, table in self.tables.items():
            if table.exists:
                table.read().createOrReplaceTempView(name)

    def _table(self, layer: str, name: str, **layout: Any) -> Table:
        self.tables[name] = Table(self.spark, f"{self.root}/{layer}/{name}", **layout)
        return self.tables[name]
