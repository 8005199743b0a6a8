"""Dashboard extracts of the gold tables, and the KPIs computed from them."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from tallyhouse.functions.measures import (
    concentration,
    exact_mean,
    top_name_by_amount,
    total,
)
from tallyhouse.insights.vendors import aggregate_vendor_revenue
from tallyhouse.models.layout import Warehouse
from tallyhouse.models.marts import CATEGORY, VENDOR
from tallyhouse.operators.ranking import with_global_aggregates
from tallyhouse.session import run_concurrently

# Columns used by the dashboard pages.
EXTRACT_COLUMNS = {
    "fact": (
        "transaction_date",
        "store_id",
        CATEGORY,
        VENDOR,
        "revenue",
        "volume_liters_sold",
        "avg_unit_price",
    ),
    "store": ("store_id", "store_name", "total_revenue", "total_volume_liters"),
    "category": ("sales_month", CATEGORY, "total_revenue", "mom_growth_pct"),
    "vendor": (VENDOR, "total_revenue", "revenue_share"),
    "county": (
        "sales_month",
        "county",
        "total_revenue",
        "active_stores",
        "revenue_share",
    ),
}


def refresh_extracts(warehouse: Warehouse) -> None:
    """Overwrite the five extracts. Readers see the previous version of each until its write completes."""
    gold_tables = {
        "fact": warehouse.fact,
        "store": warehouse.store_mart,
        "category": warehouse.category_mart,
        "vendor": warehouse.vendor_mart,
        "county": warehouse.county_mart,
    }

    def refresh_extract(name: str) -> None:
        warehouse.extracts[name].overwrite(
            gold_tables[name].read().select(*EXTRACT_COLUMNS[name]), shuffle=False
        )

    run_concurrently(
        warehouse.spark, *(partial(refresh_extract, name) for name in EXTRACT_COLUMNS)
    )


def compute_kpis(warehouse: Warehouse) -> DataFrame:
    """Compute one KPI row from the extracts: totals, average unit price, top category, vendor HHI and store metrics."""
    fact_df, stores_df, categories_df = (
        warehouse.extracts[name].read() for name in ("fact", "store", "category")
    )
    category_totals_df = categories_df.groupBy(CATEGORY).agg(
        total("total_revenue").alias("revenue")
    )
    kpis_df = fact_df.agg(
        total("revenue").alias("total_revenue"),
        total("volume_liters_sold").alias("total_volume_liters"),
        avg("avg_unit_price").alias("avg_unit_price"),
    )
    kpis_df = with_global_aggregates(
        kpis_df,
        category_totals_df,
        top_category=top_name_by_amount(CATEGORY, "revenue"),
    )
    kpis_df = with_global_aggregates(
        kpis_df,
        aggregate_vendor_revenue(fact_df),
        vendor_hhi=concentration("total_revenue"),
    )
    return with_global_aggregates(
        kpis_df,
        stores_df,
        store_count=count("*"),
        avg_store_revenue=exact_mean("total_revenue"),
    )
