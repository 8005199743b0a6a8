"""End-to-end pipeline from source pages to tested marts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from tallyhouse.functions.measures import concentration, top_name_by_amount, total
from tallyhouse.models.layout import Warehouse
from tallyhouse.models.mappings import Mappings
from tallyhouse.models.marts import VENDOR
from tallyhouse.plans.counts import update_count_report
from tallyhouse.plans.ingest import load_pages
from tallyhouse.plans.raw_zone import RawZone
from tallyhouse.plans.warehouse import Sources, full_refresh


def run_source_to_gold(
    zone: RawZone,
    warehouse: Warehouse,
    pages: DataFrame,
    source_counts: DataFrame,
    mappings: Mappings,
    run_time: datetime | None = None,
) -> dict[str, int]:
    """Load and publish the pages, rebuild the warehouse, update the count report, and return data test failures.

    Reloading a page has no effect, so a restart produces the same tables.
    """
    load_pages(zone, pages)
    zone.publish()
    failures = full_refresh(
        warehouse, Sources(zone.published(), mappings, run_time=run_time)
    )
    update_count_report(zone.count_report, source_counts, warehouse.staging.read())
    return failures


def summarize_monthly_market(fact: DataFrame) -> DataFrame:
    """Compute monthly line count, active stores, revenue, volume, top vendor and vendor concentration (HHI)."""
    dated_sales = fact.filter("sales_month is not null")
    monthly_totals = dated_sales.groupBy("sales_month").agg(
        count("*").alias("line_count"),
        count_distinct("store_id").alias("active_stores"),
        total("revenue").alias("total_revenue"),
        total("volume_liters_sold").alias("total_volume"),
    )
    vendor_metrics = (
        dated_sales.filter(col(VENDOR).isNotNull())
        .groupBy("sales_month", VENDOR)
        .agg(total("revenue").alias("revenue"))
        .groupBy("sales_month")
        .agg(
            top_name_by_amount(VENDOR, "revenue").alias("top_vendor"),
            concentration("revenue").alias("vendor_hhi"),
        )
    )
    return monthly_totals.join(vendor_metrics, "sales_month", "left")
