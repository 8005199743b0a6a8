"""Registry of analyses, audits and ML models that each read one table of a built warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.insights import categories, revenue, sketches, slices, stores, vendors
from tallyhouse.learning import churn, forecast, segments
from tallyhouse.models.layout import Warehouse
from tallyhouse.quality import lines, mapping_gaps

# Report name -> (input table, transformation).
REPORTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "daily_revenue_trend": ("fct_sales", revenue.daily_trend),
    "slice_domain": ("fct_sales", slices.filter_options),
    "county_coverage": ("county_monthly", revenue.county_coverage),
    "county_revenue_ranking": ("county_monthly", revenue.county_ranking),
    "category_revenue_ranking": ("category_monthly", revenue.category_ranking),
    "category_trend_selection": ("category_monthly", categories.default_trend_lines),
    "category_growth_heatmap": ("category_monthly", categories.monthly_growth),
    "category_growth_matrix": ("category_monthly", categories.growth_matrix),
    "category_momentum": ("category_monthly", categories.momentum),
    "growth_acceleration": ("category_monthly", categories.acceleration),
    "category_anomaly_report": ("category_monthly", categories.anomalies),
    "category_volatility": ("category_monthly", categories.volatility),
    "category_revenue_outlook": ("fct_sales", forecast.category_outlook),
    "price_volume_growth": ("fct_sales", categories.price_and_volume_effects),
    "approx_price_quantiles": ("fct_sales", sketches.price_quantiles),
    "vendor_pareto": ("fct_sales", vendors.pareto),
    "vendor_share_shifts": ("fct_sales", vendors.share_shifts),
    "vendor_store_penetration": ("fct_sales", vendors.store_penetration),
    "vendor_price_index": ("fct_sales", vendors.price_index),
    "top_stores": ("store_performance", stores.highest_revenue),
    "store_risk_list": ("store_performance", stores.at_risk),
    "store_efficiency_top": ("store_performance", stores.most_efficient),
    "store_segments": ("store_performance", segments.segment_stores),
    "store_cohort_retention": ("fct_sales", stores.cohort_retention),
    "churn_stage_transitions": ("fct_sales", stores.churn_transitions),
    "store_churn_outlook": ("fct_sales", churn.churn_outlook),
    "audit_unmapped_categories": (
        "sales_standardized",
        mapping_gaps.unmapped_categories,
    ),
    "audit_unmapped_vendors": ("sales_standardized", mapping_gaps.unmapped_vendors),
    "check_line_amounts": ("stg_sales", lines.inconsistent_amounts),
}


def build_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Build a report from `REPORTS`. The result matches the query of the same name without rereading the raw data."""
    table_name, transform = REPORTS[name]
    return transform(warehouse.tables[table_name].read())
