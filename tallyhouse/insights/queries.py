"""Dashboard queries that run on the input tables in `data_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.insights import categories, revenue, sketches, slices, stores, vendors
from tallyhouse.models.layout import Warehouse
from tallyhouse.models.marts import aggregate_monthly
from tallyhouse.models.views import Views
from tallyhouse.storage.scratch import checkpointed


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with a moving average over seven selling days."""
    return revenue.daily_trend(Views(spark, data_dir).staged)


def county_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top county, the number of counties covered and the share of revenue with no county."""
    return revenue.county_coverage(
        aggregate_monthly(Views(spark, data_dir).core, ["county"])
    )


def county_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank counties by all-time revenue."""
    return revenue.county_ranking(
        aggregate_monthly(Views(spark, data_dir).core, ["county"])
    )


def category_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by all-time revenue."""
    return revenue.category_ranking(Views(spark, data_dir).category_mart)


def category_trend_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue for the comparison chart's five default categories."""
    return categories.default_trend_lines(Views(spark, data_dir).category_mart)


def category_growth_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return growth per category and month, and write a pivoted copy with one column per month."""
    growth_df = checkpointed(
        categories.monthly_growth(Views(spark, data_dir).category_mart)
    )
    Warehouse.in_scratch(spark).growth_matrix.overwrite(
        categories.growth_matrix(growth_df), shuffle=False
    )
    return growth_df


def category_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by mean month-over-month growth, with the market average for comparison."""
    return categories.momentum(Views(spark, data_dir).category_mart)


def growth_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify growth as accelerating or decelerating per category and month."""
    return categories.acceleration(Views(spark, data_dir).category_mart)


def category_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months where a category's revenue is an outlier given its trend and seasonality."""
    return categories.anomalies(Views(spark, data_dir).category_mart)


def category_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each category's monthly revenue volatility and how much is explained by trend and seasonality."""
    return categories.volatility(Views(spark, data_dir).category_mart)


def price_volume_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume and price effects."""
    return categories.price_and_volume_effects(Views(spark, data_dir).category_lines)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price-per-liter quantiles by category to distinguish premium from mass-market products."""
    return sketches.price_quantiles(Views(spark, data_dir).fact)


def vendor_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors by revenue, with cumulative share, the top ten and market concentration."""
    return vendors.pareto(Views(spark, data_dir).vendor_lines)


def vendor_share_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's change in market share over the trailing twelve months versus the prior twelve."""
    return vendors.share_shifts(Views(spark, data_dir).vendor_lines)


def vendor_store_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active-store penetration and newly acquired stores per vendor and month."""
    return vendors.store_penetration(Views(spark, data_dir).vendor_lines)


def vendor_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's chained monthly index of like-for-like item prices."""
    return vendors.price_index(Views(spark, data_dir).vendor_lines)


def store_assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each store, find the ten most widely purchased items in its county that it has never ordered."""
    views = Views(spark, data_dir)
    return stores.find_assortment_gaps(views.staged, views.stores)


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stores by lifetime revenue."""
    return stores.highest_revenue(Views(spark, data_dir).store_totals)


def store_risk_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores whose lifetime revenue is more than 20,000 below the all-store average."""
    return stores.at_risk(Views(spark, data_dir).store_totals)


def store_efficiency_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stores by revenue per liter, with the all-store average for comparison."""
    return stores.most_efficient(Views(spark, data_dir).store_totals)


def store_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly store retention, with cohorts defined by first order month."""
    return stores.cohort_retention(Views(spark, data_dir).core)


def churn_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count store transitions between churn statuses at each month end."""
    return stores.churn_transitions(Views(spark, data_dir).core)


def approx_active_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and yearly active stores at county and state level by rolling up materialized sketches."""
    sketch_table = Warehouse.in_scratch(spark).store_sketches
    sketch_table.overwrite(
        sketches.store_sketches(Views(spark, data_dir).core), shuffle=False
    )
    return sketches.estimate_active_stores(sketch_table.read())


def slice_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard filter options: date bounds and sorted lists of categories and vendors."""
    return slices.filter_options(Views(spark, data_dir).fact)


def slice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line count, store count, revenue and volume for each saved dashboard filter."""
    views = Views(spark, data_dir)
    return slices.slice_totals(views.fact, views.inputs.read("dashboard_slices"))


def fact_slice_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the fact table and extract one year of rows for three categories and the top five vendors."""
    fact_df = (
        Warehouse.in_scratch(spark).fact.overwrite(Views(spark, data_dir).fact).read()
    )
    category_names = ["CLEAR VODKA", "BARREL MALT", "TRIAL LISTINGS"]
    slice_df = slices.filter_slice(
        fact_df,
        date(2024, 2, 15),
        date(2025, 2, 14),
        category_names,
        slices.get_top_vendors(fact_df, 5),
    )
    return slice_df.select(*slices.EXTRACT_COLUMNS)
