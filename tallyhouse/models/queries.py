"""Queries that build each model from the input tables in `data_dir`.

Dimensions, the fact table and marts are written to a new warehouse in the shared scratch directory and read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, coalesce, col, lit

from tallyhouse.models import calendar, marts, silver, staging, stores
from tallyhouse.models.layout import Warehouse
from tallyhouse.models.views import Views
from tallyhouse.operators.versions import join_as_of
from tallyhouse.sources.schemas import LINE_KEY


def raw_dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each invoice line, with its delivery count and first load."""
    raw = Views(spark, data_dir).raw
    # Unless a key is skewed, both sides are already co-partitioned and sorted. Only the left has the text columns.
    return staging.get_latest_raw_records(raw).join(
        staging.summarize_load_history(raw).hint("merge"), LINE_KEY
    )


def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice lines with columns renamed, cleaned and cast. Unparseable values become null."""
    return Views(spark, data_dir).staged


def stg_store_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's most recently loaded name, city and county."""
    return staging.get_latest_store_attributes(Views(spark, data_dir).staged)


def geography_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice line's city and county, filling missing values with a default."""
    return silver.refine_geography(Views(spark, data_dir).staged)


def sales_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice lines with refined geography, classified as sales or returns."""
    return silver.build_core_lines(Views(spark, data_dir).staged)


def sales_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw name, join key, mapping match and standardized name of each line's vendor and category."""
    return Views(spark, data_dir).standardized.select(
        "invoice_id",
        "item_id",
        "transaction_date",
        "revenue",
        "vendor_name",
        "category_name",
        "vendor_key",
        "category_key",
        marts.VENDOR,
        "vendor_mapping_match",
        marts.CATEGORY,
        "category_mapping_match",
        "category_group",
        "spirit_type",
    )


def fct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the atomic sales fact table, partitioned by month and clustered by vendor, category group and county."""
    return (
        Warehouse.in_scratch(spark).fact.overwrite(Views(spark, data_dir).fact).read()
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension and add a daily invoice line count, which is 0 for days without sales."""
    days = (
        Warehouse.in_scratch(spark)
        .dim_date.overwrite(calendar.build_date_dimension(spark), shuffle=False)
        .read()
    )
    line_counts = (
        Views(spark, data_dir)
        .staged.groupBy("transaction_date")
        .count()
        .toDF("date_day", "line_count")
    )
    return days.join(line_counts, "date_day", "left").fillna(0, "line_count")


def dim_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the month dimension and flag every month from the first sales month to the last as `in_spine`."""
    months = calendar.build_month_dimension(calendar.build_date_dimension(spark))
    stored_months = (
        Warehouse.in_scratch(spark).dim_month.overwrite(months, shuffle=False).read()
    )
    in_spine = array_contains(
        calendar.month_spine(Views(spark, data_dir).core), col("month_start_date")
    )
    return stored_months.withColumn("in_spine", coalesce(in_spine, lit(False)))


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 store dimension from the snapshots, with validity periods and surrogate keys."""
    dimension = stores.build_store_dimension(
        stores.build_store_versions(Views(spark, data_dir).sightings)
    )
    return (
        Warehouse.in_scratch(spark).dim_store.overwrite(dimension, shuffle=False).read()
    )


def sales_asof_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each invoice line to its store's name and location as of the transaction date."""
    views = Views(spark, data_dir)
    lines = views.staged.select("invoice_id", "store_id", "transaction_date", "revenue")
    versions = stores.build_store_versions(views.sightings)
    return join_as_of(
        lines, versions, "store_id", "transaction_date", stores.STORE_ATTRIBUTES
    )


def category_monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly category mart, with growth and revenue decomposed into trend, seasonality and residual."""
    return (
        Warehouse.in_scratch(spark)
        .category_mart.overwrite(Views(spark, data_dir).category_mart)
        .read()
    )


def vendor_monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly vendor mart, with market shares, growth and vendor concentration."""
    mart = marts.vendor_mart(Views(spark, data_dir).vendor_lines)
    return Warehouse.in_scratch(spark).vendor_mart.overwrite(mart).read()


def county_monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly county mart, with active stores, shares, growth, seasonality and concentration."""
    return (
        Warehouse.in_scratch(spark)
        .county_mart.overwrite(marts.county_mart(Views(spark, data_dir).core))
        .read()
    )


def store_performance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store mart, with lifetime totals, order frequency, diversity and churn stage per listed store."""
    views = Views(spark, data_dir)
    return (
        Warehouse.in_scratch(spark)
        .store_mart.overwrite(marts.store_mart(views.fact, views.stores))
        .read()
    )
