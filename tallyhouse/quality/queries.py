"""Entry points that run data quality checks, audits and profiles on the input tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from tallyhouse.models.staging import build_staged_lines, parse_raw_records
from tallyhouse.models.views import Views
from tallyhouse.quality import (
    checks,
    correlation,
    geography,
    lateness,
    lines,
    profiles,
    source,
    suite,
)
from tallyhouse.quality.revisions import build_revision_bridge
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.schemas import LINE_KEY, LOAD_ID, ROW_ID


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, blanks, distinct values and silent cast failures for each raw column."""
    return profiles.profile_columns(Views(spark, data_dir).raw)


def profile_county_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent raw county values, with the overall distinct and null counts."""
    counties = profiles.top_frequent_values(Views(spark, data_dir).raw, "county", 20)
    return counties.withColumnRenamed("distinct_values", "distinct_counties")


def profile_missing_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city, address and zip code value counts for raw rows with a null county."""
    return profiles.find_locations_without_county(Views(spark, data_dir).raw)


def profile_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of five price and quantity measures: overall, for sales and for returns."""
    return correlation.correlation_matrix(Views(spark, data_dir).raw)


def profile_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw category and vendor name variants with their sort order, flagging vodka categories."""
    return profiles.list_name_variants(Views(spark, data_dir).raw)


def check_page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each fetch has all its pages, a final empty page and the line count reported by the source."""
    inputs = Inputs(spark, data_dir)
    return source.check_fetch_completeness(
        inputs.read("source_pages"), inputs.read("source_counts")
    )


def check_source_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing the fields received each month and flagging those not in the raw schema."""
    return source.profile_source_fields(Inputs(spark, data_dir).read("source_pages"))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate line keys and row ids in the raw table, with the number of loads each appears in."""
    load_count = count_distinct(LOAD_ID).alias("load_count")
    return checks.find_duplicate_keys(
        Views(spark, data_dir).raw, [LINE_KEY, ROW_ID], load_count
    )


def check_core_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that violate a not-null, not-empty or range rule, with the offending raw value."""
    return suite.find_failing_lines(Views(spark, data_dir).raw)


def check_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose revenue or liters do not match bottles sold times the unit price or volume."""
    return lines.inconsistent_amounts(Views(spark, data_dir).staged)


def check_store_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores whose lifetime totals are null or negative."""
    return checks.find_rule_violations(
        Views(spark, data_dir).store_totals, suite.store_rules()
    ).select(
        "store_id",
        "test_name",
        "total_transactions",
        "total_revenue",
        "total_bottles_sold",
        "total_volume_liters",
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each load that are redelivered, undated or older than the lookback window."""
    return lateness.summarize_load_lateness(
        parse_raw_records(Views(spark, data_dir).raw)
    )


def revenue_revision_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's revenue at close and the subsequent changes from late, moved and corrected lines."""
    return build_revision_bridge(parse_raw_records(Views(spark, data_dir).raw))


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of dated rows that each candidate lookback would have captured, to help size the window."""
    return lateness.count_lookback_misses(parse_raw_records(Views(spark, data_dir).raw))


def audit_unlisted_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores that have orders but no dimension row, whose revenue is therefore missing from the store mart."""
    views = Views(spark, data_dir)
    return lines.find_unlisted_stores(views.staged, views.stores)


def county_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing counties from other lines with the same zip code or city."""
    return geography.impute_counties(
        build_staged_lines(Views(spark, data_dir).raw, col("zipcode"))
    )
