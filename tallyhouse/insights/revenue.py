"""Revenue trends, category and county rankings, and county coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, col, count, count_if, desc, lit, try_divide, when

from tallyhouse.functions.measures import exact_mean, top_name_by_amount, total
from tallyhouse.models.marts import CATEGORY
from tallyhouse.operators.ranking import add_row_number
from tallyhouse.rules import COUNTY_COUNT, UNASSIGNED


def daily_trend(fact: DataFrame, selling_days: int = 7) -> DataFrame:
    """Return daily revenue and its moving average over `selling_days` days with sales.

    The moving average is null until the window is full.
    """
    daily_revenue = (
        fact.filter("transaction_date is not null")
        .groupBy("transaction_date")
        .agg(total("revenue").alias("revenue"))
    )
    # An unpartitioned window is safe here: there is at most one row per calendar day.
    rolling_window = Window.orderBy("transaction_date").rowsBetween(1 - selling_days, 0)
    is_full_window = count("*").over(rolling_window) == selling_days
    return daily_revenue.withColumn(
        "moving_avg", when(is_full_window, exact_mean("revenue", rolling_window))
    )


def _rank_by_revenue(monthly_totals: DataFrame, group_col: str) -> DataFrame:
    """Rank the non-null values of `group_col` by total revenue across all months."""
    totals = (
        monthly_totals.filter(col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(total("total_revenue").alias("total_revenue"))
    )
    return add_row_number(
        totals, [desc("total_revenue"), asc(group_col)], "revenue_rank"
    )


def category_ranking(category_months: DataFrame) -> DataFrame:
    """Rank categories by total revenue across all of their groups."""
    return _rank_by_revenue(category_months, CATEGORY)


def county_ranking(county_months: DataFrame) -> DataFrame:
    """Rank counties by total revenue, excluding sales with no assigned county."""
    return _rank_by_revenue(county_months.filter(col("county") != UNASSIGNED), "county")


def county_coverage(county_months: DataFrame) -> DataFrame:
    """Return one row with the top county, the number of counties covered and the unassigned share of revenue."""
    county_totals = (
        county_months.filter("county is not null")
        .groupBy("county")
        .agg(total("total_revenue").alias("revenue"))
    )
    is_assigned = col("county") != UNASSIGNED
    revenue = col("revenue")
    summary = county_totals.agg(
        top_name_by_amount(when(is_assigned, col("county")), revenue).alias(
            "leading_county"
        ),
        count_if(is_assigned).alias("counties_covered"),
        lit(COUNTY_COUNT).cast("bigint").alias("counties_total"),
        total(when(~is_assigned, revenue)).alias("unassigned_revenue"),
        total(revenue).alias("total_revenue"),
    )
    unassigned_share = when(
        col("total_revenue") > 0, try_divide("unassigned_revenue", "total_revenue")
    ).otherwise(0.0)
    return summary.withColumn("leakage_pct", unassigned_share)
