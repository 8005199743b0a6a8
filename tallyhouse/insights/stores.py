"""Store rankings, retention, churn and assortment gaps. Per-store windows run over monthly aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_except,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_diff,
    desc,
    desc_nulls_last,
    explode,
    first,
    lag,
    last_day,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    try_divide,
)

from tallyhouse.functions.classes import churn_status
from tallyhouse.functions.dates import month_index, month_range
from tallyhouse.functions.measures import deviation_from_mean, to_exact_decimal, total
from tallyhouse.operators.grid import fill_months
from tallyhouse.operators.ranking import add_row_number, top_n, with_global_aggregates
from tallyhouse.rules import RISK_SHORTFALL, UNASSIGNED
from tallyhouse.storage.scratch import checkpointed, materialize

_STORE_REVENUE_COLUMNS = ("store_id", "store_name", "total_revenue")


def highest_revenue(store_mart: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` stores by lifetime revenue."""
    sort_order = [desc_nulls_last("total_revenue"), asc("store_id")]
    return top_n(
        store_mart.select(*_STORE_REVENUE_COLUMNS), sort_order, count, "revenue_rank"
    )


def at_risk(store_mart: DataFrame, shortfall: float = RISK_SHORTFALL) -> DataFrame:
    """Return the stores whose lifetime revenue is more than `shortfall` below the mean, with their count."""
    stores = checkpointed(store_mart.select(*_STORE_REVENUE_COLUMNS))
    with_totals = with_global_aggregates(
        stores,
        stores,
        revenue_sum=F.sum(to_exact_decimal("total_revenue")),
        earners=F.count("total_revenue"),
    )
    variance = deviation_from_mean("total_revenue", "revenue_sum", "earners").alias(
        "variance"
    )
    at_risk_stores = with_totals.select(*_STORE_REVENUE_COLUMNS, variance).filter(
        col("variance") < -shortfall
    )
    return with_global_aggregates(
        at_risk_stores, at_risk_stores, risk_store_count=F.count("*")
    )


def most_efficient(store_mart: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` stores by revenue per liter, with the mean across all stores."""
    efficiency = try_divide("total_revenue", "total_volume_liters").alias("efficiency")
    stores = checkpointed(
        store_mart.select(*_STORE_REVENUE_COLUMNS, "total_volume_liters", efficiency)
    )
    top_stores = top_n(
        stores,
        [desc_nulls_last("efficiency"), asc("store_id")],
        count,
        "efficiency_rank",
    )
    return with_global_aggregates(
        top_stores, stores, portfolio_efficiency=avg("efficiency")
    )


def aggregate_store_months(fact: DataFrame) -> DataFrame:
    """Return the revenue and last purchase date for each store and month with transactions."""
    return (
        fact.filter("sales_month is not null and store_id is not null")
        .groupBy("store_id", "sales_month")
        .agg(
            total("revenue").alias("revenue"),
            F.max("transaction_date").alias("last_purchase_date"),
        )
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly active stores, revenue and retention per cohort, defined by month of first order."""
    cohort_activity = checkpointed(
        aggregate_store_months(fact)
        .withColumn(
            "cohort_month", F.min("sales_month").over(Window.partitionBy("store_id"))
        )
        .groupBy("cohort_month", "sales_month")
        .agg(
            F.count("*").alias("active_stores"), total("revenue").alias("total_revenue")
        )
    )
    months = month_range(
        "cohort_month", cohort_activity.agg(F.max("sales_month")).scalar()
    )
    cohort_size = first("active_stores").over(
        Window.partitionBy("cohort_month").orderBy("sales_month")
    )
    return (
        fill_months(
            cohort_activity,
            ["cohort_month"],
            "sales_month",
            months,
            ["active_stores", "total_revenue"],
        )
        .select(
            "cohort_month",
            (month_index("sales_month") - month_index("cohort_month")).alias(
                "months_since"
            ),
            cohort_size.alias("cohort_size"),
            "active_stores",
            "total_revenue",
        )
        .withColumn("retention", col("active_stores") / col("cohort_size"))
    )


def churn_transitions(fact: DataFrame) -> DataFrame:
    """Count stores by churn status transition at each month end, including unchanged statuses.

    Each store's last purchase date is forward-filled across inactive months, so that it has a
    status at every month end after its first purchase.
    """
    store_months = checkpointed(aggregate_store_months(fact).drop("revenue"))
    store_window = Window.partitionBy("store_id").orderBy("sales_month")
    fill_end_month = coalesce(
        add_months(lead("sales_month").over(store_window), -1), col("last_month")
    )
    status = churn_status(date_diff(last_day("sales_month"), "last_purchase_date"))
    return (
        with_global_aggregates(
            store_months, store_months, last_month=F.max("sales_month")
        )
        .withColumn("until", fill_end_month)
        .select(
            "store_id",
            "last_purchase_date",
            explode(month_range("sales_month", "until")).alias("sales_month"),
        )
        .withColumn("to_status", status)
        .withColumn("from_status", lag("to_status", default="NEW").over(store_window))
        .groupBy(
            last_day("sales_month").alias("anchor_date"), "from_status", "to_status"
        )
        .agg(F.count("*").alias("store_count"))
    )


def find_assortment_gaps(
    sales: DataFrame, stores: DataFrame, count: int = 10
) -> DataFrame:
    """For each store with a county, return the county's most widely purchased items that it has never bought.

    This avoids joining each store to every item in its county. If a store has bought n items, its
    gaps are among the county's top n + `count`, so the cost scales with the number of purchases.
    """
    store_counties = checkpointed(
        stores.filter(~col("county").isin("", UNASSIGNED)).select("store_id", "county")
    )
    purchases = (
        sales.filter("item_id is not null and revenue > 0")
        .select("store_id", "item_id")
        .distinct()
    )
    purchases = materialize(purchases.join(store_counties, "store_id"))
    item_popularity = purchases.groupBy("county", "item_id").agg(
        F.count("*").alias("buying_stores")
    )
    ranked_items = materialize(
        add_row_number(
            item_popularity,
            [desc("buying_stores"), asc("item_id")],
            "place",
            within=["county"],
        )
    )
    buyer_counts = purchases.groupBy("county").agg(
        count_distinct("store_id").alias("buyers")
    )

    # collect_list is safe here: each store's list is bounded by the catalog size.
    ranks_by_store = (
        purchases.join(ranked_items, ["county", "item_id"])
        .groupBy("store_id")
        .agg(collect_list("place").alias("taken"))
    )
    purchased_ranks = coalesce("taken", array())
    missing_ranks = F.slice(
        array_except(sequence(lit(1), size(purchased_ranks) + count), purchased_ranks),
        1,
        count,
    )
    gaps = store_counties.join(ranks_by_store, "store_id", "left").select(
        *store_counties.columns, posexplode(missing_ranks).alias("gap", "place")
    )
    return gaps.join(
        ranked_items.join(buyer_counts, "county"), ["county", "place"]
    ).select(
        "store_id",
        (col("gap") + 1).alias("gap_rank"),
        "county",
        "item_id",
        "buying_stores",
        (col("buying_stores") / col("buyers")).alias("penetration"),
    )
