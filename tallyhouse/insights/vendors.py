"""Vendor market share, store penetration and price indices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lit,
    product,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.dates import month_index
from tallyhouse.functions.measures import concentration, exact_sum, total
from tallyhouse.models.marts import VENDOR
from tallyhouse.operators.ranking import add_row_number, with_global_aggregates
from tallyhouse.storage.scratch import checkpointed, materialize


def aggregate_vendor_revenue(fact: DataFrame) -> DataFrame:
    """Return total revenue for every non-null vendor, summing only rows with a transaction date."""
    dated_revenue = when(col("transaction_date").isNotNull(), col("revenue"))
    return (
        fact.groupBy(VENDOR)
        .agg(total(dated_revenue).alias("total_revenue"))
        .filter(col(VENDOR).isNotNull())
    )


def pareto(fact: DataFrame) -> DataFrame:
    """Rank vendors by revenue, with their cumulative share and the market's Herfindahl-Hirschman index (HHI)."""
    sort_order = [desc("total_revenue"), asc(VENDOR)]
    ranking = add_row_number(
        aggregate_vendor_revenue(fact),
        sort_order,
        "revenue_rank",
        running_total=("total_revenue", "revenue_so_far"),
    )
    market_aggs = {
        "market_revenue": exact_sum("total_revenue"),
        "hhi_index": concentration("total_revenue"),
    }
    return with_global_aggregates(ranking, ranking, **market_aggs).select(
        VENDOR,
        "total_revenue",
        "revenue_rank",
        (col("revenue_rank") <= 10).alias("is_top_ten"),
        try_divide("revenue_so_far", "market_revenue").alias("cum_pct"),
        "hhi_index",
    )


def share_shifts(fact: DataFrame, months: int = 12) -> DataFrame:
    """Compare each vendor's market share in the last `months` months with the prior period of equal length.

    `hhi_change` is the vendor's contribution to the change in HHI; the contributions sum to the total change.
    """
    sales = fact.dropna(subset=["sales_month", VENDOR])
    vendor_months = checkpointed(
        sales.groupBy(VENDOR, "sales_month").agg(total("revenue").alias("revenue"))
    )
    months_ago = month_index("last_month") - month_index("sales_month")
    vendor_totals = (
        with_global_aggregates(
            vendor_months, vendor_months, last_month=F.max("sales_month")
        )
        .filter(months_ago < 2 * months)
        .groupBy(VENDOR)
        .agg(
            total(when(months_ago >= months, col("revenue"))).alias("earlier_revenue"),
            total(when(months_ago < months, col("revenue"))).alias("recent_revenue"),
        )
    )
    market_aggs = {
        "earlier_market": total("earlier_revenue"),
        "recent_market": total("recent_revenue"),
    }
    earlier_share = try_divide("earlier_revenue", "earlier_market")
    recent_share = try_divide("recent_revenue", "recent_market")
    return with_global_aggregates(vendor_totals, vendor_totals, **market_aggs).select(
        *vendor_totals.columns,
        earlier_share.alias("earlier_share"),
        recent_share.alias("recent_share"),
        (recent_share - earlier_share).alias("share_change"),
        (F.pow(recent_share, 2) - F.pow(earlier_share, 2)).alias("hhi_change"),
    )


def store_penetration(fact: DataFrame) -> DataFrame:
    """Compute buying stores, first-time buyers and penetration of active stores for each vendor and month."""
    purchases = fact.filter(
        "sales_month is not null and store_id is not null and revenue > 0"
    )
    # collect_set is safe here: each vendor-store pair has at most one entry per calendar month.
    accounts = materialize(
        purchases.groupBy(VENDOR, "store_id").agg(
            collect_set("sales_month").alias("months")
        )
    )
    account_months = accounts.withColumn("first_month", array_min("months")).withColumn(
        "sales_month", explode("months")
    )
    # One row per calendar month, so it is safe to broadcast.
    active_store_counts = account_months.groupBy("sales_month").agg(
        count_distinct("store_id").alias("active_stores")
    )
    is_new = col("sales_month") == col("first_month")
    return (
        account_months.filter(col(VENDOR).isNotNull())
        .groupBy("sales_month", VENDOR)
        .agg(count("*").alias("buying_stores"), count_if(is_new).alias("new_stores"))
        .join(broadcast(active_store_counts), "sales_month")
        .withColumn("penetration", col("buying_stores") / col("active_stores"))
    )


def price_index(fact: DataFrame) -> DataFrame:
    """Compute a chained Laspeyres price index per vendor, starting at 100 in its first month with sales.

    Each link values the quantities from the vendor's previous sales month at current prices, using
    only items sold in both months. Changes in product mix therefore do not move the index.
    """
    sales = fact.dropna(subset=["sales_month", VENDOR, "item_id"]).filter(
        "revenue > 0 and bottles_sold > 0"
    )
    item_aggs = (
        total("revenue").alias("dollars"),
        F.sum(col("bottles_sold").cast("double")).alias("bottles"),
    )
    item_window = Window.partitionBy(VENDOR, "item_id").orderBy("sales_month")
    base_period = lag(struct("sales_month", "dollars", "bottles")).over(item_window)
    # Group each month's items by when they were last sold; only the group for the vendor's previous month is used.
    baskets = (
        sales.groupBy(VENDOR, "item_id", "sales_month")
        .agg(*item_aggs)
        .withColumn("base", base_period)
        .groupBy(VENDOR, "sales_month", col("base.sales_month").alias("last_sold"))
        .agg(
            count("*").alias("items"),
            try_divide(
                F.sum(expr("base.bottles * dollars / bottles")), total("base.dollars")
            ).alias("link"),
        )
    )
    vendor_window = Window.partitionBy(VENDOR).orderBy("sales_month")
    is_matched = col("latest.last_sold") == col("base_month")
    return (
        baskets.groupBy(VENDOR, "sales_month")
        .agg(F.max(struct("last_sold", "items", "link")).alias("latest"))
        .withColumn("base_month", lag("sales_month").over(vendor_window))
        .withColumn("matched_items", when(is_matched, col("latest.items")).otherwise(0))
        .withColumn("price_link", when(is_matched, col("latest.link")))
        .withColumn(
            "price_index",
            100 * product(coalesce("price_link", lit(1.0))).over(vendor_window),
        )
        .drop("latest")
    )
