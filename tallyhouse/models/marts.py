"""The category, vendor, county and store marts built from the fact table.

Each mart scans the fact table once and uses map-side partial aggregation, so a skewed vendor or
store costs no more than any other. Later steps run on the aggregated data, where each window
partition holds one entity's months.

A transaction is an invoice line. After a full refresh the fact table has one row per line, so a row
count is enough. An incremental merge leaves a second row for a line whose item was corrected. These
few duplicates are found once by `find_duplicate_lines` and passed to each mart as `repeats`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    date_diff,
    lag,
    lit,
    month,
    size,
    try_divide,
    try_sum,
)

from tallyhouse.functions.classes import churn_stage, churn_status
from tallyhouse.functions.measures import (
    concentration,
    exact_mean,
    exact_sum,
    growth_rate,
    total,
)
from tallyhouse.models.calendar import month_spine
from tallyhouse.operators.grid import fill_months
from tallyhouse.operators.lookups import broadcast_if_small
from tallyhouse.storage.scratch import checkpointed, materialize

VENDOR = "vendor_name_standardized"
CATEGORY = "category_name_standardized"
CATEGORY_SERIES_KEYS = (CATEGORY, "category_group")

_TOTAL_COLUMNS = ("total_revenue", "total_volume", "transaction_count")
_SHARE_COLUMNS = (
    "state_total_revenue",
    "state_total_volume",
    "revenue_share",
    "volume_share",
)
_GROWTH_COLUMNS = (
    "prev_month_revenue",
    "prev_year_revenue",
    "mom_growth_pct",
    "yoy_growth_pct",
)
_CONCENTRATION_COLUMNS = ("revenue_share_squared", "hhi_index")


def find_duplicate_lines(fact: DataFrame) -> DataFrame:
    """Return all rows with a duplicated `invoice_id`, including the columns that the marts group by.

    Duplicates are rare, so only the ids are shuffled to find them, then joined back to the fact table.
    """
    id_counts = fact.groupBy(col("invoice_id").alias("repeated_id")).agg(
        count("*").alias("rows")
    )
    duplicate_ids = broadcast_if_small(materialize(id_counts.filter("rows > 1")))
    fact_keys = fact.select(
        "invoice_id", "sales_month", *CATEGORY_SERIES_KEYS, VENDOR, "county", "store_id"
    )
    return fact_keys.join(
        duplicate_ids, col("invoice_id").eqNullSafe(col("repeated_id"))
    ).drop("repeated_id")


def _group_with_transaction_weights(
    lines: DataFrame, keys: Sequence[str], repeats: DataFrame | None
) -> GroupedData:
    """Group by `keys` with a `transactions` weight of 1 per row, plus adjustment rows that subtract duplicates."""
    weighted = lines.withColumn("transactions", lit(1))
    if repeats is not None:
        adjustments = repeats.groupBy(*keys).agg(
            (count_distinct("invoice_id") - count("*")).alias("transactions")
        )
        weighted = weighted.unionByName(adjustments, allowMissingColumns=True)
    return weighted.groupBy(*keys)


def aggregate_monthly(
    fact: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    repeats: DataFrame | None = None
) -> DataFrame:
    """Aggregate revenue, volume and transactions by month and `keys`. Undated lines fall under a null month."""
    return _group_with_transaction_weights(fact, ["sales_month", *keys], repeats).agg(
        exact_sum("revenue").alias("total_revenue"),
        exact_sum("volume_liters_sold").alias("total_volume"),
        F.sum("transactions").alias("transaction_count"),
        *extra_aggs,
    )


def _with_growth(monthly_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add revenue lagged by 1 and 12 rows within each series, and the corresponding growth rates as fractions."""
    series_window = Window.partitionBy(*keys).orderBy("sales_month")
    return monthly_totals.select(
        "*",
        lag("total_revenue", 1).over(series_window).alias("prev_month_revenue"),
        lag("total_revenue", 12).over(series_window).alias("prev_year_revenue"),
    ).select(
        "*",
        growth_rate("total_revenue", "prev_month_revenue").alias("mom_growth_pct"),
        growth_rate("total_revenue", "prev_year_revenue").alias("yoy_growth_pct"),
    )


def category_mart(fact: DataFrame, repeats: DataFrame | None = None) -> DataFrame:
    """Return monthly revenue per category and group, with growth, trend, seasonality and residual.

    Missing months are not filled, so "previous" means the previous month with data. The trend is a
    three-row moving average. The seasonal index is the mean for the same calendar month divided by
    the mean of all months. The residual is revenue minus the product of the two.
    """
    monthly_totals = aggregate_monthly(
        fact.filter("sales_month is not null"), CATEGORY_SERIES_KEYS, repeats=repeats
    )
    series_window = Window.partitionBy(*CATEGORY_SERIES_KEYS)
    season_window = Window.partitionBy(*CATEGORY_SERIES_KEYS, month("sales_month"))
    trend = exact_mean(
        "total_revenue", series_window.orderBy("sales_month").rowsBetween(-2, 0)
    )
    seasonal_index = try_divide(
        exact_mean("total_revenue", season_window),
        exact_mean("total_revenue", series_window),
    )
    return (
        _with_growth(monthly_totals, CATEGORY_SERIES_KEYS)
        .withColumns({"trend_revenue": trend, "seasonal_index": seasonal_index})
        .withColumn("expected_revenue", col("trend_revenue") * col("seasonal_index"))
        .withColumn("residual_revenue", col("total_revenue") - col("expected_revenue"))
    )


def with_market_shares(df: DataFrame, monthly_totals: DataFrame) -> DataFrame:
    """Add each month's market totals and HHI, computed from `monthly_totals`, and each row's market shares."""
    # One row per calendar month, so it is safe to broadcast.
    market_totals = monthly_totals.groupBy("sales_month").agg(
        total("total_revenue").alias("state_total_revenue"),
        total("total_volume").alias("state_total_volume"),
        concentration("total_revenue").alias("hhi_index"),
    )
    revenue_share = try_divide("total_revenue", "state_total_revenue")
    return (
        df.join(broadcast(market_totals), "sales_month", "left")
        .fillna(0.0, ["state_total_revenue", "state_total_volume"])
        .select(
            "*",
            revenue_share.alias("revenue_share"),
            try_divide("total_volume", "state_total_volume").alias("volume_share"),
            F.pow(revenue_share, 2).alias("revenue_share_squared"),
        )
    )


def _build_market_grid(
    monthly_totals: DataFrame, entity_column: str, measures: Sequence[str]
) -> DataFrame:
    """Build a zero-filled grid of non-null entities by spine month, with growth rates and market shares."""
    non_null_totals = monthly_totals.filter(col(entity_column).isNotNull())
    grid = fill_months(
        non_null_totals,
        [entity_column],
        "sales_month",
        month_spine(monthly_totals),
        measures,
    )
    return with_market_shares(_with_growth(grid, [entity_column]), non_null_totals)


def vendor_mart(fact: DataFrame, repeats: DataFrame | None = None) -> DataFrame:
    """Return one row per vendor and month, with market shares, growth and the month's vendor concentration."""
    monthly_totals = checkpointed(aggregate_monthly(fact, [VENDOR], repeats=repeats))
    grid = _build_market_grid(monthly_totals, VENDOR, _TOTAL_COLUMNS)
    return grid.select(
        "sales_month",
        VENDOR,
        *_TOTAL_COLUMNS,
        *_SHARE_COLUMNS,
        *_GROWTH_COLUMNS,
        *_CONCENTRATION_COLUMNS,
    )


def county_mart(fact: DataFrame, repeats: DataFrame | None = None) -> DataFrame:
    """Return one row per county and month, with active stores, shares, growth, seasonality and concentration.

    The seasonality index divides a row's revenue by the mean for its calendar month across all
    counties and years, including zero-filled rows.
    """
    active_stores = count_distinct("store_id").alias("active_stores")
    monthly_totals = checkpointed(
        aggregate_monthly(fact, ["county"], active_stores, repeats=repeats)
    )
    measures = (*_TOTAL_COLUMNS, "active_stores")
    grid = _build_market_grid(monthly_totals, "county", measures).withColumn(
        "calendar_month", month("sales_month")
    )
    # Twelve rows at most, so it is safe to broadcast.
    seasonal_means = grid.groupBy("calendar_month").agg(
        exact_mean("total_revenue").alias("usual_revenue")
    )
    return grid.join(broadcast(seasonal_means), "calendar_month").select(
        "sales_month",
        "county",
        *measures,
        *_SHARE_COLUMNS,
        *_GROWTH_COLUMNS,
        try_divide("total_revenue", "usual_revenue").alias("seasonality_index"),
        *_CONCENTRATION_COLUMNS,
    )


def aggregate_store_activity(
    lines: DataFrame, *extra_aggs: Column, repeats: DataFrame | None = None
) -> DataFrame:
    """Aggregate lifetime totals and first and last purchase dates by store. A null `store_id` forms its own group."""
    return _group_with_transaction_weights(lines, ["store_id"], repeats).agg(
        F.sum("transactions").alias("total_transactions"),
        exact_sum("revenue").alias("total_revenue"),
        try_sum("bottles_sold").alias("total_bottles_sold"),
        exact_sum("volume_liters_sold").alias("total_volume_liters"),
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"),
        *extra_aggs,
    )


def with_churn(stores: DataFrame, activity: DataFrame) -> DataFrame:
    """Add the days since `last_purchase_date` and the resulting churn status and stage.

    Inactivity is measured as of the latest purchase in `activity` rather than the current date, so
    a delayed load does not make every store look dormant.
    """
    as_of_date = activity.agg(F.max("last_purchase_date")).scalar()
    return stores.withColumn(
        "inactivity_days", date_diff(as_of_date, "last_purchase_date")
    ).withColumns(
        {
            "churn_status": churn_status("inactivity_days"),
            "churn_stage": churn_stage("inactivity_days"),
        }
    )


def store_mart(
    fact: DataFrame, stores: DataFrame, repeats: DataFrame | None = None
) -> DataFrame:
    """Return totals, order frequency, diversity and churn for each current store, including those with no sales."""
    # Set sizes are bounded by the number of dates, groups and vendors, regardless of a store's row count.
    # Using count_distinct would shuffle all of a store's totals and sets once for each of its vendors.
    distinct_counts = (
        size(collect_set("transaction_date")).cast("bigint").alias("active_days"),
        size(collect_set("category_group")).cast("bigint").alias("category_diversity"),
        size(collect_set(VENDOR)).cast("bigint").alias("vendor_diversity"),
    )
    activity = checkpointed(
        aggregate_store_activity(fact, *distinct_counts, repeats=repeats)
    )
    transactions_per_day = try_divide("total_transactions", "active_days")
    metrics = stores.join(activity, "store_id", "left").select(
        "store_id",
        "store_name",
        "county",
        "city",
        "total_transactions",
        "total_revenue",
        "total_bottles_sold",
        "total_volume_liters",
        "first_purchase_date",
        "last_purchase_date",
        "active_days",
        try_divide("total_revenue", "total_transactions").alias("avg_order_value"),
        try_divide("total_revenue", "active_days").alias("revenue_per_active_day"),
        transactions_per_day.alias("avg_transactions_per_day"),
        transactions_per_day.alias("repeat_purchase_intensity"),
        "category_diversity",
        "vendor_diversity",
    )
    return with_churn(metrics, activity)
