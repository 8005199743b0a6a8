"""Category growth, seasonality and price analyses. Each window partition holds a single category's monthly rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    avg,
    broadcast,
    col,
    collect_set,
    date_format,
    desc_nulls_last,
    first,
    lag,
    month,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.measures import (
    exact_difference,
    exact_mean,
    is_geometric_progression,
)
from tallyhouse.models.marts import CATEGORY, CATEGORY_SERIES_KEYS, aggregate_monthly
from tallyhouse.operators.latest import keep_first
from tallyhouse.operators.ranking import add_row_number, top_n, with_global_aggregates
from tallyhouse.storage.scratch import checkpointed

_CELL_COLUMNS = ("sales_month", *CATEGORY_SERIES_KEYS, "total_revenue")


def _drop_null_categories(df: DataFrame) -> DataFrame:
    return df.filter(col(CATEGORY).isNotNull())


def default_trend_lines(category_mart: DataFrame, count: int = 5) -> DataFrame:
    """Select the comparison chart's default series: the top `count` categories by earliest month, then revenue."""
    monthly_df = checkpointed(
        _drop_null_categories(category_mart).select(*_CELL_COLUMNS)
    )
    order_by = [asc("sales_month"), desc_nulls_last("total_revenue"), asc(CATEGORY)]
    top_categories_df = top_n(
        keep_first(monthly_df, [CATEGORY], order_by), order_by, count, "selection_order"
    )
    # At most `count` rows, so it is safe to broadcast.
    ranks_df = broadcast(top_categories_df.select(CATEGORY, "selection_order"))
    return monthly_df.join(ranks_df, CATEGORY).select(*_CELL_COLUMNS, "selection_order")


def monthly_growth(category_mart: DataFrame) -> DataFrame:
    """Compute month-over-month growth per category and month, averaged across the category's groups."""
    growth_df = _drop_null_categories(category_mart).filter(
        "mom_growth_pct is not null"
    )
    return growth_df.groupBy(CATEGORY, "sales_month").agg(
        avg("mom_growth_pct").alias("mom_growth_pct")
    )


def growth_matrix(cells: DataFrame) -> DataFrame:
    """Pivot monthly growth to one row per category and one column per month, in chronological order."""
    growth_df = monthly_growth(cells).withColumn(
        "month", date_format("sales_month", "yyyy-MM")
    )
    months = growth_df.agg(sort_array(collect_set("month"))).first()[0]
    return (
        growth_df.groupBy(CATEGORY).pivot("month", months).agg(first("mom_growth_pct"))
    )


def momentum(category_mart: DataFrame) -> DataFrame:
    """Rank categories by mean monthly growth and add the mean over all rows, including null categories."""
    agg_exprs = (
        F.sum("mom_growth_pct").alias("growth"),
        F.count("mom_growth_pct").alias("cells"),
    )
    totals_df = checkpointed(category_mart.groupBy(CATEGORY).agg(*agg_exprs))
    means_df = _drop_null_categories(totals_df).select(
        CATEGORY, try_divide("growth", "cells").alias("avg_mom_growth")
    )
    ranked_df = add_row_number(
        means_df, [desc_nulls_last("avg_mom_growth"), asc(CATEGORY)], "momentum_rank"
    )
    return with_global_aggregates(
        ranked_df,
        totals_df,
        market_avg_growth=try_divide(F.sum("growth"), F.sum("cells")),
    )


def acceleration(category_mart: DataFrame) -> DataFrame:
    """Compute the change in growth from the previous month and label it as accelerating or decelerating."""
    window = Window.partitionBy(*CATEGORY_SERIES_KEYS).orderBy("sales_month")
    growth_delta = col("mom_growth_pct") - lag("mom_growth_pct").over(window)
    accel_col = col("acceleration")
    is_constant_growth = is_geometric_progression(
        *(lag("total_revenue", offset).over(window) for offset in (2, 1)),
        "total_revenue",
    )
    return (
        _drop_null_categories(category_mart)
        .select(*_CELL_COLUMNS, "mom_growth_pct", "yoy_growth_pct")
        .withColumn(
            "acceleration",
            when(growth_delta.isNotNull() & is_constant_growth, 0.0).otherwise(
                growth_delta
            ),
        )
        .withColumn(
            "momentum",
            when(accel_col > 0, "ACCELERATING").when(accel_col < 0, "DECELERATING"),
        )
    )


def anomalies(
    category_mart: DataFrame, deviations: float = 2.0, least_dollars: float = 1.0
) -> DataFrame:
    """Return months where the per-series |z-score| exceeds `deviations` and |residual| exceeds `least_dollars`."""
    residual_stddev = stddev_samp("residual_revenue").over(
        Window.partitionBy(*CATEGORY_SERIES_KEYS)
    )
    return (
        _drop_null_categories(category_mart)
        .select(*_CELL_COLUMNS, "expected_revenue", "residual_revenue")
        .withColumn("z_score", try_divide("residual_revenue", residual_stddev))
        .filter(
            (F.abs("z_score") > deviations)
            & (F.abs("residual_revenue") > least_dollars)
        )
    )


def volatility(category_mart: DataFrame) -> DataFrame:
    """Measure monthly revenue volatility per series to distinguish stable, seasonal and erratic demand.

    `volatility` is the coefficient of variation of revenue. `unexplained_volatility` uses the standard deviation
    of the residuals after trend and seasonality instead. `seasonal_swing` is the range of the seasonal index.
    """
    mean = exact_mean("total_revenue")
    by_series = _drop_null_categories(category_mart).groupBy(*CATEGORY_SERIES_KEYS)
    return by_series.agg(
        F.count("total_revenue").alias("month_count"),
        mean.alias("mean_revenue"),
        try_divide(stddev_samp("total_revenue"), F.abs(mean)).alias("volatility"),
        (F.max("seasonal_index") - F.min("seasonal_index")).alias("seasonal_swing"),
        try_divide(stddev_samp("residual_revenue"), F.abs(mean)).alias(
            "unexplained_volatility"
        ),
    )


def price_and_volume_effects(fact: DataFrame) -> DataFrame:
    """Decompose each month's year-over-year revenue change into volume and price effects.

    The volume change is valued at the prior-year price and the price change at the current
    volume, so the two effects sum to the total change.
    """
    valid_df = fact.dropna(
        subset=["sales_month", CATEGORY, "revenue", "volume_liters_sold"]
    )
    metric_columns = ("total_revenue", "total_volume", "price_per_liter")
    yoy_window = Window.partitionBy(CATEGORY, month("sales_month")).orderBy(
        "sales_month"
    )
    prior_price = col("earlier.price_per_liter")
    return (
        aggregate_monthly(valid_df, [CATEGORY])
        .filter("total_volume > 0")
        .withColumn("price_per_liter", col("total_revenue") / col("total_volume"))
        .withColumn(
            "earlier", lag(struct("sales_month", *metric_columns)).over(yoy_window)
        )
        .filter(col("earlier.sales_month") == add_months("sales_month", -12))
        .select(
            "sales_month",
            CATEGORY,
            *metric_columns,
            exact_difference("total_revenue", "earlier.total_revenue").alias(
                "revenue_change"
            ),
            (
                exact_difference("total_volume", "earlier.total_volume") * prior_price
            ).alias("volume_effect"),
            ((col("price_per_liter") - prior_price) * col("total_volume")).alias(
                "price_effect"
            ),
        )
    )
