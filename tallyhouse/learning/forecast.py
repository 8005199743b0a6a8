"""Monthly revenue forecasts per category, using a damped linear trend with multiplicative seasonality.

The model is fitted with aggregations and window functions over each category's months, so any
number of categories can be fitted in parallel without moving data out of Spark.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    month,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from tallyhouse.functions.dates import month_index, month_range
from tallyhouse.functions.measures import total
from tallyhouse.models.marts import CATEGORY
from tallyhouse.operators.grid import fill_months
from tallyhouse.operators.ranking import with_global_aggregates
from tallyhouse.rules import PLAUSIBLE_REVENUE
from tallyhouse.storage.scratch import checkpointed

# Line count at which a category's seasonal index gets the same weight as the market's.
_SEASONAL_SHRINKAGE_LINES = 500
# Fraction of the fitted slope used for extrapolation.
_TREND_DAMPING = 0.5


def forecast_category_revenue(
    fact: DataFrame, horizon: int = 6, held_out: int = 6
) -> DataFrame:
    """Forecast `horizon` months of revenue per category, training on all but the last `held_out` months.

    Each row also includes the actual revenue and a baseline, the mean of the last twelve training
    months. Input rows with revenue outside `PLAUSIBLE_REVENUE` are excluded.
    """
    sales = fact.dropna(subset=["sales_month", CATEGORY]).filter(
        col("revenue").between(*PLAUSIBLE_REVENUE)
    )
    monthly_totals = sales.groupBy(CATEGORY, "sales_month").agg(
        total("revenue").alias("revenue"), count("*").alias("lines")
    )
    series = checkpointed(
        _build_monthly_series(checkpointed(monthly_totals), horizon, held_out)
    )
    forecasts = _with_seasonality(series).select(
        CATEGORY,
        "sales_month",
        "step",
        col("revenue").alias("actual_revenue"),
        (_aggregate_last_training_year(F.sum, "revenue") / 12).alias(
            "baseline_revenue"
        ),
        greatest(_damped_trend() * col("season"), lit(0.0)).alias("forecast_revenue"),
    )
    return forecasts.filter("step > 0").drop("step")


def category_outlook(fact: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast the next `horizon` months from the full history. Assumes the latest month is complete."""
    return forecast_category_revenue(fact, horizon, held_out=0).drop("actual_revenue")


def _build_monthly_series(
    monthly_totals: DataFrame, horizon: int, held_out: int
) -> DataFrame:
    """Build a zero-filled series starting at each category's first month; `step` is 0 in the last training month."""
    monthly_totals = (
        with_global_aggregates(
            monthly_totals,
            monthly_totals,
            origin=add_months(F.max("sales_month"), -held_out),
        )
        .withColumn(
            "first_month", F.min("sales_month").over(Window.partitionBy(CATEGORY))
        )
        .filter("first_month <= origin")
    )
    months = month_range("first_month", add_months("origin", horizon))
    return fill_months(
        monthly_totals,
        [CATEGORY, "first_month", "origin"],
        "sales_month",
        months,
        ["revenue", "lines"],
    ).select(
        CATEGORY,
        "sales_month",
        month("sales_month").alias("calendar_month"),
        (month_index("sales_month") - month_index("origin")).alias("step"),
        "revenue",
        "lines",
    )


def _with_seasonality(series: DataFrame) -> DataFrame:
    """Add `season`, the category's seasonal index, shrunk toward the market's where data is sparse.

    The index is the ratio of a calendar month's actual revenue to the category's fitted linear trend.
    """
    step = col("step")
    category_window = Window.partitionBy(CATEGORY)
    training_revenue = when(step <= 0, col("revenue"))
    trend = (
        regr_intercept(training_revenue, step).over(category_window)
        + regr_slope(training_revenue, step).over(category_window) * step
    )
    fitted = series.withColumn("line", when(step <= 0, trend)).withColumns(
        {
            "seen": when(col("line") > 0, training_revenue),
            "usual": when(col("line") > 0, col("line")),
        }
    )
    # Twelve rows at most, so it is safe to broadcast.
    market_seasonality = fitted.groupBy("calendar_month").agg(
        try_divide(F.sum("seen"), F.sum("usual")).alias("market_season")
    )
    month_window = Window.partitionBy(CATEGORY, "calendar_month")
    market_index = coalesce("market_season", lit(1.0))
    category_index = try_divide(
        F.sum("seen").over(month_window), F.sum("usual").over(month_window)
    )
    sample_size = F.sum(when(step <= 0, col("lines")).otherwise(0)).over(month_window)
    deviation = coalesce(category_index - market_index, lit(0.0))
    seasonal_index = market_index + deviation * sample_size / (
        sample_size + _SEASONAL_SHRINKAGE_LINES
    )
    return fitted.join(broadcast(market_seasonality), "calendar_month").withColumn(
        "season", seasonal_index
    )


def _damped_trend() -> Column:
    """Extrapolate deseasonalized revenue from the last training year's level.

    The slope is fitted on all training months and then damped.
    """
    step = col("step")
    deseasonalized = when(step <= 0, try_divide("revenue", "season"))
    slope = coalesce(
        regr_slope(deseasonalized, step).over(Window.partitionBy(CATEGORY)), lit(0.0)
    )
    level = coalesce(
        try_divide(
            _aggregate_last_training_year(F.sum, "revenue"),
            _aggregate_last_training_year(F.sum, "season"),
        ),
        lit(0.0),
    )
    return level + _TREND_DAMPING * slope * (
        step - _aggregate_last_training_year(avg, "step")
    )


def _aggregate_last_training_year(
    agg_func: Callable[[Column], Column], column: str
) -> Column:
    """Aggregate `column` over each category's last twelve training months."""
    return agg_func(when(col("step").between(-11, 0), col(column))).over(
        Window.partitionBy(CATEGORY)
    )
