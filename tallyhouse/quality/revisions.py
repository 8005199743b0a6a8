"""Restatements of previously reported figures caused by later deliveries and mapping changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    expr,
    first,
    inline,
    last,
    lead,
    lit,
    struct,
    unix_seconds,
    when,
)

from tallyhouse.functions.dates import utc_midnight
from tallyhouse.functions.measures import exact_difference, total
from tallyhouse.models.mappings import Mappings
from tallyhouse.models.marts import CATEGORY, VENDOR
from tallyhouse.models.silver import standardize_lines, with_sales_month
from tallyhouse.operators.latest import keep_latest
from tallyhouse.rules import CALENDAR_END, CALENDAR_START, LOOKBACK_DAYS
from tallyhouse.sources.schemas import LOAD_ID, ROW_ID

# Attribute name -> column name, for the line attributes derived from the mappings.
_ATTRIBUTES = {
    "vendor": VENDOR,
    "category": CATEGORY,
    "category_group": "category_group",
    "spirit_type": "spirit_type",
}


def build_revision_bridge(
    deliveries: DataFrame, grace_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Reconcile each month's revenue at close to its current revenue through late, moved and corrected lines.

    A month closes `grace_days` after it ends. No historical snapshot is rebuilt: a version of a line
    counts toward its month's close if it was loaded before the close and the next version was not.
    """
    # Only a line's last delivery in each load counts, so its window partition holds one row per load.
    versions = with_sales_month(
        keep_latest(deliveries, ["invoice_id", LOAD_ID], [ROW_ID])
    )
    version_window = Window.partitionBy("invoice_id").orderBy(LOAD_ID)
    history_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    close_time = unix_seconds(
        utc_midnight(date_add(add_months("sales_month", 1), grace_days))
    ).cast("string")
    next_load_id = lead(LOAD_ID).over(version_window)
    version_flags = {
        "is_current": next_load_id.isNull(),
        "is_closed": (col(LOAD_ID) < close_time)
        & coalesce(next_load_id >= close_time, lit(True)),
        "is_late": first(LOAD_ID).over(history_window) >= close_time,
        "in_final_month": col("sales_month").eqNullSafe(
            last("sales_month").over(history_window)
        ),
    }
    stayed_in_month = col("in_final_month") & bool_or(
        expr("is_closed AND in_final_month")
    ).over(history_window)

    def sum_revenue_if(condition: str) -> Column:
        return total(when(expr(condition), col("revenue")))

    return (
        versions.withColumns(version_flags)
        .withColumn("stayed", stayed_in_month)
        .filter(
            expr("is_closed OR is_current")
            & col("sales_month").between(CALENDAR_START, CALENDAR_END)
        )
        .groupBy("sales_month")
        .agg(
            count_if("is_closed").alias("closed_lines"),
            count_if("is_current").alias("current_lines"),
            sum_revenue_if("is_closed").alias("closed_revenue"),
            sum_revenue_if("is_current AND is_late").alias("late_revenue"),
            sum_revenue_if("is_current AND NOT is_late AND NOT stayed").alias(
                "moved_in_revenue"
            ),
            sum_revenue_if("is_closed AND NOT stayed").alias("moved_out_revenue"),
            exact_difference(
                sum_revenue_if("is_current AND stayed"),
                sum_revenue_if("is_closed AND stayed"),
            ).alias("corrected_revenue"),
            sum_revenue_if("is_current").alias("current_revenue"),
        )
    )


def compute_remapped_revenue(
    standardized: DataFrame, fact: DataFrame, previous_mappings: Mappings
) -> DataFrame:
    """Aggregate lines remapped since `previous_mappings` by attribute and month, with each new value's total revenue."""

    def unpivot_attributes(**prefixes: str) -> Column:
        """Generate one row per attribute. `prefixes` maps each output column to its source column prefix."""
        structs = (
            struct(
                lit(name).alias("attribute"),
                *(
                    col(prefix + column).alias(alias)
                    for alias, prefix in prefixes.items()
                )
            )
            for name, column in _ATTRIBUTES.items()
        )
        return inline(array(*structs))

    current_attributes = struct(*_ATTRIBUTES.values()).alias("now")
    lines = standardized.select(
        "sales_month", "revenue", "vendor_name", "category_name", current_attributes
    )
    join_key = struct("attribute", "sales_month", "new_value").alias("target")
    remapped = (
        standardize_lines(lines, previous_mappings)
        .select(
            "sales_month", "revenue", unpivot_attributes(old_value="", new_value="now.")
        )
        .filter("old_value != new_value")
        .groupBy(join_key, "old_value")
        .agg(count("*").alias("line_count"), total("revenue").alias("moved_revenue"))
    )
    unpivoted_fact = fact.select(
        "sales_month", "revenue", unpivot_attributes(new_value="")
    )
    restated = unpivoted_fact.groupBy(join_key).agg(
        total("revenue").alias("restated_revenue")
    )
    metric_columns = ("line_count", "moved_revenue", "restated_revenue")
    return remapped.join(restated, "target").select(
        "target.attribute",
        "target.sales_month",
        "old_value",
        "target.new_value",
        *metric_columns
    )
