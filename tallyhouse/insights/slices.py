"""The dashboard's filters: what they offer, and what they select."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    asc,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.measures import total
from tallyhouse.models.marts import CATEGORY, VENDOR
from tallyhouse.operators.lookups import broadcast_if_small
from tallyhouse.operators.ranking import add_row_number, with_global_aggregates
from tallyhouse.storage.scratch import checkpointed, materialize

EXTRACT_COLUMNS = (
    "invoice_id",
    "transaction_date",
    "store_id",
    "item_id",
    VENDOR,
    CATEGORY,
    "revenue",
    "volume_liters_sold",
)


def filter_options(fact: DataFrame) -> DataFrame:
    """The categories and vendors to choose from, each list in order, beside the bounds for the dates."""
    day = col("transaction_date")
    values = checkpointed(
        fact.select(
            day,
            when(day.isNotNull(), col(CATEGORY)).alias("category"),
            col(VENDOR).alias("vendor"),
        )
        .unpivot(
            ["transaction_date"], ["category", "vendor"], "filter_name", "option_value"
        )
        .groupBy("filter_name", "option_value")
        .agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    )
    options = values.filter("option_value is not null").select(
        "filter_name", "option_value"
    )
    numbered = add_row_number(
        options, [asc("option_value")], "option_order", within=["filter_name"]
    )
    return with_global_aggregates(
        numbered, values, min_date=F.min("first_day"), max_date=F.max("last_day")
    )


def filter_slice(
    fact: DataFrame,
    date_from: date | None = None,
    date_to: date | None = None,
    categories: Sequence[str] = (),
    vendors: Sequence[str] = (),
) -> DataFrame:
    """The dated lines that pass one filter. Both bounds are included, and an empty list lets all through.

    The conditions are literals, so the stored fact's partitions and clustering prune the scan.
    """
    day = col("transaction_date")
    month = col("sales_month")
    lines = fact.filter(day.isNotNull())
    if date_from:
        lines = lines.filter((day >= date_from) & (month >= date_from.replace(day=1)))
    if date_to:
        lines = lines.filter((day <= date_to) & (month <= date_to))
    for column, names in ((CATEGORY, categories), (VENDOR, vendors)):
        if names:
            lines = lines.filter(col(column).isin(*names))
    return lines


def get_top_vendors(fact: DataFrame, count: int) -> list[str]:
    """The names of the vendors with the most lines; on a tie, the smallest."""
    vendors = fact.filter(col(VENDOR).isNotNull()).groupBy(VENDOR).count()
    return [row[VENDOR] for row in vendors.orderBy(desc("count"), VENDOR).take(count)]


def slice_totals(fact: DataFrame, slices: DataFrame) -> DataFrame:
    """The totals of every saved filter. Equal filters are computed once.

    Filters are matched with the cells of month, category and vendor that have lines. The lines are
    then joined by their cell, so each meets only filters that it can fail by its day alone.
    """
    names = {
        name: sort_array(array_distinct(coalesce(name, array())))
        for name in ("category_names", "vendor_names")
    }
    first_alike = F.min("slice_id").over(
        Window.partitionBy("date_from", "date_to", *names)
    )
    filters = slices.withColumns(names).withColumn("filter_id", first_alike)

    day = col("transaction_date")
    cell = struct("sales_month", CATEGORY, VENDOR).alias("cell")
    lines = materialize(
        filter_slice(fact).select(
            cell, day, "store_id", "revenue", "volume_liters_sold"
        )
    )
    cells = checkpointed(lines.select("cell").distinct())
    matches = materialize(
        _match_filters_to_cells(filters.filter("slice_id = filter_id"), cells)
    )
    totals = (
        lines.join(broadcast_if_small(matches), "cell")
        .filter(day.between(coalesce("date_from", day), coalesce("date_to", day)))
        .groupBy("filter_id")
        .agg(
            F.count("*").alias("line_count"),
            count_distinct("store_id").alias("store_count"),
            total("revenue").alias("total_revenue"),
            total("volume_liters_sold").alias("total_volume_liters"),
        )
    )
    return (
        filters.select("slice_id", "filter_id")
        .join(totals, "filter_id", "left")
        .drop("filter_id")
        .fillna(0)
    )


def _match_filters_to_cells(filters: DataFrame, cells: DataFrame) -> DataFrame:
    """Each filter with each `cell` that it reaches into.

    A filter is filed under each of its months with each vendor that it lists, as a list of one, or
    else with its empty list. A cell looks under its month with its own vendor and with the empty list.
    """

    def is_covered(month: Column) -> Column:
        return month.between(
            coalesce(month_start("date_from"), month), coalesce("date_to", month)
        )

    listed = transform(array_compact("vendor_names"), lambda name: array(name))
    filed = (
        with_global_aggregates(filters, cells, months=collect_set("cell.sales_month"))
        .withColumn("month", explode(F.filter("months", is_covered)))
        .withColumn(
            "vendors",
            explode(
                when(size("vendor_names") > 0, listed).otherwise(array("vendor_names"))
            ),
        )
    )
    own_or_any = explode(array(array(col("cell")[VENDOR]), array()))
    return (
        cells.select(
            "cell", col("cell.sales_month").alias("month"), own_or_any.alias("vendors")
        )
        .join(filed, ["month", "vendors"])
        .filter(
            (size("category_names") == 0)
            | array_contains("category_names", col("cell")[CATEGORY])
        )
        .select("cell", "filter_id", "date_from", "date_to")
    )
