"""Gap filling for monthly time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)


def fill_months(
    df: DataFrame,
    keys: Sequence[str],
    month_col: str,
    months: Column,
    measures: Sequence[str],
) -> DataFrame:
    """Return one row per key and month in the `months` array, filling missing measures with zero.

    `df` must have one row per key and month. A row whose month is null or not in `months`
    contributes only its key. `months` may reference the key columns.

    Each key's rows (at most one per calendar month) are collected into a map, which is then looked
    up for each month. This takes one shuffle and no join, and leaves the result partitioned by key,
    ready for a downstream window over the series.
    """
    entry = when(col(month_col).isNotNull(), struct(month_col, struct(*measures)))
    series_df = df.groupBy(*keys).agg(
        map_from_entries(collect_list(entry)).alias("_cells")
    )
    grid_df = series_df.withColumn("_months", months).select(
        *keys, "_cells", explode("_months").alias(month_col)
    )
    values_df = grid_df.select(
        *keys, month_col, try_element_at("_cells", col(month_col)).alias("_cell")
    )
    return values_df.select(
        *keys,
        month_col,
        *(coalesce(f"_cell.{name}", lit(0)).alias(name) for name in measures),
    )
