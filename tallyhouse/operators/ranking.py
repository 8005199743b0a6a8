"""Ranks, running totals and global aggregates that avoid moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, row_number, spark_partition_id, struct

from tallyhouse.functions.measures import to_exact_decimal
from tallyhouse.storage.scratch import checkpointed


def add_row_number(
    df: DataFrame,
    order_by: Sequence[Column],
    rank_col: str,
    within: Sequence[str] = (),
    running_total: tuple[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based row number as `rank_col`, ordered by `order_by`, which must have no ties.

    Numbering restarts for each group of the `within` columns, which must be non-null.
    `running_total` is an (input column, output column) pair for an inclusive cumulative sum.

    Rows are range-partitioned, numbered within each partition, and offset by the row count of the
    preceding partitions. Range boundaries are sampled, so a checkpoint keeps them stable; it also
    makes the result cheap to reuse.
    """
    ranged_df = checkpointed(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    increments = {rank_col: lit(1)}
    if running_total:
        increments[running_total[1]] = to_exact_decimal(running_total[0])

    # One row per range partition, regardless of the input size.
    totals_df = ranged_df.groupBy(*within, "_range").agg(
        *(F.sum(col).alias(name) for name, col in increments.items())
    )
    preceding = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = totals_df.withColumns(
        {name: coalesce(F.sum(name).over(preceding), lit(0)) for name in increments}
    )

    cumulative = (
        Window.partitionBy(*within, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.col(name) + coalesce(F.sum(col).over(cumulative), lit(0))
        for name, col in increments.items()
    }
    output_cols = [
        value.cast("int" if name == rank_col else "double").alias(name)
        for name, value in sums.items()
    ]
    return ranged_df.join(offsets_df, [*within, "_range"]).select(
        *df.columns, *output_cols
    )


def top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows by `order_by`, ranked from 1. Each task emits only its local top `n`."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def with_global_aggregates(
    df: DataFrame, source_df: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add aggregates over all of `source_df` as columns of `df`, using a single scalar subquery."""
    subquery = source_df.agg(
        struct(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    ).scalar()
    return df.withColumn("_overall", subquery).select(*df.columns, "_overall.*")
