"""Reconciliation of source-reported row counts against loaded row counts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.sources.pages import get_latest_source_counts
from tallyhouse.storage.scratch import checkpointed
from tallyhouse.storage.table import Table


def reconcile_counts(source_counts_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return expected rows (summed across feeds), loaded rows and a status for each month in either input."""
    expected_df = (
        get_latest_source_counts(source_counts_df)
        .groupBy("month_start")
        .agg(
            F.sum("expected_rows").alias("expected_rows"),
            F.max("checked_at").alias("checked_at"),
        )
    )
    loaded_df = (
        lines_df.filter("sales_month is not null")
        .groupBy("sales_month")
        .count()
        .toDF("month_start", "loaded_rows")
    )
    difference = col("loaded_rows") - col("expected_rows")
    status = (
        when(difference.isNull(), "UNCHECKED")
        .when(difference < 0, "SHORT")
        .when(difference > 0, "OVER")
        .otherwise("OK")
    )
    monthly_counts_df = expected_df.join(loaded_df, "month_start", "full").fillna(
        0, "loaded_rows"
    )
    return monthly_counts_df.withColumns({"difference": difference, "status": status})


def update_count_report(
    report: Table,
    source_counts_df: DataFrame,
    lines_df: DataFrame,
    months: Sequence[date] = (),
) -> None:
    """Reconcile the given months (all by default) and upsert the results into the report."""
    if months:
        source_counts_df = source_counts_df.filter(col("month_start").isin(*months))
        lines_df = lines_df.filter(col("sales_month").isin(*months))
    reconciled_df = reconcile_counts(source_counts_df, lines_df)
    if report.exists:
        reconciled_df = checkpointed(reconciled_df)
        reconciled_df = reconciled_df.unionByName(
            report.read().join(reconciled_df, "month_start", "left_anti")
        )
    report.overwrite(reconciled_df)
