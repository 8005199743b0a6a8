"""Incremental extraction with one date cursor per month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, expr, lit

from tallyhouse.functions.dates import day_literal
from tallyhouse.functions.parsing import parse_day
from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.latest import keep_latest
from tallyhouse.plans.raw_zone import (
    MONTH_PARTITION_COLUMNS,
    partition_month_start,
    with_month_partitions,
)
from tallyhouse.sources.schemas import LINE_KEY, LOAD_ID, RAW_COLUMNS, ROW_ID
from tallyhouse.storage.table import Table


class CursorExtract:
    """A raw extract that accepts only rows dated on or after their month's cursor (its latest accepted date).

    Cursors are committed atomically with the rows that advance them, so an interrupted run can be
    retried with the same input. Rows without a parseable date are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.rows = Table(
            spark, folder, partition_by=MONTH_PARTITION_COLUMNS, cluster_by=["date"]
        )

    def cursors(self) -> dict[date, date]:
        """Return the latest accepted date for each month with data, keyed by month start."""
        return {
            day.replace(day=1): day
            for day in map(date.fromisoformat, self.rows.notes.get("cursors", []))
        }

    def run(self, incoming_df: DataFrame) -> DataFrame:
        """Append the rows that pass the cursor check and advance the cursors. Exact duplicates count once.

        Returns the `accepted` and `skipped` row counts and the new `cursor_date` for each `month_start` with a cursor.
        """
        flagged_df = self._judged(incoming_df)
        accepted_df = keep_latest(flagged_df.filter("is_accepted"), [ROW_ID], [LOAD_ID])
        written = self.rows.write(
            accepted_df.select(*RAW_COLUMNS, *MONTH_PARTITION_COLUMNS)
        )

        # One row per calendar month, so it is safe to collect.
        month_stats = (
            self.rows.load(written)
            .groupBy(partition_month_start())
            .agg(count("*"), F.max(parse_day("date")))
            .collect()
        )
        accepted_counts = {month: row_count for month, row_count, _ in month_stats}
        cursors = self.cursors() | {
            month: max_date for month, _, max_date in month_stats
        }
        self.rows.commit(
            self.rows.contents.plus(written),
            {"cursors": sorted(map(str, cursors.values()))},
        )

        report_rows = [
            (month, accepted_counts.get(month, 0), cursor_date)
            for month, cursor_date in cursors.items()
        ]
        skipped_df = (
            flagged_df.filter("not is_accepted")
            .groupBy("month_start")
            .agg(count_distinct(ROW_ID).alias("skipped"))
        )
        return (
            create_local_df(
                self.spark,
                report_rows,
                "month_start date, accepted bigint, cursor_date date",
            )
            .join(skipped_df, "month_start", "left")
            .fillna(0, "skipped")
        )

    def _judged(self, incoming_df: DataFrame) -> DataFrame:
        """Drop undated rows and set `is_accepted` for rows after their month's cursor or new on the cursor date."""
        df = with_month_partitions(incoming_df).select(
            "*", partition_month_start(), parse_day("date").alias("day")
        )
        df = df.filter("day is not null")
        if not self.cursors():
            return df.withColumn("is_accepted", lit(True))

        # One row per calendar month, so it is safe to broadcast.
        cursors_df = broadcast(
            create_local_df(
                self.spark, self.cursors().items(), "month_start date, cursor_date date"
            )
        )
        df = df.join(cursors_df, "month_start", "left")
        is_on_cursor = col("day").eqNullSafe(col("cursor_date"))
        off_cursor_df = df.filter(~is_on_cursor).withColumn(
            "is_accepted", expr("cursor_date is null or day > cursor_date")
        )
        return off_cursor_df.unionByName(self._judged_by_line(df.filter(is_on_cursor)))

    def _judged_by_line(self, on_cursor_df: DataFrame) -> DataFrame:
        """Accept cursor-date rows whose line is not yet stored for that date, reading only the relevant partitions."""
        existing_df = (
            self.rows.read(self.rows.partitions_of(on_cursor_df))
            .select(
                LINE_KEY,
                parse_day("date").alias("day"),
                lit(False).alias("is_accepted"),
            )
            .filter(col("day").isin(*map(day_literal, self.cursors().values())))
            .distinct()
        )
        return on_cursor_df.join(existing_df, [LINE_KEY, "day"], "left").fillna(
            True, "is_accepted"
        )
