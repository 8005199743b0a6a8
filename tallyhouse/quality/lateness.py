"""Late-arriving data metrics: rows that fall outside the lookback window and the drift they cause."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_diff,
    explode,
    lit,
    struct,
    when,
)

from tallyhouse.functions.measures import weighted_count
from tallyhouse.rules import LOOKBACK_DAYS
from tallyhouse.sources.schemas import LOAD_ID, ROW_ID
from tallyhouse.storage.scratch import checkpointed

# A stored line has drifted if any of these columns differs from its latest delivery.
DRIFT_COLUMNS = ("transaction_date", "store_id", "item_id", "revenue")

CANDIDATE_LOOKBACKS = (0, LOOKBACK_DAYS, 20, 30, 60, 90, 180, 365)


def compute_load_high_water_marks(load_dates: DataFrame) -> DataFrame:
    """Return each load's max `transaction_date` and the high-water mark of all prior loads (`frontier_date`)."""
    # The unpartitioned window has one row per load, so it grows with the load schedule, not the data volume.
    prior_loads = Window.orderBy(LOAD_ID).rowsBetween(Window.unboundedPreceding, -1)
    max_dates = load_dates.groupBy(LOAD_ID).agg(
        F.max("transaction_date").alias("transaction_date")
    )
    return max_dates.withColumn(
        "frontier_date", F.max("transaction_date").over(prior_loads)
    )


def _with_lateness(daily_counts: DataFrame) -> DataFrame:
    """Add `lateness`, the days behind the prior loads' high-water mark, to counts per load and date."""
    daily_counts = checkpointed(daily_counts)
    high_water_marks = compute_load_high_water_marks(daily_counts).select(
        LOAD_ID, "frontier_date"
    )
    return daily_counts.join(high_water_marks, LOAD_ID).withColumn(
        "lateness", date_diff("frontier_date", "transaction_date")
    )


def summarize_load_lateness(
    deliveries: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count the rows in each load that are redelivered, undated or older than the lookback window.

    Exact duplicates count once. Rows are pre-aggregated, so a line's window partition holds one row
    per load and date regardless of how often the line was delivered.
    """
    is_repeat = col(LOAD_ID) > F.min(LOAD_ID).over(Window.partitionBy("invoice_id"))
    daily_counts = (
        deliveries.groupBy("invoice_id", LOAD_ID, "transaction_date")
        .agg(count_distinct(ROW_ID).alias("rows"))
        .withColumn("is_repeat", is_repeat)
        .groupBy(LOAD_ID, "transaction_date")
        .agg(
            F.sum("rows").alias("rows"),
            weighted_count(col("is_repeat"), "rows").alias("redelivered"),
        )
    )
    by_load = _with_lateness(daily_counts).groupBy(col(LOAD_ID).alias("load_id"))
    return by_load.agg(
        F.sum("rows").alias("row_count"),
        F.sum("redelivered").alias("redelivered_rows"),
        weighted_count(col("transaction_date").isNull(), "rows").alias("undated_rows"),
        F.max("frontier_date").alias("frontier_date"),
        weighted_count(col("lateness") > lookback_days, "rows").alias(
            "beyond_lookback_rows"
        ),
        F.max("lateness").alias("max_lateness_days"),
    )


def count_lookback_misses(
    deliveries: DataFrame, candidates: Sequence[int] = CANDIDATE_LOOKBACKS
) -> DataFrame:
    """Count the dated rows that each candidate lookback window would have missed. Exact duplicates count once."""
    dated_rows = deliveries.filter("transaction_date is not null")
    daily_counts = dated_rows.groupBy(LOAD_ID, "transaction_date").agg(
        count_distinct(ROW_ID).alias("rows")
    )
    is_missed = col("lateness") > col("lookback_days")
    return (
        _with_lateness(daily_counts)
        .withColumn("lookback_days", explode(lit(sorted(set(candidates)))))
        .groupBy("lookback_days")
        .agg(
            F.sum("rows").alias("dated_rows"),
            weighted_count(is_missed, "rows").alias("missed_rows"),
        )
        .withColumn("coverage", 1 - col("missed_rows") / col("dated_rows"))
    )


def find_drifted_lines(full_refresh: DataFrame, incremental: DataFrame) -> DataFrame:
    """Return the `full_refresh` lines that are absent (MISSING) or have different values (STALE) in `incremental`."""
    expected = full_refresh.select("invoice_id", struct(*DRIFT_COLUMNS).alias("wanted"))
    actual = incremental.select("invoice_id", struct(*DRIFT_COLUMNS).alias("stored"))
    return (
        expected.join(actual, "invoice_id", "left")
        .filter(~col("wanted").eqNullSafe(col("stored")))
        .select(
            "invoice_id",
            when(col("stored").isNull(), "MISSING").otherwise("STALE").alias("drift"),
            col("wanted.transaction_date").alias("full_date"),
            col("wanted.revenue").alias("full_revenue"),
            col("stored.transaction_date").alias("incremental_date"),
            col("stored.revenue").alias("incremental_revenue"),
        )
    )
