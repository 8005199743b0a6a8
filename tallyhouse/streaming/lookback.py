"""Streaming job that applies the lookback window to each load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, date_diff, lit

from tallyhouse.functions.measures import total
from tallyhouse.functions.parsing import parse_day
from tallyhouse.models.silver import with_sales_month
from tallyhouse.models.staging import build_staged_lines
from tallyhouse.operators.lookups import broadcast_if_small
from tallyhouse.quality.lateness import compute_load_high_water_marks
from tallyhouse.rules import LOOKBACK_DAYS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import DELIVERY_ORDER, LOAD_ID, RAW_COLUMNS, ROW_ID
from tallyhouse.storage.merge import upsert
from tallyhouse.streaming.job import StreamJob


class LookbackStream(StreamJob):
    """Upserts on-time rows into `lines` and stores late rows unchanged in `late` for a full refresh.

    A row is late if its date trails the high-water mark (the latest date in all earlier loads) by
    more than the lookback window. Spark's watermark advances per micro-batch and drops late data;
    here the high-water mark is tracked per load, so lateness does not depend on batch boundaries.
    Loads must arrive in order: an out-of-order load fails the stream, since it could invalidate
    earlier classifications. Rows without a date are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lookback_days: int = LOOKBACK_DAYS,
        partition_by: str = "month",
    ):
        super().__init__(spark, folder, partition_by)
        self._lookback_days = lookback_days
        self.loads = self._table("loads", cluster_by=[LOAD_ID])
        self.lines = self._table(
            "lines", partition_by=self._by_date, cluster_by=["invoice_id"]
        )
        self.late = self._table("late", partition_by=self._by_date)

    def admit(self, batch_df: DataFrame, batch_id: int) -> None:
        state = self.loads.notes
        min_load_id, max_load_id = batch_df.agg(F.min(LOAD_ID), F.max(LOAD_ID)).first()
        if min_load_id is None or state.get("batch") == batch_id:
            return
        if min_load_id < state.get("last_load", min_load_id):
            raise ValueError(
                f"Load {min_load_id} landed after load {state['last_load']}; start again in a new folder"
            )
        self.loads.commit(
            self.loads.contents, {"batch": batch_id, "last_load": max_load_id}
        )

    def apply(self, batch_df: DataFrame) -> None:
        df = batch_df.withColumn("transaction_date", parse_day("date")).filter(
            "transaction_date is not null"
        )
        df = df.join(broadcast_if_small(self._advance_frontiers(df)), LOAD_ID)
        is_late = coalesce(
            date_diff("frontier_date", "transaction_date") > self._lookback_days,
            lit(False),
        )
        on_time_df = with_sales_month(build_staged_lines(df.filter(~is_late)))
        late_df = (
            with_sales_month(df.filter(is_late))
            .select(*RAW_COLUMNS, "sales_month")
            .distinct()
        )
        run_concurrently(
            self.spark,
            lambda: upsert(
                self.lines, on_time_df, ["invoice_id"], newest_by=DELIVERY_ORDER
            ),
            lambda: upsert(self.late, late_df, [ROW_ID]),
        )

    def result(self) -> DataFrame:
        """Return the on-time line count, on-time revenue and late row count per month."""
        aggregations = (
            count("*").alias("line_count"),
            total("revenue").alias("total_revenue"),
        )
        on_time_df = self.lines.read().groupBy("sales_month").agg(*aggregations)
        late_df = (
            self.late.read().groupBy("sales_month").agg(count("*").alias("late_rows"))
        )
        return on_time_df.join(late_df, "sales_month", "full").fillna(0)

    def _advance_frontiers(self, df: DataFrame) -> DataFrame:
        """Store the latest date of each load in `df` and return every load's high-water mark (`frontier_date`)."""
        dates_df = df.select(LOAD_ID, "transaction_date")
        if self.loads.exists:
            dates_df = dates_df.unionByName(self.loads.read().select(*dates_df.columns))
        return (
            self.loads.overwrite(compute_load_high_water_marks(dates_df), shuffle=False)
            .read()
            .select(LOAD_ID, "frontier_date")
        )
