"""Streaming jobs that maintain staging, fact and summary tables, handling out-of-order raw loads and corrections."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, count_distinct, xxhash64

from tallyhouse.functions.classes import transaction_type
from tallyhouse.functions.measures import total
from tallyhouse.models import silver
from tallyhouse.models.mappings import Mappings, build_vendor_lookup
from tallyhouse.models.marts import (
    VENDOR,
    aggregate_monthly,
    with_churn,
    with_market_shares,
)
from tallyhouse.models.staging import get_latest_lines, parse_raw_records
from tallyhouse.sources.schemas import DELIVERY_ORDER, LOAD_ID
from tallyhouse.storage.merge import Derivation, upsert
from tallyhouse.storage.scratch import checkpointed
from tallyhouse.streaming.job import StreamJob


class StagingStream(StreamJob):
    """Maintains cleaned, typed lines, partitioned by day by default. Each batch rewrites only affected partitions."""

    def __init__(self, spark: SparkSession, folder: str, partition_by: str = "day"):
        super().__init__(spark, folder, partition_by)
        self.staging = self._table(
            "staging",
            partition_by=self._by_date,
            cluster_by=["invoice_id", "vendor_name"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return silver.with_sales_month(parse_raw_records(stream_df))

    def apply(self, batch_df: DataFrame) -> None:
        upsert(
            self.staging,
            get_latest_lines(batch_df),
            ["invoice_id"],
            newest_by=DELIVERY_ORDER,
        )

    def result(self) -> DataFrame:
        """Return the line count, load count, latest load ID and revenue per day."""
        grouped_by_day = self.staging.read().groupBy("transaction_date")
        return grouped_by_day.agg(
            count("*").alias("line_count"),
            count_distinct(LOAD_ID).alias("load_count"),
            F.max(LOAD_ID).alias("last_load_id"),
            total("revenue").alias("total_revenue"),
        )


class FactStream(StreamJob):
    """Maintains the standardized fact table with the latest version of each line.

    Original vendor and category names are retained so that updated mappings can be reapplied.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        mappings: Mappings,
        partition_by: str = "month",
    ):
        super().__init__(spark, folder, partition_by)
        self._mappings = mappings
        self.fact = self._table(
            "fact",
            partition_by=self._by_date,
            cluster_by=[VENDOR, "category_group", "county"],
        )

    def restate(self) -> None:
        if not self.fact.exists:
            return
        if stale_partitions := self.fact.partitions_of(
            silver.find_lines_to_restate(self.fact.read(), self._mappings)
        ):
            self.fact.overwrite(
                silver.restate_lines(self.fact.read(stale_partitions), self._mappings),
                stale_partitions,
            )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return silver.build_core_lines(parse_raw_records(stream_df), *DELIVERY_ORDER)

    def apply(self, batch_df: DataFrame) -> None:
        standardized_df = silver.standardize_lines(
            get_latest_lines(batch_df), self._mappings
        )
        fact_df = silver.sales_fact(
            standardized_df, "vendor_name", "category_name", *DELIVERY_ORDER
        )
        upsert(self.fact, fact_df, ["invoice_id"], newest_by=DELIVERY_ORDER)

    def result(self) -> DataFrame:
        return self.fact.read()


class MonthlySummaryStream(StreamJob):
    """Maintains a narrow table of current lines and a summary that is recomputed for each changed month.

    A correction replaces the existing line in any partition, and both its old and new months are
    re-aggregated. Totals are never adjusted by subtraction, so a line cannot be retracted twice.
    """

    line_columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str, partition_by: str = "month"):
        super().__init__(spark, folder, partition_by)
        self.lines = self._table(
            "lines", partition_by=self._by_date, cluster_by=["invoice_id"]
        )
        self.summary = self._table("summary", partition_by=["sales_month"])
        self._derivation = Derivation(
            self.summary, self.lines, self._summarize_dated, shuffle=True
        )

    @abstractmethod
    def summarize(self, lines_df: DataFrame) -> DataFrame:
        """Aggregate whole months of lines with non-null dates. The result must include `sales_month`."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = silver.with_sales_month(parse_raw_records(stream_df))
        return parsed_df.select(
            "invoice_id", "sales_month", *self.line_columns, *DELIVERY_ORDER
        )

    def apply(self, batch_df: DataFrame) -> None:
        upsert(
            self.lines,
            get_latest_lines(batch_df),
            ["invoice_id"],
            newest_by=DELIVERY_ORDER,
        )
        self._derivation.catch_up()

    def _summarize_dated(self, lines_df: DataFrame) -> DataFrame:
        return self.summarize(lines_df.filter("sales_month is not null"))


class DailyRevenueStream(MonthlySummaryStream):
    """Maintains daily line counts, revenue and volume, separately for sales and returns."""

    line_columns = ("transaction_date", "revenue", "volume_liters_sold")

    def summarize(self, lines_df: DataFrame) -> DataFrame:
        transaction_type_col = transaction_type("revenue").alias("transaction_type")
        return lines_df.groupBy(
            "sales_month", "transaction_date", transaction_type_col
        ).agg(
            count("*").alias("line_count"),
            total("revenue").alias("total_revenue"),
            total("volume_liters_sold").alias("total_volume"),
        )

    def result(self) -> DataFrame:
        return self.summary.read().drop("sales_month")


class VendorShareStream(MonthlySummaryStream):
    """Maintains revenue and market share per vendor and month, with monthly market concentration (HHI)."""

    line_columns = ("vendor_name", "revenue", "volume_liters_sold")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        mappings: Mappings,
        partition_by: str = "month",
    ):
        super().__init__(spark, folder, partition_by)
        self._mappings = mappings

    def restate(self) -> None:
        fingerprint = (
            build_vendor_lookup(self._mappings.vendors)
            .agg(bit_xor(xxhash64("*")))
            .first()[0]
        )
        self._derivation = self._derivation._replace(basis=fingerprint)
        if self.lines.exists:
            self._derivation.catch_up()

    def summarize(self, lines_df: DataFrame) -> DataFrame:
        standardized_df = silver.with_standard_vendor(
            lines_df.filter("vendor_name is not null"), self._mappings.vendors
        )
        monthly_df = checkpointed(
            aggregate_monthly(standardized_df, [VENDOR]).fillna(0.0)
        )
        shares_df = with_market_shares(monthly_df, monthly_df)
        return shares_df.select(
            "sales_month",
            VENDOR,
            "transaction_count",
            "total_revenue",
            "revenue_share",
            "hhi_index",
        )

    def result(self) -> DataFrame:
        return self.summary.read()


class StoreChurnStream(MonthlySummaryStream):
    """Maintains each store's last purchase, inactivity and churn status.

    Any new line can change the as-of date for inactivity, and therefore every store's status. The
    status table is rebuilt after each batch from the last purchase date per store and month.
    """

    line_columns = ("store_id", "transaction_date")

    def __init__(self, spark: SparkSession, folder: str, partition_by: str = "month"):
        super().__init__(spark, folder, partition_by)
        self.status = self._table("status", cluster_by=["store_id"])

    def summarize(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.groupBy("sales_month", "store_id").agg(
            F.max("transaction_date").alias("last_purchase_date")
        )

    def apply(self, batch_df: DataFrame) -> None:
        super().apply(batch_df)
        monthly_df = self.summary.read().filter("store_id is not null")
        last_purchase_df = monthly_df.groupBy("store_id").agg(
            F.max("last_purchase_date").alias("last_purchase_date")
        )
        self.status.overwrite(
            with_churn(last_purchase_df, self.summary.read_last_partition()),
            shuffle=False,
        )

    def result(self) -> DataFrame:
        return self.status.read().drop("churn_stage")
