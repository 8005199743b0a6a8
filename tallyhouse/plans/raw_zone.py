"""Storage layout of the raw zone, where invoice lines land before the warehouse reads them."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, make_date, month, year

from tallyhouse.functions.parsing import parse_day
from tallyhouse.sources.schemas import LINE_KEY, RAW_COLUMNS
from tallyhouse.storage.scratch import new_scratch_path
from tallyhouse.storage.table import Table

MONTH_PARTITION_COLUMNS = ("year", "month")

# Metadata key in the raw table's `notes` that stores the version visible to readers.
PUBLISHED_VERSION = "published_version"

_CSV_OPTIONS = {"header": True, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class RawZone:
    """The raw table, partitioned by year and month, plus a response log and a row count report.

    Loads update `lines` immediately; the warehouse reads `published`, which only advances on `publish`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.lines = Table(
            spark,
            f"{root}/sales_raw",
            partition_by=MONTH_PARTITION_COLUMNS,
            cluster_by=[LINE_KEY],
        )
        self.responses = Table(
            spark,
            f"{root}/responses",
            partition_by=["month_start"],
            cluster_by=["response_id"],
        )
        self.count_report = Table(
            spark,
            f"{root}/count_report",
            cluster_by=["month_start"],
            file_format="csv",
            options=_CSV_OPTIONS,
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Self:
        """Create an empty raw zone in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "raw"))

    def publish(self) -> None:
        """Make the current version of the raw table visible to readers."""
        self.lines.commit(self.lines.contents, {PUBLISHED_VERSION: self.lines.version})

    def published(self) -> DataFrame:
        """Read the latest published version of the raw table."""
        if PUBLISHED_VERSION not in self.lines.notes:
            raise FileNotFoundError(
                f"The raw table at {self.lines.path} has not been published yet"
            )
        return self.lines.load(
            self.lines.contents_at(self.lines.notes[PUBLISHED_VERSION])
        ).select(*RAW_COLUMNS)


def with_month_partitions(raw: DataFrame) -> DataFrame:
    """Add `year` and `month` partition columns from `date`; both are null if it cannot be parsed."""
    parsed_date = parse_day("date")
    return raw.withColumns({"year": year(parsed_date), "month": month(parsed_date)})


def partition_month_start() -> Column:
    """Return the first day of the row's partition month as `month_start`."""
    return make_date(*MONTH_PARTITION_COLUMNS, lit(1)).alias("month_start")
