"""Bronze layer: raw files partitioned by year and month, registered in the catalog as an external table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tallyhouse.functions.parsing import parse_day
from tallyhouse.plans.raw_zone import MONTH_PARTITION_COLUMNS, with_month_partitions
from tallyhouse.sources.schemas import LINE_KEY, LOAD_ID, SALES_RAW_SCHEMA

_CREATE_TABLE = f"""
    CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({SALES_RAW_SCHEMA}, year int, month int)
    USING parquet PARTITIONED BY (year, month) LOCATION :folder
"""


def append_raw_files(raw_df: DataFrame, folder: str) -> None:
    """Append the raw rows, unchanged, as Parquet files partitioned by year and month."""
    partitioned_df = with_month_partitions(raw_df).hint(
        "rebalance", *MONTH_PARTITION_COLUMNS
    )
    partitioned_df.write.partitionBy(*MONTH_PARTITION_COLUMNS).mode("append").parquet(
        folder
    )


def refresh_bronze_table(
    spark: SparkSession, table_name: str, folder: str
) -> DataFrame:
    """Create the table if it does not exist, then refresh it to pick up new partitions and files."""
    spark.sql(_CREATE_TABLE, args={"table": table_name, "folder": folder})
    spark.catalog.recoverPartitions(table_name)
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def summarize_partitions(bronze_df: DataFrame) -> DataFrame:
    """Return the row, invoice line and load counts and the date range for each year/month partition."""
    transaction_date = parse_day("date")
    return bronze_df.groupBy(*MONTH_PARTITION_COLUMNS).agg(
        count("*").alias("row_count"),
        count_distinct(LINE_KEY).alias("line_count"),
        count_distinct(LOAD_ID).alias("load_count"),
        F.min(transaction_date).alias("first_date"),
        F.max(transaction_date).alias("last_date"),
    )
