"""Queries that run each streaming job to completion over its input table in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.marts import CATEGORY, VENDOR
from tallyhouse.models.views import Views
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.schemas import LOAD_ID
from tallyhouse.storage.scratch import new_scratch_path
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.lookback import LookbackStream
from tallyhouse.streaming.pages import PageStream
from tallyhouse.streaming.sales import (
    DailyRevenueStream,
    FactStream,
    StagingStream,
    StoreChurnStream,
    VendorShareStream,
)
from tallyhouse.streaming.stores import StoreHistoryStream


def _run_stream_to_completion(
    job_type: type[StreamJob], spark: SparkSession, data_dir: str, *arguments: object
) -> DataFrame:
    job = job_type(spark, new_scratch_path(spark, "stream"), *arguments)
    return job.catch_up(Inputs(spark, data_dir).stream(job.input_table))


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pages as a stream and return monthly totals of responses, accepted records and stored lines."""
    return _run_stream_to_completion(PageStream, spark, data_dir)


def stream_staging_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw loads into the day-partitioned staging table and return a daily summary."""
    return _run_stream_to_completion(StagingStream, spark, data_dir)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of raw loads into the standardized fact table and return its lines with their load IDs."""
    fact_df = _run_stream_to_completion(
        FactStream, spark, data_dir, Views(spark, data_dir).mappings
    )
    return fact_df.select(
        "invoice_id",
        "transaction_date",
        "store_id",
        VENDOR,
        CATEGORY,
        "revenue",
        "volume_liters_sold",
        LOAD_ID,
    )


def stream_lookback_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals of lines within the lookback window and of late-arriving rows."""
    return _run_stream_to_completion(LookbackStream, spark, data_dir)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals of sales and returns, excluding lines superseded by corrections."""
    return _run_stream_to_completion(DailyRevenueStream, spark, data_dir)


def stream_vendor_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly vendor revenue, market share and concentration, updated incrementally from the stream."""
    return _run_stream_to_completion(
        VendorShareStream, spark, data_dir, Views(spark, data_dir).mappings
    )


def stream_store_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's last purchase, inactivity and churn status at the end of the stream."""
    return _run_stream_to_completion(StoreChurnStream, spark, data_dir)


def stream_store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered SCD Type 2 store versions from snapshot batches that may arrive out of order."""
    return _run_stream_to_completion(StoreHistoryStream, spark, data_dir)
