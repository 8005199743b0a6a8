"""CLI command handlers. Each returns an exit code, or None on success, and its docstring is used as help text."""

from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import reports
from tallyhouse.catalog import QUERIES
from tallyhouse.insights import slices
from tallyhouse.models.layout import Warehouse
from tallyhouse.models.mappings import Mappings
from tallyhouse.models.views import Views
from tallyhouse.plans import bronze, dashboard, ingest, retention, store_history
from tallyhouse.plans import warehouse as runs
from tallyhouse.plans.counts import update_count_report
from tallyhouse.plans.cursors import CursorExtract
from tallyhouse.plans.raw_zone import RawZone
from tallyhouse.plans.source_to_gold import summarize_monthly_market, run_source_to_gold
from tallyhouse.quality.suite import null_key_report, run_data_tests
from tallyhouse.sources.inputs import Inputs, filter_by_load_time
from tallyhouse.sources.schemas import INPUT_SCHEMAS
from tallyhouse.sources.seeds import read_seed_file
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

# Exit code for failed data tests. Unhandled exceptions exit with 1 and usage errors with 2.
EXIT_TESTS_FAILED = 3

STREAMS = {
    "pages": PageStream,
    "staging": StagingStream,
    "fact": FactStream,
    "lookback": LookbackStream,
    "daily-revenue": DailyRevenueStream,
    "vendor-share": VendorShareStream,
    "store-churn": StoreChurnStream,
    "store-history": StoreHistoryStream,
}
_STREAMS_WITH_MAPPINGS = (FactStream, VendorShareStream)


def load_month(spark: SparkSession, options: Namespace) -> None:
    """Load one month of source pages into the raw table and publish it."""
    raw_zone = RawZone(spark, options.raw)
    print(
        ingest.load_month(
            raw_zone, Inputs(spark, options.data).read("source_pages"), options.month
        )
    )
    raw_zone.publish()


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill a range of months, resuming an interrupted run, then publish the raw table."""
    inputs = Inputs(spark, options.data)
    raw_zone = RawZone(spark, options.raw)
    if options.adopt:
        ingest.bootstrap_raw_table(raw_zone, inputs.read("sales_raw"))
    counts_by_month = ingest.backfill(
        raw_zone, inputs.read("source_pages"), options.first, options.last, options.name
    )
    for month, counts in counts_by_month.items():
        print(f"{month:%Y-%m}: {counts.inserted} inserted, {counts.updated} updated")


def extract(spark: SparkSession, options: Namespace) -> None:
    """Incrementally append raw rows using a per-month date cursor."""
    _write_or_show(
        CursorExtract(spark, options.folder)
        .run(_read_selected_loads(spark, options))
        .orderBy("month_start"),
        options,
    )


def publish_files(spark: SparkSession, options: Namespace) -> None:
    """Append raw loads as files partitioned by year and month, and refresh their catalog table."""
    bronze.append_raw_files(_read_selected_loads(spark, options), options.folder)
    bronze_df = bronze.refresh_bronze_table(spark, options.table, options.folder)
    _write_or_show(
        bronze.summarize_partitions(bronze_df).orderBy("year", "month"), options
    )


def report_counts(spark: SparkSession, options: Namespace) -> None:
    """Reconcile source-reported row counts against staging in a CSV report."""
    count_report = RawZone(spark, options.raw).count_report
    staged_df = _open_warehouse(spark, options).staging.read()
    update_count_report(
        count_report,
        Inputs(spark, options.data).read("source_counts"),
        staged_df,
        options.months,
    )
    print(*count_report.read().inputFiles(), sep="\n")


def full_refresh(spark: SparkSession, options: Namespace) -> int:
    """Rebuild the warehouse and run the data tests."""
    return _get_exit_code(
        runs.full_refresh(
            _open_warehouse(spark, options), _build_sources(spark, options)
        )
    )


def incremental(spark: SparkSession, options: Namespace) -> None:
    """Ingest new loads, merging only the lookback window into the tables downstream of staging."""
    runs.incremental_run(
        _open_warehouse(spark, options),
        _build_sources(spark, options),
        options.lookback_days,
    )


def catch_up(spark: SparkSession, options: Namespace) -> None:
    """Ingest new loads and mapping changes, and rewrite all stale date partitions."""
    runs.catch_up_run(_open_warehouse(spark, options), _build_sources(spark, options))


def restate(spark: SparkSession, options: Namespace) -> None:
    """Apply mapping changes to the warehouse tables and report the reclassified revenue."""
    _write_or_show(
        runs.apply_mapping_changes(
            _open_warehouse(spark, options), _mappings(spark, options)
        ),
        options,
    )


def snapshot_stores(spark: SparkSession, options: Namespace) -> None:
    """Snapshot store attribute changes from the staged sales lines."""
    warehouse = _open_warehouse(spark, options)
    store_history.snapshot_stores(
        warehouse, warehouse.staging.read(), options.run_time or datetime.now(UTC)
    )


def check(spark: SparkSession, options: Namespace) -> int:
    """Run the data tests on the warehouse tables."""
    return _get_exit_code(
        run_data_tests(_open_warehouse(spark, options), _read_raw_sales(spark, options))
    )


def check_keys(spark: SparkSession, options: Namespace) -> int:
    """Check for null line keys and row ids, from the source records through to the core table."""
    pages_df = Inputs(spark, options.data).read("source_pages")
    results = null_key_report(
        _open_warehouse(spark, options), _read_raw_sales(spark, options), pages_df
    ).collect()
    return _get_exit_code(
        {f"{row.table_name}.{row.column_name}": row.failures for row in results}
    )


def refresh_dashboard(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the dashboard extracts and show the KPIs."""
    warehouse = _open_warehouse(spark, options)
    dashboard.refresh_extracts(warehouse)
    dashboard.compute_kpis(warehouse).show(truncate=False, vertical=True)


def run_all(spark: SparkSession, options: Namespace) -> int:
    """Run the pipeline end to end, from source pages to tested marts."""
    inputs = Inputs(spark, options.data)
    raw_zone = RawZone(spark, options.raw)
    warehouse = _open_warehouse(spark, options)
    pages_df = inputs.read("source_pages")
    counts_df = inputs.read("source_counts")
    failures = run_source_to_gold(
        raw_zone,
        warehouse,
        pages_df,
        counts_df,
        _mappings(spark, options),
        options.run_time,
    )
    _write_or_show(
        summarize_monthly_market(warehouse.fact.read()).orderBy(
            "sales_month", ascending=False
        ),
        options,
    )
    return _get_exit_code(failures)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates its tables as new files arrive."""
    job_class = STREAMS[options.job]
    job_args = (
        [_mappings(spark, options)] if job_class in _STREAMS_WITH_MAPPINGS else []
    )
    stream_df = Inputs(spark, options.data).stream(
        job_class.input_table, options.files_per_batch
    )
    partition_kwargs = (
        {"partition_by": options.partition_by} if options.partition_by else {}
    )
    if partition_kwargs and job_class.input_table != "sales_raw":
        raise SystemExit(f"The {options.job} stream has no choice of date partitions")
    job_class(spark, options.folder, *job_args, **partition_kwargs).start(
        stream_df, options.every
    ).awaitTermination()


def report(spark: SparkSession, options: Namespace) -> None:
    """Run an analysis, audit or forecast on the warehouse tables."""
    _write_or_show(
        reports.build_report(_open_warehouse(spark, options), options.name), options
    )


def slice_lines(spark: SparkSession, options: Namespace) -> None:
    """Export fact table rows, optionally filtered by date range, category and vendor."""
    filters = (options.date_from, options.date_to, options.category, options.vendor)
    slices.filter_slice(_read_or_build_fact(spark, options), *filters).select(
        *slices.EXTRACT_COLUMNS
    ).write.parquet(options.out)


def slice_totals(spark: SparkSession, options: Namespace) -> None:
    """Aggregate the fact table for each saved dashboard filter."""
    slices_df = Inputs(spark, options.data).read("dashboard_slices")
    _write_or_show(
        slices.slice_totals(_read_or_build_fact(spark, options), slices_df).orderBy(
            "slice_id"
        ),
        options,
    )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL statement with the warehouse tables registered as views."""
    _open_warehouse(spark, options).register_views()
    _write_or_show(spark.sql(options.statement), options)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query directly on the input tables."""
    _write_or_show(QUERIES[options.name](spark, options.data), options)


def superseded(spark: SparkSession, options: Namespace) -> None:
    """List directories no longer referenced by any table. Do not act on the list while a job is running."""
    for folder in retention.find_unreferenced_folders(spark, options.root):
        print(folder)


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.partition_by)


def _read_or_build_fact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read the fact table, first building it from the input tables if it does not exist."""
    fact_table = _open_warehouse(spark, options).fact
    return (
        fact_table
        if fact_table.exists
        else fact_table.overwrite(Views(spark, options.data).fact)
    ).read()


def _read_raw_sales(spark: SparkSession, options: Namespace) -> DataFrame:
    return (
        RawZone(spark, options.raw).published()
        if options.raw
        else Inputs(spark, options.data).read("sales_raw")
    )


def _read_selected_loads(spark: SparkSession, options: Namespace) -> DataFrame:
    return filter_by_load_time(
        Inputs(spark, options.data).read("sales_raw"),
        options.loaded_from,
        options.loaded_before,
    )


def _mappings(spark: SparkSession, options: Namespace) -> Mappings:
    names = ("vendor_mapping", "category_mapping")
    if options.seeds:
        return Mappings(
            *(
                read_seed_file(
                    spark, f"{options.seeds}/{name}.csv", INPUT_SCHEMAS[name]
                )
                for name in names
            )
        )
    return Mappings(*map(Inputs(spark, options.data).read, names))


def _build_sources(spark: SparkSession, options: Namespace) -> runs.Sources:
    snapshots_df = (
        None
        if options.stores_from_lines
        else Inputs(spark, options.data).read("store_snapshots")
    )
    return runs.Sources(
        _read_raw_sales(spark, options),
        _mappings(spark, options),
        snapshots_df,
        options.run_time,
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.out:
        df.write.parquet(options.out)
    else:
        df.show(truncate=False)


def _get_exit_code(failures: dict[str, int]) -> int:
    for name, count in sorted(failures.items()):
        print(f"{'FAIL' if count else 'pass'}  {name}  {count}")
    return EXIT_TESTS_FAILED if any(failures.values()) else 0
